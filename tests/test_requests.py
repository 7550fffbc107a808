from fleetgauge.plans import requests
from tests.rows import at, batch, cpu_record, poll, request, session, task, tempdb
from tests.support import assert_rows


def test_running_requests_ordering_and_filtering(spark, landing):
    io_tasks = [
        task(1, scheduler_id=3, pending_io_ms=[4, 5]),
        task(2, scheduler_id=3, pending_io_ms=[4]),
    ]
    folder = landing.land(
        session_samples=[
            session(1),
            session(2, status="Running"),
            session(3, is_collector=True),
            session(4, status="sleeping"),
        ],
        request_samples=[
            request(1, wait_type="WAITFOR", tasks=io_tasks),
            request(2, scheduler_id=3),
            request(3),
            request(4),
        ]
        * 2,
    )
    columns = "session_id position threads pending_io_tasks pending_io_ms"
    assert_rows(
        requests.running_requests(spark, folder),
        columns,
        [(1, 2, 2, 0, None), (2, 1, 0, 3, 13)],
    )
    assert_rows(
        requests.running_requests(spark, folder, session_id=2),
        columns,
        [(2, 1, 0, 3, 13)],
    )


def test_requests_join_latest_cpu_reading_as_of_sample_time(spark, landing):
    times = (-1, 0, 5 * 86_400)
    folder = landing.land(
        session_samples=[session(1, time) for time in times],
        request_samples=[
            *[request(1, 2, time, tasks=[task(1)]) for time in times],
            request(2, request_id=1, start_offset=14),
            request(2, request_id=2),
        ],
        event_records=[
            cpu_record(9, 0, 10, 80),
            cpu_record(8, 0, 20, 70),
            cpu_record(10, 0.001, 30, 60),
        ],
        cached_batches=[batch("SELECT 1")],
    )
    assert_rows(
        requests.requests_by_cpu(spark, folder),
        "sampled_at server_cpu sql_cpu blocking_statement",
        [
            (at(-1), None, None, None),
            (at(0), 30, 20, "1"),
            (at(times[2]), 40, 30, None),
        ],
    )


def test_session_deltas(spark, landing):
    def active_request(session_id, time, cpu, thread_cpu, tempdb_pages, **overrides):
        return request(
            session_id,
            time=time,
            cpu_time=cpu,
            tasks=[
                task(1, thread_cpu_ms=thread_cpu, tempdb=tempdb(9, 9 - tempdb_pages))
            ],
            **overrides,
        )

    first = [active_request(session_id, 150, 10, 10, 5) for session_id in (1, 2, 3, 4)]
    second = [
        active_request(1, 210, 15, 40, 2),
        active_request(2, 210, 4, 10, 5),
        active_request(3, 210, 15, 10, 5, start_time=at(200)),
    ]
    folder = landing.land(
        request_samples=[*first, *first, *second, active_request(4, 270, 99, 99, 5)]
    )
    assert_rows(
        requests.session_deltas(spark, folder).where("previous_at IS NOT NULL"),
        "session_id cpu_delta tempdb_current_delta",
        [(1, 30, -3), (2, None, 0), (3, None, None), (4, None, None)],
    )


def test_top_wait_selection_and_label(spark, landing):
    cases = {
        "(1ms)LCK_M_S": [
            task(1, "WRITELOG", 99),
            task(2, "LCK_M_S", 1),
            task(3, "CXPACKET", 500),
        ],
        "(5ms)B": [
            task(1, "A", 5),
            task(2, "B", 5, blocking_session_id=70),
            task(3, "C", 5, blocking_session_id=70),
        ],
        "(2ms)PAGELATCH_UP:tempdb:1(PFS)": [
            task(1, "PAGELATCH_UP", 2, resource="2:1:8088")
        ],
        "(2ms)PAGEIOLATCH_SH:(null):3(*)": [
            task(1, "PAGEIOLATCH_SH", 2, resource="9:3:44")
        ],
        "(2ms)PAGELATCH_UP": [task(1, "PAGELATCH_UP", 2, resource="2:1:")],
        "(3ms)LATCH_EX [LOG_MANAGER]": [
            task(1, "LATCH_EX", 3, resource="LOG_MANAGER (01)")
        ],
        "(4ms)OLEDB[far away:61]": [task(1, "OLEDB", 4, resource="far away (SPID=61)")],
    }
    excluded_request = request(
        99, tasks=[task(1, "CXPACKET", 5), task(2, "WRITELOG", 0), task(3, None, 5)]
    )
    folder = landing.land(
        request_samples=[
            excluded_request,
            *[
                request(session_id, tasks=tasks)
                for session_id, tasks in enumerate(cases.values(), start=1)
            ],
        ],
        fleet_polls=[
            poll(database_list=[{"database_id": 2, "name": "tempdb"}]),
            poll(60, error_text="timeout"),
        ],
    )
    assert_rows(requests.request_top_wait(spark, folder), "wait_info", list(cases))


def test_wait_summary(spark, landing):
    waits = [
        ("CXPACKET", 2),
        ("CXPACKET", 9),
        ("CXPACKET", 6),
        ("B", 1),
        ("B", 3),
        ("A", 4),
        ("A", 4),
        ("LCK_M_X", 40),
    ]
    tasks = [task(task_id, *wait) for task_id, wait in enumerate(waits)]
    tasks += [task(8, "B", 7, runnable_ms=0), task(9, "C", 0)]
    folder = landing.land(
        request_samples=[
            request(1, tasks=tasks),
            request(2, tasks=[task(1)]),
            request(3, tasks=[]),
        ]
    )
    wait_info = "(1x: 40ms)LCK_M_X, (3x: 2/5/9ms)CXPACKET, (2x: 4ms)A, (2x: 1/3ms)B, (1x: 0ms)RUNNABLE"
    assert_rows(
        requests.task_wait_summary(spark, folder),
        "tasks thread_cpu_ms wait_info",
        [(10, None, wait_info), (1, None, None)],
    )


def test_tempdb_pages_are_clamped_to_zero_after_summing(spark, landing):
    folder = landing.land(
        session_samples=[
            session(1, tempdb=tempdb(99, 0)),
            session(2, tempdb=tempdb(3, 8)),
            session(3),
            session(4, tempdb=tempdb(1, 0)),
        ],
        request_samples=[
            request(
                1,
                tasks=[
                    task(1, tempdb=tempdb(10, 0)),
                    task(2, tempdb=tempdb(0, 4)),
                    task(3),
                ],
            ),
            request(4),
        ],
    )
    expected = [(1, 10, 6), (2, 3, 0), (3, 0, 0), (4, 0, 0)]
    assert_rows(
        requests.tempdb_usage(spark, folder),
        "session_id tempdb_allocations tempdb_current",
        expected,
    )


def test_later_allocation_pages_count_as_contention(spark, landing):
    pages = ["2:1:8088", "2:1:511233", "2:1:6", "2:1:", "22:1:1"]
    tasks = [
        task(task_id, "PAGELATCH_UP", 1, resource=page)
        for task_id, page in enumerate(pages)
    ]
    other_page_label = "Is Not PFS, GAM, or SGAM page"
    assert_rows(
        requests.tempdb_contention(
            spark, landing.land(request_samples=[request(1, tasks=tasks)])
        ),
        "page_no resource_type",
        [
            (8088, "Is PFS Page"),
            (511233, "Is SGAM Page"),
            (6, other_page_label),
            (None, other_page_label),
        ],
    )
