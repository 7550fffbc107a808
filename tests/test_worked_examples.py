"""Small test cases with hand-computed results, covering duplicate rows, nulls, ties and boundary values."""

from datetime import datetime
from decimal import Decimal

import pytest

from fleetgauge.plans import (
    activity,
    backups,
    blocking,
    events,
    jobs,
    requests,
    security,
)
from fleetgauge.plans.fleet import recent_failed_jobs, target_servers
from tests import rows
from tests.rows import (
    at,
    batch,
    catalog_object,
    job,
    partition,
    poll,
    request,
    run,
    session,
    task,
    transaction,
)
from tests.support import assert_rows


@pytest.fixture
def jam(landing):
    """Write samples where session 1 blocks 2 and 3, 9 blocks 4, and 5-7 are unblocked. 3 and 9 have no session row."""
    head_blocker = session(
        1, host_name="web  ", input_buffer="UPDATE t", physical_reads=2, writes=3
    )
    blocked_requests = [
        request(2, 1),
        request(2, 1, request_id=1, start_time=at(-0.0019)),
        request(3, 1),
        request(4, 9),
    ]
    return landing.land(
        session_samples=[
            {**head_blocker, "last_request_start_time": at(-1.9)},
            session(2, host_name="app "),
            session(4),
        ]
        * 2,
        request_samples=[
            *blocked_requests,
            request(5, 5),
            request(6, -2),
            request(7, None),
        ]
        * 2,
    )


def test_blocker_log(spark, jam):
    columns = "session_id host_name nt_username command physical_io runtime_seconds direct_count"
    assert_rows(
        blocking.blocker_log(spark, jam),
        columns,
        [(1, "web", None, "UPDATE t", 5, 1, 2)],
    )


def test_blocked_log(spark, jam):
    assert_rows(
        blocking.blocked_log(spark, jam),
        "session_id request_id blocking_session_id runtime_ms login_name host_name",
        [
            (2, 0, 1, 10_000, "svc_app", "app"),
            (2, 1, 1, 1, "svc_app", "app"),
            (3, 0, 1, 10_000, None, None),
            (4, 0, 9, 10_000, "svc_app", None),
        ],
    )


def test_blocked_resource_ids(spark, landing):
    wait_ms_by_resource = {
        "5:1:77": 3,
        "pagelock fileid=1 pageid=77 dbid=5": None,
        "keylock hobtid=x dbid=5": 4,
        None: 9,
    }
    tasks = [
        task(n, "LCK_M_X", ms, resource=resource)
        for n, (resource, ms) in enumerate(wait_ms_by_resource.items())
    ]
    tasks.append(task(9, "CXPACKET", 9, resource="exchangeEvent id=1"))
    landing_dir = landing.land(
        request_samples=[request(2, 1, tasks=tasks), request(3, tasks=tasks)] * 2
    )
    assert_rows(
        blocking.blocked_resource_ids(spark, landing_dir),
        "database_id hobt_id file_id page_no waiting_tasks wait_ms",
        [(5, None, 1, 77, 2, 3), (5, None, None, None, 1, 4)],
    )


def test_unmatched_resource_ids_fall_back_to_next_lookup(spark, landing):
    id_fragments = [
        "objid=1 hobtid=22",
        "objid=999 hobtid=22",
        "objid=999 hobtid=999",
        "hobtid=999",
    ]
    resources = [
        *[f"keylock {fragment} fileid=1 pageid=30 dbid=5" for fragment in id_fragments],
        "keylock objid=999 dbid=5",
    ]
    landing_dir = landing.land(
        request_samples=[
            request(
                2,
                1,
                tasks=[
                    task(n, "LCK_M_X", 2**n, resource=resource)
                    for n, resource in enumerate(resources)
                ],
            )
        ],
        catalog_objects=[
            catalog_object(1, "by_id"),
            catalog_object(2, "by_partition", partition_list=[partition(22)]),
            catalog_object(3, "by_page", partition_list=[partition(33, 30, 30)]),
        ],
    )
    expected = [
        ("dbo.by_id", 1),
        ("dbo.by_partition", 2),
        ("dbo.by_page", 12),
        ("[N/A]", 16),
    ]
    assert_rows(
        blocking.blocked_resources(spark, landing_dir),
        "resource_name wait_ms",
        expected,
    )


def test_lock_wait_details(spark, landing):
    waits = [
        ("LCK_M_X", 1, "objectlock objid=8 hobtid=11 dbid=5"),
        ("LCK_M_S", 1, "pagelock associatedObjectId=11 objid=8 dbid=5"),
        ("LCK_M_S", 1, "keylock hobtid=x dbid="),
        ("LCK_M_S", 1, None),
        ("LCK_M_S", 3, "keylock hobtid=11 dbid=5"),
        ("LCKXM", 1, "keylock hobtid=11 dbid=5"),
    ]
    tasks = [
        task(n, wait_type, blocking_session_id=blocker_id, resource=resource)
        for n, (wait_type, blocker_id, resource) in enumerate(waits)
    ]
    landing_dir = landing.land(
        request_samples=[request(2, 1, tasks=tasks)] * 2,
        catalog_objects=[
            catalog_object(object_id, f"t{object_id}", partition_list=[partition(11)])
            for object_id in (8, 7)
        ],
    )
    assert_rows(
        blocking.lock_wait_details(spark, landing_dir),
        "task_id lock_type database_id object_id hobt_id object_name",
        [
            (0, "objectlock", 5, 8, None, "t8"),
            (1, "pagelock", 5, None, 11, "t7"),
            (2, "keylock", None, None, None, None),
            (3, None, None, None, None, None),
        ],
    )


def test_task_wait_labels(spark, landing):
    page_latch_tasks = [
        task(n, "PAGELATCH_UP", 1, resource=page)
        for n, page in enumerate(("2:1:1", "2:1:8088", "9:1:5", None))
    ]
    other_tasks = [
        task(5, "LATCH_EX", 4, resource="LOG_MANAGER (1)"),
        task(6, "WRITELOG", 0),
        task(7, None, 5),
    ]
    landing_dir = landing.land(
        request_samples=[request(1, tasks=page_latch_tasks + other_tasks)] * 2,
        fleet_polls=[poll(database_list=[{"database_id": 2, "name": "tempdb"}])],
    )
    assert_rows(
        requests.task_wait_labels(spark, landing_dir),
        "wait_label waiting_tasks wait_ms",
        [
            ("PAGELATCH_UP:tempdb:1(PFS)", 2, 2),
            ("PAGELATCH_UP:(null):1(*)", 1, 1),
            ("PAGELATCH_UP", 1, 1),
            ("LATCH_EX [LOG_MANAGER]", 1, 4),
        ],
    )


def test_session_wait_resources(spark, landing):
    first_request = request(
        1, tasks=[task(10, resource="a"), task(9, resource="z"), task(11)]
    )
    second_request = request(
        1,
        request_id=1,
        tasks=[task(1, resource="a"), task(2, resource="exchangeEvent id=1")],
    )
    landing_dir = landing.land(
        request_samples=[
            second_request,
            first_request,
            request(2, tasks=[task(1)]),
            request(3),
        ]
        * 2
    )
    result_df = requests.session_wait_resources(spark, landing_dir)
    assert_rows(
        result_df, "session_id thread_count wait_resources", [(1, 5, "(z),(a),(a)")]
    )


def test_pending_io_by_scheduler(spark, landing):
    pending_io = [(0, [5, 5]), (0, [0]), (1, []), (2, None), (None, [9])]
    tasks = [
        task(n, scheduler_id=scheduler_id, pending_io_ms=durations_ms)
        for n, (scheduler_id, durations_ms) in enumerate(pending_io)
    ]
    landing_dir = landing.land(
        request_samples=[request(1, tasks=tasks), request(2, tasks=tasks[:1])] * 2
    )
    assert_rows(
        requests.pending_io_by_scheduler(spark, landing_dir),
        "scheduler_id pending_io_tasks pending_io_ms",
        [(0, 5, 20)],
    )


def test_cpu_ranking_with_clients(spark, landing):
    landing_dir = landing.land(
        session_samples=[session(1, host_name="web"), session(2, login_name="ann")],
        request_samples=[
            request(1, tasks=[task(1)]),
            request(2, 1, sql_handle=None, cpu_time=5, tasks=[task(1)]),
        ],
        cached_batches=[batch(database_id=5, object_id=7)],
        catalog_objects=[catalog_object(7, "post", "P")],
    )
    assert_rows(
        requests.requests_by_cpu(spark, landing_dir, clients=True),
        "position login_name host_name module blocking_module statement blocking_statement",
        [
            (1, "ann", None, None, "dbo.post", None, "SELECT 1"),
            (2, "svc_app", "web", "dbo.post", None, "SELECT 1", None),
        ],
    )


def test_event_file_patterns(spark, landing):
    file_names = [
        "D:\\Log\\health_0_1.xel",
        "d:\\log\\HEALTH_0_1.XEL",
        "D:\\Log\\health_0_2.xel",
        "ag_7.xel",
        "a.trc",
        None,
    ]
    records = [
        rows.event("e", None, file_name=name, collected_at=at(n))
        for n, name in enumerate(file_names)
    ]
    assert_rows(
        events.event_file_patterns(spark, landing.land(event_records=records * 2)),
        "pattern files records last_collected",
        [("d:\\log\\health*.xel", 2, 3, at(2)), ("ag_7*.xel", 1, 1, at(3))],
    )


def test_job_run_durations(spark, landing):
    history = [
        run(20240101, 0, 0, 59),
        run(20240101, 0, 0, 59),
        run(20240102, 0, 3, 1000101),
        run(20240103, 0, 0, 5, 1),
    ]
    agent_jobs = [
        job("long", run_history=history),
        job("steps only", run_history=history[-1:]),
        job("never"),
    ]
    assert_rows(
        jobs.job_run_durations(spark, landing.land(agent_jobs=agent_jobs)),
        "job_name runs failed_runs min_duration_s avg_duration_s max_duration_s",
        [("long", 3, 2, 59, Decimal("120059.67"), 360_061)],
    )


def test_target_servers(spark, landing):
    jobs_by_server = {
        "test1": ["SQLDeploy a", "sqldeploy a", "SQLDeploy "],
        "test2": ["SQLDeployer"],
        "x-PROD": ["SQLDeploy a"],
    }
    agent_jobs = [
        job(name, server_name=server, category=None)
        for server, names in jobs_by_server.items()
        for name in names
    ]
    assert_rows(
        target_servers(spark, landing.land(agent_jobs=agent_jobs)),
        "server_name matching_jobs",
        [("test1", 3)],
    )


def test_recent_failed_jobs(spark, landing):
    run_at_cutoff = run(20240130, 0, 0)
    run_after_cutoff = run(20240130, 1, 0)
    ignored_runs = [run_at_cutoff, run(20240130, 5, 0, step_id=1), run(20240130, 5, 3)]
    agent_jobs = [
        job(
            "sqldeploy a",
            enabled=0,
            run_history=[
                *ignored_runs,
                run_after_cutoff,
                run_after_cutoff,
                run(20240201, 0, 0),
            ],
        ),
        job("SQLDeploy b", run_history=ignored_runs),
        job("SQLDeploy c"),
        job("other", run_history=[run_after_cutoff]),
    ]
    result_df = recent_failed_jobs(spark, landing.land(agent_jobs=agent_jobs))
    assert_rows(
        result_df,
        "job_name last_failure failures",
        [("sqldeploy a", datetime(2024, 2, 1), 2)],
    )


def test_availability_group_jobs(spark, landing):
    def build_control_rows(*job_names):
        return [{"subject": "AG_Job", "detail01": name} for name in job_names] + [
            {"subject": "other", "detail01": "x"}
        ]

    polls = [
        poll(control_rows=build_control_rows("outvoted")),
        poll(control_rows=build_control_rows("a", "a", "A", None, None)),
        poll(60, control_rows=build_control_rows("failed"), error_text="timeout"),
        poll(server_name="beta"),
    ]
    result_df = jobs.availability_group_jobs(spark, landing.land(fleet_polls=polls))
    expected = [("a", None, 2, at(0)), ("A", None, 1, at(0)), (None, None, 2, at(0))]
    assert_rows(result_df, "detail01 detail02 entries polled_at", expected)


def test_session_activity_preset(spark, landing):
    open_transactions = [
        transaction(1, -90),
        transaction(2, -5),
        transaction(3, 0, database_id=6),
        transaction(4, 1, database_id=7),
    ]
    head_blocker = session(
        1,
        status="sleeping",
        sql_handle="h",
        input_buffer="BEGIN",
        open_trans=open_transactions,
    )
    stat = rows.query_stat(
        statement_plan="<plan/>", execution_count=2, total_elapsed_time=3_999
    )
    blocked_requests = [
        request(2, 1),
        request(2, 1, request_id=1, start_time=at(-1), end_offset=4),
        request(3, 2, sql_handle=None),
    ]
    landing_dir = landing.land(
        session_samples=[
            head_blocker,
            session(2, input_buffer="EXEC p"),
            session(3),
            session(4, status="Sleeping"),
        ]
        * 2,
        request_samples=blocked_requests * 2,
        cached_batches=[batch(query_stats=[stat])],
    )
    assert_rows(
        activity.session_activity_preset(spark, landing_dir),
        "session_id request_id sql_text query_plan avg_elapsed_ms sql_command tran_start_time blocked_session_count",
        [
            (1, None, "SELECT 1", None, None, "BEGIN", at(0), 2),
            (2, 0, "SELECT 1", "<plan/>", 1, "EXEC p", None, 1),
            (2, 1, "SELECT 1", None, None, None, None, 1),
            (3, 0, None, None, None, None, None, 0),
        ],
    )


def test_server_health_hourly(spark, landing):
    deadlock_report = rows.event(
        "xml_deadlock_report",
        '<event timestamp="2024-01-10T22:00:00.000Z"></event>',
        utc_offset_hours=2,
    )
    cpu_records = [
        rows.cpu_record(1, 0, 5, 0),
        rows.cpu_record(1, 0, 5, 90),
        rows.cpu_record(2, 1, 5, 79),
    ]
    landing_dir = landing.land(
        request_samples=[
            request(1, None, 179.9),
            request(2, 1, 179.9),
            request(2, 2, 180),
        ]
        * 2,
        event_records=[
            deadlock_report,
            rows.event("xml_deadlock_report", None),
            *cpu_records,
        ]
        * 2,
        agent_jobs=[
            job(
                "j",
                run_history=[
                    run(20240111, 10000, 0),
                    run(20240111, 10000, 0, step_id=1),
                ],
            )
        ],
    )
    assert_rows(
        events.server_health_hourly(spark, landing_dir),
        "hour_start requests blocked_requests avg_cpu deadlock_reports failed_runs",
        [
            (datetime(2024, 1, 10, 23), 2, 1, 15.5, 0, 0),
            (datetime(2024, 1, 11, 0), 1, 0, None, 1, 0),
            (datetime(2024, 1, 11, 1), 0, 0, None, 0, 1),
        ],
    )


def test_backup_history(spark, landing):
    backup_sets = [
        rows.backup(1, "D", 1, 2, backup_finish_date=at(0), devices=["b", "B"]),
        rows.backup(
            2, None, None, None, backup_finish_date=at(0), database_name="LEDGER"
        ),
        rows.backup(3, "L", 2, 3),
        rows.backup(4, "L", 3, 4, devices=None),
        rows.backup(5, "D", 1, 2, database_name=None),
    ]
    result_df = backups.backups_taken(spark, landing.land(backup_sets=backup_sets * 2))
    assert_rows(
        result_df, "position device", enumerate(["disk2", "B", "b", "disk3"], start=1)
    )


def test_object_permission_listing(spark, landing):
    permissions = [
        rows.permission(1, 8, state="W"),
        rows.permission(1, 7),
        rows.permission(1, 99),
        rows.permission(3, 7),
    ]
    landing_dir = landing.land(
        security_principals=[
            rows.principal(5, "ann", permission_list=permissions),
            rows.principal(
                6, "Zed", "R", permission_list=[rows.permission(1, 8, state="D")]
            ),
            rows.principal(7, "none"),
            rows.login(8, "login", permission_list=permissions),
        ],
        catalog_objects=[catalog_object(7, "t]"), catalog_object(8, "t]", "IT")],
    )
    expected_statements = [
        "DENY SELECT on [dbo].[t]] to [Zed]",
        "GRANT SELECT on [dbo].[t]] to [ann]",
        "GRANT_WITH_GRANT_OPTION SELECT on [dbo].[t]] to [ann]",
    ]
    assert_rows(
        security.object_permission_listing(spark, landing_dir),
        "position sentence",
        enumerate(expected_statements, start=1),
    )
