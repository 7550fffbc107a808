import csv
import math

from fleetgauge.operators.blocking_history import missing_batches
from fleetgauge.plans import blocking
from fleetgauge.plans.shared_sql import REQUESTS_CTE
from fleetgauge.sources.telemetry import Telemetry
from fleetgauge.streaming.recorder import MISSING_BATCHES, backfill_blocking_history
from tests.rows import (
    at,
    batch,
    catalog_object,
    job,
    lock,
    partition,
    request,
    session,
    task,
    transaction,
)
from tests.support import assert_rows, to_multiset, local_path


def make_waiting_tasks(*resources):
    return [
        task(i, "LCK_M_X", 10, resource=resource, blocking_session_id=1)
        for i, resource in enumerate(resources)
    ]


def test_history_includes_blockers_blocked_requests_and_idle_transactions(
    spark, landing
):
    exchange_resource = "exchangeEvent id=Port1 nodeId=2"
    requests = [
        request(1),
        request(2, 1, request_id=1, tasks=make_waiting_tasks("c")),
        request(2, tasks=make_waiting_tasks("b", exchange_resource, None, "a")),
        request(3),
        request(4, 1, sql_handle="evicted"),
        request(9, 1),
    ]
    open_trans = [
        transaction(1),
        transaction(2),
        transaction(3, None),
        transaction(4, database_id=32767),
    ]
    sessions = [
        session(1),
        session(2),
        session(3, open_trans=open_trans),
        session(4),
        session(5, open_trans=open_trans),
    ]
    folder = landing.land(
        request_samples=requests * 2,
        session_samples=sessions * 2,
        cached_batches=[batch("x" * 9000)],
    )
    assert_rows(
        backfill_blocking_history(spark, folder),
        "session_id request_id thread_count wait_resources statement",
        [
            (1, 0, 0, None, "x" * 8000),
            (2, 1, 5, "(b),(a),(c)", "x" * 8000),
            *[(5, None, 1, None, None)] * 2,
        ],
    )


def test_history_and_missing_batches_handle_nulls_and_duplicates(spark, landing, store):
    requests = [
        request(1, None, sql_handle="textless"),
        request(2, 1, sql_handle=None),
        request(3, 8, request_id=None),
        request(4, 8, sql_handle="evicted"),
        request(5, sql_handle="uninvolved"),
        request(6, 8, sql_handle="sessionless"),
        request(7, 8),
        request(None, 8, sql_handle=""),
    ]
    folder = landing.land(
        request_samples=requests * 2,
        session_samples=[
            session(session_id, login_name=None, program_name=None)
            for session_id in (1, 2, 3, 4, 5, None)
        ]
        * 2,
        cached_batches=[batch("SELECT 1"), batch(None, "textless")] * 2,
    )
    history_df = backfill_blocking_history(spark, folder, store)
    assert_rows(
        history_df,
        "session_id request_id statement",
        [(1, 0, None), (3, None, "SELECT 1")],
    )
    telemetry = Telemetry(spark, folder)
    for missing_df in (
        MISSING_BATCHES.read(store),
        missing_batches(telemetry.requests, telemetry.batches),
    ):
        assert_rows(missing_df, "sql_handle", ["evicted", "sessionless", ""])


def test_chains_start_only_at_active_or_idle_root_blockers(spark, landing):
    deep_chain = [request(blocker_id + 1, blocker_id) for blocker_id in range(100, 400)]
    rootless = [
        request(11, 12),
        request(12, 11),
        request(13, 12),
        request(21, 20),
        request(22, 21),
    ]
    requests = [
        request(100, 100),
        *deep_chain,
        request(2, 1),
        request(2, 100, request_id=1),
        *rootless,
    ]
    idle_root = session(
        1,
        open_trans=[
            transaction(1, database_name=None),
            transaction(2, database_name="b"),
        ],
    )
    sessions = [
        idle_root,
        session(20),
        *[session(row["session_id"]) for row in requests],
    ]
    folder = landing.land(
        request_samples=requests, session_samples=sessions, cached_batches=[batch()]
    )
    assert_rows(
        blocking.blocking_chains(spark, folder),
        "session_id root_session_id depth root_database root_statement",
        [
            (2, 1, 1, "b", None),
            *[
                (100 + depth, 100, depth, "ledger", "SELECT 1")
                for depth in range(1, 301)
            ],
        ],
    )


def test_report_reads_stored_history_and_round_trips_through_csv(spark, landing, store):
    # Synthetic statements covering CSV parsing edge cases.
    edge_case_sql = ' say "hi",\r\n\tthen \\" \n é '
    times = (0, 60, 240, 300)
    blocked = [
        request(
            2,
            1,
            time,
            sql_handle="empty",
            wait_time=5,
            tasks=make_waiting_tasks("2:1:9"),
        )
        for time in times
    ]
    incomplete = [
        request(3, 2, 60, sql_handle="secret", tasks=make_waiting_tasks("other")),
        request(4, 1, 60),
    ]
    folder = landing.land(
        request_samples=[
            *[request(1, time=time) for time in times],
            *blocked,
            *incomplete,
        ],
        session_samples=[
            session(session_id, time) for session_id in (1, 2, 3, 4) for time in times
        ],
        cached_batches=[
            batch(edge_case_sql, database_id=5, object_id=7),
            batch("", "empty"),
            batch(None, "secret"),
        ],
        catalog_objects=[catalog_object(7, "Post", "P")],
    )
    backfill_blocking_history(spark, folder, store)
    report_df = blocking.blocking_report(
        spark, folder, store, since=at(60), until=at(240)
    )
    assert_rows(
        report_df,
        "blocker_module blocker_statement blocked_statement blocks wait_time blocked_resource block_rank",
        [
            ("dbo.Post", edge_case_sql, "", 2, 10, "[tempdb object]", 1),
            ("dbo.Post", edge_case_sql, None, 1, 0, "[N/A]", 2),
        ],
    )
    assert to_multiset(store.read("blocking_report").collect()) == to_multiset(
        report_df.collect()
    )
    for part_path in local_path(store, "blocking_report").glob("part-*.csv"):
        with part_path.open(newline="") as csv_file:
            assert all(
                row["blocker_statement"] == edge_case_sql
                for row in csv.DictReader(csv_file)
            )


def test_blocked_session_counts_in_diamond_and_cyclic_graphs(spark, landing):
    diamond = [request(2, 1), request(3, 1), request(4, 2), request(4, 3, request_id=1)]
    cycle = [request(11, 12), request(12, 13), request(13, 11)]
    parallel_edges = [request(21, 20), request(21, 20, request_id=1)]
    folder = landing.land(
        request_samples=(diamond + cycle + parallel_edges) * 2
        + [request(30, 30), request(31, -2)]
    )
    assert_rows(
        blocking.blocked_session_counts(spark, folder),
        "session_id path_count session_count direct_count",
        [
            (1, 4, 3, 2),
            (2, 1, 1, 1),
            (3, 1, 1, 1),
            (11, 2, 2, 1),
            (12, 2, 2, 1),
            (13, 2, 2, 1),
            (20, 2, 1, 1),
        ],
    )
    landing.land(request_samples=[request(5, 11)])
    expected = [(session_id, 11, 3) for session_id in (11, 12, 13)]
    assert_rows(
        blocking.blocking_cycles(spark, folder),
        "session_id cycle_id cycle_size",
        expected,
    )


def test_sessions_blocked_by_agent_job_are_counted_once_per_sample(spark, landing):
    program = f"SQLAgent - TSQL JobStep (Job 0x{'A' * 32} : Step 1)"
    folder = landing.land(
        request_samples=[
            request(2, 1),
            request(3, 2),
            request(4, 3),
            request(1, 4, 60),
            request(4, 1, 60),
        ],
        session_samples=[
            session(1, program_name=program),
            session(2, program_name=program),
            session(1, 60, program_name=program),
        ],
        agent_jobs=[
            job("nightly", job_id="AAAAAAAA-AAAA-AAAA-AAAA-AAAAAAAAAAAA"),
            job("innocent"),
        ],
    )
    result_df = blocking.blocking_by_agent_job(spark, folder)
    assert_rows(
        result_df,
        "job_name samples victim_sightings peak_victims",
        [("nightly", 2, 4, 3)],
    )


def test_root_blocker_notes(spark, landing):
    roots = [
        request(2, None, wait_type="WRITELOG"),
        request(3, status="Runnable"),
        request(4, status="SUSPENDED"),
    ]
    other_blockers = [request(5, status="Rollback"), request(6, -2), request(7, 7)]
    folder = landing.land(
        request_samples=[
            *roots,
            *other_blockers,
            *[request(100 + blocker_id, blocker_id) for blocker_id in range(1, 9)],
        ],
        session_samples=[session(session_id) for session_id in range(1, 8)],
    )
    notes = [
        "does not have an open request and may be due to an uncommitted transaction.",
        "is currently experiencing a WRITELOG wait.",
        "is currently waiting for CPU time.",
        "has been suspended by the scheduler.",
        "is currently in a Rollback status.",
    ]
    expected = [
        (session_id, f"Blocking session {note}")
        for session_id, note in enumerate(notes, start=1)
    ]
    assert_rows(blocking.root_blockers(spark, folder), "session_id note", expected)


def test_blocker_of_multiple_sessions_is_counted_once(spark, landing):
    folder = landing.land(
        request_samples=[
            request(10, 1),
            request(11, 1),
            request(12, 2),
            request(13, 3),
        ],
        session_samples=[
            session(1, input_buffer="x" * 255 + "a"),
            session(2, input_buffer="x" * 256),
            session(3),
        ],
        lock_samples=[
            lock("KEY", entity_id=None),
            lock("KEY", entity_id=None),
            lock("KEY", session_id=10),
        ]
        * 2,
    )
    commands_df = blocking.blocker_command_counts(spark, folder)
    assert_rows(
        commands_df, "command episodes position", [("x" * 255, 2, 1), (None, 0, 2)]
    )
    assert_rows(
        blocking.blocker_lock_counts(spark, folder),
        "session_id entity_id number_locks",
        [(1, None, 2)],
    )


def test_resource_names_are_resolved_by_object_partition_and_page_id(spark, landing):
    objects = [
        catalog_object(1, "Short", partition_list=[partition(11, 4090, 4100)]),
        catalog_object(
            2, "Vast", partition_list=[partition(22, 4095, 2**60), partition(11)]
        ),
    ]
    resources_by_name = {
        "dbo.Short": [
            "objectlock objid=1 dbid=5",
            "keylock hobtid=11 dbid=5",
            "5:1:4090",
            "5:1:4100",
        ],
        "dbo.Vast": ["5:1:4101", f"pagelock fileid=1 pageid={2**60} dbid=5"],
        "[STATS]": ["metadatalock subresource=STATS dbid=5"],
        "[tempdb object]": ["objectlock objid=-4 dbid=2"],
        "[N/A]": ["5:1:4089", "5:2:4095", "objectlock objid=one dbid=5"],
    }
    tasks = make_waiting_tasks(
        *[
            resource
            for resources in resources_by_name.values()
            for resource in resources
        ]
    )
    folder = landing.land(
        request_samples=[request(2, 1, tasks=tasks), request(3, tasks=tasks)],
        catalog_objects=objects,
    )
    expected = [
        (name, len(resources), 1) for name, resources in resources_by_name.items()
    ]
    assert_rows(
        blocking.blocked_resources(spark, folder),
        "resource_name waiting_tasks samples",
        expected,
    )


def test_approximate_percentiles_are_within_rank_tolerance(spark, fleet, landing):
    lock_waits = [
        request(i, 1, wait_type="LCK_M_X", wait_time=i * 7919 % 20_011)
        for i in range(2, 20_000)
    ]
    edge_cases = [
        request(2, 1, 60, wait_time=2**62),
        request(3, 3, 60, wait_time=-1),
        request(4, -2, 60, wait_time=-1),
    ]
    folder = landing.land(
        request_samples=fleet.rows("request_samples")
        + lock_waits
        + lock_waits[:5_000]
        + edge_cases
    )
    sql = f"""WITH {REQUESTS_CTE} SELECT server_name, wait_type, list(wait_time ORDER BY wait_time) FROM requests
        WHERE blocked GROUP BY GROUPING SETS ((server_name, wait_type), (wait_type))"""
    groups = {
        (server, wait_type): values
        for server, wait_type, values in landing.query(sql).fetchall()
    }
    rows = blocking.block_wait_percentiles(spark, folder).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(groups)
    for row in rows:
        values = groups[row[:2]]
        assert (row.waits, row.max_ms) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
