from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from fleetgauge.functions.times import SENTINEL_DATETIME
from fleetgauge.operators.activity_options import ActivityOptions
from fleetgauge.operators.session_filter import SessionFilter
from fleetgauge.plans import activity, activity_sql, locks_sql, requests_sql
from fleetgauge.plans.shared_sql import REQUEST_KEY, SESSION_KEY
from fleetgauge.sources.telemetry import Telemetry
from tests import rows
from tests.rows import at, batch, request, session, task
from tests.support import assert_matches_sql, assert_rows


@pytest.mark.parametrize(
    "values",
    [
        {"locks": None},
        {"locks": 1},
        {"plans": "both"},
        {"output": 2},
        {"columns": "[nothing%]"},
        {"columns": "[locks]"},
    ],
)
def test_invalid_options_are_rejected(values):
    with pytest.raises(ValueError):
        ActivityOptions(**values)


@pytest.mark.parametrize(
    "values",
    [{"include_by": "user"}, {"exclude": "5a"}, {"include": "٥"}, {"sleeping": "some"}],
)
def test_invalid_filters_are_rejected(values):
    with pytest.raises(ValueError):
        SessionFilter(**values)


def test_unknown_options_are_rejected():
    with pytest.raises(TypeError, match="verbose"):
        ActivityOptions(verbose=True)


def test_columns_are_ordered_by_first_matching_pattern():
    options = ActivityOptions(
        columns="[WRITES], and [%reads] [log_cal%] [writes] [session_id]"
    )
    assert options.selected_columns() == ["writes", "logical_reads", "physical_reads"]


def test_sort_ignores_unknown_unsortable_and_duplicate_columns():
    options = ActivityOptions(
        sort="[bogus] DESC [writes] desc, [sql_text] [tasks] [login_time] asc [writes] ASC"
    )
    assert options.sort_columns() == {"writes": True, "login_time": False}


@pytest.mark.parametrize(
    ("chosen", "expected"),
    [
        (SessionFilter(), [1, 2, 4]),
        (SessionFilter(include="0", sleeping="none"), [1, 2]),
        (
            SessionFilter(sleeping="all", collector=True, system=True),
            [1, 2, 3, 4, 5, 6],
        ),
        (SessionFilter(include="2"), [2]),
        (SessionFilter(exclude="2"), [1, 4]),
        (SessionFilter(include="web_", include_by="host"), [1]),
        (SessionFilter(exclude="x", exclude_by="host"), [1]),
        (
            SessionFilter(
                include="A%",
                include_by="program",
                exclude="LEDGER",
                exclude_by="database",
            ),
            [2],
        ),
    ],
)
def test_session_filter_selects_matching_sessions(spark, landing, chosen, expected):
    active = [session(1, host_name="WEB1  "), session(2, database_name="shop")]
    sleeping = [
        session(3, status="Sleeping"),
        session(4, status="sleeping", open_tran_count=1),
    ]
    internal = [session(5, is_collector=True), session(6, is_user_process=False)]
    sessions_df = Telemetry(
        spark, landing.land(session_samples=active + sleeping + internal)
    ).sessions
    assert_rows(sessions_df.where(chosen.condition()), "session_id", expected)


def test_blockers_are_included_transitively_until_a_session_is_missing(spark, landing):
    folder = landing.land(
        session_samples=[
            session(1),
            *[
                session(session_id, is_user_process=False)
                for session_id in (2, 3, 5, 6)
            ],
        ],
        request_samples=[
            request(1, 2),
            request(2, 3),
            request(3, 1),
            request(3, 4, request_id=1),
            request(4, 5),
        ],
    )
    result_df = activity.filtered_sessions_with_blockers(spark, folder)
    assert_rows(result_df, "session_id distance", [(1, 0), (2, 1), (3, 2)])


def test_report_is_appended_to_table_created_from_generated_ddl(spark, landing, store):
    idle = session(
        2,
        status="SLEEPING",
        open_tran_count=1,
        last_request_end_time=SENTINEL_DATETIME,
        sql_handle="h",
    )
    folder = landing.land(
        session_samples=[session(1, memory_pages=2), idle],
        request_samples=[
            request(1, 1, database_name=None, granted_pages=3, start_offset=14)
        ],
        cached_batches=[batch("SELECT 1")],
    )
    spark.sql(activity.STORED_OPTIONS.table_definition(f"{store.database}.kept"))
    activity.session_activity_report(
        spark, folder, destination=f"[{store.database}].kept"
    )
    stored_df = activity.session_activity_report(
        spark, folder, destination=f"spark_catalog.{store.database}.kept"
    )
    assert_rows(
        stored_df,
        "request_id status database_name elapsed_ms sql_text used_memory blocking_session_id percent_complete",
        [
            (0, "running", None, 10_000, "1", 5, None, None),
            (None, "sleeping", "ledger", 3_600_000, "SELECT 1", 0, None, None),
        ]
        * 2,
    )


@pytest.mark.parametrize(
    ("output", "small"), [("padded", "        7"), ("unpadded", "7")]
)
def test_formats_durations_and_numbers(spark, landing, output, small):
    folder = landing.land(
        session_samples=[session(5), session(9)],
        request_samples=[
            request(5, cpu_time=7, start_time=at(1)),
            request(9, cpu_time=1_234_567, start_time=at(-8_640_061.5)),
        ],
    )
    assert_rows(
        activity.session_activity_formatted(
            spark, folder, replace(activity.HEAVIEST_FIRST_OPTIONS, output=output)
        ),
        "duration cpu_time position session_number",
        [("000 00:00:00.000", small, 2, 1), ("100 00:01:01.500", "1,234,567", 1, 2)],
    )


@pytest.fixture
def busy_server(landing):
    """Write two samples of a SQL Agent job waiting on a lock held by an idle session."""
    program = f"SQLAgent - TSQL JobStep (Job 0x{'A' * 32} : Step 2)"
    waiting_task = task(
        1,
        "LCK_M_X",
        40,
        blocking_session_id=2,
        resource="keylock hobtid=11 dbid=5",
        physical_io=6,
    )
    blocker_fields = {
        "status": "sleeping",
        "open_trans": [rows.transaction(1, log_records=3, log_bytes=2048)],
    }
    step = {"step_id": 2, "step_name": "load", "subsystem": "TSQL"}
    stat = rows.query_stat(
        statement_plan="<part/>", execution_count=2, total_elapsed_time=5_000_000
    )
    return landing.land(
        session_samples=[
            *[
                session(
                    1,
                    time,
                    program_name=program,
                    input_buffer="EXEC load",
                    settings={"arithabort": 1},
                )
                for time in (-5, 0)
            ],
            session(2, -5, writes=1, **blocker_fields),
            session(2, 0, writes=4, **blocker_fields),
        ],
        request_samples=[
            request(1, 2, -5, cpu_time=10),
            request(1, 2, cpu_time=35, tasks=[waiting_task, task(2, runnable_ms=3)]),
        ],
        lock_samples=[
            rows.lock("DATABASE", session_id=2),
            rows.lock("KEY", "(a1)", 11, session_id=2),
        ],
        cached_batches=[
            batch(
                " UPDATE t ",
                query_stats=[stat],
                plans=[{"plan_handle": "p", "query_plan": "<all/>"}],
            )
        ],
        catalog_objects=[
            rows.catalog_object(7, "Entry", partition_list=[rows.partition(11)])
        ],
        agent_jobs=[
            rows.job(
                "nightly", job_id="AAAAAAAA-AAAA-AAAA-AAAA-AAAAAAAAAAAA", steps=[step]
            )
        ],
    )


def collect_latest_rows(spark, folder, options):
    report_df = activity.session_activity_all_options(spark, folder, options)
    assert (
        report_df.schema.simpleString()
        == StructType.fromDDL(options.schema()).simpleString()
    )
    return sorted(
        (row for row in report_df.collect() if row.sampled_at == at(0)),
        key=lambda row: row.session_id,
    )


def test_report_with_all_features_enabled(spark, busy_server):
    blocked, blocker = collect_latest_rows(
        spark, busy_server, activity.ALL_FEATURES_OPTIONS
    )
    assert (blocked.sql_text, blocked.query_plan, blocked.sql_command) == (
        "UPDATE t",
        "<part/>",
        "EXEC load",
    )
    assert (blocked.duration, blocked.avg_duration) == (
        "00 00:00:10.000",
        "00 00:00:02.500",
    )
    assert (blocked.tasks, blocked.physical_io, blocked.cpu_delta) == ("2", "6", "25")
    assert blocked.wait_info == "(1x: 40ms)LCK_M_X, (1x: 3ms)RUNNABLE"
    info = blocked.additional_info
    assert (info.arithabort, info.agent_job.step_name, info.block_info.object_name) == (
        "ON",
        "load",
        "Entry",
    )
    assert (blocker.position, blocker.blocked_session_count, blocker.writes_delta) == (
        1,
        "1",
        "3",
    )
    assert (blocker.tran_start_time, blocker.tran_log_writes) == (
        at(-60),
        "ledger: 3 (2 kB)",
    )
    assert (
        blocker.locks[0].locks[0].request_count,
        blocker.locks[0].objects[0].object_name,
    ) == (1, "Entry")


def test_all_features_report_matches_individual_reports(spark, small_fleet):
    sql = f"""
        SELECT * EXCLUDE (sql_text, thread_cpu_ms) FROM ({activity_sql.SESSION_ACTIVITY_PRESET})
        LEFT JOIN ({requests_sql.TASK_WAIT_SUMMARY}) USING ({REQUEST_KEY})
        LEFT JOIN (SELECT {SESSION_KEY}, tran_log_writes FROM ({locks_sql.TRANSACTION_LOG_USE})) USING ({SESSION_KEY})"""
    options = replace(activity.ALL_FEATURES_OPTIONS, output="raw")
    report_df = activity.session_activity_all_options(
        spark, small_fleet.folder, options
    )
    assert (
        assert_matches_sql(
            report_df.select(small_fleet.query(sql).columns), small_fleet, sql
        )
        > 0
    )


def test_reports_top_wait_and_batch_plan(spark, busy_server):
    blocked, _ = collect_latest_rows(
        spark,
        busy_server,
        ActivityOptions(plans="batch", average_time=True, output="raw"),
    )
    assert (blocked.wait_info, blocked.query_plan, blocked.avg_elapsed_ms) == (
        "(40ms)LCK_M_X",
        "<all/>",
        2_500,
    )


def test_sorts_by_unselected_column(spark, busy_server):
    options = ActivityOptions(
        deltas=True, columns="[position]", sort="[writes_delta] DESC"
    )
    assert [
        row.position for row in collect_latest_rows(spark, busy_server, options)
    ] == [2, 1]


def test_deltas_use_configured_interval(spark, landing):
    times = (0, 60, 120, 200, 240)
    folder = landing.land(
        session_samples=[session(1, time, writes=time) for time in times]
    )
    options = ActivityOptions(
        add_blockers=False,
        deltas=True,
        delta_seconds=120,
        columns="[writes_delta]",
        output="raw",
    )
    report_df = activity.session_activity_all_options(spark, folder, options)
    assert_rows(
        report_df,
        "sampled_at writes_delta",
        zip(map(at, times), (None, None, 120, 140, 120)),
    )


def test_features_without_selected_columns_skip_table_scans(spark, busy_server):
    options = replace(
        activity.ALL_FEATURES_OPTIONS, add_blockers=False, columns="[status]"
    )
    scanned_tables = {
        path.split("/")[-2]
        for path in activity.session_activity_all_options(
            spark, busy_server, options
        ).inputFiles()
    }
    assert scanned_tables == {"session_samples.parquet", "request_samples.parquet"}


def test_all_blockers_are_included_above_broadcast_threshold(
    spark, small_fleet, monkeypatch
):
    monkeypatch.setattr("fleetgauge.operators.session_filter.BROADCAST_ROWS", 0)
    result_df = activity.filtered_sessions_with_blockers(spark, small_fleet.folder)
    assert_matches_sql(
        result_df, small_fleet, activity_sql.FILTERED_SESSIONS_WITH_BLOCKERS
    )
    assert not result_df.where("distance > 0").isEmpty()
