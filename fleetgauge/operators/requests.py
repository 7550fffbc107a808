"""Reports on the active requests in each sample."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.agent import JOB_STEP_PROGRAM, extract_job_id
from fleetgauge.functions.numbers import null_to_zero, integer_divide
from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.statements import statement
from fleetgauge.functions.tasks import get_request_tempdb_usage, task_count
from fleetgauge.functions.text import equals_ignore_case, format_template
from fleetgauge.functions.times import SECOND, count_time_boundaries
from fleetgauge.keys import BATCH, JOB, REQUEST, SAMPLE, SESSION
from fleetgauge.operators.blockers import filter_to_blockers
from fleetgauge.operators.catalog import with_module
from fleetgauge.operators.events import cpu_at_samples
from fleetgauge.operators.plan_cache import statement_stat
from fleetgauge.operators.samples import SampleWindows, deduplicate_by_session
from fleetgauge.operators.skew import look_up
from fleetgauge.operators.tasks import pending_io_by_scheduler, with_session_tasks
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.workspace import checkpoint_frame

PAGES_PER_MB = 128
ACTIVE_STATUSES = ("running", "runnable", "suspended")

_STATEMENT_KEY = ["sql_handle", "start_offset", "end_offset"]


def running_requests(
    requests: DataFrame,
    sessions: DataFrame,
    batches: DataFrame,
    objects: DataFrame,
    session_id: int | None = None,
) -> DataFrame:
    """Rank the requests of running sessions by descending thread count, with WAITFOR requests last.

    If ``session_id`` is given, only that session is considered.
    """
    wait_columns = ["status", "wait_type", "wait_time"]
    progress_columns = [
        "query_cost",
        "percent_complete",
        "scheduler_id",
        "cpu_time",
        "logical_reads",
    ]
    client_columns = ["login_name", "host_name", "program_name"]
    other_columns = [
        "database_name",
        "blocking_session_id",
        "start_time",
        "granted_pages",
        "plan_handle",
        "tasks",
    ]
    session_filter = (
        F.lit(True) if session_id is None else F.col("session_id") == session_id
    )

    running_sessions = sessions.where(
        session_filter
        & equals_ignore_case("status", "running")
        & ~F.col("is_collector")
    )
    is_waitfor = F.col("wait_type").eqNullSafe("WAITFOR")
    sort_order = [
        is_waitfor,
        F.desc("thread_count"),
        F.desc("seconds"),
        "session_id",
        "request_id",
    ]
    ranked = (
        with_session_tasks(
            requests.where(session_filter).select(
                *REQUEST,
                *wait_columns,
                *progress_columns,
                *other_columns,
                *_STATEMENT_KEY,
            )
        )
        .join(
            deduplicate_by_session(running_sessions.select(*SESSION, *client_columns)),
            SESSION,
        )
        .join(pending_io_by_scheduler(requests), [*SAMPLE, "scheduler_id"], "left")
        .withColumn(
            "seconds", count_time_boundaries("start_time", "sampled_at", SECOND)
        )
        .transform(SampleWindows(requests).with_position, sort_order)
    )
    # Join SQL text and query plans last to avoid shuffling a copy for every request.
    batch_texts = with_module(batches, objects).select(
        *BATCH, "module", "batch_text", "query_stats"
    )
    return ranked.join(batch_texts, BATCH, "left").select(
        *REQUEST,
        "position",
        F.col("thread_count").alias("threads"),
        "seconds",
        *wait_columns,
        "wait_resources",
        "database_name",
        "blocking_session_id",
        statement().alias("statement"),
        "module",
        statement_stat("statement_plan").alias("query_plan"),
        *progress_columns,
        integer_divide("granted_pages", PAGES_PER_MB).alias("granted_memory_mb"),
        null_to_zero("pending_io_tasks").alias("pending_io_tasks"),
        "pending_io_ms",
        *client_columns,
    )


def _blocker_statement_keys(requests: DataFrame) -> DataFrame:
    """Return the SQL handle and statement offsets of each blocking session's first request."""
    statement_keys = filter_to_blockers(
        requests.select(*REQUEST, *_STATEMENT_KEY), requests
    ).groupBy(SESSION)
    statement_keys = statement_keys.agg(
        F.min_by(F.struct(*_STATEMENT_KEY), "request_id").alias("blocker_place")
    )
    return statement_keys.withColumnRenamed("session_id", "blocker")


def _job_names(sessions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Look up the job name for each SQL Server Agent job session.

    Most sessions have no job and are filtered out first, since they would skew the join on a null key.
    """
    agent_sessions = sessions.where(F.col("program_name").startswith(JOB_STEP_PROGRAM))
    session_jobs = agent_sessions.select(
        *SESSION, extract_job_id("program_name").alias("job_id")
    ).distinct()
    return checkpoint_frame(
        session_jobs.join(jobs.select(*JOB, "job_name"), JOB).drop("job_id")
    )


def _program_label() -> Column:
    program_name = F.col("program_name")
    return (
        F.when(
            program_name.startswith(JOB_STEP_PROGRAM),
            format_template("SQL Job = {}", "job_name"),
        )
        .when(program_name.startswith("SQL Server Prof"), "SQL Server Profiler")
        .otherwise(program_name)
    )


def requests_by_cpu(
    requests: DataFrame,
    sessions: DataFrame,
    batches: DataFrame,
    records: DataFrame,
    jobs: DataFrame,
    objects: DataFrame | None = None,
) -> DataFrame:
    """Rank each sample's active requests by CPU time, adding server CPU usage, job name and blocking statement.

    If the catalog ``objects`` are given, also include the login, host, module and blocking module.
    """
    metric_columns = [
        "database_name",
        "wait_type",
        "cpu_time",
        "physical_reads",
        "writes",
    ]
    active_requests = requests.where(
        F.lower("status").isin(*ACTIVE_STATUSES) & (task_count() > 0)
    ).select(
        *REQUEST,
        *metric_columns,
        *_STATEMENT_KEY,
        get_request_tempdb_usage()["tempdb_allocations"].alias("tempdb_pages"),
        F.when(is_blocked(), F.col("blocking_session_id")).alias("blocker"),
    )
    client_sessions = sessions.where("NOT is_collector").select(
        *SESSION, "program_name", "login_name", "host_name"
    )
    job_names, cpu_usage = run_concurrently(
        requests.sparkSession,
        partial(_job_names, sessions, jobs),
        partial(cpu_at_samples, requests, records),
    )
    ranked = (
        deduplicate_by_session(active_requests, "request_id")
        .join(deduplicate_by_session(client_sessions), SESSION)
        .join(job_names, SESSION, "left")
        .transform(
            look_up, _blocker_statement_keys(requests), [*SAMPLE, "blocker"], REQUEST
        )
        .join(cpu_usage, SAMPLE, "left")
        .transform(
            SampleWindows(requests).with_position,
            [F.desc("cpu_time"), "session_id", "request_id"],
        )
    )
    # Join SQL text last. Start with the blocker's text: few rows have one, so it adds little data to the next join.
    batch_modules = (
        batches.withColumn("module", F.lit(None))
        if objects is None
        else with_module(batches, objects)
    )
    batch_texts = batch_modules.select(*BATCH, "batch_text", "module")
    keyed_by_blocker = ranked.select(
        *ranked.drop(*_STATEMENT_KEY).columns,
        F.struct(*_STATEMENT_KEY).alias("own"),
        "blocker_place.*",
    )
    blocker_columns = {
        "blocking_statement": statement(),
        "blocking_module": F.col("module"),
    }
    enriched = (
        look_up(keyed_by_blocker, batch_texts, BATCH, REQUEST)
        .withColumns(blocker_columns)
        .drop(*_STATEMENT_KEY, "batch_text", "module")
    )
    return look_up(enriched.select("*", "own.*"), batch_texts, BATCH, REQUEST).select(
        *REQUEST,
        "position",
        *metric_columns,
        "tempdb_pages",
        statement().alias("statement"),
        _program_label().alias("program"),
        "blocking_statement",
        "server_cpu",
        "sql_cpu",
        *(
            []
            if objects is None
            else ["login_name", "host_name", "module", "blocking_module"]
        ),
    )
