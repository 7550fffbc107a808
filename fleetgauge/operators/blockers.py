"""Identify blocking sessions, the commands they run and the number of sessions they block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.agent import JOB_STEP_PROGRAM, extract_job_id
from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.statements import statement
from fleetgauge.functions.text import equals_ignore_case, format_template
from fleetgauge.functions.times import milliseconds_between, seconds_between
from fleetgauge.keys import BATCH, JOB, REQUEST, SAMPLE, SERVER, SESSION
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.samples import deduplicate_by_session
from fleetgauge.operators.skew import with_row_number

# Width of the blocker log's command column. Commands are truncated to this length before grouping.
COMMAND_WIDTH = 255
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Note templates for root blockers, keyed by state.
ROOT_NOTES = {
    "idle": "Blocking session does not have an open request and may be due to an uncommitted transaction.",
    "waiting": "Blocking session is currently experiencing a {} wait.",
    "runnable": "Blocking session is currently waiting for CPU time.",
    "suspended": "Blocking session has been suspended by the scheduler.",
    "other": "Blocking session is currently in a {} status.",
}

_CLIENT_LOG_COLUMNS = ["login_name", "nt_username", "host_name", "program_name"]


def blocking_edges(requests: DataFrame) -> DataFrame:
    """Return one edge per blocked request, from session (``source``) to blocker (``target``), keeping duplicates."""
    blocked = requests.where(is_blocked())
    return blocked.selectExpr(
        *SAMPLE, "request_id", "session_id AS source", "blocking_session_id AS target"
    )


def wait_for_graph(requests: DataFrame) -> DataFrame:
    """Return one edge per distinct pair of waiting session and blocker."""
    return blocking_edges(requests).drop("request_id").distinct()


def blockers(requests: DataFrame) -> DataFrame:
    """Return each blocking session with the number of sessions it blocks directly."""
    edges = blocking_edges(requests).select(
        *SAMPLE, F.col("target").alias("session_id"), "source"
    )
    return (
        edges.repartition(*SESSION)
        .groupBy(SESSION)
        .agg(F.count_distinct("source").alias("direct_count"))
    )


def filter_to_blockers(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only the rows of sessions that block a request in the same sample."""
    blocker_keys = (
        blocking_edges(requests).selectExpr(*SAMPLE, "target AS session_id").distinct()
    )
    return df.join(blocker_keys, SESSION, "left_semi")


def blocked_session_counts(requests: DataFrame) -> DataFrame:
    """Count the paths and sessions that lead to each blocker, at any depth. ``path_count`` is null beyond 38 digits."""
    counts = Graphs.of(blocking_edges(requests).distinct(), SAMPLE).path_counts()
    counts = counts.selectExpr(
        *SAMPLE,
        "node AS session_id",
        "paths AS path_count",
        "followers AS session_count",
    )
    return counts.join(blockers(requests), SESSION)


def blocking_cycles(requests: DataFrame) -> DataFrame:
    """Find the sessions that form a cycle in the wait-for graph."""
    return (
        Graphs.of(wait_for_graph(requests), SAMPLE)
        .cycles()
        .withColumnRenamed("node", "session_id")
    )


def blocking_by_agent_job(
    requests: DataFrame, sessions: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count the sessions blocked by each agent job, directly or transitively."""
    job_sessions = sessions.where(F.col("program_name").startswith(JOB_STEP_PROGRAM))
    job_sessions = job_sessions.select(
        *SAMPLE, F.col("session_id").alias("origin"), "program_name"
    ).distinct()
    reversed_edges = (
        blocking_edges(requests)
        .selectExpr(*SAMPLE, "target AS source", "source AS target")
        .distinct()
    )
    start_nodes = job_sessions.selectExpr(*SAMPLE, "origin AS source", "origin")
    reachable = (
        Graphs.of(reversed_edges.join(start_nodes, [*SAMPLE, "source"], "left"), SAMPLE)
        .reach()
        .where("node != origin")
    )
    per_sample = (
        reachable.join(job_sessions, [*SAMPLE, "origin"])
        .groupBy(*SAMPLE, extract_job_id("program_name").alias("job_id"))
        .agg(F.count_distinct("node").alias("victims"))
    )
    per_job = per_sample.groupBy(JOB).agg(
        F.count("*").alias("samples"),
        F.sum("victims").alias("victim_sightings"),
        F.max("victims").alias("peak_victims"),
        F.min("sampled_at").alias("first_seen"),
        F.max("sampled_at").alias("last_seen"),
    )
    return jobs.select(*JOB, "job_name").join(per_job, JOB)


def root_blockers(
    sessions: DataFrame, requests: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return blocking sessions that are not themselves blocked, each with a note describing its state."""
    waiting = requests.where("blocking_session_id != 0")
    unpivoted_ids = F.expr(
        "stack(2, session_id, true, blocking_session_id, false) AS (session_id, waits)"
    )
    roots = (
        waiting.select(*SAMPLE, unpivoted_ids)
        .groupBy(SESSION)
        .agg(F.bool_or("waits").alias("waits"))
        .where("NOT waits")
    )

    time_cols = ("login_time", "last_request_start_time", "last_request_end_time")
    root_sessions = sessions.select(
        *SESSION, *time_cols, "login_name", "host_name"
    ).join(roots, SESSION, "left_semi")
    request_details = requests.select(
        *REQUEST,
        "status",
        "start_time",
        "wait_type",
        "sql_handle",
        "start_offset",
        "end_offset",
    )
    df = deduplicate_by_session(
        deduplicate_by_session(root_sessions).join(request_details, SESSION, "left"),
        "request_id",
    )
    df = df.join(batches.select(*BATCH, "batch_text"), BATCH, "left")
    note = (
        F.when(F.isnull("request_id"), ROOT_NOTES["idle"])
        .when(
            F.isnotnull("wait_type"),
            format_template(ROOT_NOTES["waiting"], "wait_type"),
        )
        .when(equals_ignore_case("status", "runnable"), ROOT_NOTES["runnable"])
        .when(equals_ignore_case("status", "suspended"), ROOT_NOTES["suspended"])
        .otherwise(format_template(ROOT_NOTES["other"], "status"))
    )
    return df.select(
        *REQUEST,
        F.col("status").alias("request_status"),
        "login_time",
        "login_name",
        "host_name",
        F.coalesce("start_time", "last_request_start_time").alias("request_start"),
        F.expr(
            "if(last_request_end_time >= last_request_start_time, last_request_end_time, NULL) AS request_end"
        ),
        statement().alias("statement"),
        note.alias("note"),
    )


def blocker_log(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each blocking session with its client details, latest command and time since that command was sent."""
    session_details = sessions.select(
        *SESSION,
        *[
            F.rtrim(name).alias(name)
            for name in (*_CLIENT_LOG_COLUMNS, "status", "cmd")
        ],
        "database_id",
        "cpu_time",
        F.expr("physical_reads + writes AS physical_io"),
        "login_time",
        F.col("last_request_start_time").alias("last_batch"),
        seconds_between("last_request_start_time", "sampled_at").alias(
            "runtime_seconds"
        ),
        F.col("input_buffer").alias("command"),
    )
    return deduplicate_by_session(session_details.join(blockers(requests), SESSION))


def blocked_log(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each blocked request with its blocker, plus its client details and command if the session row exists."""
    blocked = requests.where(is_blocked()).select(
        *REQUEST,
        "blocking_session_id",
        "database_name",
        "wait_type",
        milliseconds_between("start_time", "sampled_at").alias("runtime_ms"),
    )
    clients = sessions.select(
        *SESSION,
        *[F.rtrim(name).alias(name) for name in _CLIENT_LOG_COLUMNS],
        "login_time",
        F.col("last_request_start_time").alias("last_batch"),
        F.col("input_buffer").alias("command"),
    )
    return (
        deduplicate_by_session(blocked, "request_id")
        .join(clients, SESSION, "left")
        .distinct()
    )


def command_counts(log_df: DataFrame) -> DataFrame:
    """Count the occurrences of each command in a blocker log. Null commands get a count of 0."""
    command = F.left("command", F.lit(COMMAND_WIDTH)).alias("command")
    counts = (
        log_df.select(*SERVER, command)
        .groupBy(*SERVER, "command")
        .agg(F.count("command").alias("episodes"))
    )
    return with_row_number(counts, SERVER, [F.desc("episodes"), "command"])


def blocker_lock_counts(locks: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the locks held or requested by each blocker, per entity and lock type."""
    group_cols = [*SESSION, "database_id", "entity_id", "resource_type"]
    blocker_locks = filter_to_blockers(
        locks.select(*group_cols, "lock_address"), requests
    )
    return blocker_locks.groupBy(group_cols).agg(
        F.count_distinct("lock_address").alias("number_locks")
    )


def block_wait_percentiles(requests: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute blocked request wait time percentiles by wait type, per server and fleet-wide (null ``server_name``).

    Each approximate percentile is a value from the group, with a rank error of at most 1/``accuracy`` of its size.
    """
    blocked = (
        requests.where(is_blocked())
        .select(*REQUEST, "wait_type", "wait_time")
        .distinct()
    )
    wait_stats = blocked.groupingSets(
        [["server_name", "wait_type"], ["wait_type"]], "server_name", "wait_type"
    ).agg(
        F.count("*").alias("waits"),
        F.max("wait_time").alias("max_ms"),
        F.percentile_approx("wait_time", list(PERCENTILES.values()), accuracy).alias(
            "percentiles"
        ),
    )
    percentile_cols = {
        name: F.get("percentiles", index) for index, name in enumerate(PERCENTILES)
    }
    return wait_stats.withColumns(percentile_cols).drop("percentiles")
