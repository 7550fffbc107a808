"""Blocking monitor: a single streaming job that maintains the blocking logs, state tables and alerts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.sessions import is_blocked
from fleetgauge.keys import LOCK, REQUEST, SERVER, SESSION
from fleetgauge.operators import blockers
from fleetgauge.operators.episodes import AlertThresholds, blocking_sightings
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming import blocking
from fleetgauge.streaming.batches import Arrivals, Pace, run_logged

_SESSION = "server_name string, sampled_at timestamp_ntz, session_id bigint"
_CLIENT = "login_name string, nt_username string, host_name string, program_name string"

SIGHTINGS = blocking.sightings_log("blocking_monitor")
BLOCKED_REQUESTS = AppendTable(
    "blocking_monitor_requests",
    f"""{_SESSION}, request_id bigint, blocking_session_id bigint, database_name string, wait_type string,
    start_time timestamp_ntz""",
    REQUEST,
)
SESSIONS = AppendTable(
    "blocking_monitor_sessions",
    f"""{_SESSION}, {_CLIENT}, status string, cmd string, database_id bigint, cpu_time bigint, physical_reads bigint,
    writes bigint, login_time timestamp_ntz, last_request_start_time timestamp_ntz, input_buffer string""",
    SESSION,
)
LOCKS = AppendTable(
    "blocking_monitor_locks",
    f"{_SESSION}, lock_address bigint, database_id bigint, entity_id bigint, resource_type string",
    LOCK,
)

BLOCKER_LOG = MergeTable(
    "blocker_log",
    f"""{_SESSION}, {_CLIENT}, status string, cmd string, database_id bigint, cpu_time bigint, physical_io bigint,
    login_time timestamp_ntz, last_batch timestamp_ntz, runtime_seconds bigint, command string, direct_count bigint""",
    SESSION,
)
BLOCKED_LOG = MergeTable(
    "blocked_log",
    f"""{_SESSION}, request_id bigint, blocking_session_id bigint, database_name string, wait_type string,
    runtime_ms bigint, {_CLIENT}, login_time timestamp_ntz, last_batch timestamp_ntz, command string""",
    REQUEST,
)
BLOCKER_LOCKS = MergeTable(
    "blocker_locks",
    f"{_SESSION}, database_id bigint, entity_id bigint, resource_type string, number_locks bigint",
    [*SESSION, "database_id", "entity_id", "resource_type"],
)
TABLES = (
    SIGHTINGS,
    BLOCKED_REQUESTS,
    SESSIONS,
    LOCKS,
    BLOCKER_LOG,
    BLOCKED_LOG,
    BLOCKER_LOCKS,
)
RESULTS = (
    BLOCKER_LOG,
    BLOCKED_LOG,
    BLOCKER_LOCKS,
    blocking.BLOCKED_STATE,
    blocking.SERVER_EPISODES,
    blocking.ALERTS,
)


def _log_blocking(arrivals: Arrivals) -> None:
    requests, sessions, locks = map(
        arrivals.whole_samples, (BLOCKED_REQUESTS, SESSIONS, LOCKS)
    )
    run_concurrently(
        arrivals.store.spark,
        partial(
            arrivals.replace_samples,
            BLOCKER_LOG,
            blockers.blocker_log(sessions, requests),
        ),
        partial(
            arrivals.replace_samples,
            BLOCKED_LOG,
            blockers.blocked_log(sessions, requests),
        ),
        partial(
            arrivals.replace_samples,
            BLOCKER_LOCKS,
            blockers.blocker_lock_counts(locks, requests),
        ),
    )


def monitor_summary(store: Store) -> DataFrame:
    """Return the row count and time range per server for each of the monitor's output tables."""
    timestamp_dfs = [
        table.read(store).selectExpr(
            *SERVER, f"'{table.name}' AS table_name", f"{table.time_column} AS time"
        )
        for table in RESULTS
    ]
    return (
        reduce(DataFrame.unionByName, timestamp_dfs)
        .groupBy(*SERVER, "table_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def blocking_monitor(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Log blockers, their locks and blocked requests, update the state tables and raise alerts in each micro-batch.

    Returns ``monitor_summary``. The monitor writes to the same state, episode and alert tables as the standalone
    jobs, so run either the monitor or those jobs against a given store, not both.
    """
    store = store or Store.scratch(spark)
    telemetry = Telemetry(spark, data_dir)
    for table in RESULTS:
        table.create(store)
    requests = telemetry.stream("request_samples", pace.batch_bytes)
    log_streams = [
        (SIGHTINGS, blocking_sightings(requests)),
        (BLOCKED_REQUESTS, requests.where(is_blocked())),
        (SESSIONS, telemetry.stream("session_samples", pace.batch_bytes)),
        (LOCKS, telemetry.stream("lock_samples", pace.batch_bytes)),
    ]
    steps = [
        _log_blocking,
        partial(blocking.update_blocked_state, SIGHTINGS, SESSIONS),
        partial(blocking.update_server_episodes, SIGHTINGS),
        partial(blocking.update_alerts, SIGHTINGS, thresholds=thresholds),
    ]
    run_logged(log_streams, steps, store, "blocking_monitor", pace)
    return monitor_summary(store)
