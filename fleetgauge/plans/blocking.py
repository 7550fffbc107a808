"""Jobs that analyze session blocking."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import blocked_resources as resources
from fleetgauge.operators import blockers, blocking_history
from fleetgauge.sources.regions import day_range_filter
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.monitor import BLOCKER_LOG
from fleetgauge.streaming.recorder import BLOCKING_HISTORY, build_scratch_history_store


def blocking_report(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Write the ``blocking_report`` CSV table: blocking history by root and blocked statement, with the wait resource.

    ``store`` is the collector's output store. If omitted, the landed samples are first recorded in a scratch store.
    """
    tables = Telemetry(spark, data_dir)
    store = store or build_scratch_history_store(tables)
    date_filter = day_range_filter(
        since.date() if since else date.min, until.date() if until else date.max
    )
    history = tables.excerpt.of(BLOCKING_HISTORY.read(store, date_filter))
    report = blocking_history.blocking_report(history, tables.objects, since, until)
    store.replace_csv("blocking_report", report)
    return report


def blocking_chains(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Trace each blocked session to its root blocker and include the root's statement."""
    tables = Telemetry(spark, data_dir)
    return blocking_history.blocking_chains(
        tables.requests, tables.sessions, tables.batches, tables.objects
    )


def root_blockers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the root blockers with a description of each session's state."""
    tables = Telemetry(spark, data_dir)
    return blockers.root_blockers(tables.sessions, tables.requests, tables.batches)


def blocked_session_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the sessions blocked directly or transitively by each blocker."""
    return blockers.blocked_session_counts(Telemetry(spark, data_dir).requests)


def blocking_cycles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find sessions in blocking cycles, which are missed by reports that traverse from a root blocker."""
    return blockers.blocking_cycles(Telemetry(spark, data_dir).requests)


def blocking_by_agent_job(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the SQL Agent jobs that block other sessions directly or transitively."""
    tables = Telemetry(spark, data_dir)
    return blockers.blocking_by_agent_job(tables.requests, tables.sessions, tables.jobs)


def blocker_command_counts(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Count blocking occurrences per client command, using the samples or, if given, the store's blocker log."""
    if store is None:
        return blockers.command_counts(blocker_log(spark, data_dir))
    return blockers.command_counts(
        Telemetry(spark, data_dir).excerpt.of(BLOCKER_LOG.read(store))
    )


def blocker_lock_counts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count each blocker's locks by database, entity and lock type."""
    tables = Telemetry(spark, data_dir)
    return blockers.blocker_lock_counts(tables.locks, tables.requests)


def blocker_log(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each sampled blocker with its client, command and count of directly blocked sessions."""
    tables = Telemetry(spark, data_dir)
    return blockers.blocker_log(tables.sessions, tables.requests)


def blocked_log(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each blocked request with its blocker, client, command and elapsed time."""
    tables = Telemetry(spark, data_dir)
    return blockers.blocked_log(tables.sessions, tables.requests)


def block_wait_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute wait time percentiles for blocked requests, per server and fleet-wide."""
    return blockers.block_wait_percentiles(Telemetry(spark, data_dir).requests)


def blocked_resources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate blocked task waits by table, resolved from object IDs, partitions or pages."""
    tables = Telemetry(spark, data_dir)
    return resources.blocked_resources(tables.requests, tables.objects)


def blocked_resource_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate blocked task waits by object ID, partition or page to identify hot pages."""
    return resources.blocked_resource_ids(Telemetry(spark, data_dir).requests)


def lock_wait_details(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse each confirmed lock wait into its lock type and resource IDs, and resolve the object name."""
    tables = Telemetry(spark, data_dir)
    return resources.lock_wait_details(tables.requests, tables.objects)
