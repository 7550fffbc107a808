"""Jobs that analyze event files and ring buffers."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import events, health, shredding
from fleetgauge.sources.telemetry import DataDir, Telemetry


def failover_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return availability replica state changes, newest first within each server."""
    return events.failover_history(Telemetry(spark, data_dir).events)


def deadlock_graphs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each deadlock graph as XML, with UTC and server-local timestamps."""
    return events.deadlock_graphs(Telemetry(spark, data_dir).events)


def deadlock_hotspots(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the tables most often involved in deadlocks on each server."""
    return events.deadlock_hotspots(Telemetry(spark, data_dir).events)


def deadlock_participants(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten deadlocks into one row per resource owner or waiter, with its input buffer and a victim flag."""
    return shredding.deadlock_participants(Telemetry(spark, data_dir).events)


def event_fields(
    spark: SparkSession, data_dir: DataDir, having: str | None = None
) -> DataFrame:
    """Flatten event fields into rows for querying event types with no report. ``having`` filters events by XPath."""
    return shredding.event_fields(Telemetry(spark, data_dir).events, having)


def event_file_patterns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the wildcard path for each event session's rollover files, with file and record counts."""
    return events.event_file_patterns(Telemetry(spark, data_dir).events)


def cpu_utilization_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each server's CPU utilization time series, split into SQL Server, other processes and idle."""
    return events.cpu_utilization_history(Telemetry(spark, data_dir).events)


def server_health_hourly(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate blocking, CPU utilization, deadlocks and job failures by server and hour."""
    tables = Telemetry(spark, data_dir)
    return health.server_health_hourly(tables.requests, tables.events, tables.jobs)
