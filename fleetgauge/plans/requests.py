"""Reports on running requests and their tasks."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import deltas, requests, tasks, workload
from fleetgauge.sources.telemetry import DataDir, Telemetry


def running_requests(
    spark: SparkSession, data_dir: DataDir, session_id: int | None = None
) -> DataFrame:
    """Return running requests with their thread count, statement, wait resources, memory and pending scheduler I/O."""
    tables = Telemetry(spark, data_dir)
    return requests.running_requests(
        tables.requests, tables.sessions, tables.batches, tables.objects, session_id
    )


def requests_by_cpu(
    spark: SparkSession, data_dir: DataDir, clients: bool = False
) -> DataFrame:
    """Rank active requests by CPU, with the server load at sample time, their job and their blocker's statement.

    ``clients`` adds each request's login, host and module, and its blocker's module.
    """
    tables = Telemetry(spark, data_dir)
    inputs = (
        tables.requests,
        tables.sessions,
        tables.batches,
        tables.events,
        tables.jobs,
    )
    return requests.requests_by_cpu(*inputs, tables.objects if clients else None)


def session_deltas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each running request's resource usage since the previous sample."""
    return deltas.session_deltas(Telemetry(spark, data_dir).requests)


def request_top_wait(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each request's highest-priority wait with a human-readable label."""
    tables = Telemetry(spark, data_dir)
    return tasks.request_top_wait(tables.requests, tables.polls)


def task_wait_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each request's tasks into counter totals and a one-line wait summary."""
    return tasks.task_wait_summary(Telemetry(spark, data_dir).requests)


def task_wait_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate sampled waits by wait type and by file, latch class, plan node or remote session."""
    tables = Telemetry(spark, data_dir)
    return tasks.task_wait_labels(tables.requests, tables.polls)


def session_wait_resources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the wait resources of each waiting session's threads."""
    return tasks.session_wait_resources(Telemetry(spark, data_dir).requests)


def pending_io_by_scheduler(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate pending I/O per scheduler to help detect stalled disks."""
    return tasks.pending_io_by_scheduler(Telemetry(spark, data_dir).requests)


def tempdb_contention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return tasks waiting on tempdb page latches, flagging waits on allocation pages."""
    return tasks.tempdb_contention(Telemetry(spark, data_dir).requests)


def tempdb_usage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return cumulative and current tempdb page allocations for each request or idle session."""
    tables = Telemetry(spark, data_dir)
    return tasks.tempdb_usage(tables.sessions, tables.requests)


def workload_by_client(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate each server's load by login, host and module, with each group's most frequent blocking module."""
    tables = Telemetry(spark, data_dir)
    return workload.workload_by_client(
        tables.requests, tables.sessions, tables.batches, tables.objects
    )
