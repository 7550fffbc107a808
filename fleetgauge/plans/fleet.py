"""Fleet-wide checks for deployments, baselines, snapshots and disk I/O."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import failover, fleet_checks, polls
from fleetgauge.operators.fleet_checks import PRODUCTION_SERVER_PATTERN
from fleetgauge.operators.jobs import failed_jobs
from fleetgauge.plans.defaults import AS_OF
from fleetgauge.sources.telemetry import DataDir, Telemetry

# LIKE patterns for deployment and baseline job names, and the control row subject that marks a running baseline.
DEPLOY_JOB_PATTERN = "SQLDeploy %"
BASELINE_JOB_PATTERN = "BASE %"
BASELINE_CONTROLLER = "BASE 00 - Controller"
BASELINE_SUBJECT = "job_control_BASE"


def target_servers(
    spark: SparkSession,
    data_dir: DataDir,
    jobs: str = DEPLOY_JOB_PATTERN,
    excluded_servers: str = PRODUCTION_SERVER_PATTERN,
) -> DataFrame:
    """Return the servers to check: those with a job matching ``jobs``, except any matching ``excluded_servers``."""
    return fleet_checks.target_servers(
        Telemetry(spark, data_dir).jobs, jobs, excluded_servers
    )


def recent_failed_jobs(
    spark: SparkSession,
    data_dir: DataDir,
    now: datetime = AS_OF,
    days: int = 1,
    jobs: str = DEPLOY_JOB_PATTERN,
) -> DataFrame:
    """Return matching jobs (deployment jobs by default) that failed on any server in the last ``days`` days."""
    return failed_jobs(
        Telemetry(spark, data_dir).jobs, jobs, now - timedelta(days=days)
    )


def baseline_status_check(
    spark: SparkSession,
    data_dir: DataDir,
    now: datetime = AS_OF,
    days: int = 2,
    jobs: str = BASELINE_JOB_PATTERN,
    controller: str = BASELINE_CONTROLLER,
    subject: str = BASELINE_SUBJECT,
    excluded_servers: str = PRODUCTION_SERVER_PATTERN,
) -> DataFrame:
    """Return recent baseline job failures on any server and in-progress baselines on non-production servers."""
    failures = recent_failed_jobs(spark, data_dir, now, days, jobs)
    targets = target_servers(spark, data_dir, controller, excluded_servers)
    return fleet_checks.baseline_status(
        failures, Telemetry(spark, data_dir).polls, targets, subject
    )


def deploy_queue_check(
    spark: SparkSession,
    data_dir: DataDir,
    now: datetime = AS_OF,
    errors_only: bool = False,
    jobs: str = DEPLOY_JOB_PATTERN,
    excluded_servers: str = PRODUCTION_SERVER_PATTERN,
) -> DataFrame:
    """Return open deployments on non-production servers, with elapsed and typical durations in minutes."""
    targets = target_servers(spark, data_dir, jobs, excluded_servers)
    return fleet_checks.deploy_queue(
        Telemetry(spark, data_dir).deploys, targets, now, errors_only
    )


def snapshot_orphans(
    spark: SparkSession,
    data_dir: DataDir,
    jobs: str = DEPLOY_JOB_PATTERN,
    excluded_servers: str = PRODUCTION_SERVER_PATTERN,
) -> DataFrame:
    """Find files in snapshot directories that do not belong to a registered database snapshot."""
    targets = target_servers(spark, data_dir, jobs, excluded_servers)
    return fleet_checks.snapshot_orphans(Telemetry(spark, data_dir).polls, targets)


def snapshots_on_secondaries(
    spark: SparkSession,
    data_dir: DataDir,
    jobs: str = DEPLOY_JOB_PATTERN,
    excluded_servers: str = PRODUCTION_SERVER_PATTERN,
) -> DataFrame:
    """Find database snapshots left on servers that are not the primary replica of their availability group."""
    targets = target_servers(spark, data_dir, jobs, excluded_servers)
    return fleet_checks.snapshots_on_secondaries(
        Telemetry(spark, data_dir).polls, targets
    )


def io_stalls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the average I/O stall time per database file, highest first within each server."""
    return polls.io_stalls(Telemetry(spark, data_dir).polls)


def failover_readiness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each secondary's missing databases, logins and jobs, and its primary's activity, for a planned failover."""
    tables = Telemetry(spark, data_dir)
    return failover.failover_readiness(
        tables.polls, tables.principals, tables.jobs, tables.sessions
    )
