"""Reports on the servers' scheduled jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import forecast, jobs, polls
from fleetgauge.plans.defaults import NEXT_MONTH_RANGE
from fleetgauge.sources.telemetry import DataDir, Telemetry


def job_schedule_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return every job with its schedules, next run and average duration."""
    return jobs.job_schedule_report(Telemetry(spark, data_dir).jobs)


def schedule_descriptions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return a human-readable description of each schedule's run days and intraday frequency."""
    return jobs.schedule_descriptions(Telemetry(spark, data_dir).jobs)


def job_start_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    since: datetime = NEXT_MONTH_RANGE[0],
    until: datetime = NEXT_MONTH_RANGE[1],
) -> DataFrame:
    """Forecast hourly job starts per server to help find failover or maintenance windows."""
    return forecast.job_start_forecast(Telemetry(spark, data_dir).jobs, since, until)


def job_run_durations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each job's run and failure counts and its minimum, average and maximum duration."""
    return jobs.job_run_durations(Telemetry(spark, data_dir).jobs)


def agent_job_sessions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each SQL Server Agent session to the job and step it is running."""
    tables = Telemetry(spark, data_dir)
    return jobs.agent_job_sessions(tables.sessions, tables.jobs)


def availability_group_jobs(
    spark: SparkSession, data_dir: DataDir, subject: str = "ag_job"
) -> DataFrame:
    """Return the jobs marked as availability group jobs in each server's control table."""
    return polls.control_entries(Telemetry(spark, data_dir).polls, subject)
