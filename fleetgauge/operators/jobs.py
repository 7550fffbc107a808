"""Reports on SQL Server Agent jobs: schedules, run durations, failures and sessions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import agent
from fleetgauge.functions.numbers import list_sum, safe_divide
from fleetgauge.functions.text import sanitize_control_chars, starts_with_ignore_case
from fleetgauge.functions.times import SENTINEL_DATETIME, timestamp_literal
from fleetgauge.keys import JOB, SESSION

AGENT_PROGRAM = "SQLAgent"


def _run_seconds() -> Column:
    return F.transform(
        agent.get_job_outcomes(), lambda run: agent.hhmmss_to_seconds(run.run_duration)
    )


def _mean_seconds(durations: Column) -> Column:
    return safe_divide(list_sum(durations), F.size(durations), "decimal(18,2)").alias(
        "avg_duration_s"
    )


def job_schedule_report(jobs: DataFrame) -> DataFrame:
    """Return one row per categorised job and schedule, with the next run time and average duration."""

    def format_yes_no(flag: Column) -> Column:
        return F.when(flag == 1, "Yes").otherwise("No")

    detail_cols = ["job_name", "category", "owner_name", "description"]
    categorised_jobs = jobs.where("category IS NOT NULL")
    jobs_with_duration = categorised_jobs.select(
        *JOB, *detail_cols, "enabled", "schedules", _mean_seconds(_run_seconds())
    )
    schedule = F.col("schedule")
    next_run = agent.parse_packed_timestamp(
        schedule.next_run_date, schedule.next_run_time
    )
    return jobs_with_duration.withColumn(
        "schedule", F.explode_outer("schedules")
    ).select(
        *JOB,
        schedule.schedule_id.alias("schedule_id"),
        *detail_cols,
        format_yes_no(F.col("enabled")).alias("enabled"),
        format_yes_no(schedule.enabled).alias("scheduled"),
        agent.occurs(schedule).alias("occurs"),
        F.when(schedule.next_run_date == 0, timestamp_literal(SENTINEL_DATETIME))
        .otherwise(next_run)
        .alias("next_run"),
        "avg_duration_s",
    )


def schedule_descriptions(jobs: DataFrame) -> DataFrame:
    """Return a human-readable description of each job schedule."""
    schedule = F.col("schedule")
    return jobs.withColumn("schedule", F.explode("schedules")).select(
        *JOB,
        schedule.schedule_id.alias("schedule_id"),
        agent.occurs_detail(schedule).alias("occurs_detail"),
        agent.frequency(schedule).alias("frequency"),
    )


def job_run_durations(jobs: DataFrame) -> DataFrame:
    """Return the run count, failure count and duration statistics for each job that has run."""
    job_stats = jobs.withColumns(
        {"durations": _run_seconds(), "failures": F.size(agent.get_failure_times())}
    )
    return job_stats.where("size(durations) > 0").select(
        *JOB,
        "job_name",
        F.size("durations").cast("bigint").alias("runs"),
        F.col("failures").cast("bigint").alias("failed_runs"),
        F.array_min("durations").alias("min_duration_s"),
        _mean_seconds(F.col("durations")),
        F.array_max("durations").alias("max_duration_s"),
    )


def failed_jobs(jobs: DataFrame, job_pattern: str, after: datetime) -> DataFrame:
    """Return jobs whose name matches a case-insensitive LIKE pattern and that have a failed run starting after the given time."""
    failure_times = F.array_distinct(
        F.filter(
            agent.get_failure_times(), lambda start: start > timestamp_literal(after)
        )
    )
    failed = (
        jobs.where(F.col("job_name").ilike(job_pattern))
        .withColumn("starts", failure_times)
        .where("size(starts) > 0")
    )
    return failed.selectExpr(
        *JOB,
        "job_name",
        "array_max(starts) AS last_failure",
        "bigint(size(starts)) AS failures",
    )


def agent_job_sessions(sessions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return every SQL Server Agent session, with its job and step when the program name identifies them."""
    agent_sessions = (
        sessions.where(starts_with_ignore_case("program_name", AGENT_PROGRAM))
        .select(*SESSION, "program_name")
        .distinct()
    )
    parsed = agent_sessions.withColumns(
        {
            "job_id": agent.extract_job_id("program_name"),
            "step_id": agent.extract_step_id("program_name"),
        }
    )
    return (
        parsed.join(jobs.select(*JOB, "job_name", "steps"), JOB, "left")
        .withColumn("step", agent.find_step_by_id("step_id"))
        .select(
            *SESSION,
            "job_id",
            "step_id",
            "job_name",
            "step.step_name",
            "step.subsystem",
            "step.command",
        )
        .withColumn("command", sanitize_control_chars("command"))
    )
