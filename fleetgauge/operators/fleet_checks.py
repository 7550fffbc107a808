"""Checks of the baseline and deployment processes that run on the non-production servers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import entries
from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.text import (
    extract_file_name,
    format_template,
    normalize_text,
    folder_of,
)
from fleetgauge.functions.times import MINUTE, count_time_boundaries, timestamp_literal
from fleetgauge.keys import DATABASE, SERVER
from fleetgauge.operators.polls import control_rows, latest_successful_polls
from fleetgauge.operators.skew import join_aggregate

PRODUCTION_SERVER_PATTERN = "%prod%"


def target_servers(
    jobs: DataFrame, job_pattern: str, excluded_pattern: str = PRODUCTION_SERVER_PATTERN
) -> DataFrame:
    """Return servers with a job matching ``job_pattern``, except those whose name matches ``excluded_pattern``.

    Both are case-insensitive LIKE patterns.
    """
    matching_jobs = jobs.where(
        F.col("job_name").ilike(job_pattern)
        & ~F.col("server_name").ilike(excluded_pattern)
    )
    return matching_jobs.groupBy(SERVER).agg(F.count("*").alias("matching_jobs"))


def _filter_to_targets(targets: DataFrame, df: DataFrame) -> DataFrame:
    return join_aggregate(df, targets, SERVER, "left_semi")


def baseline_status(
    failures: DataFrame, polls: DataFrame, targets: DataFrame, subject: str
) -> DataFrame:
    """Union failed jobs with the control rows that mark the process as running on a target server."""
    failed = failures.selectExpr(
        "'failure' AS finding", *SERVER, "job_name AS name", "last_failure"
    )
    running = _filter_to_targets(targets, control_rows(polls, subject))
    running = running.selectExpr(
        "'running' AS finding", *SERVER, "subject AS name", "detail01", "detail02"
    )
    return failed.unionByName(running, allowMissingColumns=True)


def deploy_queue(
    deploys: DataFrame, targets: DataFrame, now: datetime, errors_only: bool = False
) -> DataFrame:
    """Return open deployments on target servers, with the average duration per server, process and database."""
    group_keys = [*SERVER, "process_key", "database_key"]
    queue = deploys.withColumns(
        {
            "process_key": normalize_text("process"),
            "database_key": normalize_text("database_name"),
        }
    )

    minutes = count_time_boundaries(
        "start_date", F.coalesce("mod_date", timestamp_literal(now)), MINUTE
    )
    avg_durations = queue.dropna(subset=[*group_keys, "start_date"]).groupBy(group_keys)
    avg_durations = avg_durations.agg(
        integer_divide(F.sum(minutes), F.count("*")).alias("average_minutes")
    )

    status = normalize_text("status")
    is_in_progress = status.startswith("in-work")
    is_error = is_in_progress & status.endswith("error")
    open_deploys = _filter_to_targets(
        targets,
        queue.where(
            is_error if errors_only else is_in_progress | (status == "pending")
        ),
    )
    return join_aggregate(open_deploys, avg_durations, group_keys, "left").select(
        "deploy_id",
        *SERVER,
        "database_name",
        "process",
        "status",
        "start_date",
        count_time_boundaries("start_date", timestamp_literal(now), MINUTE).alias(
            "elapsed_minutes"
        ),
        "average_minutes",
        is_error.alias("is_error"),
    )


def snapshot_orphans(polls: DataFrame, targets: DataFrame) -> DataFrame:
    """Return files in each target server's snapshot folders that do not belong to any of its snapshots.

    For a server without snapshots, fall back to its default snapshot share.
    """
    latest_polls = _filter_to_targets(
        targets,
        latest_successful_polls(polls, "database_list", "database_files", "disk_files"),
    )
    snapshots = F.filter(
        "database_list", lambda database: database.source_database_id.isNotNull()
    )
    snapshot_files = F.filter(
        "database_files",
        lambda file: F.array_contains("snapshot_ids", file.database_id),
    )
    default_share = F.lower(
        format_template("\\\\{}\\{}_nxt\\", "server_name", "server_name")
    )
    folders = F.when(
        F.size("registered") > 0, F.transform("registered", folder_of)
    ).otherwise(F.array(default_share))

    def is_orphan(path: Column) -> Column:
        return F.array_contains(
            "folders", folder_of(F.lower(path))
        ) & ~F.array_contains("registered", F.lower(path))

    return (
        latest_polls.withColumn("snapshot_ids", snapshots.getField("database_id"))
        .withColumn(
            "registered",
            entries(
                F.transform(snapshot_files, lambda file: F.lower(file.physical_name))
            ),
        )
        .withColumn("folders", F.array_distinct(folders))
        .select(*SERVER, F.explode(F.filter("disk_files", is_orphan)).alias("path"))
        .select(
            *SERVER,
            folder_of("path").alias("folder_name"),
            extract_file_name("path").alias("file_name"),
        )
    )


def snapshots_on_secondaries(polls: DataFrame, targets: DataFrame) -> DataFrame:
    """Return snapshot files on target servers, once for each availability group whose primary is another server."""
    latest_polls = _filter_to_targets(
        targets,
        latest_successful_polls(
            polls, "database_list", "database_files", "availability_groups"
        ),
    )
    snapshots = latest_polls.select(*SERVER, F.inline("database_list")).where(
        "source_database_id IS NOT NULL"
    )
    server = F.lower("server_name")
    secondary_groups = F.filter(
        "availability_groups", lambda group: F.lower(group.primary_replica) != server
    )
    files = latest_polls.withColumn("groups", secondary_groups).select(
        *SERVER, "groups", F.inline("database_files")
    )
    return (
        files.join(snapshots, DATABASE)
        .withColumn("group", F.explode("groups"))
        .selectExpr(
            *SERVER,
            "group.name AS group_name",
            "database_id",
            "file_id",
            "group.primary_replica",
            "name AS snapshot_name",
            "physical_name",
            "create_date",
        )
    )
