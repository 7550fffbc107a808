"""Reports on each server's state as of its latest successful poll."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import safe_divide
from fleetgauge.functions.text import equals_ignore_case
from fleetgauge.keys import DATABASE, SERVER

BACKUP_OVERRIDE_SUBJECT = "backup_location_override"


def latest_successful_polls(polls: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each server's latest successful poll."""
    latest_poll = F.max_by(F.struct(*columns), F.struct("polled_at", "poll_id"))
    return (
        polls.where("error_text IS NULL")
        .groupBy(SERVER)
        .agg(latest_poll.alias("poll"))
        .select(*SERVER, "poll.*")
    )


def databases(polls: DataFrame) -> DataFrame:
    """Return each server's databases. Database snapshots have a non-null ``source_database_id``."""
    server_databases = latest_successful_polls(polls, "database_list").select(
        *SERVER, F.inline("database_list")
    )
    return server_databases.withColumnRenamed("name", "database_name")


def control_rows(polls: DataFrame, subject: str) -> DataFrame:
    """Return each server's control table rows for ``subject``, including duplicates."""
    rows = latest_successful_polls(polls, "polled_at", "control_rows").select(
        *SERVER, "polled_at", F.inline("control_rows")
    )
    return rows.where(equals_ignore_case("subject", subject))


def control_entries(polls: DataFrame, subject: str) -> DataFrame:
    """Return the distinct control rows for ``subject``, with their occurrence counts."""
    grouped = control_rows(polls, subject).groupBy(*SERVER, "detail01", "detail02")
    return grouped.agg(
        F.count("*").alias("entries"), F.max("polled_at").alias("polled_at")
    )


def io_stalls(polls: DataFrame) -> DataFrame:
    """Rank each server's database files by average stall per I/O, highest first.

    Each I/O count is incremented by one to avoid division by zero, so unused files report 0.
    """
    latest_polls = latest_successful_polls(polls, "database_list", "database_files")
    files = latest_polls.select(*SERVER, F.inline("database_files"))
    db_names = latest_polls.select(*SERVER, F.inline("database_list")).select(
        *DATABASE, F.col("name").alias("database_name")
    )
    totals = files.join(db_names, DATABASE, "left").selectExpr(
        "*",
        "io_stall_read_ms + io_stall_write_ms AS io_stalls",
        "num_of_reads + num_of_writes AS total_io",
    )
    averages = {
        "avg_read_stall_ms": ("io_stall_read_ms", "num_of_reads"),
        "avg_write_stall_ms": ("io_stall_write_ms", "num_of_writes"),
        "avg_io_stall_ms": ("io_stalls", "total_io"),
    }
    stalls = totals.select(
        *DATABASE,
        "file_id",
        "database_name",
        "io_stalls",
        "total_io",
        *[
            safe_divide(ms, F.col(count) + 1, "decimal(10,1)").alias(name)
            for name, (ms, count) in averages.items()
        ],
    )
    # A server's files come from a single poll row, so each window partition is bounded by that row's size.
    rank_window = Window.partitionBy(SERVER).orderBy(
        F.desc("avg_io_stall_ms"), "database_id", "file_id"
    )
    return stalls.withColumn("position", F.row_number().over(rank_window))


def backup_locations(polls: DataFrame) -> DataFrame:
    """Return each database's backup location: its last listed override, falling back to the server's default share."""
    latest_polls = latest_successful_polls(
        polls, "default_backup_share", "database_list", "control_rows"
    )
    server_databases = latest_polls.select(
        *SERVER, "default_backup_share", F.inline("database_list")
    )
    overrides = (
        latest_polls.select(*SERVER, F.posexplode("control_rows").alias("place", "row"))
        .where(equals_ignore_case("row.subject", BACKUP_OVERRIDE_SUBJECT))
        .groupBy(*SERVER, F.lower("row.detail01").alias("lower_name"))
        .agg(F.max_by("row.detail02", "place").alias("override"))
    )
    return (
        server_databases.withColumn("lower_name", F.lower("name"))
        .join(overrides, [*SERVER, "lower_name"], "left")
        .selectExpr(
            *DATABASE,
            "name AS database_name",
            "coalesce(override, default_backup_share) AS location",
            "override IS NOT NULL AS is_override",
        )
    )
