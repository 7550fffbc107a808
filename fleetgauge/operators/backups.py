"""Backup history, restore chains and log chain gap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import decode
from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.text import equals_ignore_case
from fleetgauge.functions.times import SECOND, count_time_boundaries
from fleetgauge.keys import BACKUP, SERVER
from fleetgauge.operators.skew import (
    join_aggregate,
    with_row_number,
    with_preceding_max,
)
from fleetgauge.sources.workspace import checkpoint_frame

# Backup type codes and their display names.
FULL, DIFFERENTIAL, LOG = "D", "I", "L"
TYPE_NAMES = {FULL: "Full", DIFFERENTIAL: "Differential", LOG: "Transaction Log"}

DATABASE_NAME_KEY = [*SERVER, "database_name"]


def _filter_by_type(backups: DataFrame, backup_type: str) -> DataFrame:
    return backups.where(
        (F.col("backup_type") == backup_type)
        & F.isnotnull("database_name")
        & F.isnotnull("last_lsn")
    )


def _latest_full_lsn(backups: DataFrame) -> DataFrame:
    return (
        _filter_by_type(backups, FULL)
        .groupBy(DATABASE_NAME_KEY)
        .agg(F.max("last_lsn").alias("full_lsn"))
    )


def backup_history(backups: DataFrame, database: str) -> DataFrame:
    """List one database's backup files, numbered newest first within each server."""
    files = backups.where(equals_ignore_case("database_name", database)).select(
        *BACKUP,
        F.explode("devices").alias("device"),
        "backup_start_date",
        "backup_finish_date",
    )
    newest_first = [
        F.desc_nulls_last("backup_finish_date"),
        F.desc("backup_set_id"),
        "device",
    ]
    return with_row_number(files.distinct(), SERVER, newest_first)


def restore_chain(backups: DataFrame) -> DataFrame:
    """List the files to restore each database: the latest full backup, the latest differential since, and later logs.

    Backups are matched on ``last_lsn``, so any other backup that ends at the same LSN is also included.
    """
    full = _latest_full_lsn(backups)
    differential = join_aggregate(
        _filter_by_type(backups, DIFFERENTIAL), full, DATABASE_NAME_KEY
    ).where("first_lsn >= full_lsn")
    differential = differential.groupBy(DATABASE_NAME_KEY).agg(
        F.max("last_lsn").alias("differential_lsn")
    )
    restore_bases = checkpoint_frame(full.join(differential, DATABASE_NAME_KEY, "left"))
    logs = join_aggregate(
        _filter_by_type(backups, LOG), restore_bases, DATABASE_NAME_KEY
    )
    logs = logs.where("first_lsn >= coalesce(differential_lsn, full_lsn)")

    lsn_key = [*DATABASE_NAME_KEY, "last_lsn"]
    base_lsns = restore_bases.select(
        *DATABASE_NAME_KEY,
        F.explode(F.array("full_lsn", "differential_lsn")).alias("last_lsn"),
    )
    required_backups = backups.join(
        base_lsns.unionByName(logs.select(lsn_key)), lsn_key, "left_semi"
    ).distinct()
    return required_backups.select(
        *BACKUP,
        F.explode("devices").alias("device"),
        "database_name",
        decode("backup_type", TYPE_NAMES).alias("type_name"),
        "first_lsn",
        "last_lsn",
        "backup_start_date",
        integer_divide("backup_size", 1_000_000).alias("size_mb"),
        count_time_boundaries("backup_start_date", "backup_finish_date", SECOND).alias(
            "seconds"
        ),
        "recovery_model",
    )


def log_chain_gaps(backups: DataFrame) -> DataFrame:
    """Find log backups whose ``first_lsn`` exceeds the maximum ``last_lsn`` of all preceding log backups."""
    logs = (
        _filter_by_type(backups, LOG)
        .select(*BACKUP, "database_name", "first_lsn", "last_lsn")
        .dropna()
    )
    order_by = ["first_lsn", "last_lsn", "backup_set_id"]
    lsn_coverage = with_preceding_max(
        logs.distinct(), DATABASE_NAME_KEY, order_by, F.col("last_lsn"), "gap_from"
    )
    return join_aggregate(
        lsn_coverage.where("first_lsn > gap_from"),
        _latest_full_lsn(backups),
        DATABASE_NAME_KEY,
        "left",
    ).selectExpr(
        *BACKUP,
        "database_name",
        "gap_from",
        "first_lsn AS gap_to",
        "coalesce(first_lsn > full_lsn, true) AS after_last_full",
    )
