"""Batch jobs for backup reporting and analysis."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import backup_model, backups, polls
from fleetgauge.plans.defaults import APPLICATION_DATABASE, AS_OF
from fleetgauge.sources.telemetry import DataDir, Telemetry

ONE_WEEK_AGO = AS_OF - timedelta(days=7)


def backups_taken(
    spark: SparkSession, data_dir: DataDir, database: str = APPLICATION_DATABASE
) -> DataFrame:
    """Return a database's backup history across all servers, with backup files, newest first."""
    return backups.backup_history(Telemetry(spark, data_dir).backups, database)


def restore_chain(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the files needed to restore each database: the latest full, latest differential and subsequent log backups."""
    return backups.restore_chain(Telemetry(spark, data_dir).backups)


def log_chain_gaps(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find gaps in each database's log backup chain that would prevent a restore."""
    return backups.log_chain_gaps(Telemetry(spark, data_dir).backups)


def backup_locations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each database's backup location: its override if set, otherwise the server's default share."""
    return polls.backup_locations(Telemetry(spark, data_dir).polls)


def backup_duration_model(
    spark: SparkSession, data_dir: DataDir, train_before: datetime = ONE_WEEK_AGO
) -> DataFrame:
    """Predict the duration of recent backups from earlier ones, to help plan backup windows and detect slow backups."""
    return backup_model.backup_duration_model(
        Telemetry(spark, data_dir).backups, train_before
    )
