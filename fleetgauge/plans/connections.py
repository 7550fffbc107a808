"""Jobs that report on client connections and database usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import connections
from fleetgauge.plans.defaults import APPLICATION_DATABASE
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.connections import CONNECTION_HISTORY


def _read_connections(
    spark: SparkSession, data_dir: DataDir, store: Store | None
) -> DataFrame:
    """Read the landed session samples or, if given, the store's connection history, which has longer retention."""
    tables = Telemetry(spark, data_dir)
    if store is None:
        return tables.sessions
    return tables.excerpt.of(CONNECTION_HISTORY.read(store)).withColumn(
        "is_user_process", F.lit(True)
    )


def connections_by_database(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Count sampled or stored user connections per database, ranked by descending count within each server."""
    return connections.connections_by_database(
        _read_connections(spark, data_dir, store)
    )


def connection_detail(
    spark: SparkSession,
    data_dir: DataDir,
    database: str = APPLICATION_DATABASE,
    store: Store | None = None,
) -> DataFrame:
    """Return the logins, hosts and programs that connect to ``database``."""
    return connections.connection_detail(
        _read_connections(spark, data_dir, store), database
    )


def distinct_clients_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the distinct client count for each database across the fleet, per day and overall."""
    return connections.distinct_clients_approx(Telemetry(spark, data_dir).sessions)


def session_settings(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode session settings into labels and count the connections using each combination."""
    return connections.session_settings(Telemetry(spark, data_dir).sessions)


def database_usage_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each database's last connection and full backup times, and flag unused databases."""
    tables = Telemetry(spark, data_dir)
    return connections.database_usage_audit(
        tables.polls, tables.sessions, tables.backups
    )
