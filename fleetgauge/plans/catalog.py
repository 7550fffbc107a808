"""Jobs that generate DDL and reports from the fleet's catalog metadata."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.keys import SERVER
from fleetgauge.operators import catalog_reports, ddl
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.sources.workspace import checkpoint_frame


def table_ddl(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Write user table DDL (columns, primary key and check constraints) to ``table_scripts``, grouped by database."""
    store = store or Store.scratch(spark)
    tables = checkpoint_frame(ddl.table_ddl(Telemetry(spark, data_dir).objects))
    statements = ddl.add_use_statements(tables, tables)
    store.replace_scripts(
        "table_scripts", statements, SERVER, ["database_id", "object_name", "object_id"]
    )
    return tables.drop("database_name")


def constraint_ddl(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate DDL to drop and recreate every check and default constraint."""
    return ddl.constraint_ddl(Telemetry(spark, data_dir).objects)


def statistics_ddl(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Generate DDL to drop and recreate column statistics on user tables."""
    return ddl.statistics_ddl(Telemetry(spark, data_dir).objects)


def index_usage_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank indexes from least to most used, with DDL to drop and recreate each one."""
    return ddl.index_usage_report(Telemetry(spark, data_dir).objects)


def queue_depths(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the number of pending messages in each queue table."""
    return catalog_reports.queue_depths(Telemetry(spark, data_dir).objects)


def script_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Split SQL module definitions into numbered lines for export and comparison."""
    return catalog_reports.script_lines(Telemetry(spark, data_dir).objects)


def schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find columns that differ from their table's most common schema across the fleet."""
    return catalog_reports.schema_drift(Telemetry(spark, data_dir).objects)
