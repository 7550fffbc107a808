"""Jobs that generate migration scripts for a server's SQL Agent jobs and Database Mail configuration."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.keys import SERVER
from fleetgauge.operators import setup_scripts
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry


def agent_job_migration_script(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Script each server's SQL Agent jobs as disabled into ``job_scripts`` and return the statements."""
    store = store or Store.scratch(spark)
    jobs = Telemetry(spark, data_dir).jobs
    store.replace_scripts(
        "job_scripts", setup_scripts.job_script(jobs), SERVER, setup_scripts.ORDER
    )
    return setup_scripts.job_statements(jobs)


def mail_configuration_script(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Write each server's Database Mail script to ``mail_scripts`` and return the statements per profile and account."""
    store = store or Store.scratch(spark)
    tables = Telemetry(spark, data_dir)
    mail_tables = tables.mail_profiles, tables.mail_accounts
    store.replace_scripts(
        "mail_scripts",
        setup_scripts.mail_script(*mail_tables),
        SERVER,
        setup_scripts.ORDER,
    )
    return setup_scripts.mail_statements(*mail_tables)


def mail_script_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each server's mail script as numbered lines, for review or comparison without the output files."""
    tables = Telemetry(spark, data_dir)
    return setup_scripts.numbered_lines(
        setup_scripts.mail_script(tables.mail_profiles, tables.mail_accounts)
    )
