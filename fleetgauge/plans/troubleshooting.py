"""Fleet-wide diagnostic reports for initial triage."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import SERVER
from fleetgauge.operators.ddl import index_usage_report
from fleetgauge.operators.events import deadlock_graphs
from fleetgauge.operators.plan_cache import top_queries
from fleetgauge.operators.requests import running_requests
from fleetgauge.operators.samples import filter_to_latest_samples
from fleetgauge.operators.transactions import open_transactions
from fleetgauge.operators.waits import top_waits
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import DataDir, Telemetry


def troubleshooting_pack(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Overwrite the six ``troubleshooting_<section>`` tables and return row counts per server and section."""
    store, tables = store or Store.scratch(spark), Telemetry(spark, data_dir)
    sessions, requests = filter_to_latest_samples(tables.sessions, tables.requests)
    report_builders = {
        "deadlocks": partial(deadlock_graphs, tables.events),
        "running": partial(
            running_requests, requests, sessions, tables.batches, tables.objects
        ),
        "transactions": partial(open_transactions, sessions, requests),
        "waits": partial(top_waits, tables.waits),
        "top_queries": partial(top_queries, tables.batches, tables.objects),
        "indexes": partial(index_usage_report, tables.objects),
    }

    def write_section(section: str) -> None:
        store.replace(f"troubleshooting_{section}", report_builders[section]())

    def read_section(section: str) -> DataFrame:
        return store.read(f"troubleshooting_{section}").select(
            *SERVER, F.lit(section).alias("section")
        )

    run_concurrently(
        spark, *[partial(write_section, section) for section in report_builders]
    )
    sections_df = reduce(DataFrame.unionByName, map(read_section, report_builders))
    return sections_df.groupBy(*SERVER, "section").agg(F.count("*").alias("row_count"))
