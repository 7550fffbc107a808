"""Bucketing of the largest tables to avoid shuffles when joining them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import SESSION
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.store import Store
from fleetgauge.sources.telemetry import SESSION_TABLES, DataDir, Telemetry


def bucket_samples(
    spark: SparkSession, data_dir: DataDir, store: Store, buckets: int = 256
) -> DataFrame:
    """Write the session, request and lock samples to a store, bucketed by session, and return their row counts.

    Many reports join these tables by session, and each incurs a shuffle. With ``Excerpt(folder, bucketed_in=store)``
    they read the copies and use bucketed joins instead. The bucket key identifies one session in one sample, so even
    the busiest server's rows are distributed across all buckets. Aim for about 1 GB per bucket.
    """
    tables = Telemetry(spark, data_dir)

    def write_bucketed(name: str) -> None:
        store.replace_bucketed(name, tables.table(name), buckets, SESSION)

    run_concurrently(spark, *[partial(write_bucketed, name) for name in SESSION_TABLES])
    bucketed_dfs = [
        store.read(name).select(F.lit(name).alias("table_name"))
        for name in SESSION_TABLES
    ]
    return (
        reduce(DataFrame.unionByName, bucketed_dfs)
        .groupBy("table_name")
        .agg(F.count("*").alias("row_count"))
    )
