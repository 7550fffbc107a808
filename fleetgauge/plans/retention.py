"""Daily retention and compaction for the tables written by the streaming jobs. Run these between micro-batches."""

from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.keys import SAMPLE, SERVER
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.sources.workspace import checkpoint_frame
from fleetgauge.streaming import (
    archive,
    blocking,
    connections,
    events,
    monitor,
    rates,
    recorder,
    silence,
    waits,
)

RETENTION_DAYS = 30
# Delay compacting a day until late-arriving rows are rare. Rows that arrive after compaction are still counted.
GRACE_DAYS = 2

_JOB_MODULES = (
    recorder,
    blocking,
    monitor,
    connections,
    waits,
    events,
    archive,
    silence,
    rates,
)
STORED_TABLES = [table for module in _JOB_MODULES for table in module.TABLES]
# Every micro-batch scans these tables in full, so they are compacted with no grace period.
_FULL_SCAN_TABLES = (
    blocking.BLOCKED_STATE,
    blocking.LATEST_SAMPLES,
    waits.SAMPLED_HOURS,
    silence.SAMPLED_HOURS,
)


def _list_existing_tables(store: Store) -> list[AppendTable]:
    existing_tables = [table for table in STORED_TABLES if table.exists(store)]
    if not existing_tables:
        raise ValueError(f"No streaming job has a table in {store.database}")
    return existing_tables


def _first_open_day(now: datetime, grace_days: int) -> date:
    if grace_days < 0:
        raise ValueError(f"grace_days must be 0 or more, not {grace_days}")
    return now.date() - timedelta(days=grace_days)


def _purge_table(
    store: Store, table: AppendTable, now: datetime, retention_days: int
) -> DataFrame:
    if retention_days < 1:
        raise ValueError(f"retention_days must be at least 1, not {retention_days}")
    # Wrap the join key in a struct to make the join null-safe: a malformed event line has a null server.
    server_key = F.struct(*SERVER).alias("server")
    before_counts = checkpoint_frame(
        table.read(store).groupBy(server_key).agg(F.count("*").alias("rows_before"))
    )
    table.purge(store, now - timedelta(days=retention_days))
    after_counts = table.read(store).groupBy(server_key)
    after_counts = after_counts.agg(
        F.count("*").alias("kept"),
        F.min(table.time_column).cast("timestamp_ntz").alias("oldest_kept"),
    )
    return before_counts.join(after_counts, "server", "left").select(
        "server.*",
        "rows_before",
        (F.col("rows_before") - null_to_zero("kept")).alias("rows_deleted"),
        null_to_zero("kept").alias("rows_kept"),
        "oldest_kept",
    )


def purge_blocking_history(
    store: Store, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Purge expired rows from the blocking history and return deleted and retained row counts per server.

    A row has expired if it was sampled ``retention_days`` or more before ``now``. An interrupted purge can be
    rerun without losing unexpired rows.
    """
    return _purge_table(store, recorder.BLOCKING_HISTORY, now, retention_days)


def purge_store(
    store: Store, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Purge expired rows from every history, state and log table and return row counts per table and server."""
    counts = [
        checkpoint_frame(
            _purge_table(store, table, now, retention_days).withColumn(
                "table_name", F.lit(table.name)
            )
        )
        for table in _list_existing_tables(store)
    ]
    return reduce(DataFrame.unionByName, counts)


def _compact_tables(store: Store, tables: list[AppendTable], cutoff: date) -> DataFrame:
    actions = [
        partial(
            table.compact, store, date.max if table in _FULL_SCAN_TABLES else cutoff
        )
        for table in tables
    ]
    results = zip(tables, run_concurrently(store.spark, *actions))
    compacted_partitions = [
        (table.name, date.fromisoformat(day)) for table, days in results for day in days
    ]
    return store.spark.createDataFrame(
        compacted_partitions, "table_name string, day date"
    )


def compact_sample_history(
    store: Store, now: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compact each closed daily partition of the session history into fewer files and return the compacted days.

    A partition is closed ``grace_days`` full days after its day ends. Compaction deduplicates its rows and runs
    again only if late rows have arrived. The old files are left in place; ``obsolete_folders`` lists them.
    """
    return _compact_tables(
        store, [archive.SAMPLE_HISTORY], _first_open_day(now, grace_days)
    )


def compact_store(
    store: Store, now: datetime, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Compact the closed daily partitions of every stored table, including tables written by earlier applications."""
    return _compact_tables(
        store, _list_existing_tables(store), _first_open_day(now, grace_days)
    )


def reconcile_sample_history(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store,
    now: datetime,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Compare session row counts between the source data and the stored history, per server and day."""
    source = Telemetry(spark, data_dir)
    stored_df = source.excerpt.of(archive.SAMPLE_HISTORY.read(store)).selectExpr(
        *SAMPLE, "sampled_at AS stored_at"
    )
    combined_df = stored_df.unionByName(
        source.sessions.select(SAMPLE), allowMissingColumns=True
    )
    day = F.col("sampled_at").cast("date")
    return combined_df.groupBy(
        *SERVER,
        day.alias("day"),
        (day < _first_open_day(now, grace_days)).alias("is_closed"),
    ).agg(
        F.count_if(F.isnull("stored_at")).alias("rows_appended"),
        F.count("stored_at").alias("rows_stored"),
        F.count_distinct("stored_at").alias("samples"),
        F.min("stored_at").alias("first_at"),
        F.max("stored_at").alias("last_at"),
    )


def obsolete_folders(store: Store) -> DataFrame:
    """List folders no longer referenced by any table: purged days, compacted appends and output replaced by a rerun.

    Jobs never delete files written by an earlier application. The store's owner or a lifecycle rule can delete these
    folders once all readers that started before the last compaction have finished.
    """
    unreferenced = [
        entry
        for table in STORED_TABLES
        for entry in table.obsolete_folders(store).items()
    ]
    replaced = [(folder, "replaced") for folder in store.replaced_folders()]
    return store.spark.createDataFrame(
        unreferenced + replaced, "folder string, reason string"
    )
