"""History and state tables on plain Parquet, partitioned by day and sorted by minute and server.

Writes are append-only and safe to retry, so an interrupted job can simply be rerun. Each table supports
one writer at a time. Retention and compaction each commit through a single marker file, from any application, and
``obsolete_folders`` lists the directories that the store's owner can then delete. Files are removed only when
purging a table created by the current application.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.times import timestamp_literal
from fleetgauge.sources.folders import create_marker_file, list_folder
from fleetgauge.sources.partitions import (
    NULL_PARTITION,
    PartitionListing,
    day_of,
    is_rewritten,
)
from fleetgauge.sources.regions import day_range_filter, to_epoch_minute, days_filter
from fleetgauge.sources.store import Store

# Filtered scans read whole Parquet pages, so small pages reduce the number of extra rows read.
PAGE_ROWS = 1_000

_APPLICATION_PROPERTY = "fleetgauge.application"
_CUTOFF_FORMAT = "%Y%m%dT%H%M%S.%f"


def _partition_filter(periods: list[str]) -> Column:
    return F.expr(f"coalesce(period, '{NULL_PARTITION}') IN ('{"', '".join(periods)}')")


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of immutable rows."""

    name: str
    schema: str
    key: list[str]
    time_column: str = "sampled_at"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _stored_schema(self) -> str:
        return self.schema

    def exists(self, store: Store) -> bool:
        """Return whether the table exists, either in the catalog or as files from an earlier application."""
        return store.has(self.name) or self.name in list_folder(
            store.spark, store.location
        )

    def create(self, store: Store) -> None:
        """Create the table if it is not in the catalog, recovering partitions from any existing files."""
        if store.has(self.name):
            return
        ddl = f"""CREATE TABLE {store.name_of(self.name)} ({self._stored_schema}, minute bigint, period string)
            USING parquet OPTIONS ('parquet.page.row.count.limit' = {PAGE_ROWS}) PARTITIONED BY (period)"""
        try:
            store.spark.sql(
                f"{ddl} TBLPROPERTIES ('{_APPLICATION_PROPERTY}' = '{store.spark.sparkContext.applicationId}')"
            )
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            store.spark.sql(f"{ddl} LOCATION '{self.name}'")
            store.spark.catalog.recoverPartitions(store.name_of(self.name))

    def is_empty(self, store: Store) -> bool:
        """Return whether the table has no live partitions, using metadata rather than a scan."""
        self.create(store)
        return not self._partitions(store).live

    def stored(self, store: Store) -> DataFrame:
        """Return unexpired rows from live partitions. The optimizer prunes an empty table and any joins to it."""
        self.create(store)
        live_periods = self._partitions(store).live
        cutoff = self._cutoff(store)
        df = store.read(self.name).where(_partition_filter(live_periods))
        df = df.where(~self._expired(cutoff)) if cutoff else df
        return df if live_periods else df.limit(0)

    def read(self, store: Store, predicate: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by a predicate from ``regions``."""
        stored_df = self.stored(store)
        return (stored_df if predicate is None else stored_df.where(predicate)).drop(
            "minute", "period"
        )

    def append(self, store: Store, df: DataFrame) -> None:
        """Append rows without checking for existing keys, for tables whose readers tolerate duplicates."""
        self._insert(store, df.select(self.columns))

    def add_new(self, store: Store, df: DataFrame, existing_df: DataFrame) -> None:
        """Insert distinct rows with new keys. ``existing_df`` must include every stored row that ``df`` may duplicate."""
        join_key = F.struct(*self.key).alias("_key")
        new_df = df.select(*self.columns, join_key).join(
            existing_df.select(join_key), "_key", "left_anti"
        )
        self._insert(store, new_df.distinct().drop("_key"))

    def purge(self, store: Store, cutoff: datetime) -> None:
        """Expire rows with timestamps at or before ``cutoff``, for this and all later applications.

        A marker file records the cutoff. If this application created the table, affected partitions are then dropped.
        Unexpired rows from the cutoff day are first copied to a new partition, so an interrupted purge loses no data.
        """
        self.create(store)
        create_marker_file(
            store.spark,
            f"{self._cutoffs_folder(store)}/{cutoff.strftime(_CUTOFF_FORMAT)}",
        )
        if not self._is_made_here(store):
            return
        partitions = self._partitions(store)
        is_expired = self._expired(cutoff)
        stored_df = (
            store.read(self.name)
            .where(_partition_filter(partitions.live))
            .drop("minute")
        )
        affected_periods_df = (
            stored_df.where(day_range_filter(date.min, cutoff.date()) & is_expired)
            .select("period")
            .distinct()
        )
        periods = sorted(row.period for row in affected_periods_df.collect())
        if not periods:
            return
        suffix = f"{partitions.suffix}_after_{cutoff:%H%M%S%f}"
        retained_df = stored_df.where(
            days_filter([cutoff.date()]) & _partition_filter(periods) & ~is_expired
        )
        already_copied_df = stored_df.where(
            F.col("period") == f"{cutoff.date()}{suffix}"
        )
        self._insert(
            store,
            retained_df.drop("period").subtract(already_copied_df.drop("period")),
            suffix,
        )
        # Drop superseded partitions before their replacements, or they would become live again.
        self._drop(
            store,
            [
                period
                for period in partitions.superseded
                if day_of(period) <= str(cutoff.date())
            ],
        )
        self._drop(store, periods)

    def compact(self, store: Store, before: date = date.max) -> list[str]:
        """Compact and deduplicate days earlier than ``before`` that have new appends, and return the rewritten days.

        Any application can compact any table. The new files replace the old ones atomically.
        """
        self.create(store)
        partitions = self._partitions(store)
        cutoff = self._cutoff(store) or datetime.min
        eligible_periods = [
            period
            for period in partitions.live
            if cutoff.date().isoformat() <= period < before.isoformat()
        ]
        days = self._days_to_rewrite(eligible_periods)
        if not days:
            return []
        rewrite_filter = days_filter(map(date.fromisoformat, days))
        commit_id = partitions.next_commit()
        df = self.stored(store).where(rewrite_filter)
        input_files = set(df.inputFiles())
        self._write(
            store,
            self._condensed(
                self._placed(df, f"_{commit_id}"), is_whole=before == date.max
            ),
        )
        # A day with no remaining rows still needs an empty partition to supersede its old ones.
        partition_specs = " ".join(
            f"PARTITION (period = '{day}_{commit_id}')" for day in days
        )
        store.spark.sql(
            f"ALTER TABLE {store.name_of(self.name)} ADD IF NOT EXISTS {partition_specs}"
        )
        if set(self.stored(store).where(rewrite_filter).inputFiles()) != input_files:
            raise RuntimeError(
                f"{self.name} was written to during its compaction, which was therefore given up."
            )
        self._commit(store, commit_id)
        return days

    def obsolete_folders(self, store: Store) -> dict[str, str]:
        """Map each partition directory that is safe to delete to its reason: 'expired' or 'superseded'."""
        table_path = f"{store.location}/{self.name}"
        cutoff = self._cutoff(store)
        commits = self._commits(store)
        periods = [
            name.removeprefix("period=")
            for name in list_folder(store.spark, table_path)
            if name.startswith("period=")
        ]
        reasons = dict.fromkeys(
            PartitionListing(periods, commits).superseded, "superseded"
        )
        reasons |= {
            period: "expired"
            for period in periods
            if cutoff and period < cutoff.date().isoformat()
        }
        return {
            f"{table_path}/period={period}": reason
            for period, reason in reasons.items()
        }

    @property
    def _file_order(self) -> list[str]:
        return ["period", "minute", self.key[0]]

    def _days_to_rewrite(self, eligible_periods: list[str]) -> list[str]:
        return sorted(
            {day_of(period) for period in eligible_periods if not is_rewritten(period)}
        )

    def _condensed(self, df: DataFrame, is_whole: bool) -> DataFrame:
        """Deduplicate and range-partition in a single shuffle, so each file covers its own range of minutes."""
        return df.repartitionByRange(*self._file_order).distinct()

    def _commits_folder(self, store: Store) -> str:
        return f"{store.location}/_compacted/{self.name}"

    def _commits(self, store: Store) -> list[str]:
        return list_folder(store.spark, self._commits_folder(store))

    def _commit(self, store: Store, commit_id: str) -> None:
        create_marker_file(store.spark, f"{self._commits_folder(store)}/{commit_id}")

    def _cutoffs_folder(self, store: Store) -> str:
        return f"{store.location}/_purged/{self.name}"

    def _cutoff(self, store: Store) -> datetime | None:
        markers = list_folder(store.spark, self._cutoffs_folder(store))
        return datetime.strptime(markers[-1], _CUTOFF_FORMAT) if markers else None

    def _expired(self, cutoff: datetime) -> Column:
        return F.col(self.time_column) <= timestamp_literal(cutoff)

    def _is_made_here(self, store: Store) -> bool:
        properties = dict(
            store.spark.sql(f"SHOW TBLPROPERTIES {store.name_of(self.name)}").collect()
        )
        return (
            properties.get(_APPLICATION_PROPERTY)
            == store.spark.sparkContext.applicationId
        )

    def _placed(self, df: DataFrame, suffix: str) -> DataFrame:
        period = F.concat(
            F.col(self.time_column).cast("date").cast("string"), F.lit(suffix)
        )
        return df.withColumns(
            {"minute": to_epoch_minute(self.time_column), "period": period}
        )

    def _write(self, store: Store, df: DataFrame) -> None:
        df.sortWithinPartitions(self._file_order).write.insertInto(
            store.name_of(self.name)
        )

    def _insert(self, store: Store, df: DataFrame, suffix: str | None = None) -> None:
        suffix = suffix or PartitionListing([], self._commits(store)).suffix
        self._write(store, self._placed(df, suffix).hint("rebalance", "period"))

    def _partitions(self, store: Store) -> PartitionListing:
        def list_partitions() -> list[str]:
            partition_rows = store.spark.sql(
                f"SHOW PARTITIONS {store.name_of(self.name)}"
            ).collect()
            return sorted(
                row.partition.removeprefix("period=") for row in partition_rows
            )

        # Read the commit markers first, so every partition they reference is written before the listing runs.
        commits = self._commits(store)
        if (partitions := PartitionListing(list_partitions(), commits)).misses_a_commit:
            store.spark.catalog.recoverPartitions(store.name_of(self.name))
            return PartitionListing(list_partitions(), commits)
        return partitions

    def _drop(self, store: Store, periods: list[str]) -> None:
        if periods:
            partition_specs = ", ".join(
                f"PARTITION (period = '{period}')" for period in periods
            )
            store.spark.sql(
                f"ALTER TABLE {store.name_of(self.name)} DROP IF EXISTS {partition_specs}"
            )


class DeduplicatedLog(AppendTable):
    """An append-only log that deduplicates each batch, for narrow schemas where duplicate rows are common."""

    def append(self, store: Store, df: DataFrame) -> None:
        super().append(store, df.select(self.columns).distinct())


class MergeTable(AppendTable):
    """A merge-on-read table with upserts and deletes. Changes are appended; reads use the latest revision per key."""

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, revision bigint, is_deleted boolean"

    def read(self, store: Store, predicate: Column | None = None) -> DataFrame:
        return (
            self._latest(super().read(store, predicate))
            .where("NOT is_deleted")
            .select(self.columns)
        )

    def merge(
        self,
        store: Store,
        source_df: DataFrame,
        target_df: DataFrame,
        predicate: Column | None = None,
        retain_flag_col: str | None = None,
    ) -> None:
        """Merge ``source_df`` into the stored rows ``target_df``, writing only the changes.

        Source-only keys are inserted, matching keys are updated, and target-only keys are deleted
        unless their ``retain_flag_col`` column is true.
        Changes get the next revision after the highest among rows matching ``predicate``, and must all match it too.
        """

        def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                F.struct(*self.key).alias("key"), F.struct(*self.columns).alias(alias)
            )

        max_revision = (
            None
            if self.is_empty(store)
            else super().read(store, predicate).agg(F.max("revision")).first()[0]
        )
        revision = F.lit((max_revision or 0) + 1).cast("bigint")
        changes = (
            to_keyed_struct(source_df, "new")
            .join(to_keyed_struct(target_df, "old"), "key", "full")
            .where("NOT new <=> old")
        )
        if retain_flag_col:
            changes = changes.where(f"new IS NOT NULL OR NOT old.{retain_flag_col}")
        changes = changes.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS is_deleted"
        )
        self._insert(
            store, changes.select("row.*", revision.alias("revision"), "is_deleted")
        )

    def _days_to_rewrite(self, eligible_periods: list[str]) -> list[str]:
        """Return the days to compact: all or none if the key omits the time column, as revisions can then span days."""
        days = super()._days_to_rewrite(eligible_periods)
        return (
            days
            if self.time_column in self.key or not days
            else sorted(set(map(day_of, eligible_periods)))
        )

    def _condensed(self, df: DataFrame, is_whole: bool) -> DataFrame:
        """Keep the latest revision per key. Drop tombstones unless they may mask a row outside the rewritten days."""
        should_retain = (
            ~F.col("is_deleted")
            if is_whole or self.time_column in self.key
            else F.lit(True)
        )
        return self._latest(df).where(should_retain).hint("rebalance", "period")

    def _latest(self, changes: DataFrame) -> DataFrame:
        revision_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("revision"))
        )
        return changes.withColumn("_age", revision_rank).where("_age = 1").drop("_age")
