"""Job output storage: a Spark catalog database with one table per output."""

import json
import logging
import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from fleetgauge.sources.folders import create_marker_file, list_folder
from fleetgauge.sources.workspace import new_scratch_path

LOG = logging.getLogger(__name__)

# RFC 4180 with every value quoted, so line breaks, quotes and surrounding whitespace round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_IDENTIFIER_PART_PATTERN = r"\[(?:[^\]]|\]\])+\]|`(?:[^`]|``)+`|\w+"


def table_identifier(name: str) -> str:
    """Backtick-quote a table name of one to three parts. Each part may be unquoted, bracketed or backtick-quoted."""
    if not isinstance(name, str) or not re.fullmatch(
        rf"(?:{_IDENTIFIER_PART_PATTERN})(?:\.(?:{_IDENTIFIER_PART_PATTERN})){{0,2}}",
        name,
    ):
        raise ValueError(f"Not a table name of one to three parts: {name!r}")
    raw_parts = re.findall(_IDENTIFIER_PART_PATTERN, name)
    parts = [
        part[1:-1].replace(part[-1] * 2, part[-1]) if part[0] in "[`" else part
        for part in raw_parts
    ]
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append to any catalog table, creating it if needed, and return the updated table."""
    df.write.saveAsTable(table_identifier(name), mode="append")
    return df.sparkSession.table(table_identifier(name))


@dataclass(frozen=True)
class Store:
    """A database for job output. Streaming jobs resume when rerun against the same store."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> "Store":
        """Open a database, creating it at ``location`` (or in the warehouse directory) if it does not exist."""
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"Not a database name: {database!r}")
        location_clause = (
            ""
            if location is None
            else " LOCATION '{}'".format(re.sub(r"['\\]", r"\\\g<0>", location))
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store under the shared checkpoint directory."""
        store = cls.open(
            spark, f"fleetgauge_{uuid.uuid4().hex}", new_scratch_path(spark, "store")
        )
        LOG.info("Made a new store in %s", store.location)
        return store

    @cached_property
    def location(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def name_of(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def read(self, table: str) -> DataFrame:
        """Read a table, refreshing it first to pick up writes from other sessions."""
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def folder_of(self, table: str) -> str:
        """Return a table's current data directory. Versioned tables resolve to the same path in later applications."""
        versions = self._versions(table)
        if versions:
            return versions[-1]
        metadata_json = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name_of(table)} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["location"]

    def replaced_folders(self) -> list[str]:
        """List the directories of superseded table versions."""
        tables = list_folder(self.spark, f"{self.location}/_versions")
        return [path for table in tables for path in self._versions(table)[:-1]]

    def _versions(self, table: str) -> list[str]:
        versions = list_folder(self.spark, f"{self.location}/_versions/{table}")
        return [f"{self.location}/{table}/{version}" for version in versions]

    def _repoint(self, table: str, writer: DataFrameWriter) -> None:
        """Write a new table version, then commit it with a marker file. Files of earlier versions are retained."""
        version = f"{len(self._versions(table)) + 1:08}-{uuid.uuid4().hex[:8]}"
        writer.saveAsTable(
            self.name_of(table),
            mode="overwrite",
            path=f"{self.location}/{table}/{version}",
        )
        create_marker_file(self.spark, f"{self.location}/_versions/{table}/{version}")
        LOG.info("Wrote %s to %s/%s/%s", table, self.location, table, version)

    def replace(self, table: str, df: DataFrame) -> None:
        self._repoint(table, df.write.format("parquet"))

    def replace_csv(self, table: str, df: DataFrame) -> None:
        self._repoint(table, df.write.format("csv").options(**CSV_OPTIONS))

    def replace_bucketed(
        self, table: str, df: DataFrame, num_buckets: int, bucket_cols: list[str]
    ) -> None:
        """Overwrite a table, bucketed and sorted by ``bucket_cols``, with one file per bucket."""
        writer = df.repartition(num_buckets, *bucket_cols).write.format("parquet")
        self._repoint(
            table, writer.bucketBy(num_buckets, bucket_cols).sortBy(bucket_cols)
        )

    def replace_scripts(
        self,
        table: str,
        lines: DataFrame,
        partition_cols: list[str],
        sort_cols: list[str],
    ) -> None:
        """Write the ``script`` column as text, partitioned by ``partition_cols`` and sorted by ``sort_cols``.

        A script may span several part files, so a long one is not limited to a single task. Read the parts
        in file name order.
        """
        # Writing many small files dominates the cost, so fix the partition count to prevent size-based coalescing.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = lines.repartitionByRange(
            num_partitions, *partition_cols, *sort_cols
        ).sortWithinPartitions(*partition_cols, *sort_cols)
        self._repoint(
            table,
            sorted_df.select(*partition_cols, "script")
            .write.format("text")
            .partitionBy(partition_cols),
        )
