"""Readers for raw telemetry, stored as one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import timestamp_literal
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.store import Store

SESSION_TABLES = ("session_samples", "request_samples", "lock_samples")


@dataclass(frozen=True)
class Excerpt:
    """A filtered view of the raw tables, passed to a job in place of the data directory. Filters are pushed down.

    servers: servers to include, applied to every table. Empty means all servers.
    since, until: inclusive bounds on ``sampled_at``. Ignored for tables without that column.
    bucketed_in: a store populated by ``bucket_samples``. Batch jobs read ``SESSION_TABLES`` from it.

    A streaming job reads each file once, so all its runs against a store must use the same subset.
    """

    folder: str
    servers: Collection[str] = ()
    since: datetime | None = None
    until: datetime | None = None
    bucketed_in: Store | None = None

    def of(self, df: DataFrame) -> DataFrame:
        if self.servers:
            df = df.where(F.col("server_name").isin(list(self.servers)))
        if self.since and "sampled_at" in df.columns:
            df = df.where(F.col("sampled_at") >= timestamp_literal(self.since))
        if self.until and "sampled_at" in df.columns:
            df = df.where(F.col("sampled_at") <= timestamp_literal(self.until))
        return df


DataDir = str | Excerpt


def _table_property(name: str) -> property:
    return property(lambda telemetry: telemetry.table(name), doc=f"The {name} table.")


class Telemetry:
    """Batch and streaming reader for the raw tables, using their declared schemas."""

    sessions = _table_property("session_samples")
    requests = _table_property("request_samples")
    locks = _table_property("lock_samples")
    waits = _table_property("wait_stats")
    batches = _table_property("cached_batches")
    events = _table_property("event_records")
    backups = _table_property("backup_sets")
    jobs = _table_property("agent_jobs")
    polls = _table_property("fleet_polls")
    deploys = _table_property("deploy_requests")
    objects = _table_property("catalog_objects")
    principals = _table_property("security_principals")
    options = _table_property("session_options")
    mail_profiles = _table_property("mail_profiles")
    mail_accounts = _table_property("mail_accounts")

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self.spark = spark
        self.excerpt = data_dir if isinstance(data_dir, Excerpt) else Excerpt(data_dir)

    def table(self, name: str) -> DataFrame:
        if self.excerpt.bucketed_in and name in SESSION_TABLES:
            return self.excerpt.of(self.excerpt.bucketed_in.read(name))
        return self.excerpt.of(
            self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.excerpt.folder}/{name}.parquet"
            )
        )

    def stream(self, name: str, batch_bytes: int) -> DataFrame:
        """Read a table as a file stream, processing about ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # The file source requires a directory or glob. Braces make the path a glob, so single-file tables also work.
        return self.excerpt.of(
            reader.parquet(f"{self.excerpt.folder}/{{{name}.parquet}}")
        )
