"""Readers for JSON Lines sources: event files and the per-server results of a fleet-wide run."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.sources.schemas import SCHEMAS

# Spark's default format would truncate timestamps to milliseconds on write.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def case_insensitive_glob(patterns: Iterable[str]) -> str:
    """Build a case-insensitive Hadoop glob that matches any of the given ``*`` wildcard patterns."""

    def translate_char(match: re.Match) -> str:
        return (
            f"[{match[0].lower()}{match[0].upper()}]"
            if match[0].isalpha()
            else f"\\{match[0]}"
        )

    return (
        "{"
        + ",".join(
            re.sub(r"[A-Za-z?\[\]{},\\]", translate_char, pattern)
            for pattern in patterns
        )
        + "}"
    )


def read_event_file_stream(
    spark: SparkSession, folder: str, patterns: Iterable[str], batch_bytes: int
) -> DataFrame:
    """Stream event records from the ``file=<name>`` folders whose name matches any of the wildcard patterns.

    Other files are never opened. Corrupt records keep their raw text in ``damaged_line``, and a missing
    ``collected_at`` falls back to the file modification time.
    """
    records = (
        spark.readStream.schema(f"{SCHEMAS['event_records']}, damaged_line string")
        .options(
            columnNameOfCorruptRecord="damaged_line", maxBytesPerTrigger=batch_bytes
        )
        .json(f"{folder}/file={case_insensitive_glob(patterns)}")
    )
    file_modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return records.withColumn(
        "collected_at", F.coalesce("collected_at", file_modified_at)
    )


def read_fleet_results(
    spark: SparkSession, folder: str, run_id: int, schema: str
) -> DataFrame:
    """Read the results under ``run_id=<run>/server_name=<server>``, including both partition columns.

    ``schema`` is the latest schema version; columns missing from a server's files are null. Only this run's
    folders are listed. A record that does not match the schema fails the read instead of producing nulls.
    """
    reader = spark.read.schema(f"{schema}, run_id int, server_name string")
    results_df = reader.options(basePath=folder, mode="FAILFAST").json(
        f"{folder}/run_id={run_id:d}"
    )
    # Spark reads an empty partition value as null.
    return results_df.fillna({"server_name": ""})
