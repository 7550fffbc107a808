"""Ingest event files into the events table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import SERVER
from fleetgauge.operators.events import (
    EVENT_FILE_GLOBS,
    matches_file_glob,
    with_parsed_event,
)
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.json_files import read_event_file_stream
from fleetgauge.sources.regions import Region
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable
from fleetgauge.streaming.batches import Pace, run_stream

_RECORD = """event_id bigint, server_name string, collected_at timestamp_ntz, utc_offset_hours int,
    family string, file_name string, object_name string, event_data string"""

EVENTS = AppendTable(
    "events", f"{_RECORD}, event_utc timestamp_ntz", ["event_id"], "collected_at"
)
# A corrupt record has no event ID, so its raw text is part of the key.
QUARANTINE = AppendTable(
    "event_quarantine",
    f"{_RECORD}, damaged_line string",
    ["event_id", "damaged_line"],
    "collected_at",
)
TABLES = (EVENTS, QUARANTINE)


def ingest_summary(store: Store) -> DataFrame:
    """Return loaded and rejected counts and the event time range per server, file family and event name."""
    group_cols = [*SERVER, "family", "object_name"]
    records = (
        EVENTS.read(store)
        .select(*group_cols, "event_utc")
        .unionByName(QUARANTINE.read(store).select(group_cols), True)
    )
    return records.groupBy(group_cols).agg(
        F.count("event_utc").alias("loaded"),
        F.count_if(F.isnull("event_utc")).alias("rejected"),
        F.min("event_utc").alias("first_utc"),
        F.max("event_utc").alias("last_utc"),
    )


def ingest_event_files(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    pace: Pace = Pace(),
    families: Mapping[str, str] = EVENT_FILE_GLOBS,
) -> DataFrame:
    """Ingest and deduplicate incoming events, appending valid ones to the events table and quarantining the rest.

    ``families`` maps each file family to the glob pattern of the files to load. Returns ``ingest_summary``.
    """
    store = store or Store.scratch(spark)
    EVENTS.create(store)
    QUARANTINE.create(store)
    family = F.coalesce(
        *[
            F.when(matches_file_glob(pattern), name)
            for name, pattern in families.items()
        ]
    )
    records = read_event_file_stream(
        spark, data_dir, families.values(), pace.batch_bytes
    ).withColumn("family", family)
    is_valid = F.expr("event_utc IS NOT NULL AND damaged_line IS NULL")

    def write_batch(batch_df: DataFrame) -> None:
        # A corrupt record may have no server name.
        region_filter = Region.of(batch_df, "collected_at").condition(any_server=True)
        run_concurrently(
            spark,
            partial(
                EVENTS.add_new,
                store,
                batch_df.where(is_valid),
                EVENTS.read(store, region_filter),
            ),
            partial(
                QUARANTINE.add_new,
                store,
                batch_df.where(~is_valid),
                QUARANTINE.read(store, region_filter),
            ),
        )

    run_stream(
        with_parsed_event(records).drop("event"),
        store,
        "ingest_event_files",
        pace,
        write_batch,
    )
    return ingest_summary(store)
