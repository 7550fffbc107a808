"""Archive of full session samples, partitioned by day and subject to retention."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.keys import SESSION
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.batches import Pace, run_stream

SAMPLE_HISTORY = AppendTable("session_history", SCHEMAS["session_samples"], SESSION)
TABLES = (SAMPLE_HISTORY,)


def archive_session_samples(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append all incoming session samples to the session history table and return the table.

    Writes are at-least-once: micro-batches do not check for existing rows, so duplicates from the input or from a
    replayed batch remain until ``compact_sample_history`` compacts their day.
    """
    store = store or Store.scratch(spark)
    SAMPLE_HISTORY.create(store)
    sessions = Telemetry(spark, data_dir).stream("session_samples", pace.batch_bytes)
    run_stream(
        sessions,
        store,
        "archive_session_samples",
        pace,
        partial(SAMPLE_HISTORY.append, store),
    )
    return SAMPLE_HISTORY.read(store)
