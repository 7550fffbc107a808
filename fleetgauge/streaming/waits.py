"""Streaming job that maintains the history of per-interval wait deltas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.keys import WAIT
from fleetgauge.operators.samples import filter_to_samples
from fleetgauge.operators.waits import wait_deltas
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.batches import Arrivals, Pace, run_logged
from fleetgauge.streaming.intervals import hours_index, index_hours, touched_intervals

_WAIT = "server_name string, sampled_at timestamp_ntz, wait_type string"
_COUNTERS = (
    "waiting_tasks_count bigint, wait_time_ms bigint, signal_wait_time_ms bigint"
)

WAIT_READINGS = AppendTable("wait_delta_stream_log", f"{_WAIT}, {_COUNTERS}", WAIT)
SAMPLED_HOURS = hours_index("wait_delta_stream")
WAIT_DELTAS = MergeTable(
    "wait_deltas",
    f"{_WAIT}, previous_at timestamp_ntz, is_new boolean, {_COUNTERS}",
    WAIT,
)
TABLES = (WAIT_READINGS, SAMPLED_HOURS, WAIT_DELTAS)


def _recompute_deltas(arrivals: Arrivals) -> None:
    """Recompute deltas for the intervals that start or end at a sample with new rows."""
    affected_intervals, region_filter = touched_intervals(
        SAMPLED_HOURS, WAIT_READINGS, arrivals
    )
    readings = arrivals.known(WAIT_READINGS, region_filter)
    existing_deltas = filter_to_samples(
        WAIT_DELTAS.read(arrivals.store, region_filter), affected_intervals
    )
    WAIT_DELTAS.merge(
        arrivals.store,
        wait_deltas(readings, affected_intervals),
        existing_deltas,
        region_filter,
    )


def wait_delta_stream(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Convert incoming cumulative wait counters to per-interval deltas, and return the delta history.

    A late-arriving sample splits the interval that it falls into.
    """
    store = store or Store.scratch(spark)
    SAMPLED_HOURS.create(store)
    WAIT_DELTAS.create(store)
    readings = Telemetry(spark, data_dir).stream("wait_stats", pace.batch_bytes)
    steps = [partial(index_hours, SAMPLED_HOURS), _recompute_deltas]
    run_logged([(WAIT_READINGS, readings)], steps, store, "wait_delta_stream", pace)
    return WAIT_DELTAS.read(store)
