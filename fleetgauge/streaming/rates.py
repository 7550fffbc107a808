"""Publish sliding-window blocking rates, with a side table for late rows dropped by the watermark.

Spark's windowed aggregation emits each window once and drops rows for windows it has already emitted. Every row
therefore also bypasses the aggregation and is logged. New rows that missed a published window go to the side table.
"""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import to_epoch_micros, from_epoch_micros
from fleetgauge.keys import REQUEST, SAMPLE
from fleetgauge.operators import rates
from fleetgauge.operators.rates import WINDOW_KEY, SlidingWindows
from fleetgauge.operators.samples import filter_to_samples
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.folders import create_marker_file, list_folder
from fleetgauge.sources.regions import Region, since_micros_filter
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.batches import Pace, keep_settings, keys_of, run_numbered

_STATE = """server_name string, sampled_at timestamp_ntz, session_id bigint, request_id bigint,
    is_blocked boolean, wait_time bigint"""

PUBLISHED = AppendTable(
    "sliding_blocking_rate",
    """server_name string, window_start timestamp_ntz, requests bigint, blocked_requests bigint, blocked_rate double,
    max_wait_time bigint""",
    WINDOW_KEY,
    "window_start",
)
# Each late row is missing from those of its windows that end at or before ``published_until``.
LATE_REQUESTS = AppendTable(
    "sliding_blocking_rate_late", f"{_STATE}, published_until timestamp_ntz", REQUEST
)
SEEN_REQUESTS = AppendTable(
    "sliding_blocking_rate_log", f"{_STATE}, batch_id bigint", REQUEST
)
TABLES = (PUBLISHED, LATE_REQUESTS, SEEN_REQUESTS)

_MICROS = 1_000_000


@dataclass(frozen=True, order=True)
class _Progress:
    """Event-time progress after a micro-batch, in epoch microseconds.

    ``seen`` is the maximum event time so far. Windows ending at or before ``published`` are published. ``closed`` is
    that cutoff before the end-of-input flush, and equals ``published`` if the input has not ended. Progress is encoded
    in the name of an empty marker file, bucketed into small folders so that a batch can look it up in constant time.
    """

    batch_id: int = -1
    seen: int = 0
    closed: int = 0
    published: int = 0

    @staticmethod
    def _root(store: Store) -> str:
        return f"{store.location}/_progress/{PUBLISHED.name}"

    @classmethod
    def _in(cls, store: Store, bucket: int) -> list["_Progress"]:
        return [
            cls(*map(int, name.split("_")))
            for name in list_folder(store.spark, f"{cls._root(store)}/{bucket}")
        ]

    @classmethod
    def before(cls, store: Store, batch_id: int) -> "_Progress":
        earlier = [
            progress
            for progress in cls._in(store, (batch_id - 1) // 100)
            if progress.batch_id < batch_id
        ]
        return max(earlier, default=cls())

    @classmethod
    def latest(cls, store: Store) -> "_Progress":
        buckets = map(int, list_folder(store.spark, cls._root(store)))
        return max(cls._in(store, max(buckets, default=0)), default=cls())

    def save(self, store: Store) -> None:
        name = f"{self.batch_id}_{self.seen}_{self.closed}_{self.published}"
        create_marker_file(
            store.spark, f"{self._root(store)}/{self.batch_id // 100}/{name}"
        )


def _window_end_micros(windows: SlidingWindows) -> Column:
    return to_epoch_micros("window_start") + windows.length * _MICROS


def _publish_windows(
    store: Store, windows: SlidingWindows, counts: DataFrame, after: int
) -> None:
    """Append the windows that end later than ``after``, skipping any already written by an interrupted attempt."""
    rates_df = counts.where(_window_end_micros(windows) > after).withColumn(
        "blocked_rate", F.expr("blocked_requests / requests")
    )
    PUBLISHED.add_new(
        store,
        rates_df,
        PUBLISHED.read(store, since_micros_filter(after - windows.length * _MICROS)),
    )


def _publish_open_windows(
    store: Store, windows: SlidingWindows, progress: _Progress
) -> None:
    """Compute and publish the final windows from the log, since the watermark never passes them once input ends."""
    logged = SEEN_REQUESTS.read(
        store, since_micros_filter(progress.closed - windows.length * _MICROS)
    )
    counts = rates.window_counts(
        logged.where(F.col("batch_id") <= progress.batch_id), windows
    )
    _publish_windows(
        store,
        windows,
        counts.where(_window_end_micros(windows) <= progress.published),
        progress.closed,
    )


def _store_late_rows(
    store: Store, windows: SlidingWindows, states: DataFrame, before: _Progress
) -> None:
    length = windows.length * _MICROS
    slide = windows.slide * _MICROS
    last_window_end = (before.published - length) // slide * slide + length
    late_rows = states.where(to_epoch_micros("sampled_at") < last_window_end)
    if region := Region.of(late_rows):
        processed = SEEN_REQUESTS.read(store, region.condition()).where(
            F.col("batch_id") <= before.batch_id
        )
        existing_keys = processed.select(REQUEST).union(
            LATE_REQUESTS.read(store, region.condition()).select(REQUEST)
        )
        late_with_cutoff = late_rows.withColumn(
            "published_until", from_epoch_micros(F.lit(last_window_end))
        )
        LATE_REQUESTS.add_new(
            store,
            late_with_cutoff,
            filter_to_samples(existing_keys, keys_of(late_rows, SAMPLE)),
        )


def _process_batch(
    store: Store, windows: SlidingWindows, rows: DataFrame, batch_id: int
) -> None:
    """Log a micro-batch, store its late rows, publish closed windows and save progress.

    The watermark comes from earlier batches, so this batch's rows still count towards the windows it closes.
    """
    max_event_time = rows.agg(F.max(to_epoch_micros("sampled_at"))).first()[0] or 0
    previous = _Progress.before(store, batch_id)
    if previous.published > previous.closed:
        _publish_open_windows(store, windows, previous)
    states = rows.where("window_start IS NULL")
    counts = rows.where("window_start IS NOT NULL")
    run_concurrently(
        store.spark,
        partial(
            SEEN_REQUESTS.append, store, states.withColumn("batch_id", F.lit(batch_id))
        ),
        partial(_store_late_rows, store, windows, states, previous),
        partial(_publish_windows, store, windows, counts, previous.published),
    )
    closed_until = max(previous.published, previous.seen - windows.lateness * _MICROS)
    _Progress(
        batch_id, max(previous.seen, max_event_time), closed_until, closed_until
    ).save(store)


def published_blocking_rates(
    store: Store, windows: SlidingWindows = SlidingWindows()
) -> DataFrame:
    """Return the published windows corrected for late rows, with the number of late rows in ``late_requests``."""
    keep_settings(store, PUBLISHED.name, **vars(windows))
    late_counts = rates.window_counts(
        LATE_REQUESTS.read(store), windows, "published_until"
    )
    corrections = late_counts.where(
        _window_end_micros(windows) <= to_epoch_micros("published_until")
    ).drop("published_until")
    return rates.blocking_rates(PUBLISHED.read(store).drop("blocked_rate"), corrections)


def sliding_blocking_rate(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
    windows: SlidingWindows = SlidingWindows(),
    input_ends: bool = True,
) -> DataFrame:
    """Publish each server's blocked request rate once per window, and return ``published_blocking_rates``.

    With ``input_ends``, open windows are flushed once all available files are processed, and rows that arrive for
    them in a later run are treated as late. Disable it for scheduled runs. A run with ``pace.interval`` never flushes.
    """
    store = store or Store.scratch(spark)
    keep_settings(store, PUBLISHED.name, **vars(windows))
    for table in TABLES:
        table.create(store)
    states = rates.request_states(
        Telemetry(spark, data_dir).stream("request_samples", pace.batch_bytes)
    )
    combined_stream = states.unionByName(
        rates.closed_window_counts(states, windows), allowMissingColumns=True
    )
    run_numbered(
        combined_stream,
        store,
        PUBLISHED.name,
        pace,
        partial(_process_batch, store, windows),
    )
    if input_ends and not pace.interval and (progress := _Progress.latest(store)).seen:
        # Save progress first, so that the next batch or run writes the windows if this flush fails.
        final_progress = replace(
            progress, published=progress.seen + windows.length * _MICROS
        )
        final_progress.save(store)
        _publish_open_windows(store, windows, final_progress)
    return published_blocking_rates(store, windows)
