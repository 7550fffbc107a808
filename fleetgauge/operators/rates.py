"""Blocked request rates per server over sliding windows, for batch and streaming input."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.times import MINUTE, to_epoch_micros, from_epoch_micros
from fleetgauge.keys import REQUEST, SERVER

WINDOW_KEY = [*SERVER, "window_start"]


@dataclass(frozen=True)
class SlidingWindows:
    """Window ``length``, ``slide`` interval and allowed streaming ``lateness`` after a window ends, in seconds."""

    length: int = 5 * MINUTE
    slide: int = MINUTE
    lateness: int = 10 * MINUTE

    def __post_init__(self) -> None:
        if not 1 <= self.slide <= self.length or self.lateness < 0:
            raise ValueError(
                f"The slide must lie between 1 and the length, and the lateness be 0 or more: {self}"
            )


def request_states(requests: DataFrame) -> DataFrame:
    """Return each request's key, ``is_blocked`` flag and ``wait_time`` (null unless blocked)."""
    blocked = F.coalesce(is_blocked(), F.lit(False))
    blocked_wait_time = F.when(blocked, F.col("wait_time"))
    return requests.select(
        *REQUEST, blocked.alias("is_blocked"), blocked_wait_time.alias("wait_time")
    )


def _sample_timestamp(offset_seconds: int = 0) -> Column:
    return F.timestamp_micros(
        to_epoch_micros("sampled_at") + offset_seconds * 1_000_000
    )


def _count_by_window(
    timestamped: DataFrame, windows: SlidingWindows, *keys: str
) -> DataFrame:
    window = F.window(
        "instant", f"{windows.length} seconds", f"{windows.slide} seconds"
    )
    counts = timestamped.groupBy(*SERVER, window, *keys).agg(
        F.count("*").alias("requests"),
        F.count_if("is_blocked").alias("blocked_requests"),
        F.max("wait_time").alias("max_wait_time"),
    )
    return counts.withColumn(
        "window_start", from_epoch_micros(F.unix_micros("window.start"))
    ).drop("window")


def window_counts(states: DataFrame, windows: SlidingWindows, *keys: str) -> DataFrame:
    """Deduplicate a batch of ``request_states`` and count them by server, window and any additional ``keys``."""
    return _count_by_window(
        states.dropDuplicates(REQUEST).withColumn("instant", _sample_timestamp()),
        windows,
        *keys,
    )


def closed_window_counts(states: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Compute streaming ``window_counts`` in append mode, emitting each window once when the watermark passes its end.

    A row counts only toward windows that are still open. Deduplication state must last until all of a row's windows
    close, so that step shifts event time forward by one window length and extends the watermark delay to match.
    """
    watermark_delay = f"{windows.lateness + windows.length} seconds"
    deduped = states.withColumn(
        "expiry", _sample_timestamp(windows.length)
    ).withWatermark("expiry", watermark_delay)
    deduped = deduped.dropDuplicates([*REQUEST, "expiry"])
    timestamped = deduped.select(
        *states.columns,
        _sample_timestamp().alias(
            "instant", metadata=deduped.schema["expiry"].metadata
        ),
    )
    return _count_by_window(timestamped, windows)


def blocking_rates(on_time: DataFrame, late: DataFrame) -> DataFrame:
    """Compute each window's blocking rate from the ``window_counts`` of on-time and late-arriving rows."""
    counts = on_time.withColumn("is_late", F.lit(False)).unionByName(
        late.withColumn("is_late", F.lit(True))
    )
    return counts.groupBy(WINDOW_KEY).agg(
        F.sum("requests").alias("requests"),
        F.sum("blocked_requests").alias("blocked_requests"),
        (F.sum("blocked_requests") / F.sum("requests")).alias("blocked_rate"),
        F.max("max_wait_time").alias("max_wait_time"),
        F.expr("sum(if(is_late, requests, 0)) AS late_requests"),
    )
