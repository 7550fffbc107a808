"""Server wait statistics derived from cumulative wait counters."""

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero, safe_divide, multiply_as_decimal
from fleetgauge.keys import SAMPLE, WAIT
from fleetgauge.operators.samples import (
    filter_to_latest_samples,
    sample_intervals,
    with_previous_values,
)

# Wait types of idle background tasks, which do not indicate load.
IDLE_WAIT_TYPES = (
    "CLR_SEMAPHORE",
    "LAZYWRITER_SLEEP",
    "RESOURCE_QUEUE",
    "SLEEP_TASK",
    "SLEEP_SYSTEMTASK",
    "SQLTRACE_BUFFER_FLUSH",
    "WAITFOR",
    "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT",
)
CPU_WAIT_TYPE = "SOS_SCHEDULER_YIELD"
DOMINANT_PERCENT = 95
COUNTER_COLUMNS = ("waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")


def exclude_idle_waits(
    waits: DataFrame, idle_types: Collection[str] = IDLE_WAIT_TYPES
) -> DataFrame:
    return waits.where(~F.col("wait_type").isin(list(idle_types)))


def get_latest_waits(waits: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each server's latest sample, which hold its cumulative waits since startup."""
    (latest,) = filter_to_latest_samples(waits)
    return latest.repartition(*SAMPLE).distinct()


def wait_deltas(waits: DataFrame, intervals: DataFrame | None = None) -> DataFrame:
    """Compute counter deltas per wait type between consecutive samples, for all intervals or only the given ones.

    Both task count and wait time must have increased, which excludes counters reset by a restart. A wait type missing
    from the previous sample keeps its full counter values and is flagged ``is_new``.
    """
    intervals = (sample_intervals(waits) if intervals is None else intervals).where(
        "previous_at IS NOT NULL"
    )
    deltas = with_previous_values(
        waits, intervals, ["wait_type"], COUNTER_COLUMNS
    ).select(
        *WAIT,
        "previous_at",
        F.isnull("earlier.wait_time_ms").alias("is_new"),
        *[
            (F.col(name) - null_to_zero(f"earlier.{name}")).alias(name)
            for name in COUNTER_COLUMNS
        ],
    )
    return deltas.where("wait_time_ms > 0 AND (is_new OR waiting_tasks_count > 0)")


def _wait_time_desc_window() -> WindowSpec:
    return Window.partitionBy(SAMPLE).orderBy(F.desc("wait_time_ms"), "wait_type")


def dominant_waits(waits: DataFrame, threshold: float = DOMINANT_PERCENT) -> DataFrame:
    """Return each sample's longest waits until their running total reaches ``threshold`` percent of its wait time."""
    if not 0 < threshold <= 100:
        raise ValueError(f"threshold must be above 0 and at most 100, not {threshold}")
    window = _wait_time_desc_window()
    wait_time_sum = F.sum("wait_time_ms")
    ranked = waits.withColumns(
        {
            "wait_rank": F.row_number().over(window),
            "running_ms": wait_time_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "total_ms": wait_time_sum.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    preceding_ms = F.col("running_ms") - F.col("wait_time_ms")
    return ranked.where(
        multiply_as_decimal(preceding_ms, 100)
        < F.col("total_ms") * F.lit(Decimal(str(threshold)))
    )


def wait_sample_report(
    waits: DataFrame,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Report the dominant waits of each interval, split into resource and signal (CPU) wait time."""
    dominant = dominant_waits(
        exclude_idle_waits(wait_deltas(waits), idle_types), threshold
    )
    wait_ms = F.col("wait_time_ms")
    signal_ms = F.col("signal_wait_time_ms")
    durations = {
        "wait_s": wait_ms,
        "resource_s": wait_ms - signal_ms,
        "signal_s": signal_ms,
    }
    avg_divisor = multiply_as_decimal("waiting_tasks_count", 1000)
    return dominant.select(
        *WAIT,
        "previous_at",
        "wait_rank",
        *[
            safe_divide(ms, 1000, "decimal(16,2)").alias(name)
            for name, ms in durations.items()
        ],
        F.col("waiting_tasks_count").alias("wait_count"),
        safe_divide(
            multiply_as_decimal(wait_ms, 100), "total_ms", "decimal(5,2)"
        ).alias("percentage"),
        *[
            safe_divide(ms, avg_divisor, "decimal(16,4)").alias(f"avg_{name}")
            for name, ms in durations.items()
        ],
    )


def cpu_pressure_report(
    waits: DataFrame,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Report each server's dominant waits since startup, flagging scheduler yields as CPU waits."""
    non_idle_waits = exclude_idle_waits(get_latest_waits(waits), idle_types).where(
        "wait_time_ms > 0"
    )
    return dominant_waits(non_idle_waits, threshold).select(
        "server_name",
        "wait_type",
        "sampled_at",
        safe_divide("wait_time_ms", 1000, "decimal(12,2)").alias("wait_time_s"),
        safe_divide(
            multiply_as_decimal("wait_time_ms", 100), "total_ms", "decimal(12,2)"
        ).alias("pct"),
        safe_divide(
            multiply_as_decimal("running_ms", 100), "total_ms", "decimal(12,2)"
        ).alias("running_pct"),
        (F.col("wait_type") == CPU_WAIT_TYPE).alias("is_cpu_wait"),
    )


def top_waits(waits: DataFrame) -> DataFrame:
    """Rank all wait types in each server's latest sample by descending wait time."""
    return get_latest_waits(waits).select(
        "server_name",
        "wait_type",
        "sampled_at",
        F.row_number().over(_wait_time_desc_window()).alias("position"),
        "waiting_tasks_count",
        "wait_time_ms",
        "max_wait_time_ms",
        "signal_wait_time_ms",
    )
