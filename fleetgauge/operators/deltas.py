"""Per-request resource usage deltas between consecutive samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.tasks import (
    TASK_COUNTERS,
    get_request_tempdb_usage,
    sum_task_counter,
)
from fleetgauge.keys import REQUEST
from fleetgauge.operators.samples import sample_intervals, with_previous_values

# Metrics that can legitimately decrease. For any other counter, a decrease indicates a reset.
GAUGES = ("tempdb_current",)

REQUEST_COUNTERS = (
    "logical_reads",
    "physical_reads",
    "writes",
    "physical_io",
    "context_switches",
    "tempdb_allocations",
    "tempdb_current",
)


def request_deltas(
    df: DataFrame, intervals: DataFrame, counters: Sequence[str]
) -> DataFrame:
    """Compute each request's ``cpu_delta`` and ``<counter>_delta`` columns since the previous sample.

    Deltas are null unless the request was already running at that sample. Request-level CPU time lags during
    parallel execution, so the thread CPU delta is used when it is larger.
    """

    def compute_delta(name: str) -> Column:
        return F.expr(
            f"if(start_time = earlier.start_time, {name} - earlier.{name}, NULL)"
        )

    def null_if_reset(delta: Column) -> Column:
        return F.when(delta >= 0, delta)

    thread_delta = compute_delta("thread_cpu_ms")
    request_delta = compute_delta("cpu_time")
    compare_cols = ["start_time", "cpu_time", "thread_cpu_ms", *counters]
    return with_previous_values(
        df, intervals, ["session_id", "request_id"], compare_cols
    ).select(
        *REQUEST,
        "previous_at",
        null_if_reset(
            F.when(
                (thread_delta > 0) & (thread_delta > request_delta), thread_delta
            ).otherwise(request_delta)
        ).alias("cpu_delta"),
        *[
            (
                compute_delta(name)
                if name in GAUGES
                else null_if_reset(compute_delta(name))
            ).alias(f"{name}_delta")
            for name in counters
        ],
    )


def session_deltas(requests: DataFrame) -> DataFrame:
    """Compute each request's resource usage since its server's previous sample."""
    counter_totals = {
        name: null_to_zero(sum_task_counter(name)) for name in TASK_COUNTERS
    } | get_request_tempdb_usage()
    return request_deltas(
        requests.withColumns(counter_totals),
        sample_intervals(requests),
        REQUEST_COUNTERS,
    )
