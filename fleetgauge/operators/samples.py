"""Common transformations for sampled data."""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import seconds
from fleetgauge.keys import SAMPLE, SERVER, SESSION
from fleetgauge.operators.skew import (
    Order,
    broadcast_if_small,
    join_aggregate,
    with_row_number,
    with_preceding_max_by_time,
    with_preceding_sums,
)
from fleetgauge.sources.workspace import checkpoint_frame

# Several times the row count of one sample from a server at its connection limit.
WINDOW_ROWS = 200_000


def deduplicate_by_session(df: DataFrame, *ids: str) -> DataFrame:
    """Deduplicate rows on the session key plus the ``ids`` columns.

    Unlike ``distinct``, this leaves the rows partitioned and sorted by session for a downstream join or window,
    and lets the optimizer prune unused columns.
    """
    row_key = F.struct("session_id", *ids)
    previous_key = F.lag(row_key).over(
        Window.partitionBy(SESSION).orderBy(*ids or ["session_id"])
    )
    return (
        df.withColumn("_is_repeat", previous_key.eqNullSafe(row_key))
        .where("NOT _is_repeat")
        .drop("_is_repeat")
    )


def sample_intervals(df: DataFrame, min_gap_seconds: int = 0) -> DataFrame:
    """Return one row per sample with ``previous_at``, its server's last sample at least ``min_gap_seconds`` earlier."""
    samples = df.select(SAMPLE).distinct()
    if not min_gap_seconds:
        return with_preceding_max_by_time(
            samples, SERVER, ["sampled_at"], F.col("sampled_at"), "previous_at"
        )
    # Add a copy of each sample to the timeline, shifted to when it becomes eligible as a previous sample.
    shifted = samples.withColumns(
        {
            "taken": F.col("sampled_at"),
            "sampled_at": F.col("sampled_at") + seconds(min_gap_seconds),
        }
    )
    timeline = samples.unionByName(shifted, allowMissingColumns=True).withColumn(
        "is_sample", F.isnull("taken")
    )
    filled = with_preceding_max_by_time(
        timeline, SERVER, ["sampled_at", "is_sample"], F.col("taken"), "previous_at"
    )
    return filled.where("is_sample").select(*SAMPLE, "previous_at")


def with_previous_values(
    df: DataFrame, intervals: DataFrame, ids: list[str], values: Sequence[str]
) -> DataFrame:
    """Return one row per sample in ``intervals`` and ``ids`` key, with the previous ``values`` in struct ``earlier``.

    The struct's fields are null if the previous sample has no row with the same ``ids``. Each row is assigned to
    the intervals it starts or ends and aggregated per interval, so the table is scanned once with no self-join.
    """
    endpoints = intervals.withColumn(
        "read_at", F.explode(F.array("previous_at", "sampled_at"))
    )
    readings = df.withColumnRenamed("sampled_at", "read_at").join(
        endpoints, [*SERVER, "read_at"]
    )

    def get_values_at(time_column: str) -> list[Column]:
        return [
            F.expr(f"max(if(read_at = {time_column}, {name}, NULL)) AS {name}")
            for name in values
        ]

    paired = readings.groupBy(*SAMPLE, *ids, "previous_at").agg(
        *get_values_at("sampled_at"),
        F.struct(*get_values_at("previous_at")).alias("earlier"),
        F.max("read_at").alias("last_read"),
    )
    return paired.where("last_read = sampled_at").drop("last_read")


def latest_samples(df: DataFrame) -> DataFrame:
    """Return the latest sample timestamp for each server."""
    return df.groupBy(SERVER).agg(F.max("sampled_at").alias("sampled_at"))


def filter_to_samples(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep only the rows that belong to the given samples."""
    return df.join(samples, SAMPLE, "left_semi")


def filter_to_latest_samples(
    reference_df: DataFrame, *other_dfs: DataFrame
) -> list[DataFrame]:
    """Filter every input DataFrame to each server's latest sample in ``reference_df``."""
    latest = broadcast_if_small(latest_samples(reference_df))
    return [filter_to_samples(df, latest) for df in (reference_df, *other_dfs)]


class SampleWindows:
    """Skew-aware ranks and maxima within each sample.

    Sample sizes are counted first, using only the key columns of ``sources``. Samples that fit in one task use plain
    window functions; only oversized samples are split. Inputs must have no more rows per sample than all the
    ``sources`` combined.
    """

    def __init__(self, *sources: DataFrame) -> None:
        self._keys = reduce(
            DataFrame.union, [source.select(SAMPLE) for source in sources]
        )

    @cached_property
    def _large(self) -> DataFrame | None:
        large_samples = (
            self._keys.groupBy(SAMPLE).count().where(F.col("count") > WINDOW_ROWS)
        )
        return None if large_samples.isEmpty() else broadcast_if_small(large_samples)

    def _with(
        self,
        df: DataFrame,
        window_columns: dict[str, Column],
        handle_skew: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        if self._large is None:
            return df.withColumns(window_columns)
        unskewed = df.join(self._large, SAMPLE, "left_anti").select(df.columns)
        return unskewed.withColumns(window_columns).unionByName(
            handle_skew(filter_to_samples(df, self._large))
        )

    def _ranked(
        self,
        df: DataFrame,
        rank_columns: dict[str, Column],
        handle_skew: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Add ranks, checkpointing first if any sample is oversized because skew handling rereads the input."""
        return self._with(
            df if self._large is None else checkpoint_frame(df),
            rank_columns,
            handle_skew,
        )

    def with_position(self, df: DataFrame, order: Order) -> DataFrame:
        position = F.row_number().over(Window.partitionBy(SAMPLE).orderBy(*order))
        return self._ranked(
            df,
            {"position": position},
            lambda skewed: with_row_number(skewed, SAMPLE, order),
        )

    def with_shared_position(self, df: DataFrame, order: Order, part: str) -> DataFrame:
        """Rank like ``with_position``, giving all parts of a row the same position.

        The ``part`` column numbers a row's copies from 1. No other rows may tie on ``order``.
        """

        def handle_skew(skewed: DataFrame) -> DataFrame:
            flagged = skewed.withColumn(
                "_first", F.when(F.col(part) > 1, 0).otherwise(1)
            )
            running_counts = with_preceding_sums(
                flagged, SAMPLE, [*order, part], _before="_first"
            )
            return running_counts.select(
                *skewed.columns, F.expr("int(_before + _first) AS position")
            )

        position = F.dense_rank().over(Window.partitionBy(SAMPLE).orderBy(*order))
        return self._ranked(df, {"position": position}, handle_skew)

    def with_session_number(self, df: DataFrame) -> DataFrame:
        """Number each sample's distinct session ids from 1."""

        def handle_skew(skewed: DataFrame) -> DataFrame:
            numbered = with_row_number(
                skewed.select(SESSION).distinct(),
                SAMPLE,
                ["session_id"],
                "session_number",
            )
            return skewed.join(numbered, SESSION)

        window = Window.partitionBy(SAMPLE).orderBy("session_id")
        return self._ranked(
            df, {"session_number": F.dense_rank().over(window)}, handle_skew
        )

    def with_maxima(self, df: DataFrame, values: dict[str, Column]) -> DataFrame:
        def handle_skew(skewed: DataFrame) -> DataFrame:
            maxima = skewed.groupBy(SAMPLE).agg(
                *[F.max(value).alias(name) for name, value in values.items()]
            )
            return join_aggregate(skewed, maxima, SAMPLE, "left")

        window = Window.partitionBy(SAMPLE)
        return self._with(
            df,
            {name: F.max(value).over(window) for name, value in values.items()},
            handle_skew,
        )
