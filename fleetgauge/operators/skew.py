"""Skew-resistant joins and window operations for data dominated by one server or database.

A window partitioned by server processes each server in a single task. These helpers split each group into ordered
slices instead, window each slice independently, and carry totals forward through a summary of one row per slice.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.times import seconds
from fleetgauge.sources.workspace import checkpoint_frame

Order = Sequence[ColumnOrName]

# At this row count, a table of keys and timestamps takes a few tens of megabytes.
BROADCAST_ROWS = 500_000
FAN_OUT_ROWS = 500


def broadcast_if_small(keys: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow DataFrame for a join to a large table, and broadcast it if it has at most ``limit`` rows.

    Adaptive query execution (AQE) would make the same choice, but only after starting to shuffle the large table.
    """
    checkpointed = checkpoint_frame(keys)
    return F.broadcast(checkpointed) if checkpointed.count() <= limit else checkpointed


def bloom_prefilter(rows: DataFrame, keys: DataFrame, also: Column) -> DataFrame:
    """Apply a fixed-size Bloom filter to ``rows`` ahead of a join when ``keys`` is too large to broadcast.

    Rows that match a key or satisfy ``also`` are always kept. The false positive rate is about 3% per million keys.
    """
    key_hash = F.xxhash64(
        *[F.col(name).cast(data_type) for name, data_type in keys.dtypes]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BROADCAST_ROWS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return joined.where(also | (F.col("_bits").bitwiseAND(bit_mask) != 0)).select(
        rows.columns
    )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate over the same keys in a way that lets AQE split skewed partitions.

    Spark only optimizes a skewed join if both sides are freshly shuffled, and an aggregate is already partitioned
    by its keys. Packing the join keys into a struct forces that shuffle. Null keys match each other.
    """
    join_key = F.struct(*keys)
    joined = rows.withColumn("_key", join_key).join(
        aggregated.withColumn("_key", join_key).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def look_up(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table, salting null join keys to avoid skew. The first key must be a string.

    Rows with a null key never match, but a plain join sends them all to one task. A hash of ``spread_by`` distributes them.
    """
    has_all_keys = reduce(and_, map(F.isnotnull, keys))
    salted_key = F.when(has_all_keys, F.col(keys[0])).otherwise(
        F.xxhash64(*spread_by).cast("string")
    )
    salted = rows.withColumn("_route", salted_key)
    joined = salted.join(
        table.withColumnRenamed(keys[0], "_route"), ["_route", *keys[1:]], "left"
    )
    return joined.drop("_route")


def fan_out_join(
    rows: DataFrame, table: DataFrame, keys: list[str], spread_by: Sequence[str]
) -> DataFrame:
    """Perform a salted many-to-many inner join, for cases where the output is much larger than the input.

    AQE only considers input size, so it would leave a hot key unsplit and coalesce its partition with others. Each key's
    rows are therefore salted into buckets of about ``FAN_OUT_ROWS``, and its ``table`` rows are replicated to every bucket.
    """
    rows = checkpoint_frame(rows)
    bucket_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / FAN_OUT_ROWS).alias("_shares")
    )
    salted = join_aggregate(rows, bucket_counts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), "_shares")
    )
    replicated = join_aggregate(table, bucket_counts, keys).withColumn(
        "_salt", F.expr("explode(sequence(0, _shares - 1))")
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.drop("_shares").repartition(num_partitions, *keys, "_salt")
        for df in (salted, replicated)
    )
    return left.join(right, [*keys, "_salt"]).drop("_salt")


def _range_partition(rows: DataFrame, keys: list[str], order_by: Order) -> DataFrame:
    """Range-partition rows into evenly sized slices. Range bounds are sampled, so checkpoint to keep slices stable."""
    return checkpoint_frame(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _with_running_aggregate(
    sliced: DataFrame,
    keys: list[str],
    order_by: Order,
    value: Column,
    agg_func: Callable[[ColumnOrName], Column],
) -> DataFrame:
    """Add aggregates of ``value`` over the group's preceding slices and over the current slice's preceding rows."""

    def build_preceding_window(
        partition_cols: list[str], order_cols: Order
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_keys = [*keys, "_slice"]
    slice_totals = sliced.groupBy(slice_keys).agg(agg_func(value).alias("_total"))
    preceding_totals = slice_totals.select(
        *slice_keys,
        agg_func("_total")
        .over(build_preceding_window(keys, ["_slice"]))
        .alias("_earlier_slices"),
    )
    within_slice_agg = agg_func(value).over(
        build_preceding_window(slice_keys, order_by)
    )
    return sliced.withColumn("_earlier_rows", within_slice_agg).join(
        preceding_totals, slice_keys
    )


def with_row_number(
    rows: DataFrame,
    keys: list[str],
    order_by: Order,
    output_col: str = "position",
    as_type: str = "int",
) -> DataFrame:
    """Add a 1-based row number within each group, as a skew-resistant ``row_number``. Keys must not be null."""
    running_counts = _with_running_aggregate(
        _range_partition(rows, keys, order_by), keys, order_by, F.lit(1), F.sum
    )
    row_number = null_to_zero("_earlier_slices") + null_to_zero("_earlier_rows") + 1
    return running_counts.select(
        *rows.columns, row_number.cast(as_type).alias(output_col)
    )


def with_preceding_sums(
    rows: DataFrame, keys: list[str], order_by: Order, **sum_cols: str
) -> DataFrame:
    """Add the named column sums over each group's preceding rows, for groups of any size. Keys must not be null."""
    sliced = _range_partition(rows, keys, order_by)
    for output_col, input_col in sum_cols.items():
        total = (null_to_zero("_earlier_slices") + null_to_zero("_earlier_rows")).alias(
            output_col
        )
        sliced = _with_running_aggregate(
            sliced, keys, order_by, F.col(input_col), F.sum
        ).select(*sliced.columns, total)
    return sliced.drop("_slice")


def with_preceding_max(
    rows: DataFrame, keys: list[str], order_by: Order, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over each group's preceding rows, for groups of any size. Keys must not be null."""
    running_max = _with_running_aggregate(
        _range_partition(rows, keys, order_by), keys, order_by, value, F.max
    )
    return running_max.select(
        *rows.columns, F.greatest("_earlier_slices", "_earlier_rows").alias(output_col)
    )


def with_preceding_max_by_time(
    rows: DataFrame,
    keys: list[str],
    order_by: list[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Like ``with_preceding_max``, for rows ordered first by a timestamp. Slicing by day avoids the checkpoint."""
    running_max = _with_running_aggregate(
        rows.withColumn("_slice", F.to_date(order_by[0])), keys, order_by, value, F.max
    )
    return running_max.select(
        *rows.columns, F.greatest("_earlier_slices", "_earlier_rows").alias(output_col)
    )


def with_bounded_window_columns(
    rows: DataFrame,
    keys: list[str],
    max_offset_seconds: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that depend only on rows within ``max_offset_seconds`` of each row's ``sampled_at``.

    The window is partitioned by day. Rows near midnight are replicated to the adjacent day, and the copies dropped afterwards.
    """
    sampled_at = F.col("sampled_at")
    days = F.sequence(
        F.unix_date(F.to_date(sampled_at - seconds(max_offset_seconds))),
        F.unix_date(F.to_date(sampled_at + seconds(max_offset_seconds))),
    )
    window = Window.partitionBy(*keys, "_day").orderBy(sampled_at)
    windowed = rows.withColumn("_day", F.explode(days)).withColumns(
        build_columns(window)
    )
    return windowed.where(F.col("_day") == F.unix_date(F.to_date(sampled_at))).drop(
        "_day"
    )
