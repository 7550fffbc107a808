"""Look up the previous and next logged sample for each sample in a micro-batch.

A server's previous or next sample may be weeks away. An index of the hours in which each server has samples locates
it without scanning the weeks in between.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import HOUR, seconds, truncate_time
from fleetgauge.keys import SAMPLE, SERVER
from fleetgauge.operators.samples import sample_intervals
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.sources.regions import Region
from fleetgauge.sources.tables import AppendTable
from fleetgauge.sources.workspace import checkpoint_frame
from fleetgauge.streaming.batches import Arrivals


def hours_index(job_name: str) -> AppendTable:
    return AppendTable(
        f"{job_name}_hours",
        "server_name string, hour timestamp_ntz",
        [*SERVER, "hour"],
        "hour",
    )


def _hour_end() -> Column:
    """Return the end of a sample's hour, so that retention never drops an index entry before its samples."""
    return (truncate_time("sampled_at", HOUR) + seconds(HOUR)).alias("hour")


def _get_affected_hours(arrivals: Arrivals) -> DataFrame:
    return arrivals.rows.select(*SERVER, _hour_end()).distinct()


def index_hours(index: AppendTable, arrivals: Arrivals) -> None:
    index.add_new(
        arrivals.store,
        _get_affected_hours(arrivals),
        index.read(arrivals.store, arrivals.region.condition(HOUR)),
    )


def _get_adjacent_hours(index: AppendTable, arrivals: Arrivals) -> DataFrame:
    """Return each server's affected hours, plus the nearest earlier and later hours in which it has samples."""
    indexed = index.read(arrivals.store).withColumn("is_touched", F.lit(False))
    flagged = indexed.unionByName(
        _get_affected_hours(arrivals).withColumn("is_touched", F.lit(True))
    )
    hours = flagged.groupBy(index.key).agg(F.bool_or("is_touched").alias("is_touched"))
    is_near = F.bool_or("is_touched").over(
        Window.partitionBy(SERVER).orderBy("hour").rowsBetween(-1, 1)
    )
    return checkpoint_frame(
        hours.withColumn("is_near", is_near).where("is_near").select(index.key)
    )


def touched_intervals(
    index: AppendTable, log: AppendTable, arrivals: Arrivals
) -> tuple[DataFrame, Column]:
    """Return the log's ``sample_intervals`` that start or end at a sample in this batch, and a filter covering them."""
    adjacent_hours = _get_adjacent_hours(index, arrivals)
    midpoints = adjacent_hours.withColumn(
        "sampled_at", F.col("hour") - seconds(HOUR // 2)
    )
    region_filter = Region.of(midpoints).condition(HOUR // 2)
    samples = adjacent_hours.join(
        arrivals.known(log, region_filter).select(*SAMPLE, _hour_end()).distinct(),
        index.key,
    )
    endpoints = sample_intervals(samples).withColumn(
        "end", F.explode(F.array("previous_at", "sampled_at"))
    )
    new_samples = arrivals.rows.selectExpr(*SERVER, "sampled_at AS end").distinct()
    return (
        broadcast_if_small(
            endpoints.join(new_samples, [*SERVER, "end"], "left_semi")
            .drop("end")
            .distinct()
        ),
        region_filter,
    )
