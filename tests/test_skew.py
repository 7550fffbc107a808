"""Test that skew-aware operators match standard window results and distribute hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import timestamp_literal, seconds
from fleetgauge.operators import skew
from fleetgauge.operators.samples import sample_intervals
from tests.rows import START
from tests.support import to_multiset, executed_plan, spark_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: two thirds of the rows on one server, with uneven timestamps over several days."""
    return spark.range(3_000).select(
        "id",
        F.expr("if(id % 3 > 0, 'hot', concat('other', id % 7)) AS server_name"),
        F.expr("nullif(pmod(hash(id), 50), 3) AS value"),
        (
            timestamp_literal(START) + seconds(F.expr("id * 70 + id div 700 * 200000"))
        ).alias("sampled_at"),
    )


def test_row_number_across_partitions(spark, rows):
    order = [F.desc("value"), "id"]
    expected_df = rows.withColumn(
        "position",
        F.row_number().over(Window.partitionBy("server_name").orderBy(order)),
    )
    with spark_settings(spark, NO_COALESCE_CONF):
        actual = (
            skew.with_row_number(rows, ["server_name"], order)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected_df.collect())
    assert len({row.task for row in actual if row.server_name == "hot"}) > 2


def test_preceding_max_across_partitions(spark, rows):
    value = F.expr("value + id div 40")
    preceding_window = (
        Window.partitionBy("server_name")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = to_multiset(
        rows.withColumn("peak", F.max(value).over(preceding_window)).collect()
    )
    with spark_settings(spark, NO_COALESCE_CONF):
        assert (
            to_multiset(
                skew.with_preceding_max(
                    rows, ["server_name"], ["id"], value, "peak"
                ).collect()
            )
            == expected
        )
    by_day_df = skew.with_preceding_max_by_time(
        rows, ["server_name"], ["sampled_at"], value, "peak"
    )
    assert to_multiset(by_day_df.collect()) == expected


def test_previous_sample_across_empty_days(rows):
    previous_at = F.lag("sampled_at").over(
        Window.partitionBy("server_name").orderBy("sampled_at")
    )
    expected_df = rows.select("server_name", "sampled_at", previous_at)
    assert to_multiset(sample_intervals(rows.union(rows)).collect()) == to_multiset(
        expected_df.collect()
    )


def test_bounded_lag_and_lead_across_day_boundaries(rows):
    def build_lag_lead_columns(window):
        previous_at = F.lag("sampled_at").over(window)
        next_at = F.lead("sampled_at").over(window)
        time, max_gap = F.col("sampled_at"), seconds(140)
        return {
            "before": F.when(previous_at >= time - max_gap, previous_at),
            "after": F.when(next_at <= time + max_gap, next_at),
        }

    expected_df = rows.withColumns(
        build_lag_lead_columns(Window.partitionBy("server_name").orderBy("sampled_at"))
    )
    assert to_multiset(
        skew.with_bounded_window_columns(
            rows, ["server_name"], 140, build_lag_lead_columns
        ).collect()
    ) == to_multiset(expected_df.collect())


def test_join_aggregate_allows_aqe_skew_join_optimization(spark, rows):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
    }
    counts_df = rows.groupBy("server_name").count()
    with spark_settings(spark, skew_join_conf):
        assert "skew=true" in executed_plan(
            skew.join_aggregate(rows, counts_df, ["server_name"], "left")
        )
        assert "skew=true" not in executed_plan(
            rows.join(counts_df, "server_name", "left")
        )


def test_broadcasts_only_within_row_limit(spark, rows):
    servers_df = rows.select("server_name").distinct()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in executed_plan(
            rows.join(skew.broadcast_if_small(servers_df, limit=8), "server_name")
        )
        assert "Broadcast" not in executed_plan(
            rows.join(skew.broadcast_if_small(servers_df, limit=7), "server_name")
        )


def test_null_join_keys_are_distributed_across_partitions(spark, rows):
    mostly_null_df = rows.withColumn(
        "value", F.when(F.col("id") % 100 == 1, F.col("value"))
    )
    lookup_df = rows.groupBy("server_name", "value").count()
    with spark_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        joined_df = skew.look_up(
            mostly_null_df, lookup_df, ["server_name", "value"], ["id"]
        )
        actual = joined_df.select(
            "id", "server_name", "count", F.spark_partition_id()
        ).collect()
    expected_df = mostly_null_df.join(
        lookup_df, ["server_name", "value"], "left"
    ).select("id", "server_name", "count")
    assert to_multiset(row[:-1] for row in actual) == to_multiset(expected_df.collect())
    assert max(to_multiset(row[-1] for row in actual).values()) < len(actual) / 5


def test_fan_out_join_distributes_many_to_many_key_even_for_small_inputs(spark):
    users_df = spark.range(5_000).selectExpr(
        "id", "if(id = 0, 'own', 'public') AS role"
    )
    permissions_df = spark.range(20).selectExpr(
        "id AS right", "if(id = 0, 'unused', 'public') AS role"
    )
    actual = (
        skew.fan_out_join(users_df, permissions_df, ["role"], ["id"])
        .select("id", "right", F.spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (user, permission) for user in range(1, 5_000) for permission in range(1, 20)
    )
    assert len({row[-1] for row in actual}) > 3


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("int(id) AS id")
    filtered_df = skew.bloom_prefilter(
        df, spark.range(0, 20_000, 10), also=F.col("id") < 5
    )
    actual_ids = {row.id for row in filtered_df.collect()}
    expected_ids = {*range(5), *range(0, 20_000, 10)}
    assert expected_ids <= actual_ids and len(actual_ids - expected_ids) < 20
