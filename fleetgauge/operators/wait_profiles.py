"""Cluster servers by wait profile using deterministic k-means.

Spark's built-in k-means samples initial centroids per partition, so its clusters depend on how the data is partitioned.
This implementation samples using hashes of the server names, and evaluates all restarts in each pass over the profiles.
"""

import json
import warnings
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.keys import SERVER
from fleetgauge.operators.skew import with_row_number
from fleetgauge.operators.waits import (
    IDLE_WAIT_TYPES,
    get_latest_waits,
    exclude_idle_waits,
)
from fleetgauge.sources.workspace import checkpoint_frame

RESULT_SCHEMA = "server_name string, top_wait_type string, top_share double, cluster_id int, distance double"
STARTS = 16
MOST_PASSES = 30
ACCEPTED_SCATTER = 0.5
# Round floating-point sums to this many decimal places so that task completion order cannot affect tie-breaking.
PLACES = 9

# One list of centroids per restart.
Centroids = list[list[list[float]]]


def wait_profile_clusters(
    waits: DataFrame,
    num_clusters: int = 5,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
) -> DataFrame:
    """Cluster servers by each wait type's share of their total wait time.

    ``distance`` is the Euclidean distance from a server's profile to its cluster centroid. Warns if the best restart's
    inertia (within-cluster sum of squares) exceeds half of the fleet's total sum of squares, and if that restart
    has not converged after ``MOST_PASSES`` iterations.
    """
    non_idle_waits = checkpoint_frame(
        exclude_idle_waits(get_latest_waits(waits), idle_types).where(
            "wait_time_ms > 0"
        )
    )
    num_wait_types = non_idle_waits.select("wait_type").distinct().count()
    if not num_wait_types:
        return waits.sparkSession.createDataFrame([], RESULT_SCHEMA)

    profiles = checkpoint_frame(_build_wait_profiles(non_idle_waits, num_wait_types))
    initial_centroids = _init_centroids(profiles, num_clusters)
    # Append a single-centroid restart to measure the fleet's total sum of squares.
    centroids = [*initial_centroids, initial_centroids[0][:1]]
    for _ in range(MOST_PASSES):
        previous_centroids = centroids
        centroids = _update_centroids(profiles, centroids)
        if previous_centroids == centroids:
            break
    assigned_centroid = _centroids_literal(centroids)[F.col("start")][
        F.col("cluster_id")
    ]
    assignments = _assign_nearest_centroid(profiles, previous_centroids).withColumn(
        "square", _squared_distance(assigned_centroid)
    )
    inertia = dict(
        assignments.groupBy("start").agg(F.round(F.sum("square"), PLACES)).collect()
    )
    best_restart = min(range(STARTS), key=inertia.get)
    if previous_centroids[best_restart] != centroids[best_restart]:
        warnings.warn(
            f"The clusters were still moving after {MOST_PASSES} passes.", stacklevel=2
        )
    if inertia[best_restart] > ACCEPTED_SCATTER * inertia[STARTS]:
        warnings.warn(
            f"{num_clusters} clusters leave {inertia[best_restart] / inertia[STARTS]:.0%} of the scatter.",
            stacklevel=2,
        )
    return assignments.where(F.col("start") == best_restart).selectExpr(
        *SERVER,
        "top_wait_type",
        "array_max(shares) AS top_share",
        "cluster_id",
        "sqrt(square) AS distance",
    )


def _build_wait_profiles(non_idle_waits: DataFrame, num_wait_types: int) -> DataFrame:
    """Build one feature vector per server, holding its share of wait time for every wait type in the fleet."""
    wait_type_indices = with_row_number(
        non_idle_waits.selectExpr("wait_type", "0 AS fleet").distinct(),
        ["fleet"],
        ["wait_type"],
        "place",
    )
    by_server = non_idle_waits.join(wait_type_indices, "wait_type").groupBy(SERVER)
    by_server = by_server.agg(
        F.map_from_entries(F.collect_list(F.struct("place", "wait_time_ms"))).alias(
            "waited"
        ),
        F.sum("wait_time_ms").alias("total_ms"),
        F.min_by("wait_type", F.struct(-F.col("wait_time_ms"), "wait_type")).alias(
            "top_wait_type"
        ),
    )
    all_indices = F.sequence(F.lit(1), F.lit(num_wait_types))
    shares = F.transform(
        all_indices,
        lambda index: null_to_zero(F.try_element_at("waited", index))
        / F.col("total_ms"),
    )
    return by_server.select(*SERVER, "top_wait_type", shares.alias("shares"))


def _centroids_literal(centroids: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centroids)), "array<array<array<double>>>")


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "shares", centroid, lambda share, mean: (share - mean) ** 2
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _assign_nearest_centroid(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per profile and restart (``start``), with its nearest cluster and squared distance (``square``)."""
    distances = F.transform(
        "centres",
        lambda centroid, index: F.struct(
            _squared_distance(centroid).alias("square"), index.alias("cluster_id")
        ),
    )
    by_restart = profiles.select(
        "*", F.posexplode(_centroids_literal(centroids)).alias("start", "centres")
    )
    return by_restart.select(
        *profiles.columns, "start", F.inline(F.array(F.array_min(distances)))
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Initialize centroids with k-means++, sampling servers weighted by squared distance to the nearest chosen centroid."""
    centroids = [[] for _ in range(STARTS)]
    for cluster_id in range(num_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64(*SERVER, "start", F.lit(cluster_id)), 12)
            + 0.5
        ) / 2**52
        sampling_key = F.struct(
            -F.log(uniform) / F.coalesce("square", F.lit(1.0)), *SERVER
        )
        candidates = _assign_nearest_centroid(profiles, centroids).where(
            "square IS NULL OR square > 0"
        )
        for restart, shares in (
            candidates.groupBy("start").agg(F.min_by("shares", sampling_key)).collect()
        ):
            centroids[restart].append(shares)
    return centroids


def _update_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the mean of its assigned profiles. Empty clusters keep their current centroid."""
    features = _assign_nearest_centroid(profiles, centroids).select(
        "start", "cluster_id", F.posexplode("shares").alias("place", "share")
    )
    feature_means = features.groupBy("start", "cluster_id", "place").agg(
        F.round(F.avg("share"), PLACES + 3)
    )
    updated_centroids = [
        [list(centroid) for centroid in restart] for restart in centroids
    ]
    for restart, cluster_id, feature_index, mean in feature_means.collect():
        updated_centroids[restart][cluster_id][feature_index] = mean
    return updated_centroids
