"""K-means over embeddings in exact integer arithmetic, deterministic across Spark clusters and partitionings.

Each iteration builds and broadcasts a vantage-point tree over the centroids. Tasks find each vector's nearest centroid
and compute partial sums per centroid. Vectors are never shuffled, so skewed cluster sizes add no cost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.vantage_tree import VantageTree
from fleetgauge.sources.workspace import checkpoint_frame

# Centroids are collected and broadcast in every iteration. This limit caps them at 32 MB.
MAX_COMPONENTS = 1 << 22
SEARCH_BATCH_SIZE = 4_096

_ASSIGNMENT_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings. Each component x is quantized to floor(``scale`` * x). ``seed`` selects the initial centroids."""

    clusters: int
    dimensions: int
    rounds: int = 10
    scale: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.clusters, self.dimensions, self.scale) < 1 or self.rounds < 0:
            raise ValueError(
                f"Clusters, dimensions and scale must be at least 1, and rounds at least 0: {self}"
            )
        if self.clusters * self.dimensions > MAX_COMPONENTS:
            raise ValueError(
                f"The centroids may have {MAX_COMPONENTS} components in all: {self}"
            )

    @property
    def largest_component(self) -> int:
        """The maximum component magnitude for which every squared distance fits in 62 bits."""
        return int((2**60 // self.dimensions) ** 0.5)


@dataclass(frozen=True)
class ClusteringResult:
    """``assignments`` contains each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its centroid.

    ``clusters`` contains each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def _quantize_embeddings(embeddings: DataFrame, config: KMeansConfig) -> DataFrame:
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity and ignores nulls when computing a maximum.
    max_magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_complete = (F.size("embedding") == config.dimensions) & (
        F.size(F.array_compact("embedding")) == config.dimensions
    )
    quantized = F.transform(
        "embedding", lambda component: F.floor(component * config.scale).cast("int")
    )
    overflow_error = F.raise_error(
        F.format_string(
            "Distances to vector %s overflow; choose a smaller scale.", "vec_id"
        )
    )
    validated = F.when(
        max_magnitude * config.scale < config.largest_component, quantized
    ).otherwise(overflow_error)
    return df.where(is_complete & (max_magnitude < float("inf"))).select(
        "vec_id", validated.alias("vector")
    )


def _init_centroids(vectors: DataFrame, config: KMeansConfig) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    ).alias("draw")
    sampled_df = (
        vectors.select(sample_key, "vector")
        .orderBy(F.asc_nulls_last("draw"), "vector")
        .limit(config.clusters)
    )
    return np.array([row.vector for row in sampled_df.collect()], np.int64).reshape(
        -1, config.dimensions
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _find_nearest_centroids(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each batch slice with its vector matrix, nearest centroid indices and squared distances."""
    tree = VantageTree(*shared.value)
    for batch in batches:
        for start in range(0, len(batch), SEARCH_BATCH_SIZE):
            rows = batch[start : start + SEARCH_BATCH_SIZE]
            matrix = (
                rows["vector"]
                .flatten()
                .to_numpy()
                .astype(np.int64)
                .reshape(len(rows), -1)
            )
            yield rows, matrix, *tree.nearest(matrix)


def _assign_clusters(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, _, cluster_ids, distances in _find_nearest_centroids(shared, batches):
        yield pa.record_batch(
            {"vec_id": rows["vec_id"], "cluster": cluster_ids, "distance": distances}
        )


def _compute_partial_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(VantageTree(*shared.value).centroids)
    sizes = np.zeros(len(sums), np.int64)
    for _, matrix, cluster_ids, _ in _find_nearest_centroids(shared, batches):
        np.add.at(sums, cluster_ids, matrix)
        sizes += np.bincount(cluster_ids, minlength=len(sizes))
    nonempty_ids = np.flatnonzero(sizes).astype(np.int32)
    yield pa.record_batch(
        {
            "cluster": nonempty_ids,
            "size": sizes[nonempty_ids],
            "sums": _matrix_to_list_array(sums[nonempty_ids]),
        }
    )


def _broadcast_centroid_tree(vectors: DataFrame, centroids: np.ndarray) -> Broadcast:
    # Broadcast a plain tuple so executors can deserialize the tree without this package installed.
    return vectors.sparkSession.sparkContext.broadcast(
        tuple(VantageTree.over(centroids))
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the floored mean of its assigned vectors. Empty clusters keep their centroid."""
    broadcast_tree = _broadcast_centroid_tree(vectors, centroids)
    partial_sums = vectors.select("vector").mapInArrow(
        partial(_compute_partial_sums, broadcast_tree),
        "cluster int, size long, sums array<long>",
    )
    component_sums = partial_sums.select(
        "cluster", "size", F.posexplode("sums").alias("place", "part")
    )
    totals = (
        component_sums.groupBy("cluster", "place")
        .agg(F.sum("part"), F.sum("size"))
        .toArrow()
    )
    broadcast_tree.destroy()
    cluster, dimension, total, size = (column.to_numpy() for column in totals.columns)
    updated_centroids = centroids.copy()
    updated_centroids[cluster, dimension] = total // size
    return updated_centroids


def cluster_vectors(embeddings: DataFrame, config: KMeansConfig) -> ClusteringResult:
    """Cluster (``vec_id``, ``embedding``) rows with Lloyd's algorithm and assign them to the final centroids.

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, numbered in that order. Ties are
    broken by vector, and null ids sort last. If there are fewer vectors than clusters, each seeds its own cluster. A
    vector equidistant from several centroids is assigned to the lowest cluster id.

    Embeddings that are null, have the wrong length, or contain a null or non-finite component are dropped. All other
    rows are kept, including duplicates and rows with a null id. Extra columns are ignored, and empty input yields no
    clusters. A component large enough to overflow the distances raises an error that identifies its vector.
    """
    spark = embeddings.sparkSession
    vectors = checkpoint_frame(_quantize_embeddings(embeddings, config))
    centroids = _init_centroids(vectors, config)
    for _ in range(config.rounds):
        centroids, previous_centroids = _update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, previous_centroids):
            break
    broadcast_tree = _broadcast_centroid_tree(vectors, centroids)
    assignments = checkpoint_frame(
        vectors.mapInArrow(
            partial(_assign_clusters, broadcast_tree), _ASSIGNMENT_SCHEMA
        )
    )
    broadcast_tree.unpersist()

    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _matrix_to_list_array(centroids),
        }
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    clusters = (
        spark.createDataFrame(centroid_table)
        .join(cluster_stats, "cluster", "left")
        .fillna(0)
    )
    return ClusteringResult(assignments, checkpoint_frame(clusters))
