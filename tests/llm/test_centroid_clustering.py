import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetgauge.llm import queries, queries_sql, vantage_tree
from fleetgauge.llm.centroid_clustering import KMeansConfig, cluster_vectors
from fleetgauge.llm.vantage_tree import VantageTree
from tests.llm.corpora import Corpus, sha256
from tests.support import assert_matches_sql, assert_rows

POINTS = st.lists(
    st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=40
)


def nearest(vector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )[::-1]


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@settings(deadline=None, max_examples=300)
@given(POINTS, POINTS, st.integers(1, 5), st.sampled_from([1, 3, 2**27 - 1]))
def test_vantage_tree_finds_nearest_centroid_with_ties(
    centroids, vectors, leaf_size, scale
):
    centroids, vectors = (np.array(points) * scale for points in (centroids, vectors))
    actual = VantageTree.over(centroids, leaf_size).nearest(vectors)
    assert list(zip(*actual)) == [
        nearest(vector, centroids.tolist()) for vector in vectors.tolist()
    ]


def test_vantage_tree_prunes_most_centroids_when_well_separated(monkeypatch):
    rng = np.random.default_rng(1)
    tree = VantageTree.over(rng.integers(0, 10**6, (2_000, 3)))
    vectors = rng.integers(0, 10**6, (500, 3))
    original_squared_distances = vantage_tree.squared_distances
    distance_counts = []

    def spy_squared_distances(batch, centroids):
        distance_counts.append(len(batch) * len(centroids))
        return original_squared_distances(batch, centroids)

    monkeypatch.setattr(vantage_tree, "squared_distances", spy_squared_distances)
    assert (
        tree.nearest(vectors)[0]
        == original_squared_distances(vectors, tree.centroids).argmin(axis=1)
    ).all()
    assert sum(distance_counts) < 500 * 2_000 / 20


def test_centroid_clusters_match_reference_sql(spark):
    corpus = Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    result_df = queries.centroid_clusters(spark, corpus.folder)
    assert assert_matches_sql(result_df, corpus, queries_sql.CENTROID_CLUSTERS) == 500
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]


def test_kmeans_matches_python_reference_with_duplicate_vectors(spark):
    rng = random.Random(2)
    vectors = {
        vec_id: [rng.randint(-5, 5) for _ in range(3)] if vec_id % 3 else [1, -2, 3]
        for vec_id in range(300)
    }
    centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"3:{vec_id}"))[:20]
    ]
    assert centroids.count([1, -2, 3]) > 1
    for _ in range(2):
        groups = [
            [
                vector
                for vector in vectors.values()
                if nearest(vector, centroids)[0] == i
            ]
            for i in range(20)
        ]
        centroids = [
            [sum(dim) // len(dim) for dim in zip(*group)] or prev
            for group, prev in zip(groups, centroids)
        ]
    expected = [
        (vec_id, *nearest(vector, centroids)) for vec_id, vector in vectors.items()
    ]

    df = make_embeddings_df(
        spark,
        [
            (vec_id, [(x + 0.5) / 4 for x in vector])
            for vec_id, vector in vectors.items()
        ],
    )
    result = cluster_vectors(
        df.repartition(5),
        KMeansConfig(clusters=20, dimensions=3, rounds=2, scale=4, seed=3),
    )
    assert_rows(result.assignments, "vec_id cluster distance", expected)
    distances = [
        [distance for _, cluster, distance in expected if cluster == i]
        for i in range(20)
    ]
    expected_clusters = [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]
    assert_rows(result.clusters, "cluster centroid size inertia", expected_clusters)


def test_handles_invalid_vectors_null_and_duplicate_ids_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        *([1.0, value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (1, [0.0, -0.001]),
        (1, [0.0, -0.001]),
        (None, [9.0, 9.0]),
    ]
    df = make_embeddings_df(spark, rows).withColumns(
        dict.fromkeys(("vector", "cluster", "draw"), F.lit("clash"))
    )
    result = cluster_vectors(df, KMeansConfig(clusters=5, dimensions=2, scale=1))
    assert_rows(
        result.assignments,
        "vec_id cluster distance",
        [(1, 0, 0), (1, 0, 0), (None, 2, 0)],
    )
    assert_rows(
        result.clusters,
        "cluster centroid size",
        [(0, [0, -1], 2), (1, [0, -1], 0), (2, [9, 9], 1)],
    )


def test_empty_input_returns_no_clusters(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.centroid_clusters(spark, str(tmp_path)).collect() == []


def test_rejects_overflowing_vectors_and_oversized_config(spark):
    with pytest.raises(PySparkException, match="vector 3 overflow"):
        cluster_vectors(
            make_embeddings_df(spark, [(3, [1e30])]),
            KMeansConfig(clusters=1, dimensions=1),
        )
    with pytest.raises(ValueError, match="components in all"):
        KMeansConfig(clusters=1_000_000, dimensions=64)
