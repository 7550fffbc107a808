"""Compare distributed graph algorithms with the in-memory kernels run on the whole graph.

Sessions in these graphs have multiple blockers, so the graphs cannot be contracted.
By default the graphs and the task limit are scaled down. Set ``TEST_GRAPH_LINKS=100000`` to use the production limit.
"""

import os
import random
from itertools import pairwise, permutations

import pytest

from fleetgauge.operators import graph_counts, graph_kernels
from fleetgauge.operators.graph import TASK_LIMIT, Graphs
from fleetgauge.operators.graph_components import condensation
from fleetgauge.operators.graph_kernels import COUNTLESS, TANGLED, WALKABLE
from fleetgauge.operators.graph_regions import partition_edges
from tests.support import to_multiset, count_spark_jobs, run_cases_concurrently

NUM_EDGES = int(os.environ.get("TEST_GRAPH_LINKS", 12_000))
LIMIT = NUM_EDGES * 2 // 5
NUM_NODES = NUM_EDGES // 2


def shuffle_node_ids(edges):
    """Relabel nodes with random IDs that are independent of the graph topology."""
    ids = random.Random(1).sample(range(-NUM_EDGES, NUM_EDGES), 2 * NUM_EDGES)
    return [(ids[source], ids[target]) for source, target in edges]


def build_two_successor_graph(get_successors):
    rng = random.Random(2)
    return shuffle_node_ids(
        (node, target)
        for node in range(NUM_NODES)
        for target in get_successors(node, rng)
        if target >= 0
    )


TOPOLOGIES = {
    "ladder": build_two_successor_graph(lambda node, _: (node - 1, node - 2)),
    "band": build_two_successor_graph(
        lambda node, rng: rng.sample(range(node - 30, node), 2)
    ),
    "shallow": build_two_successor_graph(
        lambda node, rng: rng.sample(range(-2, node), 2)
    ),
    "necklace": build_two_successor_graph(
        lambda node, _: (node - 3, node - node % 3 + (node + 1) % 3)
    ),
    "hubs": build_two_successor_graph(
        lambda node, _: (node - 1, 0) if node > 1 else ()
    ),
    "queue": [
        (node, target)
        for node in range(1, NUM_NODES)
        for target in (node - 1, node // 2)
    ],
    "closed ladder": build_two_successor_graph(
        lambda node, _: ((node + 1) % NUM_NODES, (node + 2) % NUM_NODES)
    ),
    "random": build_two_successor_graph(lambda _, rng: rng.sample(range(NUM_NODES), 2)),
}


def build_graphs(spark, topologies, task_limit=LIMIT):
    """Build one graph per topology, with traversal starting from its last edge."""
    rows = [
        (name, *edge, 0 if edge is edges[-1] else None)
        for name, edges in topologies.items()
        for edge in edges
    ]
    edges_df = spark.createDataFrame(
        rows, "shape string, source bigint, target bigint, origin bigint"
    )
    return Graphs.of(edges_df, ["shape"], task_limit)


def run_kernel(algorithm, edges):
    if algorithm == "reach":
        return graph_kernels.reach(
            [(*edge, 0 if edge is edges[-1] else None) for edge in edges]
        )
    if algorithm == "path_counts" and edges in (
        TOPOLOGIES["closed ladder"],
        TOPOLOGIES["random"],
    ):
        # These have one giant strongly connected component. Path counts in and downstream of it far exceed 10**38.
        overflow_nodes = {
            node: count
            for node, count in run_kernel("follower_counts", edges)
            if count > NUM_NODES // 2
        }
        exact_rows = run_kernel(
            algorithm, [edge for edge in edges if edge[1] not in overflow_nodes]
        )
        return [*exact_rows, *((*row, None) for row in overflow_nodes.items())]
    return getattr(graph_kernels, algorithm)([(*edge, 1) for edge in edges])


def assert_matches_kernel(spark, algorithm, topologies, task_limit=LIMIT):
    actual = getattr(build_graphs(spark, topologies, task_limit), algorithm)().collect()
    assert to_multiset(actual) == to_multiset(
        (topology, *row)
        for topology, edges in topologies.items()
        for row in run_kernel(algorithm, edges)
    )
    return actual


@pytest.fixture(scope="module")
def jobs_taken(request, spark):
    def check_case(algorithm):
        return count_spark_jobs(
            spark, lambda: assert_matches_kernel(spark, algorithm, TOPOLOGIES)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            graph_counts, "STRIPE_BITS", min(graph_counts.STRIPE_BITS, LIMIT // 2)
        )
        return run_cases_concurrently(request, check_case)


@pytest.mark.parametrize("name", ["reach", "cycles", "path_counts"])
def test_distributed_results_match_kernel_with_bounded_spark_job_count(
    jobs_taken, name
):
    assert jobs_taken[name].result() < 800


def test_partitions_are_bounded_and_condensation_is_topologically_ordered(spark):
    edges_df = build_graphs(
        spark, {name: TOPOLOGIES[name] for name in ("ladder", "necklace")}
    ).large
    partitioned_edges = (
        partition_edges(edges_df, LIMIT)
        .select("graph.shape", "source", "target", "region")
        .collect()
    )
    assert (
        max(
            to_multiset(
                (topology, region) for topology, *_, region in partitioned_edges
            ).values()
        )
        == LIMIT
    )
    region_by_node = {
        (topology, source): region for topology, source, _, region in partitioned_edges
    }
    assert (
        sum(
            region_by_node.get((topology, target), region) != region
            for topology, _, target, region in partitioned_edges
        )
        < 100
    )
    rank_by_node = {
        (graph.shape, node): rank
        for graph, node, rank in condensation(edges_df, LIMIT).collect()
    }
    assert all(
        rank_by_node[topology, source] <= rank_by_node[topology, target]
        for topology, source, target, _ in partitioned_edges
    )


def build_graph_with_path_count(path_count):
    """Build a graph with exactly ``path_count`` paths ending at node 0, encoded in base 64 using parallel edges."""
    edges, node = [], 0
    while path_count:
        edges += [(1_000 + node, node)] * (path_count % 64) + [
            (node + 1, node)
        ] * 64 * (path_count >= 64)
        path_count = max(path_count // 64 - 1, 0)
        node = node + 1
    return edges


def test_path_counts_overflow_to_null_above_38_digits_including_contracted_chains(
    spark,
):
    topologies = {
        "chain": [
            *build_graph_with_path_count(10**38 - 4),
            *pairwise(range(0, -9, -1)),
        ],
        "at the limit": build_graph_with_path_count(10**38),
    }
    path_counts = {
        row[:2]: row.paths
        for row in assert_matches_kernel(
            spark, "path_counts", topologies, task_limit=100
        )
    }
    assert [
        path_counts["chain", -3],
        path_counts["chain", -4],
        path_counts["at the limit", 0],
    ] == [10**38 - 1, None, None]


def random_cyclic_graph(num_nodes):
    rng = random.Random(3)
    return [
        (node, target)
        for node in range(num_nodes)
        for target in {(node + 1) % num_nodes, rng.randrange(num_nodes)} - {node}
    ]


@pytest.mark.parametrize(
    ("links", "kind"),
    [
        (list(permutations(range(6), 2)), WALKABLE),
        ([(node, (node + 1) % 50_000) for node in range(50_000)], WALKABLE),
        # About 2 * 10**37 paths end at each node of the 34-node graph, and 8 * 10**38 for the 35-node graph.
        (list(permutations(range(34), 2)), TANGLED),
        (list(permutations(range(35), 2)), COUNTLESS),
        (
            [(node, (node + step) % 150) for node in range(150) for step in (1, 2)],
            TANGLED,
        ),
        (random_cyclic_graph(20_000), COUNTLESS),
    ],
)
def test_classifies_strongly_connected_components(links, kind):
    [(actual_kind, _)] = graph_kernels.survey_cycle(
        [(*edge, 1) for edge in links], most_walks=TASK_LIMIT
    )
    assert actual_kind == kind
