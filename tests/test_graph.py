"""Test each graph traversal strategy against brute-force path enumeration."""

import random
from collections import Counter, defaultdict
from itertools import islice, pairwise, permutations

import pytest

from fleetgauge.operators import graph, graph_joins, graph_kernels
from fleetgauge.operators.graph import TASK_LIMIT, Graphs
from tests.support import to_multiset, run_cases_concurrently


def random_graphs(count, nodes, most_links):
    """Generate random (source, target, origin) edge lists, allowing parallel edges and self-loops."""
    rng = random.Random(7)

    def random_link():
        return rng.randint(1, nodes), rng.randint(1, nodes), rng.choice([None, 0, 1])

    return [
        [random_link() for _ in range(graph_id % most_links + 1)]
        for graph_id in range(count)
    ]


def enumerate_paths(links):
    paths = [(source, target) for source, target, _ in links if source != target]
    for path in paths:
        paths += [
            (*path, target)
            for source, target, _ in links
            if source == path[-1] and target not in path
        ]
    return paths


def expected_reach(links):
    distances = defaultdict(list)
    for _, target, origin in links:
        if origin is not None:
            for path in [
                (target,),
                *[path for path in enumerate_paths(links) if path[0] == target],
            ]:
                distances[origin, path[-1]].append(len(path))
    return [(*endpoints, min(lengths)) for endpoints, lengths in distances.items()]


def expected_cycles(links):
    reachable_pairs = {(path[0], path[-1]) for path in enumerate_paths(links)}
    components = defaultdict(set)
    for source, target in reachable_pairs & {pair[::-1] for pair in reachable_pairs}:
        components[source] |= {source, target}
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def expected_path_counts(links):
    paths = enumerate_paths(links)
    path_counts = Counter(path[-1] for path in paths)
    return [
        (node, len({path[0] for path in paths if path[-1] == node}), count)
        for node, count in path_counts.items()
    ]


def expected_follower_counts(links):
    return [row[:2] for row in expected_path_counts(links)]


EXPECTED = {
    "reach": expected_reach,
    "cycles": expected_cycles,
    "follower_counts": expected_follower_counts,
    "path_counts": expected_path_counts,
}


def with_unit_weights(links):
    return [(source, target, 1) for source, target, *_ in links]


@pytest.mark.parametrize("name", EXPECTED)
def test_kernel_matches_brute_force(name):
    for links in [[], *random_graphs(2_000, nodes=7, most_links=12)]:
        input_links = links if name == "reach" else with_unit_weights(links)
        assert to_multiset(getattr(graph_kernels, name)(input_links)) == to_multiset(
            EXPECTED[name](links)
        ), links


def add_chains_and_trees(links, rng):
    """Return a copy of the graph with some edges subdivided into chains and random trees attached."""
    unused_ids = iter(rng.sample(range(-99, 0), 99))
    expanded_links = []
    for source, target, origin in links:
        path = [source, *islice(unused_ids, rng.choice([0, 0, 1, 2, 4])), target]
        expanded_links += [(*link, origin) for link in pairwise(path)]
    for _ in range(rng.randrange(5)):
        expanded_links.append((next(unused_ids), rng.choice(expanded_links)[0], None))
    return expanded_links


def build_graphs(spark, graphs, task_limit):
    rows = [
        (graph_id, *link) for graph_id, links in enumerate(graphs) for link in links
    ]
    links_df = spark.createDataFrame(
        rows, "number int, source bigint, target bigint, origin bigint"
    )
    return Graphs.of(links_df, ["number"], task_limit)


@pytest.fixture(scope="module")
def by_every_route(request, spark):
    rng = random.Random(3)
    expanded_graphs = [
        add_chains_and_trees(links, rng)
        for links in random_graphs(200, nodes=3, most_links=4)
    ]
    graphs = [*random_graphs(30, nodes=5, most_links=10), *expanded_graphs]
    spark_graphs = build_graphs(spark, graphs, task_limit=3)

    def assert_matches_brute_force(name):
        expected = [
            (graph_id, *row)
            for graph_id, links in enumerate(graphs)
            for row in EXPECTED[name](links)
        ]
        assert to_multiset(getattr(spark_graphs, name)().collect()) == to_multiset(
            expected
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graph, "PIECES_WORTH_CONTRACTING", 1)
        return run_cases_concurrently(request, assert_matches_brute_force)


@pytest.mark.parametrize("name", EXPECTED)
def test_large_graphs_match_brute_force_via_contraction_or_joins(by_every_route, name):
    by_every_route[name].result()


def test_kernels_handle_chain_and_cycle_at_task_limit():
    chain = [(node, node + 1, 1) for node in range(TASK_LIMIT)]
    assert max(graph_kernels.path_counts(chain)) == (TASK_LIMIT,) * 3
    cycle = [*chain, (TASK_LIMIT, 0, 1)]
    assert (7, 0, TASK_LIMIT + 1) in graph_kernels.cycles(cycle)
    assert (7, TASK_LIMIT, TASK_LIMIT) in graph_kernels.path_counts(cycle)


def test_path_counts_fall_back_when_kernel_exceeds_walk_limit(spark):
    complete_graph = with_unit_weights(permutations(range(7), 2))
    assert list(graph_kernels.path_counts(complete_graph, most_walks=420)) == [
        (None, None, None)
    ]
    counts_df = build_graphs(spark, [complete_graph], task_limit=42).path_counts()
    assert to_multiset(counts_df.collect()) == to_multiset(
        (0, *row) for row in expected_path_counts(complete_graph)
    )


def test_graph_with_many_origins_is_classified_as_large(spark):
    chain = [(node, node + 1, node) for node in range(3_000)]
    assert build_graphs(spark, [chain], TASK_LIMIT).small.isEmpty()
    assert build_graphs(spark, [with_unit_weights(chain)], TASK_LIMIT).large is None


def test_join_based_reachability_matches_brute_force(spark):
    graphs = random_graphs(60, nodes=5, most_links=10)
    reachable_df = graph_joins.reach(build_graphs(spark, graphs, TASK_LIMIT).small)
    expected = [
        (graph_id, *row)
        for graph_id, links in enumerate(graphs)
        for row in expected_reach(links)
    ]
    assert to_multiset(
        reachable_df.select("graph.*", "origin", "node", "distance").collect()
    ) == to_multiset(expected)


def test_diamond_chain_path_counts_are_exact_up_to_38_digits(spark):
    links = [
        link
        for top in range(0, 390, 3)
        for side in (top + 1, top + 2)
        for link in ((top, side), (side, top + 3))
    ]
    counts_df = (
        build_graphs(spark, [with_unit_weights(links)], TASK_LIMIT)
        .path_counts()
        .where("node % 3 = 0")
    )
    expected_counts = {
        3 * num_diamonds: 2 ** (num_diamonds + 2) - 4 for num_diamonds in range(1, 131)
    }
    assert to_multiset(counts_df.collect()) == to_multiset(
        (0, node, node, count if count < 10**38 else None)
        for node, count in expected_counts.items()
    )
