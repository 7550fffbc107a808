"""Find and topologically sort the strongly connected components of graphs too large for a single task.

Nodes with no incoming or no outgoing edges are trimmed. Each remaining node is hashed and given two labels: the minimum
hash of the nodes that reach it (forward) and of the nodes it reaches (backward). Nodes on the same cycle share both
labels, so the labels partition the graph into subgraphs with no cycles between them. A subgraph whose two labels are
equal is a single component, regardless of size. Other subgraphs are solved in one task if they fit, and split again
otherwise. Along an edge, the forward label never increases and the backward label never decreases, which orders the
subgraphs. This is a multi-pivot variant of Fleischer, Hendrickson and Pinar (2000).
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import graph_kernels
from fleetgauge.operators.graph_regions import partition_edges, propagate_min_values
from fleetgauge.operators.graph_tasks import NODE_KEY, apply_kernel_to_groups
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_iteration

SUBGRAPH_KEY = ["graph", "place"]


def _propagate_labels(links: DataFrame, nodes: DataFrame, seed: int) -> DataFrame:
    """Propagate both labels in the same passes, using a reversed copy of the graph for the ``backward`` label."""

    def explode_directions(df: DataFrame, *columns: Column | str) -> DataFrame:
        exploded = df.withColumn("is_forward", F.explode(F.lit([True, False])))
        return exploded.select(F.struct("graph", "is_forward").alias("graph"), *columns)

    endpoints = F.expr("if(is_forward, source, target) AS source"), F.expr(
        "if(is_forward, target, source) AS target"
    )
    # This hash is one-to-one on longs, so node hashes cannot collide.
    node_hash = F.xxhash64(F.lit(seed), "node").alias("value")
    initial_labels = explode_directions(
        nodes, F.expr("0L AS origin"), "node", node_hash
    )
    labels = propagate_min_values(
        explode_directions(links, "region", *endpoints), initial_labels, step=0
    ).select("graph.*", "node", "value")
    return labels.groupBy(NODE_KEY).agg(
        F.expr("min(value) FILTER (WHERE is_forward) AS forward"),
        F.expr("min(value) FILTER (WHERE NOT is_forward) AS backward"),
    )


def _edges_within_subgraphs(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges whose endpoints share a ``place`` in ``nodes``, tagged with that ``place``."""
    tagged_edges = links.drop("place").join(
        nodes.selectExpr(*SUBGRAPH_KEY, "node AS source"), ["graph", "source"]
    )
    return tagged_edges.join(
        nodes.selectExpr(*SUBGRAPH_KEY, "node AS target"),
        [*SUBGRAPH_KEY, "target"],
        "semi",
    )


def _split_subgraphs(links: DataFrame, seed: int) -> DataFrame:
    """Extend each node's ``place`` to identify its new subgraph, and flag known components with ``is_component``."""
    endpoints = links.selectExpr(
        *SUBGRAPH_KEY, "stack(2, source, -1L, target, 1L) AS (node, end)"
    )
    # The side is negative with no incoming edges and positive with no outgoing edges, so those nodes sort first and last.
    sides = checkpoint_iteration(
        endpoints.groupBy(*SUBGRAPH_KEY, "node").agg(
            F.expr("min(end) + max(end) AS side")
        )
    )
    untrimmed = sides.where("side = 0")
    return sides.join(
        _propagate_labels(
            checkpoint_iteration(_edges_within_subgraphs(links, untrimmed)),
            untrimmed,
            seed,
        ),
        NODE_KEY,
        "left",
    ).selectExpr(
        *NODE_KEY,
        "concat(place, array(side, ~coalesce(forward, 0L), coalesce(backward, 0L))) AS place",
        "coalesce(forward = backward, false) AS is_component",
    )


def condensation(links: DataFrame, task_limit: int) -> DataFrame:
    """Assign each node in ``links`` a ``place``: an array that identifies its component and sorts topologically."""
    links = partition_edges(links, task_limit).withColumn(
        "place", F.array().cast("array<bigint>")
    )
    resolved_dfs = []
    for seed in count():
        nodes = checkpoint_iteration(_split_subgraphs(links, seed))
        internal_edges = _edges_within_subgraphs(links, nodes.where("NOT is_component"))
        sizes = internal_edges.groupBy(SUBGRAPH_KEY).agg(
            (F.count("*") <= task_limit).alias("fits")
        )
        internal_edges = checkpoint_iteration(
            join_aggregate(internal_edges, sizes, SUBGRAPH_KEY)
        )
        output_schema = "node bigint, rank bigint"
        ranks = apply_kernel_to_groups(
            internal_edges.where("fits"),
            graph_kernels.component_ranks,
            ["source", "target"],
            output_schema,
            SUBGRAPH_KEY,
        )
        links = internal_edges.where("NOT fits").drop("fits")

        unresolved_nodes = links.selectExpr(
            "graph", "explode(array(source, target)) AS node"
        ).distinct()
        ranked = nodes.join(unresolved_nodes, NODE_KEY, "anti").join(
            ranks.drop("place"), NODE_KEY, "left"
        )
        suffix = "CASE WHEN is_component THEN array() WHEN rank IS NULL THEN array(-1L, node) ELSE array(rank) END"
        resolved_dfs.append(
            ranked.selectExpr(*NODE_KEY, f"concat(place, {suffix}) AS place")
        )
        if links.isEmpty():
            return checkpoint_iteration(reduce(DataFrame.unionByName, resolved_dfs))


def cycles(links: DataFrame, task_limit: int) -> DataFrame:
    nodes = condensation(links, task_limit)
    components = nodes.groupBy(SUBGRAPH_KEY).agg(
        F.min("node").alias("cycle_id"), F.count("*").alias("cycle_size")
    )
    return join_aggregate(nodes, components.where("cycle_size > 1"), SUBGRAPH_KEY).drop(
        "place"
    )
