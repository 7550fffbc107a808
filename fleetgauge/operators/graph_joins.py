"""Join-based traversal of graphs with too many origins, or cycles too complex, for a single task."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.graph_tasks import NODE_KEY
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.workspace import checkpoint_iteration


def _merge_consecutive_edges(edges: DataFrame) -> DataFrame:
    """Merge pairs of edges whose middle node has in-degree or out-degree 1, so that the edge count never multiplies."""
    endpoints = edges.selectExpr(
        "graph", "stack(2, node, true, target, false) AS (node, leaves)"
    )
    mergeable_nodes = (
        endpoints.groupBy(NODE_KEY)
        .agg(F.expr("least(count_if(leaves), count_if(NOT leaves)) AS ways"))
        .where("ways = 1")
    )
    next_edges = edges.join(mergeable_nodes, NODE_KEY, "semi").selectExpr(
        "graph", "node AS target", "target AS far", "length AS more"
    )
    joined = edges.join(next_edges, ["graph", "target"]).where("node != far")
    return joined.groupBy(*NODE_KEY, F.col("far").alias("target")).agg(
        F.expr("min(length + more) AS length")
    )


def reach(links: DataFrame) -> DataFrame:
    """Compute the shortest distance from each origin to every node it reaches.

    Each pass follows both the edges and shortcuts that double in length, so a chain of n edges takes log n passes.
    """
    direct_edges = checkpoint_iteration(
        links.selectExpr("graph", "source AS node", "target", "1L AS length").distinct()
    )
    max_doublings = direct_edges.count().bit_length()
    start_edges = links.where("origin IS NOT NULL")
    visited = start_edges.selectExpr(
        "graph", "origin", "target AS node", "1L AS distance", "true AS is_new"
    ).distinct()
    shortcuts, doublings = direct_edges, 0

    def extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
        joined = paths.join(edges, NODE_KEY)
        return joined.selectExpr(
            "graph",
            "origin",
            "target AS node",
            "distance + length AS distance",
            "true AS is_new",
        )

    def relax_edges() -> DataFrame:
        previous = visited.withColumn("is_new", F.lit(False))
        candidates = previous.unionByName(
            extend_paths(visited.where("is_new"), direct_edges)
        ).unionByName(extend_paths(visited, shortcuts))
        is_improved = F.expr(
            "NOT min(distance) <=> min(if(is_new, NULL, distance)) AS is_new"
        )
        return checkpoint_iteration(
            candidates.groupBy("graph", "origin", "node").agg(
                F.min("distance").alias("distance"), is_improved
            )
        )

    while True:
        visited, shortcuts = run_concurrently(
            links.sparkSession,
            relax_edges,
            lambda: checkpoint_iteration(_merge_consecutive_edges(shortcuts)),
        )
        if visited.where("is_new").isEmpty():
            return visited.selectExpr(
                "graph", "origin", "node", "int(distance) AS distance"
            )
        doublings += 1
        if doublings == max_doublings:
            shortcuts, doublings = direct_edges, 0


def sum_paths() -> Column:
    """Sum ``paths``, where null means overflow. Return null if any input is null or the sum overflows."""
    return F.expr("if(bool_or(paths IS NULL), NULL, try_sum(paths)) AS paths")


def count_paths_in_cycles(nodes: DataFrame) -> DataFrame:
    """Count paths like ``graph_kernels.paths_onward``, for blocks that each hold one cycle too complex for a task.

    Paths are aggregated and partitioned by their last node and their set of visited nodes.
    """
    nodes = checkpoint_iteration(nodes)
    # An overflowed count that enters a cycle propagates to all of its nodes.
    overflow_blocks = nodes.where("paths IS NULL").select("graph", "block").distinct()
    partial_counts = [
        nodes.select(*NODE_KEY, "paths"),
        nodes.join(overflow_blocks, overflow_blocks.columns).selectExpr(
            *NODE_KEY, "NULL AS paths"
        ),
    ]
    edges = nodes.selectExpr(*NODE_KEY, "explode(ways) AS (target, ways)")
    start_nodes = nodes.join(overflow_blocks, overflow_blocks.columns, "anti")
    frontier = start_nodes.selectExpr(
        *NODE_KEY, "array(node) AS visited", "try_add(paths, weight) AS paths"
    )
    while not frontier.isEmpty():
        extended_paths = frontier.join(edges, NODE_KEY).where(
            "NOT array_contains(visited, target)"
        )
        extended_paths = extended_paths.selectExpr(
            "graph",
            "target AS node",
            "sort_array(array_append(visited, target)) AS visited",
            "try_multiply(paths, ways) AS paths",
        )
        frontier = checkpoint_iteration(
            extended_paths.groupBy(*NODE_KEY, "visited").agg(sum_paths())
        )
        partial_counts.append(frontier.drop("visited"))
    totals = (
        reduce(DataFrame.unionByName, partial_counts).groupBy(NODE_KEY).agg(sum_paths())
    )
    return nodes.select(*NODE_KEY, "weight").join(totals, NODE_KEY)
