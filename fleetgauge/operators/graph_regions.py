"""Propagate values region by region across a graph that is too large for a single task.

Edges are partitioned into task-sized regions so that most neighbours share a region. In each iteration a task fully
traverses its region, so a path costs one iteration per region boundary it crosses rather than one per edge.
Any partitioning gives the same result; a poor one only takes more iterations.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import graph_kernels
from fleetgauge.operators.graph_tasks import (
    NODE_KEY,
    apply_kernel_to_blocks,
    apply_kernel_to_groups,
)
from fleetgauge.operators.skew import join_aggregate, with_row_number
from fleetgauge.sources.workspace import checkpoint_iteration

# A node is a hub if its degree exceeds this multiple of the graph's average degree.
HUB_FACTOR = 16


def _to_undirected(links: DataFrame) -> DataFrame:
    edges = links.selectExpr(
        "graph", "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return checkpoint_iteration(edges.where("source != target").distinct())


def _filter_low_locality_graphs(links: DataFrame, task_limit: int) -> DataFrame:
    """Exclude graphs in which nearly every node has an edge to a nearby id, as when sessions queue in arrival order."""
    id_gap = F.abs(F.col("source").cast("double") - F.col("target"))
    nodes = links.groupBy("graph", "source").agg(
        (F.min(id_gap) <= task_limit**0.5).alias("is_near")
    )
    return links.join(
        nodes.groupBy("graph")
        .agg(F.expr("avg(int(is_near)) AS near"))
        .where("near < 0.99"),
        "graph",
    )


def _remove_hub_edges(edges: DataFrame) -> DataFrame:
    """Remove edges incident to hubs. Hubs connect otherwise distant nodes, so their edges do not indicate locality."""
    degrees = (
        edges.selectExpr("graph", "explode(array(source, target)) AS node")
        .groupBy(NODE_KEY)
        .count()
    )
    avg_degrees = degrees.groupBy("graph").agg(F.avg("count").alias("usual"))
    hubs = checkpoint_iteration(
        join_aggregate(degrees, avg_degrees, ["graph"])
        .where(f"count > {HUB_FACTOR} * usual")
        .select(NODE_KEY)
    )
    if hubs.isEmpty():
        return edges
    for endpoint in ("source", "target"):
        edges = edges.join(
            hubs.withColumnRenamed("node", endpoint), ["graph", endpoint], "anti"
        )
    return checkpoint_iteration(edges)


def _cluster_by_min_hash(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``cluster``: the id with the lowest hash among the node and its neighbours."""
    neighbours = edges.selectExpr(
        "graph", "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    candidates = neighbours.selectExpr(
        *NODE_KEY, "explode(array(node, neighbour)) AS cluster"
    )
    return candidates.groupBy(NODE_KEY).agg(
        F.min_by("cluster", F.xxhash64(F.lit(seed), "cluster")).alias("cluster")
    )


def _compute_locality_keys(links: DataFrame, task_limit: int) -> DataFrame:
    """Compute an ``address`` sort key that keeps neighbours together, for graphs whose node ids do not already.

    The graph is coarsened by repeated clustering until the edges between clusters fit in one task, which then orders
    the clusters. An address is a position in that order, followed by the nested cluster ids down to the node id.
    """
    edges = _remove_hub_edges(
        _to_undirected(_filter_low_locality_graphs(links, task_limit))
    )
    levels = []
    while (
        not edges.groupBy("graph").count().where(F.col("count") > task_limit).isEmpty()
    ):
        levels.append(checkpoint_iteration(_cluster_by_min_hash(edges, len(levels))))
        for endpoint in ("source", "target"):
            edges = edges.join(
                levels[-1].withColumnRenamed("node", endpoint), ["graph", endpoint]
            )
            edges = edges.withColumn(endpoint, F.col("cluster")).drop("cluster")
        edges = _to_undirected(edges)
    positions = apply_kernel_to_groups(
        edges,
        graph_kernels.line_up,
        ["source", "target"],
        "node bigint, position bigint",
    )
    locality_keys = positions.selectExpr(*NODE_KEY, "array(position) AS address")
    for level in reversed(levels):
        # A cluster that has merged with all its neighbours has no edges left, so it has no position in the order.
        members = level.join(
            locality_keys.withColumnRenamed("node", "cluster"),
            ["graph", "cluster"],
            "left",
        )
        locality_keys = members.selectExpr(
            *NODE_KEY,
            "array_append(coalesce(address, array(-1L, cluster)), node) AS address",
        )
    return locality_keys


def partition_edges(links: DataFrame, task_limit: int) -> DataFrame:
    """Deduplicate edges, drop self-loops, and assign each edge to a ``region`` of at most ``task_limit`` edges.

    A node's outgoing edges are assigned contiguously, so they fall in one region or in consecutively numbered regions.
    """
    links = links.select("graph", "source", "target").where("source != target")
    locality_keys = _compute_locality_keys(links, task_limit).withColumnRenamed(
        "node", "source"
    )
    keyed_edges = checkpoint_iteration(
        links.distinct().join(locality_keys, ["graph", "source"], "left")
    )
    ordered = with_row_number(
        keyed_edges, ["graph"], ["address", "source", "target"], as_type="bigint"
    )
    return checkpoint_iteration(
        ordered.selectExpr(
            "graph", "source", "target", f"(position - 1) div {task_limit} AS region"
        )
    )


def propagate_min_values(links: DataFrame, seeds: DataFrame, step: int) -> DataFrame:
    """Return the minimum ``value`` per ``origin`` and ``node``, propagating from the seeds and adding ``step`` per edge.

    ``links`` must come from ``partition_edges``, and ``seeds`` has the same columns as the result. A region is
    reprocessed only when another region finds a lower value for one of its nodes.
    """
    key = ["graph", "origin", "node"]
    links = links.withColumnRenamed("source", "node")
    region_ranges = links.groupBy(NODE_KEY).agg(
        F.min("region").alias("first"), F.max("region").alias("last")
    )
    values = checkpoint_iteration(
        seeds.join(region_ranges, NODE_KEY, "left").withColumn(
            "is_due", F.isnotnull("first")
        )
    )
    links = checkpoint_iteration(
        links.join(
            region_ranges.withColumnRenamed("node", "target"),
            ["graph", "target"],
            "left",
        )
    )
    while True:
        frontier = values.where("is_due").withColumn(
            "region", F.explode(F.sequence("first", "last"))
        )
        active_regions = frontier.agg(F.collect_set("region")).first()[0]
        if not active_regions:
            return values.select(*key, "value")
        reached = apply_kernel_to_blocks(
            links.where(F.col("region").isin(active_regions)).unionByName(
                frontier, allowMissingColumns=True
            ),
            partial(graph_kernels.least_values, step=step),
            ["node", "target", "first", "last", "origin", "value"],
            "origin bigint, node bigint, value bigint, first bigint, last bigint",
            ["graph", "region"],
        )
        candidates = reached.withColumn(
            "is_due", F.expr("coalesce(first != region OR last != region, false)")
        )
        merged = (
            values.withColumn("is_due", F.lit(False))
            .unionByName(candidates.drop("region"))
            .groupBy(key)
        )
        min_values = merged.agg(
            F.min(F.struct("value", "is_due", "first", "last")).alias("best")
        )
        values = checkpoint_iteration(min_values.select(*key, "best.*"))


def reach(links: DataFrame, task_limit: int) -> DataFrame:
    """Compute ``Graphs.reach`` for graphs with few enough origins that a task can traverse its region once per origin."""
    seeds = links.where("origin IS NOT NULL").selectExpr(
        "graph", "origin", "target AS node", "1L AS value"
    )
    reached = propagate_min_values(
        partition_edges(links, task_limit), seeds.distinct(), step=1
    )
    return reached.selectExpr("graph", "origin", "node", "int(value) AS distance")
