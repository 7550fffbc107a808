"""Contract large graphs by pointer jumping, preserving their cycles, follower counts and path counts.

A node belongs to a *tree* if neither it nor any upstream node has more than one outgoing edge. Each tree is collapsed
into the weight of the node it attaches to. Among the remaining nodes, a sequence with in-degree and out-degree 1 is a
*chain*, and is reduced to its first and last node. Counts along a chain are linear in the cumulative weight, so they
can be interpolated from its endpoints. Each pass doubles the edges spanned, and none enumerates node pairs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.graph_tasks import NODE_KEY, PATH_COUNT_TYPE
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_iteration


def _run_pointer_jumping(
    nodes: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until every ``jump`` pointer is null or the jumps are long enough to span any cycle."""
    nodes = checkpoint_iteration(nodes)
    max_graph_size = nodes.groupBy("graph").count().agg(F.max("count")).first()[0] or 0
    for _ in range(max_graph_size.bit_length()):
        if nodes.where("jump IS NOT NULL").isEmpty():
            break
        nodes = checkpoint_iteration(step(nodes))
    return nodes


def _propagate_forward(nodes: DataFrame) -> DataFrame:
    """Propagate each node's accumulated values to its ``jump`` target, then double the jump distance."""
    active = nodes.where("jump IS NOT NULL")
    next_jumps = active.join(
        active.selectExpr("graph", "node AS jump", "jump AS further"), ["graph", "jump"]
    )
    messages = nodes.selectExpr(
        "graph",
        "explode(array_compact(array(node, jump))) AS node",
        "size",
        "behind_fork",
    )
    updates = messages.unionByName(
        next_jumps.selectExpr(*NODE_KEY, "further AS jump"), allowMissingColumns=True
    )
    return updates.groupBy(NODE_KEY).agg(
        F.max("jump").alias("jump"),
        F.sum("size").alias("size"),
        F.bool_or("behind_fork").alias("behind_fork"),
    )


def _trees(edges: DataFrame) -> DataFrame:
    """Return the tree nodes with their subtree ``size``, which counts the node and everything upstream of it."""
    fork_flags = edges.groupBy("graph", "source").agg((F.count("*") > 1).alias("forks"))
    endpoints = join_aggregate(edges, fork_flags, ["graph", "source"]).selectExpr(
        "graph",
        "stack(2, source, if(forks, NULL, target), target, bigint(NULL)) AS (node, jump)",
        "forks",
    )
    nodes = endpoints.groupBy(NODE_KEY).agg(
        F.max("jump").alias("jump"), F.bool_or("forks").alias("behind_fork")
    )
    node_sizes = _run_pointer_jumping(
        nodes.withColumn("size", F.lit(1).cast("bigint")), _propagate_forward
    )
    cycle_nodes = (
        node_sizes.where("jump IS NOT NULL")
        .selectExpr("graph", "jump AS node")
        .distinct()
    )
    return (
        node_sizes.where("NOT behind_fork")
        .join(cycle_nodes, NODE_KEY, "anti")
        .select(*NODE_KEY, "size")
    )


def _jump_toward_head(nodes: DataFrame) -> DataFrame:
    """Double each node's backward jump toward its ``head``: the start of its chain, or a cycle's minimum node."""
    predecessors = nodes.selectExpr(
        "graph", "node AS jump", "struct(jump, span, head) AS earlier"
    )
    joined = nodes.where("jump IS NOT NULL").join(predecessors, ["graph", "jump"])
    candidate_head = F.col("earlier.head").withField(
        "passed", F.col("earlier.head.passed") + F.col("span")
    )
    span = (F.col("span") + F.col("earlier.span")).alias("span")
    updated = joined.select(
        *NODE_KEY, "earlier.jump", span, F.least("head", candidate_head).alias("head")
    )
    return nodes.where("jump IS NULL").unionByName(updated).hint("rebalance")


def _chains(edges: DataFrame) -> DataFrame:
    """Return the chain nodes with their chain's ``first`` and ``last`` node.

    ``passed`` is the cumulative weight before the node, and ``length`` is its value at the end of the chain.
    """
    endpoints = edges.selectExpr(
        "graph", "stack(2, source, bigint(NULL), weight, target, source, bigint(NULL))"
    )
    degrees = (
        endpoints.toDF("graph", "node", "previous", "weight")
        .groupBy(NODE_KEY)
        .agg(
            F.expr("count(previous) = 1 AND count(weight) = 1 AS is_plain"),
            F.max("previous").alias("previous"),
            F.max("weight").alias("span"),
        )
    )
    chain_nodes = degrees.where("is_plain")
    pointers = chain_nodes.join(
        chain_nodes.selectExpr("graph", "node AS previous", "node AS jump"),
        ["graph", "previous"],
        "left",
    )
    head_expr = (
        "struct(jump IS NOT NULL AS is_inner, node AS first, 0L AS passed) AS head"
    )
    ranked = _run_pointer_jumping(
        pointers.selectExpr(*NODE_KEY, "jump", "span", head_expr), _jump_toward_head
    )
    ranked = ranked.select(*NODE_KEY, "head.first", "head.passed")
    chain_tails = ranked.groupBy("graph", "first").agg(
        F.expr("max_by(node, passed) AS last"), F.expr("max(passed) AS length")
    )
    return join_aggregate(ranked, chain_tails, ["graph", "first"])


class Contraction:
    """Contracted graphs with edges in ``links``. ``cycles`` and ``counts`` expand results to the original graphs."""

    def __init__(self, edges: DataFrame) -> None:
        edges = edges.select("graph", "source", "target").where("source != target")
        self._trees = checkpoint_iteration(_trees(edges))
        sized_edges = edges.join(
            self._trees.withColumnRenamed("node", "source"), ["graph", "source"], "left"
        )
        endpoints = sized_edges.selectExpr(
            "graph",
            "stack(2, source, 0L, target, coalesce(size, 0L)) AS (node, hanging)",
        )
        weights = endpoints.groupBy(NODE_KEY).agg(
            (F.sum("hanging") + 1).alias("weight")
        )
        self._weights = checkpoint_iteration(
            weights.join(self._trees, NODE_KEY, "anti")
        )
        core_edges = checkpoint_iteration(
            edges.join(
                self._weights.withColumnRenamed("node", "source"), ["graph", "source"]
            )
        )
        self._chains = checkpoint_iteration(_chains(core_edges).where("passed > 0"))

        tagged_edges = core_edges.join(
            self._chains.withColumnRenamed("node", "source"),
            ["graph", "source"],
            "left",
        )
        retained_edges = tagged_edges.where(
            "source = coalesce(last, source)"
        ).withColumn("weight", F.coalesce("length", "weight"))
        shortcuts = self._chains.selectExpr("graph", "node AS target", "last AS far")
        self.links = retained_edges.join(
            shortcuts, ["graph", "target"], "left"
        ).selectExpr("graph", "source", "coalesce(far, target) AS target", "weight")

    def cycles(self, contracted_cycles: DataFrame) -> DataFrame:
        """Expand cycles to include contracted nodes. A chain is either entirely on a cycle or not on it at all."""
        labels = contracted_cycles.select(*NODE_KEY, F.col("cycle_id").alias("label"))
        interior = self._chains.where("node != last").join(
            labels.withColumnRenamed("node", "first"), ["graph", "first"]
        )
        members = labels.unionByName(interior.select(labels.columns))
        components = members.groupBy("graph", "label").agg(
            F.min("node").alias("cycle_id"), F.count("*").alias("cycle_size")
        )
        return join_aggregate(members, components, ["graph", "label"]).drop("label")

    def counts(self, contracted_counts: DataFrame) -> DataFrame:
        """Expand counts to the original graphs, adding back the nodes collapsed into each node's own weight.

        A count that overflows becomes null. If only one end of a chain overflows, the interior counts are unknown
        and their rows have a null ``node``.
        """
        count_cols = contracted_counts.drop(*NODE_KEY).columns
        weighted_nodes = self._weights.join(self._chains, NODE_KEY, "left").where(
            "node = coalesce(last, node)"
        )
        collapsed_count = F.coalesce("length", "weight") - 1
        joined = weighted_nodes.join(
            contracted_counts.withColumn("is_reached", F.lit(True)), NODE_KEY, "left"
        )
        totals = (
            F.when(F.col("is_reached"), F.try_add(name, collapsed_count))
            .otherwise(collapsed_count)
            .alias(name)
            for name in count_cols
        )
        core_counts = checkpoint_iteration(joined.select(*NODE_KEY, *totals))

        def get_counts_at(end: str) -> DataFrame:
            return core_counts.select(
                "graph",
                F.col("node").alias(end),
                F.struct(*count_cols).alias(f"at_{end}"),
            )

        def interpolate(name: str) -> Column:
            first, last = (
                F.col(f"{end}.{name}").cast(PATH_COUNT_TYPE)
                for end in ("at_first", "at_last")
            )
            slope = F.try_divide(last - first, "length").cast(PATH_COUNT_TYPE)
            return (first + slope * F.col("passed")).cast(
                core_counts.schema[name].dataType
            )

        is_known = F.isnotnull(interpolate(count_cols[-1])) | F.isnull(
            F.expr(f"nvl(at_first.{count_cols[-1]}, at_last.{count_cols[-1]})")
        )
        interior = self._chains.where("node != last")
        interior = interior.join(get_counts_at("first"), ["graph", "first"]).join(
            get_counts_at("last"), ["graph", "last"]
        )
        interior = interior.withColumns(
            {
                "node": F.when(is_known, F.col("node")),
                **{name: interpolate(name) for name in count_cols},
            }
        )
        tree_counts = self._trees.select(
            *NODE_KEY, *((F.col("size") - 1).alias(name) for name in count_cols)
        )
        return (
            core_counts.union(interior.select(core_counts.columns))
            .union(tree_counts)
            .where("followers > 0")
        )
