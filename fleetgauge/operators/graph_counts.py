"""Count followers and paths in graphs too large for a single task. See ``graph`` for the definitions.

Components are sorted topologically and partitioned into task-sized blocks. Each task solves its block to any depth,
and joins propagate the results to downstream blocks. Independent blocks are processed in the same pass.

Follower sets are stored as bitmaps with one bit per node, which avoids a row per node pair. Bitmaps are split into
stripes, and each stripe of a block runs in its own task. Paths are propagated as counts, which are null on overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import integer_divide
from fleetgauge.operators import graph_joins, graph_kernels
from fleetgauge.operators.graph_components import SUBGRAPH_KEY, condensation
from fleetgauge.operators.graph_kernels import COUNTLESS, TANGLED, WALKS_PER_LINK
from fleetgauge.operators.graph_tasks import (
    NODE_KEY,
    PATH_COUNT_TYPE,
    apply_kernel_to_blocks,
    apply_kernel_to_groups,
)
from fleetgauge.operators.skew import join_aggregate, with_preceding_sums
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.workspace import checkpoint_iteration

# The bitmap size supported by Spark's bitmap_or_agg.
STRIPE_BITS = 32_768
# Classifying a cycle takes linear memory, so a task may handle this multiple of its usual edge limit.
SURVEY_FACTOR = 25

_BLOCK = ["graph", "block"]


@dataclass
class _BlockStage:
    """A range of blocks solved in one pass. ``needs`` is the earliest block that they depend on."""

    first: int
    last: int
    needs: int


def _plan_stages(nodes: DataFrame, cross_block_edges: DataFrame) -> list[_BlockStage]:
    """Group blocks into stages. Collects one row per block number, across all graphs, to the driver."""
    dependencies = nodes.select("block").unionByName(
        cross_block_edges.select("block", "from_block"), allowMissingColumns=True
    )
    dependency_ranges = dependencies.groupBy("block").agg(
        F.expr("least(min(from_block), block)"), F.expr("nvl(max(from_block), -1)")
    )
    stages = []
    for block, earliest, latest in sorted(dependency_ranges.collect()):
        if not stages or latest >= stages[-1].first:
            stages.append(_BlockStage(block, block, earliest))
        stages[-1].last, stages[-1].needs = block, min(stages[-1].needs, earliest)
    return stages


def _solve_blocks_in_order(
    nodes: DataFrame,
    steps: DataFrame,
    solve: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Solve the blocks in topological order and union the results.

    ``solve`` receives one stage's nodes, each with its intra-block edges (``ways``) and a flag for edges to later blocks
    (``hands_on``). It also receives the stage's incoming edges, if any, joined with the results for their source nodes.
    """
    nodes = checkpoint_iteration(nodes)
    edges = steps.join(
        nodes.selectExpr("graph", "node AS source", "block AS from_block"),
        ["graph", "source"],
    )
    edges = checkpoint_iteration(
        edges.withColumnRenamed("target", "node").join(
            nodes.select(*NODE_KEY, "block"), NODE_KEY
        )
    )
    is_cross_block = F.col("from_block") != F.col("block")
    adjacency = edges.groupBy("graph", "source").agg(
        F.map_from_entries(
            F.collect_list(F.when(~is_cross_block, F.struct("node", "ways")))
        ).alias("ways"),
        F.bool_or(is_cross_block).alias("hands_on"),
    )
    nodes = checkpoint_iteration(
        nodes.join(adjacency.withColumnRenamed("source", "node"), NODE_KEY, "left")
    )

    stage_results = {}
    for stage in _plan_stages(nodes, edges.where(is_cross_block)):
        is_in_stage = F.col("block").between(stage.first, stage.last)
        upstream_dfs = [
            df for last_block, df in stage_results.items() if last_block >= stage.needs
        ]
        entering = None
        if upstream_dfs:
            source_results = reduce(
                DataFrame.unionByName, upstream_dfs
            ).withColumnRenamed("node", "source")
            entering = edges.where(is_cross_block & is_in_stage).join(
                source_results, ["graph", "source"]
            )
        stage_results[stage.last] = checkpoint_iteration(
            solve(nodes.where(is_in_stage), entering).drop("block")
        )
    return reduce(DataFrame.unionByName, stage_results.values() or [solve(nodes, None)])


def _with_node_size(nodes: DataFrame, steps: DataFrame, task_limit: int) -> DataFrame:
    """Add each node's ``size``: its out-degree, capped at ``task_limit`` and at least 2 to allow for its bitmap."""
    degrees = steps.groupBy("graph", F.col("source").alias("node")).agg(
        F.count("*").alias("size")
    )
    return nodes.join(degrees, NODE_KEY, "left").withColumn(
        "size", F.expr(f"least(greatest(size, 2), {task_limit})")
    )


def _aggregate_upstream_nodes(
    nodes: DataFrame, entering: DataFrame | None
) -> DataFrame:
    """Compute follower bitmaps per block and stripe. Each node occupies ``weight`` bits, starting at its ID."""
    node_stripes = F.expr(
        f"explode(sequence(node div {STRIPE_BITS}, (node + weight - 1) div {STRIPE_BITS})) AS stripe"
    )
    stripes = nodes.select(*_BLOCK, node_stripes)
    if entering is None:
        striped_nodes = nodes.join(stripes.distinct(), _BLOCK).withColumn(
            "bitmap", F.lit(None).cast("binary")
        )
    else:
        stripes = stripes.unionByName(entering.select(stripes.columns))
        merged_bitmaps = entering.groupBy(*NODE_KEY, "stripe").agg(
            F.bitmap_or_agg("bitmap").alias("bitmap")
        )
        striped_nodes = nodes.join(stripes.distinct(), _BLOCK).join(
            merged_bitmaps, [*NODE_KEY, "stripe"], "left"
        )
    return apply_kernel_to_blocks(
        striped_nodes.withColumn(
            "first_bit", F.col("node") - F.col("stripe") * STRIPE_BITS
        ),
        partial(graph_kernels.follower_bitmaps, width=STRIPE_BITS),
        ["node", "first_bit", "weight", "ways", "hands_on", "bitmap"],
        "node bigint, bits bigint, bitmap binary",
        [*_BLOCK, "stripe"],
    )


def _aggregate_path_counts(
    nodes: DataFrame, entering: DataFrame | None, has_tangles: bool
) -> DataFrame:
    incoming_paths = nodes.select(
        *NODE_KEY, F.lit(0).cast(PATH_COUNT_TYPE).alias("paths")
    )
    if entering is not None:
        incoming_paths = incoming_paths.unionByName(
            entering.selectExpr(
                *NODE_KEY, "try_multiply(try_add(paths, weight), ways) AS paths"
            )
        )
    nodes = nodes.join(
        incoming_paths.groupBy(NODE_KEY).agg(graph_joins.sum_paths()), NODE_KEY
    )
    is_complex = F.col("kind").eqNullSafe(TANGLED)
    input_cols = ["node", "weight", "paths", "ways"]
    output_schema = f"node bigint, weight bigint, paths {PATH_COUNT_TYPE}"
    result = apply_kernel_to_blocks(
        nodes.where(~is_complex),
        graph_kernels.paths_onward,
        input_cols,
        output_schema,
        _BLOCK,
    ).drop("block")
    return (
        result.unionByName(graph_joins.count_paths_in_cycles(nodes.where(is_complex)))
        if has_tangles
        else result
    )


class _CondensedGraph:
    """A graph decomposed into strongly connected components.

    ``nodes`` holds each node's component (``place``) and weight. ``steps`` holds the deduplicated edges, with the
    number of parallel edges in ``ways``.
    """

    def __init__(self, links: DataFrame, task_limit: int) -> None:
        self.task_limit = task_limit
        weights = links.selectExpr("graph", "source AS node", "weight").distinct()
        self.nodes = checkpoint_iteration(
            condensation(links, task_limit)
            .join(weights, NODE_KEY, "left")
            .fillna(1, ["weight"])
        )
        steps = (
            links.where("source != target")
            .groupBy("graph", "source", "target")
            .agg(F.count("*").alias("ways"))
        )
        steps = steps.join(
            self.nodes.selectExpr(*SUBGRAPH_KEY, "node AS source"), ["graph", "source"]
        )
        targets = self.nodes.selectExpr("graph", "node AS target", "place AS to_place")
        self.steps = checkpoint_iteration(steps.join(targets, ["graph", "target"]))

    def followers(self) -> DataFrame:
        """Count followers, treating each component as one node because its members share the same upstream set."""
        component_edges = self.steps.where("place != to_place").selectExpr(
            "graph", "place AS source", "to_place AS target"
        )
        component_edges = component_edges.distinct().withColumn("ways", F.lit(1))
        components = self.nodes.groupBy("graph", F.col("place").alias("node")).agg(
            F.sum("weight").alias("weight")
        )
        sized_components = checkpoint_iteration(
            _with_node_size(components, component_edges, self.task_limit)
        )
        offsets = checkpoint_iteration(
            with_preceding_sums(
                sized_components, ["graph"], ["node"], bit="weight", offset="size"
            )
        )
        for end in ("source", "target"):
            component_edges = component_edges.join(
                offsets.selectExpr("graph", f"node AS {end}", "bit"), ["graph", end]
            )
            component_edges = component_edges.withColumn(end, F.col("bit")).drop("bit")
        blocks = offsets.selectExpr(
            "graph", "bit AS node", "weight", f"offset div {self.task_limit} AS block"
        )

        stripes = _solve_blocks_in_order(
            blocks, component_edges, _aggregate_upstream_nodes
        )
        totals = stripes.groupBy("graph", F.col("node").alias("bit")).agg(
            F.sum("bits").alias("total")
        )
        totals = totals.join(offsets, ["graph", "bit"]).selectExpr(
            "graph", "node AS place", "total"
        )
        counts = join_aggregate(self.nodes, totals, SUBGRAPH_KEY).selectExpr(
            *NODE_KEY, "total - weight AS followers"
        )
        return counts.where("followers > 0")

    def _surveyed_cycles(self) -> DataFrame:
        """Return the classification (``kind``) and traversal cost (``walks``) of each cyclic component."""
        internal_edges = self.steps.where("place = to_place")
        sizes = internal_edges.groupBy(SUBGRAPH_KEY).count()
        eligible_edges = join_aggregate(
            internal_edges,
            sizes.where(F.col("count") <= SURVEY_FACTOR * self.task_limit),
            SUBGRAPH_KEY,
            "semi",
        )
        classify_cycle = partial(
            graph_kernels.survey_cycle, most_walks=WALKS_PER_LINK * self.task_limit
        )
        kinds = apply_kernel_to_groups(
            eligible_edges,
            classify_cycle,
            ["source", "target", "ways"],
            "kind string, walks bigint",
            SUBGRAPH_KEY,
        )
        return (
            sizes.select(SUBGRAPH_KEY)
            .join(kinds, SUBGRAPH_KEY, "left")
            .fillna({"kind": TANGLED, "walks": 0})
        )

    def paths(self) -> DataFrame:
        """Count the simple paths that end at each node.

        A cycle that one task can traverse stays within one block, and a more complex (``TANGLED``) one gets its own.
        A cycle whose path count is known to overflow (``COUNTLESS``) is not traversed. It is split into nodes with
        null weight, and the null propagates to all downstream counts.
        """
        limit = self.task_limit
        cycles = checkpoint_iteration(self._surveyed_cycles())
        is_overflow, is_complex = (
            F.col("kind").eqNullSafe(kind) for kind in (COUNTLESS, TANGLED)
        )
        steps = self.steps.join(cycles, SUBGRAPH_KEY, "left").where(
            ~is_overflow | (F.col("place") != F.col("to_place"))
        )
        steps = steps.select("graph", "source", "target", "ways")
        overflow_updates = {
            "place": F.when(
                is_overflow, F.array_append("place", F.col("node"))
            ).otherwise(F.col("place")),
            "weight": F.when(~is_overflow, F.col("weight")),
        }
        nodes = checkpoint_iteration(
            _with_node_size(
                self.nodes.join(cycles, SUBGRAPH_KEY, "left"), steps, limit
            ).withColumns(overflow_updates)
        )

        estimated_work = F.least(
            F.greatest(F.sum("size"), integer_divide(F.max("walks"), WALKS_PER_LINK)),
            F.lit(limit),
        )
        components = nodes.groupBy(*SUBGRAPH_KEY, "kind").agg(
            F.when(is_complex, 2 * limit).otherwise(estimated_work).alias("size")
        )
        offsets = with_preceding_sums(components, ["graph"], ["place"], offset="size")
        blocks = offsets.select(
            *SUBGRAPH_KEY,
            (integer_divide("offset", limit) + is_complex.cast("int")).alias("block"),
        )
        count_paths = partial(
            _aggregate_path_counts, has_tangles=not cycles.where(is_complex).isEmpty()
        )
        return _solve_blocks_in_order(
            join_aggregate(nodes, blocks, SUBGRAPH_KEY).drop("place"),
            steps,
            count_paths,
        ).select(*NODE_KEY, "paths")


def follower_counts(links: DataFrame, task_limit: int) -> DataFrame:
    return _CondensedGraph(links, task_limit).followers()


def path_counts(links: DataFrame, task_limit: int) -> DataFrame:
    condensed = _CondensedGraph(links, task_limit)
    followers, paths = run_concurrently(
        links.sparkSession, condensed.followers, condensed.paths
    )
    return followers.join(paths, NODE_KEY)
