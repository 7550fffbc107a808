"""Balanced label propagation (after Ugander and Backstrom, 2013): evenly weighted shards with a small edge cut.

Nodes start from a balanced assignment. Each pass joins every node to its neighbours' shards and proposes a move to the
shard with the highest total edge strength. Move requests are aggregated into buckets, which are approved as far as
shard capacity allows. Only these aggregates are collected to the driver; their number depends only on the shard count.
"""

import heapq
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetgauge.llm.expressions import create_literal_df
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_iteration

LOG = logging.getLogger(__name__)

BUCKETS_PER_SHARD = 256
# Move requests are prioritized by gain per unit weight, on a log scale with a factor of 16 between levels.
PRIORITY_LEVELS = 8
MAX_SHARDS = 256


@dataclass(frozen=True)
class BalanceConfig:
    """Partitioning settings.

    Moves keep a shard's relative deviation from the mean weight within ``slack``, or its prior deviation if larger.
    """

    shards: int = 16
    slack: float = 0.01
    passes: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS or self.slack < 0:
            raise ValueError(
                f"There must be 1 to {MAX_SHARDS} shards, and the slack must not be negative."
            )


def _assign_initial_shards(
    nodes: DataFrame, n_shards: int
) -> tuple[DataFrame, list[int]]:
    """Hash nodes into buckets, isolating heavy nodes, and assign buckets heaviest first to the least loaded shard."""
    n_buckets = BUCKETS_PER_SHARD * n_shards
    total_weight = nodes.agg(F.sum("weight")).first()[0] or 0
    bucket = F.when(
        F.col("weight") > total_weight / n_buckets, F.col("node")
    ).otherwise(F.pmod(F.xxhash64("node"), F.lit(n_buckets)))
    bucketed = nodes.withColumn("lot", bucket)
    load_heap = [(0, shard) for shard in range(n_shards)]
    bucket_shards = []
    bucket_weights = (
        bucketed.groupBy("lot")
        .agg(F.sum("weight").alias("weight"))
        .select("weight", "lot")
        .collect()
    )
    for weight, bucket_id in sorted(bucket_weights, reverse=True):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + weight, shard))
        bucket_shards.append((bucket_id, shard))
    assignments = bucketed.join(
        F.broadcast(
            create_literal_df(nodes.sparkSession, bucket_shards, "lot long, shard int")
        ),
        "lot",
    )
    return assignments.drop("lot"), [
        load for load, _ in sorted(load_heap, key=lambda entry: entry[1])
    ]


def _is_move_allowed(
    source: Column, best: Column, n_shards: int, iteration: int
) -> Column:
    """Check whether this pass allows a move. Allowing all moves at once would make neighbours swap shards or oscillate.

    On even passes, nodes only move towards a higher-degree neighbour, so hubs stay and attract their neighbours. On odd
    passes, any node may move, but only in one direction between each pair of shards.
    """
    if iteration % 2 == 0:
        return best["has_senior"]
    doubled_distance = 2 * F.pmod(best["target"] - source, F.lit(n_shards))
    is_forward = (doubled_distance < n_shards) | (
        (doubled_distance == n_shards) & (source < best["target"])
    )
    return is_forward == (iteration % 4 == 1)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with ``is_senior`` set if the neighbour ranks higher by degree, then by ID."""
    stack_expr = "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    edges = checkpoint_iteration(
        edges.where("node != neighbour").selectExpr(stack_expr, "strength")
    )
    degrees = edges.groupBy("node").count()
    with_node_degree = join_aggregate(edges, degrees.toDF("node", "own"), ["node"])
    with_degrees = join_aggregate(
        with_node_degree, degrees.toDF("neighbour", "theirs"), ["neighbour"]
    )
    return checkpoint_iteration(
        with_degrees.selectExpr(
            *edges.columns, "array(theirs, neighbour) > array(own, node) AS is_senior"
        )
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, n_shards: int, iteration: int
) -> DataFrame:
    """Return assignments with whether each node ``gains`` by moving and, if this pass allows, its move ``request``."""
    neighbours = edges.join(
        assignments.selectExpr("node AS neighbour", "shard AS target"), "neighbour"
    )
    affinity = F.struct(
        F.sum("strength").alias("pull"),
        F.bool_or("is_senior").alias("has_senior"),
        "target",
    )
    affinities = neighbours.groupBy("node", "target").agg(affinity.alias("pull"))
    with_affinities = assignments.join(
        affinities.groupBy("node").agg(F.collect_list("pull").alias("pulls")), "node"
    )
    source = F.col("shard")
    current_affinity = F.get(
        F.filter("pulls", lambda entry: entry["target"] == source), 0
    )["pull"]
    best = F.array_max("pulls")
    gain = best["pull"] - F.coalesce(current_affinity, F.lit(0))
    priority = F.floor(F.log(16.0, gain / F.col("weight"))) + PRIORITY_LEVELS // 2
    request = F.struct(
        source.alias("source"),
        best["target"].alias("target"),
        F.least(F.greatest(priority, F.lit(0)), F.lit(PRIORITY_LEVELS - 1)).alias(
            "urgency"
        ),
        F.pmod(
            F.xxhash64("node", F.lit(iteration)), F.lit(MAX_SHARDS // n_shards)
        ).alias("lot"),
    )
    should_move = (gain > 0) & _is_move_allowed(source, best, n_shards, iteration)
    return with_affinities.select(
        "node",
        "weight",
        "shard",
        F.when(should_move, request).alias("request"),
        (gain > 0).alias("gains"),
    )


def approve_moves(
    buckets: list[tuple[Row, int]], loads: list[int], slack: float
) -> tuple[list[Row], list[int]]:
    """Approve all requests, then roll back the lowest-priority ones for any shard whose load is out of bounds.

    This lets moves in opposite directions offset each other. Returns the approved requests and the updated loads.
    """
    mean_load = sum(loads) / len(loads)
    limits = [
        (min(load, mean_load * (1 - slack)), max(load, mean_load * (1 + slack)))
        for load in loads
    ]
    loads, approved = list(loads), {}
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    for request, weight in sorted(
        buckets,
        key=lambda bucket: (bucket[0].urgency, bucket[0].lot, bucket[0]),
        reverse=True,
    ):
        approved[request] = weight
        incoming[request.target].append(request)
        outgoing[request.source].append(request)
        loads[request.target] += weight
        loads[request.source] -= weight
    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        min_load, max_load = limits[shard]
        while not min_load <= loads[shard] <= max_load:
            request = (incoming if loads[shard] > max_load else outgoing)[shard].pop()
            weight = approved.pop(request, 0)
            loads[request.target] -= weight
            loads[request.source] += weight
            pending_shards += [request.source, request.target]
    return list(approved), loads


def propagate_labels(
    nodes: DataFrame, edges: DataFrame, config: BalanceConfig = BalanceConfig()
) -> DataFrame:
    """Assign each node to a ``shard``.

    ``nodes`` has a unique ``node`` and a positive integer ``weight``. ``edges`` has ``node``, ``neighbour`` and an
    integer ``strength``. Edges are undirected, duplicates are summed, and self-loops and dangling edges are ignored.
    A node stays in its shard if another only ties with it on edge strength. Ties among others go to the highest ID.

    Iteration stops early once no node would gain by moving. Convergence is logged; otherwise a warning reports how many
    nodes could still gain at the start of the last pass.
    """
    nodes = checkpoint_iteration(nodes.select("node", "weight"))
    edges = _symmetrize_edges(edges)
    initial_assignments, loads = _assign_initial_shards(nodes, config.shards)
    assignments = initial_assignments
    for iteration in range(config.passes):
        proposals = checkpoint_iteration(
            _propose_moves(assignments, edges, config.shards, iteration)
        )
        buckets = (
            proposals.where("gains")
            .groupBy("request")
            .agg(F.sum("weight"), F.count("*").alias("nodes"))
            .collect()
        )
        if not buckets:
            LOG.info("The shards settled after %d passes.", iteration)
            break
        if iteration == config.passes - 1:
            n_unconverged = sum(bucket.nodes for bucket in buckets)
            LOG.warning(
                "The shards had not settled by pass %d: %d nodes would gain by moving.",
                iteration + 1,
                n_unconverged,
            )
        requests, loads = approve_moves(
            [bucket[:2] for bucket in buckets if bucket.request], loads, config.slack
        )
        approved = create_literal_df(
            nodes.sparkSession,
            requests,
            "source int, target int, urgency long, lot long",
        )
        with_targets = proposals.join(
            F.broadcast(approved.select(F.struct("*").alias("request"), "target")),
            "request",
            "left",
        )
        assignments = with_targets.select(
            "node", "weight", F.coalesce("target", "shard").alias("shard")
        )
    final_assignments = initial_assignments.join(
        assignments.select("node", F.col("shard").alias("moved_to")), "node", "left"
    )
    return final_assignments.select(
        "node", F.coalesce("moved_to", "shard").alias("shard")
    )
