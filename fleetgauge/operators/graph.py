"""Traverse many independent directed graphs to any depth.

Blocking produces one graph per sample and role nesting one per database, so nearly all graphs are tiny. Each of these
is traversed within a single task, which costs one shuffle regardless of depth. A graph with too many edges, too many
traversals or overly complex cycles is partitioned into task-sized pieces instead: ``graph_regions`` computes
reachability, ``graph_components`` finds cycles, and ``graph_counts`` counts followers (upstream nodes) and paths. If
that would take too many partitions, trees and chains are first contracted in a logarithmic number of joins. All
strategies return the same rows.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators import (
    graph_components,
    graph_counts,
    graph_joins,
    graph_kernels,
    graph_regions,
)
from fleetgauge.operators.graph_contraction import Contraction
from fleetgauge.operators.graph_tasks import PATH_COUNT_TYPE, apply_kernel_to_groups
from fleetgauge.sources.workspace import checkpoint_frame

# Maximum edges per task. Exceeds a server's limit of 32,767 connections, but takes only a few megabytes.
TASK_LIMIT = 40_000
# Maximum traversals of that many edges per task. With more origins than this, the traversals are distributed.
WALKS_PER_TASK = 100
# Contraction takes about 40 passes. It pays off above this many partitions, each of which may cost a few passes.
PIECES_WORTH_CONTRACTING = 16

_WEIGHTED = ["source", "target", "weight"]


@dataclass(frozen=True)
class Graphs:
    """Checkpointed edges, split by graph size and reusable across traversals. Results start with the graph key."""

    small: DataFrame
    large: DataFrame | None
    task_limit: int
    most_pieces: float = 1

    @classmethod
    def of(
        cls, edges: DataFrame, scope: list[str], task_limit: int | None = None
    ) -> "Graphs":
        """Build from an edge list with the graph key columns in ``scope`` and bigint ``source`` and ``target``."""
        origin = F.col("origin") if "origin" in edges.columns else F.lit(None)
        new_columns = {
            "graph": F.struct(*scope),
            "origin": origin.cast("bigint"),
            "weight": F.lit(1).cast("bigint"),
        }
        return cls._measured(
            edges.withColumns(new_columns).drop(*scope), task_limit or TASK_LIMIT
        )

    @classmethod
    def _measured(cls, edges: DataFrame, task_limit: int) -> "Graphs":
        edges = checkpoint_frame(edges)
        max_origins = F.least(
            F.count("origin"), F.max("origin").cast("double") - F.min("origin") + 1
        )
        estimated_work = F.count("*") * F.greatest(
            max_origins / WALKS_PER_TASK, F.lit(1)
        )
        large = (
            edges.groupBy("graph")
            .agg(estimated_work.alias("work"))
            .where(F.col("work") > task_limit)
        )
        if large.isEmpty():
            return cls(edges, None, task_limit)
        large = checkpoint_frame(large)
        small = edges.join(large, "graph", "anti")
        max_work = large.agg(F.max("work")).first()[0]
        return cls(
            small,
            checkpoint_frame(edges.join(large, "graph", "semi")),
            task_limit,
            max_work / task_limit,
        )

    def where(self, condition: Column | str) -> "Graphs":
        """Filter the edges by a condition, which may reference any extra columns from the input."""
        large = None if self.large is None else self.large.where(condition)
        return replace(self, small=self.small.where(condition), large=large)

    def reach(self) -> DataFrame:
        """Return every ``node`` reachable from each ``origin``, with its shortest ``distance`` in edges.

        A traversal starts along each edge with a non-null ``origin`` and carries that label. Edges may share a label.
        """
        output_schema = "origin bigint, node bigint, distance int"
        result = apply_kernel_to_groups(
            self.small,
            graph_kernels.reach,
            ["source", "target", "origin"],
            output_schema,
        )
        if self.large is None:
            return _flatten_graph_key(result)
        origin_counts = self.large.groupBy("graph").agg(
            F.count_distinct("origin").alias("origins")
        )
        many_origin_graphs = checkpoint_frame(
            origin_counts.where(F.col("origins") > WALKS_PER_TASK)
        )
        strategies = {
            "semi": graph_joins.reach,
            "anti": partial(graph_regions.reach, task_limit=self.task_limit),
        }
        for join_type, traverse in strategies.items():
            if not (
                edges := self.large.join(many_origin_graphs, "graph", join_type)
            ).isEmpty():
                result = result.unionByName(traverse(edges))
        return _flatten_graph_key(result)

    def cycles(self) -> DataFrame:
        """Return each ``node`` in a strongly connected component of two or more nodes.

        Each row includes the component's minimum node ID and its size.
        """
        return _flatten_graph_key(self._contracted(Graphs._cycles, Contraction.cycles))

    def follower_counts(self) -> DataFrame:
        """Count the other nodes that can reach each ``node`` (``followers``), omitting nodes that have none."""
        return _flatten_graph_key(
            self._contracted(Graphs._follower_counts, Contraction.counts)
        )

    def path_counts(self) -> DataFrame:
        """Return ``follower_counts`` plus the number of simple ``paths`` that end at each node.

        Parallel edges count as separate paths. Counts are exact up to 38 digits and null on overflow.
        """
        counts = self._contracted(Graphs._path_counts, Contraction.counts)
        return _flatten_graph_key(
            self._completed(counts, self.large) if self._contracts else counts
        )

    @property
    def _contracts(self) -> bool:
        return self.most_pieces > PIECES_WORTH_CONTRACTING

    def _contracted(
        self, solve: Callable[["Graphs"], DataFrame], expand: Callable
    ) -> DataFrame:
        if not self._contracts:
            return solve(self)
        small_result = solve(replace(self, large=None))
        contraction = Contraction(self.large)
        contracted = Graphs._measured(
            contraction.links.withColumn("origin", F.lit(0)), self.task_limit
        )
        return small_result.unionByName(
            expand(contraction, checkpoint_frame(solve(contracted)))
        )

    def _solved(
        self,
        kernel: Callable,
        solve_large: Callable[[DataFrame, int], DataFrame],
        value_schema: str,
    ) -> DataFrame:
        result = apply_kernel_to_groups(
            self.small, kernel, _WEIGHTED, f"node bigint, {value_schema}"
        )
        return (
            result
            if self.large is None
            else result.unionByName(solve_large(self.large, self.task_limit))
        )

    def _cycles(self) -> DataFrame:
        return self._solved(
            graph_kernels.cycles,
            graph_components.cycles,
            "cycle_id bigint, cycle_size bigint",
        )

    def _follower_counts(self) -> DataFrame:
        return self._solved(
            graph_kernels.follower_counts,
            graph_counts.follower_counts,
            "followers bigint",
        )

    def _path_counts(self) -> DataFrame:
        """Count paths. A cycle's cost is only known once it is traversed, so a task may stop at its walk limit."""
        kernel = partial(
            graph_kernels.path_counts,
            most_walks=graph_kernels.WALKS_PER_LINK * self.task_limit,
        )
        counts = self._solved(
            kernel,
            graph_counts.path_counts,
            f"followers bigint, paths {PATH_COUNT_TYPE}",
        )
        return self._completed(counts, self.small)

    def _completed(self, counts: DataFrame, edges: DataFrame) -> DataFrame:
        """Fall back to partitioned counting for graphs that a faster strategy marked incomplete with a null node."""
        counts = checkpoint_frame(counts)
        incomplete = counts.where("node IS NULL").select("graph")
        if incomplete.isEmpty():
            return counts
        incomplete = incomplete.distinct()
        recounted = graph_counts.path_counts(
            checkpoint_frame(edges.join(incomplete, "graph", "semi")), self.task_limit
        )
        return counts.join(incomplete, "graph", "anti").unionByName(recounted)


def _flatten_graph_key(df: DataFrame) -> DataFrame:
    return df.select("graph.*", *df.drop("graph").columns)
