"""Join-based connected components using the large-star and small-star steps of Kiveris et al. (2014).

The number of iterations grows logarithmically with component size, and the edge count never increases. A node's
neighbours are only ever aggregated to their minimum, so high-degree nodes do not need a dedicated task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_iteration


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the ``lowest`` id among each node and its neighbours, and flag star centres and leaves as ``settled``."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, other)"
    )
    is_centre = F.min("other") > F.col("node")
    min_node = F.least(F.min("other"), "node")
    return bidirectional_edges.groupBy("node").agg(
        min_node.alias("lowest"), (is_centre | (F.count("*") == 1)).alias("settled")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``'s minimum id, omitting that minimum node itself."""
    canonical_edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = checkpoint_iteration(canonical_edges.where("high != low").distinct())
    while (
        not (nodes := checkpoint_iteration(_summarize_neighbourhoods(edges)))
        .where("NOT settled")
        .isEmpty()
    ):
        edges_with_min = join_aggregate(
            edges, nodes.selectExpr("node AS low", "lowest"), ["low"]
        )
        large_star = checkpoint_iteration(
            edges_with_min.selectExpr("high", "lowest AS low")
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("lowest"))
        small_star = join_aggregate(large_star, min_neighbours, ["high"])
        edges = checkpoint_iteration(
            small_star.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
    return edges.toDF("node", "component")
