"""Exact Jaccard similarity join on word shingles, using size-banded tiles and bitmap signatures.

Identical sets are deduplicated and represented by their smallest id. The distinct sets are partitioned into blocks of
bounded size, each within one set-size band. A tile pairs a block with itself or with one other block. Within a tile,
popcounts of hashed bitmaps give an upper bound on the overlap of two sets, and only pairs that pass this filter are
verified by intersecting their sorted arrays. A pair that meets the similarity threshold is a link.

Tiling all block pairs would be quadratic in the corpus size. Linked sets must share one of their rarest shingles (the
prefix filter of Xiao et al., 2008), so two blocks form a tile only if they share one and have compatible set sizes.
Each pair of sets falls in at most one tile, and no link is missed.

Clustering needs fewer comparisons than listing all pairs. When near-duplicates span many blocks, each block is first
compared with just a few others, which merges most of them into one large cluster (the ``crowd`` column). Tiles between
blocks of the same large cluster are then skipped.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import concat_arrays
from fleetgauge.llm.chunks import DocumentChunks
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.corpus import deduplicate_by_id, select_id_and_text
from fleetgauge.llm.jaccard_tiles import (
    SimilarityConfig,
    connect,
    describe_sets,
    list_links,
    sum_up_links,
)
from fleetgauge.operators.skew import broadcast_if_small, fan_out_join, join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

SETS_PER_BLOCK = 512
# A set with more shingles than this counts as multiple sets toward its block's capacity.
TYPICAL_SHINGLE_COUNT = 1000

_LINK_SCHEMA = "doc_id long, reached long"


def _tile_key(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("low"),
        F.greatest(left_col, right_col).alias("high"),
    ]


class JaccardJoin:
    """Similarity self-join over a corpus. Read the results through ``groups``, or ``pairs`` together with ``members``.

    Null, empty and whitespace-only texts have empty shingle sets and never match. Texts are never truncated, and the
    similarity threshold is inclusive. Documents are deduplicated with ``deduplicate_by_id``.

    members: for each document that may have a link, the smallest id with the same shingle set (``representative``)
    and the number of documents sharing that set (``copies``).
    """

    def __init__(
        self,
        documents: DataFrame,
        config: SimilarityConfig = SimilarityConfig(),
        block_sets: int = SETS_PER_BLOCK,
    ) -> None:
        self._similarity = config
        self._block_sets = block_sets
        chunks = DocumentChunks(deduplicate_by_id(select_id_and_text(documents)))
        shingle_counts = chunks.count_keys(
            lambda chunk: concat_arrays([config.shingles(text) for text in chunk.texts])
        )
        schema = "doc_id long, n_shingles long, digest binary, shingles array<long>, prefix array<long>, n_leading long"
        self._sets = checkpoint_frame(
            chunks.receive(shingle_counts, partial(describe_sets, config), schema)
        )
        digests = self._sets.where("digest IS NOT NULL").select("doc_id", "digest")
        representatives = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        )
        self.members = checkpoint_frame(
            join_aggregate(digests, representatives, ["digest"]).drop("digest")
        )
        initial_labels = {"known": F.col("doc_id"), "crowd": F.lit(None).cast("long")}
        self._blocks = self._dealt(self._homed().withColumns(initial_labels))

    def _homed(self) -> DataFrame:
        """Use each set's most frequent prefix shingle as its blocking key (``home``) to co-locate near-duplicates."""
        distinct_sets = self._sets.drop("shingles").join(
            self.members.where("doc_id = representative"), "doc_id"
        )
        postings = distinct_sets.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).select(
            "doc_id",
            "n_shingles",
            "copies",
            "shingle",
            (F.col("place") < F.col("n_leading")).alias("leads"),
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("users"), F.bool_or("leads").alias("is_led")
        )
        shared_postings = join_aggregate(
            postings, shingle_stats.where("users > 1 AND is_led"), ["shingle"]
        )
        keyed_sets = shared_postings.groupBy("doc_id", "n_shingles", "copies").agg(
            F.max(F.struct("users", "shingle"))["shingle"].alias("home"),
            F.collect_list(F.struct("shingle", "leads")).alias("prefix"),
        )
        band = F.floor(F.log("n_shingles") / math.log(101 / self._similarity.percent))
        return keyed_sets.withColumn("band", band)

    def _dealt(self, sets: DataFrame) -> DataFrame:
        """Assign each set a ``block`` by hash-partitioning its (``home``, ``band``, ``crowd``) group into ``parts``."""
        sets = checkpoint_frame(sets.drop("parts", "block"))
        group_keys = ["home", "band", "crowd"]
        weighted_size = F.sum(F.ceil(F.col("n_shingles") / TYPICAL_SHINGLE_COUNT))
        block_counts = sets.groupBy(group_keys).agg(
            F.ceil(weighted_size / self._block_sets).alias("parts")
        )
        block_id = F.xxhash64(*group_keys, F.pmod(F.xxhash64("doc_id"), "parts"))
        return checkpoint_frame(
            join_aggregate(sets, block_counts, group_keys).withColumn("block", block_id)
        )

    def _tiles(self, blocks: DataFrame) -> DataFrame:
        """Return the block pairs that may contain a link, excluding pairs within the same large cluster."""
        postings = blocks.select("block", "crowd", "n_shingles", F.inline("prefix"))
        block_stats = F.struct(
            "block",
            "crowd",
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.bool_or("leads").alias("leads"),
            F.count("*").alias("users"),
        )
        block_postings = checkpoint_frame(
            postings.groupBy("shingle", "block", "crowd").agg(block_stats.alias("side"))
        )
        # Keep each shingle's largest cluster on one side of the join only, so its blocks never pair with each other.
        largest_clusters = (
            block_postings.groupBy("shingle")
            .agg(F.mode("crowd", deterministic=True).alias("crowd"))
            .dropna()
        )
        left_side = join_aggregate(
            block_postings, largest_clusters, ["shingle", "crowd"], "left_anti"
        ).selectExpr("shingle", "side AS one")
        block_pairs = fan_out_join(
            left_side,
            block_postings.selectExpr("shingle", "side AS other"),
            ["shingle"],
            ["one"],
        )
        threshold_percent = self._similarity.percent
        candidates = block_pairs.where(
            (F.col("one.leads") | F.col("other.leads"))
            & ((F.col("one.block") != F.col("other.block")) | (F.col("one.users") > 1))
            & F.coalesce(F.col("one.crowd") != F.col("other.crowd"), F.lit(True))
            & (
                100 * F.col("one.largest")
                >= threshold_percent * F.col("other.smallest")
            )
            & (
                100 * F.col("other.largest")
                >= threshold_percent * F.col("one.smallest")
            )
        )
        return candidates.select(_tile_key("one.block", "other.block")).distinct()

    def _in_tiles(
        self, blocks: DataFrame, tiles: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        config = self._similarity
        tile_blocks = tiles.withColumn(
            "block", F.expr("explode(array_distinct(array(low, high)))")
        )
        assignments = broadcast_if_small(
            blocks.select("doc_id", "copies", "known", "block").join(
                tile_blocks, "block"
            )
        )
        tile_sets = assignments.join(
            self._sets.where("digest IS NOT NULL").select("doc_id", "shingles"),
            "doc_id",
        )
        return tile_sets.groupBy("low", "high").applyInArrow(
            lambda tile: compare(config, tile), schema
        )

    def _with_crowds(self) -> DataFrame:
        """Pre-cluster the sets and reassign blocks so that each large cluster has its own.

        ``known`` becomes the smallest id each set is connected to so far. To find these connections, each block with a
        hot blocking key is compared with itself and with one hub block per hot key in its own size band and the next.
        """
        hot_blocks = self._blocks.where("parts > 1")
        if hot_blocks.isEmpty():
            return self._blocks
        block_keys = hot_blocks.select(
            "block", "band", F.explode("prefix.shingle").alias("home")
        ).distinct()
        block_keys = checkpoint_frame(
            join_aggregate(
                block_keys, hot_blocks.select("home").distinct(), ["home"], "left_semi"
            )
        )
        hubs = block_keys.groupBy("home", "band").agg(F.min("block").alias("hub"))
        probe_keys = block_keys.withColumn(
            "band", F.expr("explode(array(band, band + 1))")
        )
        hub_pairs = join_aggregate(probe_keys, hubs, ["home", "band"])
        tiles = (
            hub_pairs.withColumn("hub", F.expr("explode(array(hub, block))"))
            .select(_tile_key("block", "hub"))
            .distinct()
        )
        components = connected_components(
            self._in_tiles(hot_blocks, tiles, connect, _LINK_SCHEMA)
        )
        sizes = components.groupBy("component").count()
        labels = join_aggregate(components, sizes, ["component"]).union(
            sizes.selectExpr("component AS node", "*")
        )
        large_cluster_id = F.when(
            F.col("count") >= self._block_sets // 2, F.col("component")
        )
        labelled = self._blocks.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled = labelled.withColumns(
            {"known": F.coalesce("component", "doc_id"), "crowd": large_cluster_id}
        )
        return self._dealt(labelled.select(self._blocks.columns))

    def pairs(self) -> DataFrame:
        """Return all links between representatives as ``doc_id``, ``other_id`` (the larger id) and ``jaccard``."""
        schema = "doc_id long, other_id long, jaccard double"
        return self._in_tiles(
            self._blocks, self._tiles(self._blocks), list_links, schema
        )

    def groups(self, count_links: bool = False) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        ``count_links`` adds an ``n_links`` column. Links are counted within tiles without being materialized, but this
        requires comparing all pairs in each near-duplicate cluster.
        """
        if count_links:
            tile_results = self._in_tiles(
                self._blocks,
                self._tiles(self._blocks),
                sum_up_links,
                f"{_LINK_SCHEMA}, n_links long",
            )
        else:
            blocks = self._with_crowds()
            tile_results = self._in_tiles(
                blocks, self._tiles(blocks), connect, _LINK_SCHEMA
            ).union(blocks["doc_id", "known"])
        edges = checkpoint_frame(tile_results)
        components = connected_components(edges.select("doc_id", "reached")).toDF(
            "representative", "component"
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component, representative, doc_id) AS component_id",
        ]
        if count_links:
            degrees = edges.groupBy(F.col("doc_id").alias("representative")).agg(
                F.sum("n_links").alias("n_links")
            )
            components = degrees.join(components, "representative", "left")
            columns.append("coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links")
        member_components = join_aggregate(
            self.members, components, ["representative"], "left"
        )
        return (
            self._sets.select("doc_id", "n_shingles")
            .join(member_components, "doc_id", "left")
            .selectExpr(*columns)
        )
