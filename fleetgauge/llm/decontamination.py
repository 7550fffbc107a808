"""Detect benchmark contamination in training text using n-gram seeding and Smith-Waterman alignment.

The corpus is scanned once as n-gram hashes, which are joined with the benchmark's hashes to find seed hits. Only
documents with hits are read again, and only their candidate passages are aligned.

Seed rarity is measured over benchmark *items*, so it is unaffected by how often a leak repeats in the corpus. A rare
seed maps directly to its items. A common seed, such as one from boilerplate, maps to an item only if one of that item's
rarest words occurs nearby. This loses no matches: one that needs k of an item's W words must contain at least one of
any W - k + 1 of them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_hash_list_array,
    from_hash_list_array,
    mix_hashes,
    word_hashes,
)
from fleetgauge.llm.corpus import (
    deduplicate_by_id,
    filter_documents,
    select_id_and_text,
)
from fleetgauge.operators.skew import broadcast_if_small, join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

WORD_PATTERN = re.compile(r"[^\W_]+")
MATCH, MISMATCH, GAP = 2, -1, -1
OUTPUT_BATCH_ROWS = 512


@dataclass(frozen=True)
class MatchConfig:
    """Seed patterns and score thresholds for contamination matching.

    Each mask in ``shapes`` generates a seed at every word of an item, using the positions marked 1. Spaced seeds catch
    matches with no three consecutive words intact. A seed is rare if it occurs in at most ``rare_items`` items. A
    passage is aligned if it has seed hits from two positions in the item, or the only seed of a very short item.

    A match must reach ``similarity`` times the item's self-alignment score, or the score of ``enough_words`` matching
    words. It must also score at least as much as ``least_words`` matching words, unless it is a shorter item verbatim.
    """

    shapes: tuple[str, ...] = ("111", "1101", "10101")
    rare_items: int = 8
    similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8

    def needed_score(self, item_words: Column) -> Column:
        required_words = F.least(self.similarity * item_words, F.lit(self.enough_words))
        return MATCH * F.greatest(
            required_words, F.least(item_words, F.lit(self.least_words))
        )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, start and exclusive end in the passage. Ties go to the earliest end.

    Each cell packs its score and alignment start into one integer, so only one row of the DP matrix is needed.
    """
    scale = len(passage) + 1
    columns = np.arange(scale)
    gap_penalties = GAP * scale * columns
    row = best = columns
    for word in item:
        scores = np.maximum(columns, row + GAP * scale)
        scores[1:] = np.maximum(
            scores[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale),
        )
        row = np.maximum.accumulate(scores - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // scale))
    return *divmod(int(best[end]), scale), end


def _align_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
    result_type = pa.struct(dict.fromkeys(("score", "start", "end"), pa.int64()))
    return pa.array(
        list(map(align, from_hash_list_array(items), from_hash_list_array(passages))),
        result_type,
    )


def _hash_spaced_seeds(words: pa.ListArray, shapes: tuple[str, ...]) -> pa.ListArray:
    """Hash each seed shape at each word, ordered by position and then shape. Texts are zero-padded at the end."""
    hashes = words.values.to_numpy().view(np.uint64)
    offsets = words.offsets.to_numpy()
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes))
    ngrams = np.empty((len(hashes), len(shapes)), np.uint64)
    for shape_index, shape in enumerate(shapes):
        ngram = hashes + np.uint64(shape_index)
        for step in (step for step, bit in enumerate(shape) if step and bit == "1"):
            ngram = mix_hashes(ngram) + np.roll(hashes, -step) * (remaining > step)
        ngrams[:, shape_index] = ngram
    return pa.ListArray.from_arrays(
        offsets * len(shapes), ngrams.ravel().view(np.int64)
    )


def _hash_texts(
    shapes: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), OUTPUT_BATCH_ROWS):
            ids, texts = batch[start : start + OUTPUT_BATCH_ROWS].columns
            words = (
                " ".join(WORD_PATTERN.findall(text.casefold())).encode().split()
                for text in texts.to_pylist()
            )
            yield pa.record_batch(
                {
                    "id": ids,
                    "grams": _hash_spaced_seeds(
                        to_hash_list_array(list(map(word_hashes, words))), shapes
                    ),
                }
            )


def _with_ngram_hashes(
    texts: DataFrame, output_col: str, shapes: tuple[str, ...] = ("1",)
) -> DataFrame:
    """Map (id, text) rows to (id, n-gram hashes). The default shape hashes individual words."""
    return texts.mapInArrow(
        partial(_hash_texts, shapes), "id long, grams array<long>"
    ).toDF(texts.columns[0], output_col)


def _build_seeds(item_texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item text's seeds with their position (``place``), item length (``item_words``) and ``is_rare``."""
    num_shapes = len(config.shapes)
    ngrams = _with_ngram_hashes(item_texts, "grams", config.shapes).selectExpr(
        "wording",
        f"int(size(grams) div {num_shapes}) AS item_words",
        "posexplode(grams) AS (at, gram)",
    )
    seed_span = F.get(F.lit(list(map(len, config.shapes))), F.col("at") % num_shapes)
    with_positions = ngrams.withColumn("place", F.expr(f"at div {num_shapes}"))
    seeds = checkpoint_frame(
        with_positions.where(F.col("place") + seed_span <= F.col("item_words")).drop(
            "at"
        )
    )
    rarity = seeds.groupBy("gram").agg(
        (F.count_distinct("wording") <= config.rare_items).alias("is_rare")
    )
    return checkpoint_frame(join_aggregate(seeds, rarity, ["gram"]))


def _select_rarest_words(item_texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Select enough of each item text's rarest words that every match must contain at least one."""
    words = _with_ngram_hashes(item_texts, "words").selectExpr(
        "wording", "size(words) AS item_words", "explode(words) AS word"
    )
    item_counts = words.groupBy("word").agg(
        F.count_distinct("wording").alias("holders")
    )
    rank = F.row_number().over(Window.partitionBy("wording").orderBy("holders", "word"))
    max_missing_words = F.col("item_words") - F.ceil(
        config.needed_score(F.col("item_words")) / MATCH
    )
    ranked = join_aggregate(words, item_counts, ["word"]).withColumn("rank", rank)
    return (
        ranked.where(F.col("rank") <= max_missing_words + 1)
        .select("wording", "word")
        .distinct()
    )


def _find_common_seed_hits(
    texts: DataFrame, hits: DataFrame, seeds: DataFrame, rare_words: DataFrame
) -> DataFrame:
    """Resolve common-seed hits to the items that have a rare word within the maximum match length of the hit."""
    hits_by_doc = hits.groupBy("doc_id").agg(
        F.collect_list(F.struct("position", "gram", "item_words")).alias("spots")
    )
    doc_hits = (
        _with_ngram_hashes(filter_documents(texts, hits), "words")
        .join(hits_by_doc, "doc_id")
        .select("doc_id", "words", F.inline("spots"))
    )
    radius = (1 - MATCH // GAP) * F.col("item_words")
    context = F.slice(
        "words", F.greatest(F.col("position") - radius, F.lit(0)) + 1, 2 * radius + 1
    )
    context_words = doc_hits.select(
        "doc_id", "position", "gram", F.explode(F.array_distinct(context)).alias("word")
    )
    return context_words.join(
        broadcast_if_small(seeds.join(rare_words, "wording")), ["gram", "word"]
    ).select(hits.columns)


def find_candidate_passages(
    texts: DataFrame, item_texts: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the passages to align: each item location implied by seed hits, padded by the item's length on both sides.

    ``texts`` must have columns (``doc_id``, ``text``) and ``item_texts`` (``wording``, ``text``), each with a unique key.
    """
    seeds = _build_seeds(item_texts, config)
    common_seeds = seeds.where("NOT is_rare")
    max_item_lengths = common_seeds.groupBy("gram").agg(
        F.max("item_words").alias("item_words")
    )
    seed_index = (
        seeds.where("is_rare")
        .drop("is_rare")
        .unionByName(max_item_lengths, allowMissingColumns=True)
    )
    ngrams = _with_ngram_hashes(texts, "grams", config.shapes).selectExpr(
        "doc_id", "posexplode(grams) AS (position, gram)"
    )
    ngrams = ngrams.withColumn(
        "position", F.expr(f"int(position div {len(config.shapes)})")
    )
    hits = checkpoint_frame(ngrams.join(broadcast_if_small(seed_index), "gram"))
    if not (common_hits := hits.where("wording IS NULL")).isEmpty():
        resolved_hits = _find_common_seed_hits(
            texts, common_hits, common_seeds, _select_rarest_words(item_texts, config)
        )
        hits = hits.where("wording IS NOT NULL").unionByName(resolved_hits)

    item_words = F.col("item_words")
    bucketed_hits = hits.withColumn(
        "zone", F.floor((F.col("position") - F.col("place")) / item_words)
    )
    bucket_pairs = bucketed_hits.withColumn(
        "pair", F.expr("explode(array(zone - 1, zone))")
    )
    pair_stats = bucket_pairs.groupBy("doc_id", "wording", "item_words", "pair").agg(
        (F.min("place") < F.max("place")).alias("twice"),
        F.collect_set("zone").alias("zones"),
    )
    has_enough_hits = F.col("twice") | (item_words == min(map(len, config.shapes)))
    candidates = pair_stats.where(has_enough_hits).withColumn(
        "zone", F.explode("zones")
    )
    offset = F.greatest((F.col("zone") - 1) * item_words, F.lit(0)).cast("int")
    return candidates.select(
        "doc_id", "wording", offset.alias("offset"), (4 * item_words).alias("length")
    ).distinct()


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match for each benchmark item in each document that contains it.

    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for a verbatim match), and the document word range
    from ``first_word`` to ``end_word`` (exclusive). Words are case-insensitive runs of letters and digits.

    ``benchmark`` has ``item_id`` and ``text``. Items with identical text are aligned once and all reported, including
    those with a null id. Null or empty texts and items shorter than a seed never match. Texts are never truncated, and
    ties go to the earliest match. Documents are deduplicated with ``deduplicate_by_id``.
    """
    texts = deduplicate_by_id(select_id_and_text(documents))
    items = benchmark.where(F.col("text").isNotNull()).select(
        "item_id", F.xxhash64("text").alias("wording"), "text"
    )
    item_texts = checkpoint_frame(items.select("wording", "text").distinct())
    candidates = checkpoint_frame(find_candidate_passages(texts, item_texts, config))

    passages = _with_ngram_hashes(filter_documents(texts, candidates), "words").join(
        candidates, "doc_id"
    )
    passage = F.slice("words", F.col("offset") + 1, F.col("length")).alias("passage")
    pairs = passages.select("doc_id", "wording", "offset", passage).join(
        _with_ngram_hashes(item_texts, "item"), "wording"
    )
    # Boilerplate produces many candidates. Prune those missing too many of the item's words to reach the threshold.
    score_upper_bound = MATCH * (
        F.size("item") - F.size(F.array_except("item", "passage"))
    )
    pairs = pairs.where(score_upper_bound >= config.needed_score(F.size("item")))
    # Rebalance to avoid skew when leaks are clustered, and so that no task needs a second Python worker for alignment.
    pairs = pairs.hint("rebalance")
    aligned = pairs.withColumn(
        "best",
        F.arrow_udf(_align_pairs, "score long, start long, end long")(
            "item", "passage"
        ),
    )
    alignment = F.struct(
        "best.score",
        (F.col("offset") + F.col("best.start")).alias("first_word"),
        (F.col("offset") + F.col("best.end")).alias("end_word"),
    )
    best_matches = aligned.groupBy(
        "doc_id", "wording", F.size("item").alias("item_words")
    ).agg(
        F.max_by(
            alignment,
            F.struct("best.score", -alignment["end_word"], alignment["first_word"]),
        ).alias("copy")
    )
    leaks = best_matches.where(
        F.col("copy.score") >= config.needed_score(F.col("item_words"))
    )
    similarity = (F.col("copy.score") / (MATCH * F.col("item_words"))).alias(
        "similarity"
    )
    item_leaks = leaks.join(items.select("item_id", "wording").distinct(), "wording")
    return item_leaks.select(
        "doc_id",
        "item_id",
        "copy.score",
        similarity,
        "copy.first_word",
        "copy.end_word",
    )
