"""Finding license notices: MinHash bands over overlapping windows retrieve templates, and containment verifies them.

A text is cut into windows of ``WINDOW`` shingles that overlap by half, so every run of ``PIECE`` shingles lies whole
in one of them. Every such run of a template is indexed. A window that holds most of a piece resembles it by a known
amount, from which follows the number of bands that finds it. Only built-in functions are used; windows meet the index
by a join, and only the texts with a collision are read again.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import (
    deduplicate_by_id,
    filter_documents,
    select_id_and_text,
)
from fleetgauge.llm.expressions import (
    find_all,
    let,
    create_literal_df,
    word_ngram_hashes,
    word_ngrams,
)
from fleetgauge.llm.license_templates import DISCRIMINATIVE_WORDS, TEMPLATES
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.sources.workspace import checkpoint_frame

SHINGLE_WORDS = 3
WINDOW_SIZE = 8
STRIDE = WINDOW_SIZE // 2
SEGMENT_SIZE = WINDOW_SIZE - STRIDE + 1


def compute_required_bands(
    template_shingles: int, containment: float, rows_per_band: int, recall: float
) -> int:
    """The bands with which the best preserved piece of a template collides with its window with chance ``recall``."""
    piece = min(template_shingles, SEGMENT_SIZE)
    shared = math.ceil(containment * piece)
    similarity = shared / (WINDOW_SIZE + piece - shared)
    return math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows_per_band)))


def _tokenize_words(text: str) -> Column:
    """Runs of letters and digits. A version like 2.1 is one word, so that it does not pass for 2, as 2.0 does."""
    return find_all(F.lower(text), r"[\p{L}\p{N}]++(?:(?<=[0-9])\.[1-9][0-9]*+)?")


def _is_discriminative(shingle: Column) -> Column:
    return shingle.rlike(f"[0-9]|(?<![^ ])(?:{'|'.join(DISCRIMINATIVE_WORDS)})(?![^ ])")


def _compute_band_keys(
    rows: DataFrame,
    owner: list[str],
    width: int,
    stride: int,
    bands: int,
    rows_per_band: int,
) -> DataFrame:
    """A row for each band of each window over ``text``, with the window's ``position`` and the band's ``key``."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(0),
            F.greatest(F.size(hashes) - width + stride - 1, F.lit(0)),
            F.lit(stride),
        )
        return F.when(
            F.size(hashes) > 0,
            F.transform(starts, lambda start: F.slice(hashes, start + 1, width)),
        )

    cut = let(word_ngram_hashes(_tokenize_words("text"), SHINGLE_WORDS), windows)
    windowed = rows.select(*owner, F.posexplode(cut).alias("number", "window"))
    # With a column per shingle the hashing runs in generated code. A short window repeats its first shingle.
    slots = {
        f"shingle_{at}": F.coalesce(F.get("window", at), F.get("window", 0))
        for at in range(width)
    }
    banded = windowed.withColumns(slots).withColumn(
        "band", F.explode(F.lit(list(range(bands))))
    )
    seeds = [F.col("band") * rows_per_band + row for row in range(rows_per_band)]
    minima = [F.least(*(F.xxhash64(seed, slot) for slot in slots)) for seed in seeds]
    return banded.select(
        *owner,
        (F.col("number") * stride).alias("position"),
        F.xxhash64(*minima).alias("key"),
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, templates: DataFrame, containment: float
) -> DataFrame:
    """The best occurrence of each retrieved template in each text, by the exact share of its shingles found there."""

    def best_occurrence(nearby: Column, ranks: Column) -> Column:
        """``ranks`` tells for each nearby shingle which of the template's it is, or 0."""

        def occurrence(start: Column, seen: Column) -> Column:
            shared = F.array_remove(F.array_distinct(seen), 0)
            last = F.array_position(seen, F.element_at(shared, -1)) - 1
            is_decided = (
                F.size(
                    F.array_except("decisive", F.slice(nearby, start + 1, F.size(seen)))
                )
                == 0
            )
            found = F.struct(
                F.size(shared).alias("n_shared"),
                (-last).alias("brevity"),
                (-start).alias("earliness"),
            )
            return F.when(is_decided, found)

        width = F.floor(F.col("n_shingles") / containment).cast("int")
        starts = F.filter(
            F.transform(ranks, lambda _, at: at), lambda at: ranks[at] > 0
        )
        return F.array_max(
            F.transform(
                starts,
                lambda at: let(F.slice(ranks, at + 1, width), partial(occurrence, at)),
            )
        )

    def searched(nearby: Column) -> Column:
        ranks = F.transform(
            nearby, lambda shingle: F.array_position("shingles", shingle)
        )
        may_hold_it = (
            F.size(F.array_intersect("shingles", nearby)) / F.size("shingles")
            >= containment
        )
        return F.when(may_hold_it, let(ranks, partial(best_occurrence, nearby)))

    suspects = filter_documents(texts, candidates).select(
        "doc_id", _tokenize_words("text").alias("words")
    )
    paired = suspects.join(candidates, "doc_id").join(
        templates.drop("text"), "template"
    )
    paired = paired.withColumn(
        "offset", F.greatest((F.col("zone") - 1) * F.col("reach"), F.lit(0))
    )
    passage = F.slice("words", F.col("offset") + 1, 3 * F.col("reach"))
    first_word = (F.col("offset") - F.col("earliness")).cast("long")
    measures = {
        "containment": F.col("n_shared") / F.size("shingles"),
        "first_word": first_word,
        "end_word": first_word - F.col("brevity") + SHINGLE_WORDS,
    }
    found = paired.select(
        "*", F.inline(F.array(let(word_ngrams(passage, SHINGLE_WORDS), searched)))
    )
    matched = found.withColumns(measures).where(F.col("containment") >= containment)
    notice = F.struct("first_word", "end_word", "license", "containment", "n_shared")
    best = F.max_by(notice, F.struct("containment", "brevity", -F.col("first_word")))
    return matched.groupBy("doc_id", "template").agg(best.alias("notice"))


def _resolve_overlapping_notices(notices: Column) -> Column:
    """Related licenses share most of their wording. Of notices that overlap, those that fit best stay."""

    def beats(rival: Column, notice: Column) -> Column:
        overlap = (rival["first_word"] < notice["end_word"]) & (
            notice["first_word"] < rival["end_word"]
        )
        return overlap & (rival["containment"] > notice["containment"])

    return F.filter(
        notices, lambda notice: ~F.exists(notices, lambda rival: beats(rival, notice))
    )


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.999,
    rows_per_band: int = 1,
) -> DataFrame:
    """Each document's ``doc_id`` and ``notices``: license, containment, shared shingles and range of words.

    A notice is a passage with at least ``containment`` of a template's three-word shingles, in any case and with any
    punctuation, that is no longer than the template divided by that share. It must hold every shingle with a number or
    one of the ``DECISIVE_WORDS``, because related licenses differ in little else. A template is reported once per
    document, at its best, then shortest, then earliest place. Overlapping notices that fit equally well all stay.

    Templates as short as one shingle are why a band has one row by default: more rows suit long templates, and need
    many more bands.

    Null and empty texts have no notices, and texts of any length are read whole. Rows count as in ``one_per_id``.
    """
    if not (0 < containment <= 1 and 0 < recall < 1 and rows_per_band > 0):
        raise ValueError(
            "containment and recall must be shares, and rows_per_band positive."
        )
    wordings = [(name, text) for name, texts in templates.items() for text in texts]
    rows = [(number, *wording) for number, wording in enumerate(wordings)]
    listed = create_literal_df(
        documents.sparkSession, rows, "template int, license string, text string"
    )
    shingles = F.array_distinct(word_ngrams(_tokenize_words("text"), SHINGLE_WORDS))
    measures = {
        "shingles": shingles,
        "decisive": F.filter(shingles, _is_discriminative),
        "n_shingles": F.size(_tokenize_words("text")) - (SHINGLE_WORDS - 1),
        "reach": F.ceil(F.size(_tokenize_words("text")) / containment).cast("int")
        + WINDOW_SIZE,
    }
    known = broadcast_if_small(listed.withColumns(measures))
    sizes = [
        size
        for size, in known.select(F.least(F.size("shingles"), F.lit(SEGMENT_SIZE)))
        .distinct()
        .collect()
    ]
    if min(sizes, default=0) == 0:
        raise ValueError(
            f"Give at least one template, and at least {SHINGLE_WORDS} words in each."
        )
    bands = max(
        compute_required_bands(size, containment, rows_per_band, recall)
        for size in sizes
    )

    texts = deduplicate_by_id(select_id_and_text(documents))
    index = (
        _compute_band_keys(
            known, ["template", "reach"], SEGMENT_SIZE, 1, bands, rows_per_band
        )
        .drop("position")
        .distinct()
    )
    windows = _compute_band_keys(
        texts, ["doc_id"], WINDOW_SIZE, STRIDE, bands, rows_per_band
    )
    collisions = windows.join(broadcast_if_small(index), "key")
    zone = (F.col("position") / F.col("reach")).cast("int")
    candidates = checkpoint_frame(
        collisions.select("doc_id", "template", zone.alias("zone")).distinct()
    )
    verified = _verify_candidates(candidates, texts, known, containment)
    found = verified.groupBy("doc_id").agg(
        let(F.sort_array(F.collect_set("notice")), _resolve_overlapping_notices).alias(
            "notices"
        )
    )
    return (
        texts.select("doc_id")
        .join(found, "doc_id", "left")
        .withColumn("notices", F.coalesce("notices", F.array()))
    )
