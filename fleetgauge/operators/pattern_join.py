"""Join texts to a table of LIKE patterns without a cross join.

A text can match a pattern only if it contains every n-gram (``fragment``) of the pattern's literal parts. Each pattern
is therefore indexed by the n-gram that occurs in the fewest texts. An equi-join on that n-gram finds candidate texts,
and only those are checked against the full pattern. Texts and patterns are deduplicated before matching. A pattern
with no literal characters has only the empty n-gram and is checked against all texts, using a salted join.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import patterns as like_patterns
from fleetgauge.functions.patterns import validate_escape, compile_pattern
from fleetgauge.operators.skew import broadcast_if_small, fan_out_join, join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

# Each pattern uses the largest of these n-gram lengths that fits within its longest literal part.
FRAGMENT_LENGTHS = (8, 4, 2, 1, 0)

# Pickle the pattern compiler by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(like_patterns)


def _make_compile_udf(escape: str) -> Callable[[str], Column]:
    def try_compile(pattern: str) -> dict | None:
        try:
            return compile_pattern(pattern, escape)._asdict()
        except ValueError:
            return None

    def compile_all(patterns: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"regex": pa.string(), "literals": pa.list_(pa.string())}
        )
        return pa.array(map(try_compile, patterns.to_pylist()), result_type)

    return F.arrow_udf(compile_all, "regex string, literals array<string>")


def _char_ngrams(text: Column, length: Column) -> Column:
    """Return the distinct character n-grams of ``length``. Uses a regex because each substring call would rescan from the start."""
    lookahead = F.concat(F.lit("(?s)(?=(.{"), length.cast("string"), F.lit("}))."))
    return F.when(
        length > 0, F.array_distinct(F.regexp_extract_all(text, lookahead, 1))
    ).otherwise(F.lit([""]))


def _with_fragments(patterns: DataFrame, escape: str) -> DataFrame:
    distinct_patterns = patterns.select("pattern").dropna().distinct()
    compiled = checkpoint_frame(
        distinct_patterns.withColumn("compiled", _make_compile_udf(escape)("pattern"))
    )
    max_literal_length = F.coalesce(
        F.array_max(F.transform("literals", F.length)), F.lit(0)
    )
    ngram_length = F.coalesce(
        *[F.when(max_literal_length >= length, length) for length in FRAGMENT_LENGTHS]
    )
    ngrams = F.transform(
        F.array_append("literals", ""),
        lambda literal: _char_ngrams(literal, F.col("length")),
    )
    valid_patterns = (
        compiled.select("pattern", "compiled.*")
        .where("regex IS NOT NULL")
        .withColumn("length", ngram_length)
    )
    return valid_patterns.select(
        "pattern", "regex", "length", F.explode(F.flatten(ngrams)).alias("fragment")
    )


def candidate_pairs(
    texts: DataFrame, patterns: DataFrame, escape: str = ""
) -> DataFrame:
    """Pair each ``text_id`` with every ``pattern`` its ``text`` might match, including that pattern's ``regex``."""
    pattern_ngrams = _with_fragments(patterns, escape)
    lengths = pattern_ngrams.agg(F.collect_set("length")).first()[0] or [0]
    ngrams = F.concat(
        *[_char_ngrams(F.col("text"), F.lit(length)) for length in lengths]
    )
    text_ngrams = texts.select("text_id", F.explode(ngrams).alias("fragment"))
    text_ngrams = checkpoint_frame(
        text_ngrams.join(
            broadcast_if_small(pattern_ngrams.select("fragment").distinct()),
            "fragment",
            "left_semi",
        )
    )

    ngram_counts = text_ngrams.groupBy("fragment").agg(F.count("*").alias("holders"))
    # An n-gram that occurs in no text has a null count, which sorts first and leaves its pattern with no candidates.
    rarest_ngram = (
        F.min(F.struct("holders", "fragment")).getField("fragment").alias("fragment")
    )
    pattern_index = (
        join_aggregate(pattern_ngrams, ngram_counts, ["fragment"], "left")
        .groupBy("pattern", "regex")
        .agg(rarest_ngram)
    )
    pattern_index = checkpoint_frame(pattern_index)
    candidate_texts = text_ngrams.join(
        broadcast_if_small(pattern_index.select("fragment").distinct()),
        "fragment",
        "left_semi",
    )
    return fan_out_join(candidate_texts, pattern_index, ["fragment"], ["text_id"]).drop(
        "fragment"
    )


def like_join(
    df: DataFrame, text_col: str, patterns: DataFrame, escape: str = ""
) -> DataFrame:
    """Join each row to every distinct ``pattern`` in ``patterns`` that its ``text_col`` value matches.

    See ``functions.patterns`` for the syntax. Matching is case-sensitive. Null texts, null patterns and malformed
    patterns never match. ``df`` is read twice, so persist it first if it is expensive to compute.
    """
    validate_escape(escape)

    def hash_column(name: str) -> Column:
        return F.unhex(F.sha2(name, 256))

    distinct_texts = df.select(F.col(text_col).alias("text")).dropna().distinct()
    texts = checkpoint_frame(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id())
    )
    candidates = candidate_pairs(texts, patterns, escape).join(texts, "text_id")
    matches = candidates.where(F.regexp_like("text", F.col("regex"))).select(
        hash_column("text").alias("_digest"), "pattern"
    )
    return (
        df.withColumn("_digest", hash_column(text_col))
        .join(matches, "_digest")
        .drop("_digest")
    )
