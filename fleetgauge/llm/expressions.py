"""Column expressions for text, word arrays and spans. All run in near-linear time in the text length."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CONTEXT_CHARS = 40


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding Spark's per-element re-evaluation inside lambdas."""
    # Aggregating an empty array forwards the initial value without building an array or copying the result.
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def literal(value: object, data_type: str) -> Column:
    """Build a nested literal of any size from a single JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def with_constant_arrays(
    df: DataFrame,
    output_col: str,
    arrays: Sequence[pa.Array],
    body: Callable[..., Column],
) -> DataFrame:
    """Add a column computed by applying ``body`` to large constant arrays.

    Spark writes literals out in full in every plan description and retains several of those. To avoid this, each array
    is passed as a scalar subquery, which becomes a literal when the job starts and is sent to tasks the same way.
    """
    constants = {
        f"_constant_{i}": df.sparkSession.createDataFrame(
            pa.table({"items": pa.ListArray.from_arrays([0, len(array)], array)})
        ).scalar()
        for i, array in enumerate(arrays)
    }

    def bind(*bound: Column) -> Column:
        unbound = list(constants)[len(bound) :]
        return (
            let(F.col(unbound[0]), partial(bind, *bound)) if unbound else body(*bound)
        )

    return df.withColumns(constants).withColumn(output_col, bind()).drop(*constants)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of constants without starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal(records, f"array<{struct.simpleString()}>"))
    )


def find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _window_starts(items: Column, width: int) -> Column:
    return F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))


def word_ngrams(words: Column, width: int) -> Column:
    """Return all n-grams of ``width`` words as space-separated strings, in text order."""

    def build_ngrams(tokens: Column) -> Column:
        return F.transform(
            _window_starts(tokens, width),
            lambda _, i: F.array_join(F.slice(tokens, i + 1, width), " "),
        )

    return let(words, build_ngrams)


def word_ngram_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash for each n-gram in ``word_ngrams``. Each pass doubles the number of words a hash covers."""

    def hash_with_offset(items: Column, step: int) -> Column:
        return let(
            items,
            lambda left: F.zip_with(
                left, F.slice(left, step + 1, F.size(left)), hash_pair
            ),
        )

    def hash_pair(first: Column, second: Column) -> Column:
        return F.xxhash64(first, second)

    hashes = hash_with_offset(words, min(1, width - 1))
    covered = 2
    while covered < width:
        step = min(covered, width - covered)
        hashes = hash_with_offset(hashes, step)
        covered = covered + step
    return let(hashes, lambda bound: _window_starts(bound, width))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in log n passes instead of a fold's n."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    strides = literal([1 << power for power in range(31)], "array<int>")
    return let(
        values,
        lambda bound: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(bound)), bound, scan_step
        ),
    )


def find_match_spans(text: Column, pattern: str, both_sides: bool = False) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each span has ``start`` and exclusive ``end`` offsets in code points, the matched ``value``, and ``before``: up to
    ``CONTEXT_CHARS`` characters of leading context, stopping at the previous match. ``both_sides`` adds ``after``,
    the same amount of trailing context, stopping at the next match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            )
            return (
                span.withField("after", F.substring(gaps[i + 1], 1, CONTEXT_CHARS))
                if both_sides
                else span
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(running(segment_lengths, lambda acc, x: acc + x), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(find_all(text, pattern), build_spans_if_matched)


def running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum. Spans must be sorted by start."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def redact_spans(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping spans in ``text`` with one ``marker``. Spans must be sorted by start."""

    def build_redacted_text(
        sorted_spans: Column, characters: Column, ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= ends[i],
                F.concat(slice_text(ends[i], span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(ends, -1), F.size(characters))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), tail
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            running_max_ends(sorted_spans).alias("ends"),
        )
        redacted = let(
            inputs,
            lambda bound: build_redacted_text(
                sorted_spans, bound["characters"], bound["ends"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)
