"""Extract a SQL statement from its batch text.

The expressions read ``batch_text``, ``start_offset`` and ``end_offset``. Offsets count two bytes per character,
and an end offset of -1 or 0 means the end of the batch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.text import sanitize_control_chars

# Matches a bracketed or quoted identifier, a string literal, or the SQL between them.
# A doubled closing delimiter is an escape and does not end the segment.
_SQL_SEGMENT_PATTERN = (
    r"""\[(?:[^\]]|\]\])*+\]?|"(?:[^"]|"{2})*+"?|'(?:[^']|'')*+'?|[^\["']+"""
)


def _slice_batch_text(start: str, end: str) -> Column:
    start_pos = f"greatest(shiftright({start}, 1), 0) + 1"
    end_pos = (
        f"if({end} IN (-1, 0), octet_length(batch_text), shiftright({end}, 1) + 1)"
    )
    return F.expr(f"substring(batch_text, {start_pos}, {end_pos} - ({start_pos}) + 1)")


def statement() -> Column:
    """Return the substring between the offsets, clamped to the batch. Null if the text or either offset is null."""
    return F.when(
        F.isnotnull("start_offset"), _slice_batch_text("start_offset", "end_offset")
    )


def text_class() -> Column:
    """Classify the offsets as valid ('statement') or by why they are unusable ('stale', 'whole', 'mid_word').

    Offsets and text are not captured atomically, so the offsets may belong to another batch.
    """
    return F.expr("""
        CASE WHEN length(batch_text) < coalesce(end_offset, 0) div 2 + 1 THEN 'stale'
             WHEN coalesce(start_offset, 0) <= 0 THEN 'whole'
             WHEN start_offset > 1 AND substring(batch_text, start_offset div 2, 2) RLIKE '[A-Za-z0-9]{2}'
                 THEN 'mid_word'
             ELSE 'statement' END""")


def extract_statement_or_batch() -> Column:
    """Return the statement if the offsets are valid, otherwise the whole batch, with control characters sanitized."""
    offset_status = text_class()
    text = (
        F.when(
            offset_status == "statement",
            _slice_batch_text("start_offset", "coalesce(end_offset, -1)"),
        )
        .when(offset_status == "whole", F.trim("batch_text"))
        .otherwise(F.col("batch_text"))
    )
    return sanitize_control_chars(text)


def normalize_statement(text: str) -> Column:
    """Lowercase a statement and replace each string, number or list of them with '?'. Quoted identifiers are kept."""

    def mask_literals(segment: Column) -> Column:
        without_numbers = F.regexp_replace(segment, r"(?<![\p{L}_@#0-9])[0-9]+", "?")
        return (
            F.when(segment.startswith("'"), "?")
            .when(segment.rlike(r'\A["\[]'), segment)
            .otherwise(without_numbers)
        )

    segments = F.regexp_extract_all(text, F.lit(_SQL_SEGMENT_PATTERN), 0)
    single_spaced = F.regexp_replace(
        F.array_join(F.transform(segments, mask_literals), ""), r"[ \t\r\n]+", " "
    )
    return F.lower(F.trim(F.regexp_replace(single_spaced, r"\?(?: ?, ?\?)++", "?")))
