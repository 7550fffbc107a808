"""Secret detection using three plain regex patterns, plus encoded keys and tokens that must pass structural validation.

All regex matching runs in Spark. Only the few encoded candidates are sent to Python for parsing, with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.expressions import find_match_spans, redact_spans
from fleetgauge.llm.key_formats import (
    LINE_CONTINUATION_PATTERN,
    PEM_BLOCK_PATTERN,
    confirmed_spans,
)

ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 8
BASE_PATTERNS = {
    "assign": ASSIGNMENT_PATTERN,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
}

# Base64 prefixes of DER, OpenSSH and PEM keys.
_KEY_START_PATTERN = r"(?=[MbL])(?<![A-Za-z0-9+/])(?:M|b3BlbnNzaC1rZXktdjE|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{43,}+"
_FULL_LINES = f"(?:{LINE_CONTINUATION_PATTERN}[A-Za-z0-9+/]{{60,}}+)*+"
_LAST_LINE = f"(?:{LINE_CONTINUATION_PATTERN}[A-Za-z0-9+/=]++|={{1,2}})?+"
# Candidate patterns for encoded secrets. Hex-encoded DER keys start with the SEQUENCE tag "30".
CANDIDATE_PATTERNS = {
    "pem": PEM_BLOCK_PATTERN,
    "token": r"eyJ(?<![\w-]eyJ)[\w-]++\.[\w-]++\.[\w-]++",
    "basic": r"Basic [A-Za-z0-9+/]{8,}+={0,2}",
    "base64": _KEY_START_PATTERN + "={0,2}",
    "wrapped": f"{_KEY_START_PATTERN}(?={LINE_CONTINUATION_PATTERN}[A-Za-z0-9+/=]){_FULL_LINES}{_LAST_LINE}",
    "hex": r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{62,}+",
}


def _make_span(match: Column, kind: Column, base: bool) -> Column:
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        kind.alias("kind"),
        F.lit(base).alias("base"),
    )


def _find_base_spans(kind: str, text: Column) -> Column:
    matches = find_match_spans(text, BASE_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(
            matches,
            lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT_PATTERN, 1))
            >= MIN_ASSIGNED_CHARS,
        )
    return F.transform(matches, lambda match: _make_span(match, F.lit(kind), base=True))


def _find_candidates(encoding: str, text: Column) -> Column:
    matches = find_match_spans(text, CANDIDATE_PATTERNS[encoding])
    return F.transform(
        matches,
        lambda match: match.withField("encoding", F.lit(encoding)).dropFields("before"),
    )


def _validate_candidates(candidates: pa.Array) -> pa.Array:
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
    return pa.array(map(confirmed_spans, candidates.to_pylist()), pa.list_(span_type))


def _with_spans(documents: DataFrame) -> DataFrame:
    """Return each input row as the struct column ``row``, along with its detected ``spans``."""
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select(
        F.struct("*").alias("row"),
        F.concat(*(_find_base_spans(kind, text) for kind in BASE_PATTERNS)).alias(
            "base"
        ),
        F.concat(
            *(_find_candidates(encoding, text) for encoding in CANDIDATE_PATTERNS)
        ).alias("candidates"),
    )
    validate_udf = F.arrow_udf(
        _validate_candidates, "array<struct<start int, end int, kind string>>"
    )
    parsed = scanned.withColumn("keys", validate_udf("candidates"))
    validated_spans = F.transform(
        "keys", lambda key: _make_span(key, key["kind"], base=False)
    )
    # Spark cannot run a Python UDF on an expression with lambdas. Referencing "candidates" twice prevents inlining it.
    spans = F.when(
        F.size("candidates") > 0, F.concat("base", validated_spans)
    ).otherwise(F.col("base"))
    return parsed.select("row", F.sort_array(spans).alias("spans"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, sorted by their fields: start, end, kind and base.

    Offsets are in code points, end exclusive. Base spans are assignments to secret-like names, access key ids and long
    hex strings, matched by pattern alone. The remaining spans are private keys, signed tokens and Basic auth
    credentials that decode and parse successfully. Spans of different kinds may overlap. Every input row produces a
    result, including duplicates and rows with a null id. Null or empty texts have no spans, and long texts are never
    truncated.
    """
    return _with_spans(select_id_and_text(documents)).select("row.doc_id", "spans")


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` with a marker, preserving all rows and columns. Null texts stay null."""
    redacted = F.col("row").withField(
        "text", redact_spans(F.col("row.text"), F.col("spans"))
    )
    return _with_spans(documents).select(redacted.alias("row")).select("row.*")
