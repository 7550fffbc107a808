"""String comparison, cleaning and formatting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.patterns import compile_pattern


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase and strip trailing spaces, to match how the servers compare strings."""
    return F.lower(F.rtrim(text))


def equals_ignore_case(text: ColumnOrName, expected: str) -> Column:
    return F.lower(text) == F.lower(F.lit(expected))


def starts_with_ignore_case(text: ColumnOrName, prefix: str) -> Column:
    return F.lower(text).startswith(F.lower(F.lit(prefix)))


def like_to_regex(pattern: str, escape: str = "") -> str:
    """Convert a LIKE pattern to a regex for normalized text. Raise ValueError if the pattern is malformed."""
    if escape.isalpha() or escape.isspace():
        raise ValueError(
            f"A letter or blank cannot be the escape where case and blanks are ignored: {escape!r}"
        )
    return compile_pattern(pattern.rstrip(" ").lower(), escape).regex


def matches_like_pattern(text: ColumnOrName, pattern: str, escape: str = "") -> Column:
    """Match a LIKE pattern, ignoring case and trailing spaces.

    A backslash is literal, as in domain logins, unless it is the escape character.
    """
    return normalize_text(text).rlike(like_to_regex(pattern, escape))


def sanitize_control_chars(text: ColumnOrName) -> Column:
    """Remove NUL and replace other control characters with '?', keeping tabs and line breaks."""
    return F.regexp_replace(
        F.replace(text, F.lit("\x00")), r"[\x01-\x08\x0B\x0C\x0E-\x1F]", "?"
    )


def blank_to_null(text: ColumnOrName) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def regexp_extract_or_null(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def try_parse_bigint(text: ColumnOrName) -> Column:
    """Parse a string as a bigint, returning null if it is invalid."""
    return regexp_extract_or_null(text, r"\A([+-]?[0-9]+)\z").try_cast("bigint")


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Substitute a column for each ``{}`` placeholder. The result is null if any value is null."""
    first, *rest = template.split("{}")
    parts = [F.lit(first)]
    for value, literal in zip(values, rest, strict=True):
        parts += [value, F.lit(literal)] if literal else [value]
    return F.concat(*parts)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def text_if(condition: ColumnOrName, text: str) -> Column:
    return F.when(as_column(condition), text).otherwise("")


def bracketed(name: ColumnOrName) -> Column:
    """Quote a name as a T-SQL delimited identifier."""
    return format_template("[{}]", F.replace(name, F.lit("]"), F.lit("]]")))


def quoted(text: ColumnOrName) -> Column:
    """Quote text as a T-SQL string literal."""
    return format_template("'{}'", F.replace(text, F.lit("'"), F.lit("''")))


def extract_file_name(path: ColumnOrName) -> Column:
    """Return the part of a Windows path after the last backslash."""
    return F.substring_index(path, "\\", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the directory of a Windows path, including the trailing backslash."""
    return F.left(path, F.length(path) - F.length(extract_file_name(path)))
