"""Translate T-SQL LIKE patterns to regular expressions, since Spark's LIKE does not support character classes.

``%`` matches any string and ``_`` any single character, including line breaks. ``[a-cx]`` matches one of the listed
characters or code point ranges, and ``[^a-cx]`` any other; a leading or trailing hyphen is literal. Inside and outside
brackets, the escape character makes the next character literal. A pattern must match the entire string.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple


class CompiledPattern(NamedTuple):
    """A LIKE pattern compiled to a regex. ``literals`` are the substrings that every match must contain."""

    regex: str
    literals: list[str]


class _PatternChar(NamedTuple):
    text: str
    is_escaped: bool = False


class _PatternToken(NamedTuple):
    """A single-character matcher, or the ``%`` wildcard if ``regex`` is None. Plain characters also set ``literal``."""

    regex: str | None
    literal: str = ""


def _iter_pattern_chars(pattern: str, escape: str) -> Iterator[_PatternChar]:
    chars = iter(pattern)
    for char in chars:
        if char != escape:
            yield _PatternChar(char)
        elif next_char := next(chars, None):
            yield _PatternChar(next_char, is_escaped=True)
        else:
            raise ValueError(f"The pattern {pattern!r} ends with its escape character.")


def _escape_regex_char(char: str) -> str:
    return char if char.isascii() and char.isalnum() else f"\\x{{{ord(char):x}}}"


def _build_char_class(listed: list[_PatternChar]) -> str:
    is_negated = listed[:1] == [_PatternChar("^")]
    pos, ranges = int(is_negated), []
    while pos < len(listed):
        end = (
            pos + 2
            if pos + 2 < len(listed) and listed[pos + 1] == _PatternChar("-")
            else pos
        )
        if listed[pos].text <= listed[end].text:
            ranges.append(
                f"{_escape_regex_char(listed[pos].text)}-{_escape_regex_char(listed[end].text)}"
            )
        pos = end + 1
    if not ranges:
        return "." if is_negated else "(?!)"
    return f"[{'^' * is_negated}{''.join(ranges)}]"


def _tokenize_pattern(pattern: str, escape: str) -> Iterator[_PatternToken]:
    wildcards = {
        _PatternChar("%"): _PatternToken(None),
        _PatternChar("_"): _PatternToken("."),
    }
    class_chars = None
    for char in _iter_pattern_chars(pattern, escape):
        if class_chars is None and char == _PatternChar("["):
            class_chars = []
        elif class_chars is None:
            yield wildcards.get(
                char, _PatternToken(_escape_regex_char(char.text), char.text)
            )
        elif char == _PatternChar("]"):
            yield _PatternToken(_build_char_class(class_chars))
            class_chars = None
        else:
            class_chars.append(char)
    if class_chars is not None:
        raise ValueError(f"The pattern {pattern!r} leaves a bracket open.")


def validate_escape(escape: str) -> None:
    if len(escape) > 1:
        raise ValueError(
            f"The escape must be one character, or '' for none, not {escape!r}"
        )


def compile_pattern(pattern: str, escape: str = "") -> CompiledPattern:
    """Compile a LIKE pattern to a regex. Raise ValueError for an unclosed bracket or a trailing escape character.

    Each segment between two ``%`` wildcards is an atomic group that matches its first occurrence without backtracking.
    This loses no matches and keeps matching time linear in the input length, regardless of the number of wildcards.
    """
    validate_escape(escape)
    tokens = list(_tokenize_pattern(pattern, escape))
    segments = [""]
    for token in tokens:
        if token.regex is None:
            segments.append("")
        else:
            segments[-1] += token.regex
    prefix, *rest = segments
    unanchored = [
        *(f"(?>.*?{segment})" for segment in rest[:-1] if segment),
        *(f".*{suffix}" for suffix in rest[-1:]),
    ]
    runs = groupby((token.literal for token in tokens), key=bool)
    return CompiledPattern(
        rf"(?s)\A{prefix}{''.join(unanchored)}\z",
        ["".join(run) for is_literal, run in runs if is_literal],
    )
