"""Shred XML on the JVM with XPath 1.0: select elements, test for matches and extract values.

Spark's XPath functions fail on malformed input and cannot return elements. ``well_formed_xml_or_null`` replaces
malformed input with null first, and ``nodes`` extracts the selected elements as standalone documents, in which ``/*``
is the element. Every function returns null for null input.
"""

from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, bind_once
from fleetgauge.functions.text import (
    blank_to_null,
    regexp_extract_or_null,
    format_template,
)
from fleetgauge.functions.xml import (
    XML_DECLARATION_PATTERN,
    INVALID_XML_CHAR_PATTERN,
    PARSER_OPTIONS,
)

_ENVELOPE = "fleetgauge-envelope"
_MARK = "fleetgauge-token"
# Matches a comment, a CDATA section, a processing instruction, a tag, or the text between them.
_TOKEN_PATTERN = r"""(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^<]++"""
_TAG_PATTERN = r"\A<[^!?]"
# ASCII and the common Latin, Greek, Cyrillic, Japanese, Chinese and Korean letters. Spark's two XML parsers follow
# different editions of the standard, and both accept these in names.
_SUPPORTED_NAME_CHARS = (
    r"\x00-\x7F\xC0-\xD6\xD8-\xF6\xF8-\u0131\u0391-\u03A1\u03A3-\u03CE\u0410-\u044F"
    r"\u3041-\u3094\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3"
)
_UNSUPPORTED_NAME_PATTERN = rf"""\A<(?:\?[{_SUPPORTED_NAME_CHARS}&&\S]*+|(?![!?])(?:"[^"]*+"|'[^']*+'|[{_SUPPORTED_NAME_CHARS}])*+)[^{_SUPPORTED_NAME_CHARS}]"""
# This character cannot occur in valid XML.
_SEPARATOR = "\x01"
# Java limits the number of operators in one XPath expression.
_PATHS_PER_PARSE = 5


def _tokenize_xml(xml: ColumnOrName) -> Column:
    return F.regexp_extract_all(xml, F.lit(_TOKEN_PATTERN), 0)


def well_formed_xml_or_null(text: ColumnOrName) -> Column:
    """Return the text without its XML declaration if it is a single well-formed element, otherwise null.

    Rejects DOCTYPE declarations and tag or attribute names with characters outside ``_SUPPORTED_NAME_CHARS``.
    """

    def is_single_element(parsed: Column) -> Column:
        return (
            (F.size(parsed["xs_any"]) == 1)
            & parsed["_VALUE"].isNull()
            & parsed["malformed"].isNull()
        )

    def has_valid_tokens(tokens: Column) -> Column:
        """Reject what the envelope parse allows: blank CDATA or references outside the root, and unsupported names."""
        content = F.filter(
            tokens, lambda token: ~token.rlike(r"\A(?:<!--|<\?|[ \t\r\n]+\z)")
        )
        is_enclosed_in_tags = bind_once(
            content,
            lambda items: F.get(items, 0).rlike(_TAG_PATTERN)
            & F.get(items, F.size(items) - 1).rlike(_TAG_PATTERN),
        )
        return is_enclosed_in_tags & ~F.exists(
            tokens, lambda token: token.rlike(_UNSUPPORTED_NAME_PATTERN)
        )

    def validate(body: Column) -> Column:
        wrapped = format_template(f"<{_ENVELOPE}>{{}}</{_ENVELOPE}>", body)
        parsed = F.from_xml(
            wrapped,
            "xs_any array<string>, _VALUE array<string>, malformed string",
            PARSER_OPTIONS,
        )
        is_well_formed = bind_once(parsed, is_single_element) & bind_once(
            _tokenize_xml(body), has_valid_tokens
        )
        return F.when(
            ~body.rlike(f"{_ENVELOPE}|{INVALID_XML_CHAR_PATTERN}") & is_well_formed,
            body,
        )

    return bind_once(F.regexp_replace(text, XML_DECLARATION_PATTERN, ""), validate)


def exists(xml: ColumnOrName, path: str) -> Column:
    return F.xpath_boolean(xml, F.lit(f"boolean({path})"))


def value(xml: ColumnOrName, path: str) -> Column:
    """Return the text of the first matching node with entities decoded, or null if it is missing or empty."""
    return bind_once(F.xpath_string(xml, F.lit(path)), blank_to_null)


def values(xml: ColumnOrName, **paths: str) -> Column:
    """Return a struct with the ``value`` of each path, batching paths to avoid parsing the document for each one."""

    def to_struct(texts: Column) -> Column:
        fields = [
            blank_to_null(F.get(texts, index)).alias(name)
            for index, name in enumerate(paths)
        ]
        return F.when(texts.isNotNull(), F.struct(*fields))

    def evaluate_batch(path_batch: tuple[str, ...]) -> Column:
        return F.xpath_string(
            xml,
            F.lit(
                f"concat({', '.join(f"{path}, '{_SEPARATOR}'" for path in path_batch)})"
            ),
        )

    return bind_once(
        F.split(
            F.concat(*map(evaluate_batch, batched(paths.values(), _PATHS_PER_PARSE))),
            _SEPARATOR,
        ),
        to_struct,
    )


def _add_position_markers(token: Column, place: Column) -> Column:
    """Insert markers with each element's tag positions as its first and last children, negating the closing position."""
    opening, closing = (
        format_template(f"<?{_MARK} {{}}?>", position.cast("string"))
        for position in (place + 1, -place - 1)
    )
    tag_name = regexp_extract_or_null(token, r"\A<([^\s/>]+)")
    return (
        F.when(token.startswith("</"), F.concat(closing, token))
        .when(token.startswith(f"<?{_MARK}"), "")
        .when(~token.rlike(_TAG_PATTERN), token)
        .when(
            token.endswith("/>"),
            format_template(
                "{}>{}{}</{}>",
                F.left(token, F.length(token) - 2),
                opening,
                closing,
                tag_name,
            ),
        )
        .otherwise(F.concat(token, opening))
    )


def _markers_to_spans(marks: Column) -> Column:
    """Pair the markers of possibly nested elements into spans. Opening and closing markers alternate at each depth."""

    def sort_by_depth(sign: int) -> Column:
        indices = F.filter(
            F.transform(marks, lambda _, place: place),
            lambda place: marks[place] * sign > 0,
        )

        def build_sort_key(place: Column, num_preceding: Column) -> Column:
            return F.struct(
                (sign * (2 * num_preceding - place)).alias("depth"),
                (sign * marks[place]).alias("token"),
            )

        return F.sort_array(F.transform(indices, build_sort_key)).getField("token")

    return F.sort_array(
        F.arrays_zip(sort_by_depth(1).alias("first"), sort_by_depth(-1).alias("last"))
    )


def nodes(xml: ColumnOrName, path: str) -> Column:
    """Return the source text of each element matching the path, in document order."""

    def extract_elements(tokens: Column) -> Column:
        def get_span_text(span: Column) -> Column:
            return F.array_join(
                F.slice(tokens, span["first"], span["last"] - span["first"] + 1), ""
            )

        marked_xml = F.array_join(F.transform(tokens, _add_position_markers), "")
        markers = F.xpath(
            marked_xml, F.lit(f"({path})/processing-instruction('{_MARK}')")
        ).cast("array<int>")
        return F.transform(bind_once(markers, _markers_to_spans), get_span_text)

    return bind_once(_tokenize_xml(xml), extract_elements)
