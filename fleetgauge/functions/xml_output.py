"""Serialize columns to XML so that any text round-trips unchanged.

Most control characters are invalid in XML, even as character references. They are encoded in the form ``_x0007_``,
following the servers' convention for XML names, and decoded by ``unescape_xml``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.text import format_template
from fleetgauge.functions.xml import INVALID_XML_CHAR_PATTERN

# Escapes for markup and for whitespace that a parser would normalize. The ampersand must come first.
_XML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
# Also encode any underscore that could be mistaken for the start of an escape sequence.
_NEEDS_ENCODING_PATTERN = INVALID_XML_CHAR_PATTERN + r"|_(?=x[0-9A-F]{4})"
_ENCODED_CHAR_PATTERN = r"_x[0-9A-F]{4}_"


def _replace_matches(
    text: Column, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    def replace_segment(match: Column, unmatched: Column) -> Column:
        return F.when(match != "", replacement(match)).otherwise(unmatched)

    segment_pattern = F.lit(f"(?s)({pattern})|((?:(?!{pattern}).)++)")
    return F.array_join(
        F.zip_with(
            *(F.regexp_extract_all(text, segment_pattern, group) for group in (1, 2)),
            replace_segment,
        ),
        "",
    )


def escape_xml(value: ColumnOrName) -> Column:
    """Escape a value for use as an XML attribute value or element text."""
    text = as_column(value).cast("string")
    encoded = _replace_matches(
        text,
        _NEEDS_ENCODING_PATTERN,
        lambda character: F.format_string("_x%04X_", F.ascii(character)),
    )
    escaped = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        _XML_ENTITIES.items(),
        encoded,
    )
    return F.when(
        text.rlike(f"[{''.join(_XML_ENTITIES)}]|{_NEEDS_ENCODING_PATTERN}"), escaped
    ).otherwise(text)


def unescape_xml(text: ColumnOrName) -> Column:
    """Restore the original text from ``escape_xml`` output that has already been read by an XML parser."""

    def decode_character(escape_sequence: Column) -> Column:
        return F.decode(
            F.unhex(
                F.concat(F.lit("0000FEFF0000"), F.substring(escape_sequence, 3, 4))
            ),
            "UTF-32",
        )

    return _replace_matches(as_column(text), _ENCODED_CHAR_PATTERN, decode_character)


def build_element(tag: str, /, *content: Column, **attributes: ColumnOrName) -> Column:
    """Wrap serialized XML (strings or arrays of strings) in an element, omitting null content and attributes."""
    serialized_attributes = [
        format_template(f' {name}="{{}}"', escape_xml(value))
        for name, value in attributes.items()
    ]
    suffix_parts = (
        [F.lit(">"), *content, F.lit(f"</{tag}>")] if content else [F.lit("/>")]
    )
    return F.concat_ws("", F.lit(f"<{tag}"), *serialized_attributes, *suffix_parts)


def struct_to_element(tag: str, struct: Column, schema: StructType) -> Column:
    """Recursively serialize a struct to an element with one child per non-null field. Return null for a null struct."""

    def serialize_field(name: str) -> Column:
        if isinstance(field_type := schema[name].dataType, StructType):
            return struct_to_element(name, struct[name], field_type)
        return format_template(f"<{name}>{{}}</{name}>", escape_xml(struct[name]))

    return F.when(
        struct.isNotNull(), build_element(tag, *map(serialize_field, schema.names))
    )
