"""Parse event XML on the JVM without failing on truncated documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.text import (
    blank_to_null,
    regexp_extract_or_null,
    format_template,
)

EVENT_SCHEMA = "_timestamp string, data array<struct<_name string, value array<string>, text array<string>>>"

PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
    "ignoreSurroundingSpaces": "false",
}
XML_DECLARATION_PATTERN = r"\A\x{FEFF}?<\?xml\s[^>]*\?>"
# Characters that are invalid in XML, even as character references.
INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_UTC_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)Z\z"
)


def parse_document(xml: ColumnOrName, root: str, fields: str) -> Column:
    """Return an array containing the parsed root, or an empty array unless the text is one well-formed ``root`` element.

    ``from_xml`` ignores the root's name and any trailing content, so the text is parsed inside an envelope element
    that must contain nothing else. Exploding the array prevents downstream filters from parsing the text again.
    """
    schema = f"{root} array<struct<{fields}>>, xs_any array<string>, _VALUE array<string>, malformed string"
    wrapped = format_template(
        "<envelope>{}</envelope>", F.regexp_replace(xml, XML_DECLARATION_PATTERN, "")
    )
    envelope = F.from_xml(wrapped, schema, PARSER_OPTIONS)

    def contains_only_root(parsed: Column) -> Column:
        has_extra_content = (
            parsed["xs_any"].isNotNull()
            | parsed["_VALUE"].isNotNull()
            | parsed["malformed"].isNotNull()
        )
        return ~has_extra_content & (F.size(parsed[root]) == 1)

    return F.flatten(F.filter(F.array(envelope), contains_only_root).getField(root))


def parse_event_timestamp(event: Column) -> Column:
    """Parse an event's timestamp attribute, returning null unless it is a valid UTC timestamp."""
    return regexp_extract_or_null(event["_timestamp"], _UTC_TIMESTAMP_PATTERN).try_cast(
        "timestamp_ntz"
    )


def get_event_data_field(event: Column, name: str, child: str) -> Column:
    """Return the ``value`` or ``text`` child of the first data element with this name, or null if missing or empty."""
    element = F.get(F.filter(event["data"], lambda data: data["_name"] == name), 0)
    return blank_to_null(F.get(element[child], 0))
