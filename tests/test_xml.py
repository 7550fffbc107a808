"""Test XML shredding and serialization against Python's parser. Malformed documents and unusual names are synthetic."""

import json
import random
import re
from dataclasses import replace
from xml.etree import ElementTree

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions import xpath
from fleetgauge.functions.xml_output import build_element, escape_xml, unescape_xml
from fleetgauge.operators.activity_options import ActivityOptions
from fleetgauge.operators.shredding import shred
from fleetgauge.plans import activity, events
from tests.rows import catalog_object, event, lock, request, session
from tests.support import assert_rows, to_multiset, executed_plan
from tests.test_events import TIMESTAMP_ATTRIBUTE, parse_valid_records

NESTED_XML = """<?xml version="1.0"?><!-- <a> --><a k='/>'><a k="2"/><b><a k="&lt;3">x<![CDATA[</a>]]><a k="4">é😀</a
></a></b><?note <a>?><a k="5">&#38;<a/></a></a> """
SPECIAL_CHARACTERS = (
    "".join(map(chr, range(33)))
    + "<&>\"']]> _x0041_ _x0042\x01 _x005F_ \x7f\x85\u2028\ufffe\uffff\ufeff😀 "
)


def create_text_df(spark, texts):
    return spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).repartition(4)


def shape(node):
    return (
        node.tag,
        node.attrib,
        node.text,
        [(shape(child), child.tail) for child in node],
    )


def test_shred_extracts_complete_nodes_including_nested_matches(spark):
    documents_df = create_text_df(spark, [NESTED_XML]).select(
        xpath.well_formed_xml_or_null("text").alias("xml")
    )
    rows = sorted(
        shred(documents_df, "xml", "//a", "node", key="/*/@k", own="/*/text()")
        .drop("xml")
        .collect()
    )
    expected = list(ElementTree.fromstring(NESTED_XML).iter("a"))
    assert [shape(ElementTree.fromstring(row.node)) for row in rows] == list(
        map(shape, expected)
    )
    assert [(row.node_no, row.key) for row in rows] == [
        (position, node.get("k")) for position, node in enumerate(expected, 1)
    ]
    assert all(row.node in NESTED_XML for row in rows)


def test_xpath_values_exists_and_outer_shred(spark):
    documents_df = create_text_df(spark, [NESTED_XML, "<b/>", "<a>", None]).select(
        xpath.well_formed_xml_or_null("text").alias("xml")
    )
    values_col = xpath.values(
        "xml", **{f"k{position}": f"(//@k)[{position}]" for position in range(1, 13)}
    )
    extracted_df = documents_df.select(
        xpath.exists("xml", "/a/b[a/@k = '<3']").alias("found"),
        xpath.value("xml", "//b").alias("text"),
        values_col.alias("all"),
    )
    keys = ("/>", "2", "<3", "4", "5", *[None] * 7)
    null_row = (None, None, None)
    assert_rows(
        extracted_df,
        "found text all",
        [(True, "x</a>é😀", keys), (False, None, (None,) * 12), null_row, null_row],
    )
    shredded_df = shred(documents_df, "xml", "/a/a", "node", outer=True, key="/*/@k")
    assert_rows(shredded_df, "node_no key", [(1, "2"), (2, "5"), *[(None, None)] * 3])


def test_malformed_documents_return_null_without_raising(spark):
    def count_elements(text):
        try:
            return len(list(ElementTree.fromstring(text).iter()))
        except ElementTree.ParseError:
            return None

    rng = random.Random(9)
    valid_xml = NESTED_XML.partition("?>")[2]
    mutations = [*"<>&\"'/= \x00\x0b\uffff\u2003😀", "", ""]
    mutations += ["]]>", "--", "&#1;", "&#32;", "<![CDATA[ ]]>", ' k="1"', "<c/>"]
    texts = {
        valid_xml[:offset]
        + rng.choice(mutations)
        + valid_xml[offset + rng.randrange(3) :]
        for offset in [*range(len(valid_xml))] * 8
    }
    texts |= {
        text
        for mutation in mutations
        for text in (mutation + valid_xml, valid_xml + mutation)
    } | {"", "<?xml a?><?xml a?><a/>"}
    counts_df = create_text_df(spark, texts).select(
        "text", F.size(xpath.nodes(xpath.well_formed_xml_or_null("text"), "//*"))
    )
    assert dict(counts_df.collect()) == {text: count_elements(text) for text in texts}


def reference_deadlock_participants(landing):
    def parse_int(text):
        return int(text) if re.fullmatch(r"[+-]?[0-9]{1,18}", text or "") else None

    for record, root, utc in parse_valid_records(landing, "xml_deadlock_report"):
        for deadlock_no, deadlock in enumerate(root.findall("data/value/deadlock"), 1):
            processes = {
                node.get("id"): node
                for node in deadlock.findall("process-list/process[@id]")[::-1]
            }
            victim_ids = [
                node.get("id")
                for node in deadlock.findall("victim-list/victimProcess[@id]")
            ]
            for resource_no, resource in enumerate(
                deadlock.findall("resource-list/*"), 1
            ):
                for role in ("owner", "waiter"):
                    for entry_no, entry in enumerate(
                        resource.findall(f"{role}-list/{role}"), 1
                    ):
                        process_id = entry.get("id") or None
                        process = processes.get(process_id, ElementTree.Element("none"))
                        yield (
                            *(
                                record["event_id"],
                                deadlock_no,
                                resource_no,
                                role,
                                entry_no,
                                record["server_name"],
                                utc,
                            ),
                            *(
                                resource.tag,
                                resource.get("objectname") or None,
                                process_id,
                            ),
                            *(
                                parse_int(process.get("spid")),
                                parse_int(process.get("waittime")),
                            ),
                            *(
                                process.get("loginname") or None,
                                process.findtext("inputbuf") or None,
                                process_id in victim_ids,
                            ),
                        )


def test_deadlock_participants_match_python_reference(spark, fleet, landing):
    edge_case_xml = """<deadlock/><deadlock>
        <resource-list><exchangeEvent/>
            <newlock objectname=""><waiter-list><waiter id="gone"/><waiter id="p&amp;1"/><waiter/></waiter-list>
                <owner-list><owner id=""/></owner-list><owner-list><owner id="p2"/></owner-list></newlock>
            <keylock objectname=" a&lt;b "><owner-list><owner id="p&#38;1"/></owner-list></keylock></resource-list>
        <process-list><process spid="1"/><process id="" spid="2"/>
            <process id="p&amp;1" spid="7" waittime="1.5" loginname=" x "><inputbuf> a &lt;<![CDATA[<b>]]>&#13;
            </inputbuf><inputbuf>second</inputbuf></process><process id="p&amp;1" spid="8"/>
            <process id="p2" spid=" 9" waittime="-3" loginname=""><inputbuf/><inputbuf>second</inputbuf></process>
        </process-list><victim-list><victimProcess/><victimProcess id=""/><victimProcess id="gone"/></victim-list>
        </deadlock>"""
    report_xml = f"<event {TIMESTAMP_ATTRIBUTE}><data><value>{edge_case_xml}</value></data><data><value>{edge_case_xml}</value></data></event>"
    synthetic_events = [
        event("xml_deadlock_report", text)
        for text in (report_xml, report_xml[:-1], None)
    ]
    result_df = events.deadlock_participants(
        spark,
        landing.land(event_records=fleet.rows("event_records") + synthetic_events * 2),
    )
    assert not re.search("Python|Arrow", executed_plan(result_df))
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_deadlock_participants(landing)
    )
    assert (
        result_df.where(
            F.col("server_name") == synthetic_events[0]["server_name"]
        ).count()
        == 12
    )


def test_event_fields_filters_events_by_xpath(spark, landing):
    def build_error_event(error_number):
        fields_xml = f'<data name="error"><value>{error_number}</value></data>'
        fields_xml += "<data><value><x/></value><text>a &amp; b</text></data>"
        return event(
            "error_reported",
            f"<event {TIMESTAMP_ATTRIBUTE}>{fields_xml}</event>",
            file_name="a.xel",
        )

    landing_dir = landing.land(
        event_records=[build_error_event(17), build_error_event(1205)]
    )
    fields_df = events.event_fields(
        spark, landing_dir, having="/event/data[@name = 'error'][value > 1000]"
    )
    assert_rows(
        fields_df,
        "field_no name value text",
        [(1, "error", "1205", None), (2, None, None, "a & b")],
    )


def decoded(text):
    return re.sub(r"_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)


def test_escaped_text_round_trips_in_python_and_spark(spark):
    rng = random.Random(3)
    fragments = [*SPECIAL_CHARACTERS, "_x", "_x00", "0041", "41_"]
    texts = [
        SPECIAL_CHARACTERS,
        "plain",
        "a" * 100_000 + "<",
        *("".join(rng.choices(fragments, k=6)) for _ in range(300)),
    ]
    serialized_df = create_text_df(spark, texts).select(
        "text",
        build_element("a", escape_xml("text"), b="text", c=F.lit(None)).alias("xml"),
    )
    unescaped_cols = [
        unescape_xml(xpath.value(xpath.well_formed_xml_or_null("xml"), path))
        for path in ("/a", "/a/@b")
    ]
    for text, xml, *spark_values in serialized_df.select(
        "*", *unescaped_cols
    ).collect():
        root = ElementTree.fromstring(xml)
        assert [
            decoded(root.text),
            *map(decoded, root.attrib.values()),
            *spark_values,
        ] == [text] * 4


def xml_to_dicts(xml):
    def parse_node(node, **aliases):
        attributes = {
            aliases.get(name, name): decoded(value) for name, value in node.items()
        }
        return attributes | (
            {"request_count": int(attributes["request_count"])}
            if node.tag == "Lock"
            else {"locks": parse_locks(node)}
        )

    def parse_locks(node):
        aliases = {"resource_type": "lock_type", "resource_description": "description"}
        return [
            parse_node(lock_node, **aliases) for lock_node in node.findall("Locks/Lock")
        ]

    def parse_objects(database):
        return {
            "objects": [
                parse_node(object_node, name="object_name")
                for object_node in database.findall("Objects/Object")
            ]
        }

    return [
        parse_node(database, name="database_name") | parse_objects(database)
        for database in ElementTree.fromstring(xml)
    ]


def test_activity_report_serializes_nested_columns_as_xml(spark, landing):
    landing_dir = landing.land(
        session_samples=[
            session(session_id, settings={"language": "a<\x07", "isolation_level": 2})
            for session_id in (1, 2)
        ],
        request_samples=[request(1)],
        lock_samples=[lock("DATABASE", request_mode="S")],
    )
    options = ActivityOptions(
        locks=True,
        additional_info=True,
        columns="[locks][additional_info]",
        add_blockers=False,
    )
    report_df = activity.session_activity_all_options(
        spark, landing_dir, replace(options, nested="xml")
    )
    assert (
        report_df.schema.simpleString()
        == StructType.fromDDL(replace(options, nested="xml").schema()).simpleString()
    )
    settings_xml = "<language>a&lt;_x0007_</language><isolation_level>ReadCommitted</isolation_level>"
    request_xml = "<command_type>SELECT</command_type><sql_handle>h</sql_handle><plan_handle>p</plan_handle>"
    locks_xml = '<Locks><Lock request_mode="S" request_status="GRANT" request_count="1"/></Locks>'
    expected = [
        (
            f'<Databases><Database name="ledger">{locks_xml}</Database></Databases>',
            settings_xml + request_xml,
        ),
        (None, settings_xml),
    ]
    assert_rows(
        report_df,
        "locks additional_info",
        [
            (locks, f"<additional_info>{info}</additional_info>")
            for locks, info in expected
        ],
    )
