"""Tests for event XML parsing and ingestion. The malformed documents and lines are synthetic."""

import json
from collections import defaultdict
from datetime import datetime, timedelta
from fnmatch import fnmatchcase
from xml.etree import ElementTree

from fleetgauge.plans import events
from fleetgauge.streaming.events import QUARANTINE, ingest_event_files
from tests.rows import at, cpu_record, event
from tests.support import assert_rows, to_multiset

TIMESTAMP_ATTRIBUTE = 'timestamp="2024-01-05T10:11:12.123Z"'
EVENT_TIME_UTC = datetime(2024, 1, 5, 10, 11, 12, 123_000)


def parse_valid_records(landing, event_name):
    """Yield (record, XML root, UTC time) for well-formed events with the given name, deduplicated by event ID."""
    for record in {
        record["event_id"]: record for record in landing.rows("event_records")
    }.values():
        if record["object_name"] == event_name:
            try:
                root = ElementTree.fromstring(record["event_data"] or "")
            except ElementTree.ParseError:
                continue
            yield record, root, datetime.fromisoformat(root.get("timestamp")).replace(
                tzinfo=None
            )


def add_row_numbers(rows, partition_key_index, sort_key):
    partitions = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        partitions[row[partition_key_index]].append(row)
        yield *row, len(partitions[row[partition_key_index]])


def test_failover_history_matches_python_reference(spark, fleet):
    expected = [
        (
            record["event_id"],
            record["server_name"],
            event_utc + timedelta(hours=record["utc_offset_hours"]),
            root.findtext("data[@name='availability_group_name']/value") or None,
            root.findtext("data[@name='previous_state']/text") or None,
            root.findtext("data[@name='current_state']/text") or None,
        )
        for record, root, event_utc in parse_valid_records(
            fleet, "availability_replica_state_change"
        )
        if fnmatchcase(
            record["file_name"].split("\\")[-1].lower(), "alwayson_health*.xel"
        )
    ]
    ranked_rows = add_row_numbers(
        expected, 1, lambda row: (EVENT_TIME_UTC - row[2], -row[0])
    )
    assert expected and to_multiset(
        events.failover_history(spark, fleet.folder).collect()
    ) == to_multiset(ranked_rows)


def test_deadlock_reports_match_python_reference(spark, fleet):
    expected_graphs = []
    deadlocks_by_object = defaultdict(list)
    for record, root, event_utc in parse_valid_records(fleet, "xml_deadlock_report"):
        xml_fragments = [
            f"<deadlock>{part.split('</deadlock>')[0]}</deadlock>"
            for part in record["event_data"].split("<deadlock>")[1:]
        ]
        expected_graphs += [
            (
                record["event_id"],
                deadlock_no,
                fragment.count("<process "),
                fragment.count("<victimProcess "),
                ElementTree.canonicalize(fragment),
            )
            for deadlock_no, fragment in enumerate(xml_fragments, start=1)
        ] or [(record["event_id"], None, None, None, None)]
        for deadlock in root.iter("deadlock"):
            victims = [victim.get("id") for victim in deadlock.iter("victimProcess")]
            waiters = [
                (lock.get("objectname"), waiter.get("id"))
                for lock in deadlock.find("resource-list")
                for waiter in lock.iter("waiter")
            ]
            for object_name in {
                lock.get("objectname") for lock in deadlock.find("resource-list")
            } - {None, ""}:
                deadlocks_by_object[record["server_name"], object_name].append(
                    (
                        event_utc,
                        any((object_name, victim) in waiters for victim in victims),
                    )
                )

    actual = (
        events.deadlock_graphs(spark, fleet.folder)
        .drop("server_name", "event_utc", "server_time")
        .collect()
    )
    assert to_multiset(
        (*row[:-1], row.graph and ElementTree.canonicalize(row.graph)) for row in actual
    ) == to_multiset(expected_graphs)
    counts = [
        (
            *key,
            len(deadlocks),
            sum(has_victim for _, has_victim in deadlocks),
            max(deadlocks)[0],
        )
        for key, deadlocks in deadlocks_by_object.items()
    ]
    ranked_rows = add_row_numbers(counts, 0, lambda row: (-row[2], row[1]))
    assert counts and to_multiset(
        events.deadlock_hotspots(spark, fleet.folder).collect()
    ) == to_multiset(ranked_rows)


def test_deadlock_reports_handle_xml_edge_cases(spark, landing):
    def build_report(*values):
        data = "".join(f"<data><value>{value}</value></data>" for value in values)
        return event(
            "xml_deadlock_report", f"<event {TIMESTAMP_ATTRIBUTE}>{data}</event>"
        )

    def build_lock_xml(tag, object_name, waiter_id):
        return f'<{tag} objectname="{object_name}"><waiter-list><waiter id="{waiter_id}"/></waiter-list></{tag}>'

    locks = [
        ("keylock", "a&amp;b", "p1"),
        ("ridlock", "a&amp;b", "p2"),
        ("newlock", "c", "p2"),
        ("keylock", "", "p1"),
    ]
    complex_xml = f"""<deadlock><victim-list><victimProcess id="p1"/></victim-list>
        <process-list><process id="p1">x &lt; "é"&#13;<![CDATA[</deadlock>]]></process><process id="p2"/></process-list>
        <resource-list>{"".join(build_lock_xml(*lock) for lock in locks)}<exchangeEvent/></resource-list></deadlock>"""
    no_victim_xml = f"<deadlock><resource-list>{build_lock_xml('keylock', 'c', 'p1')}</resource-list></deadlock>"
    records = [
        build_report(f"{complex_xml} stray text <deadlock/>", no_victim_xml),
        build_report("<other><deadlock/></other>"),
    ]
    folder = landing.land(
        event_records=[*records, *records, build_report(complex_xml[:-3])]
    )

    graphs_df = events.deadlock_graphs(spark, folder)
    assert_rows(
        graphs_df,
        "deadlock_no process_count victim_count",
        [(1, 2, 1), (2, 0, 0), (3, 0, 0), (None,) * 3],
    )
    assert ElementTree.canonicalize(
        graphs_df.where("deadlock_no = 1").first().graph
    ) == ElementTree.canonicalize(complex_xml)
    hotspots_df = events.deadlock_hotspots(spark, folder)
    assert_rows(
        hotspots_df,
        "object_name deadlocks victim_deadlocks position",
        [("c", 2, 0, 1), ("a&b", 1, 1, 2)],
    )


def test_reads_only_well_formed_events_with_valid_timestamps(spark, landing):
    def build_event_xml(group_name, attributes=TIMESTAMP_ATTRIBUTE, root="event"):
        group_xml = (
            f'<data name="availability_group_name"><value>{group_name}</value></data>'
        )
        fields = f'<data name="current_state"><text/></data>{group_xml}'
        return f'<{root} {attributes}>{fields}<data name="current_state"><text>second</text></data></{root}>'

    valid_docs = [
        build_event_xml(" a &amp; b "),
        f'<?xml version="1.0"?>\n{build_event_xml("<![CDATA[<c>]]>")}\n',
    ]
    malformed_docs = [
        None,
        "",
        build_event_xml("x")[:-1],
        build_event_xml("x") + "tail",
        build_event_xml("x") * 2,
        build_event_xml("&bogus;"),
        build_event_xml("<b>"),
    ]
    no_event_time_docs = [
        build_event_xml("x", ""),
        build_event_xml("x", 'timestamp="2024-02-30T10:11:12.123Z"'),
        build_event_xml("x", root="other"),
    ]
    event_name = "availability_replica_state_change"
    records = [
        event(
            event_name, doc, file_name="L:\\ALWAYSON_HEALTH_1.XEL", utc_offset_hours=-8
        )
        for doc in valid_docs + malformed_docs + no_event_time_docs
    ]
    other_file_record = event(
        event_name, valid_docs[0], file_name="L:\\AlwaysOn_health\\trace.xel"
    )
    assert_rows(
        events.failover_history(
            spark, landing.land(event_records=[*records, *records, other_file_record])
        ),
        "group_name current_state event_time position",
        [
            (" a & b ", None, EVENT_TIME_UTC - timedelta(hours=8), 2),
            ("<c>", None, EVENT_TIME_UTC - timedelta(hours=8), 1),
        ],
    )


def test_deduplicates_cpu_readings(spark, landing):
    record_to_truncate = cpu_record(3, 120, 1, 1)
    records = [
        cpu_record(1, 0, 10, 80),
        cpu_record(1, 0, 70, 60),
        cpu_record(1, 60, 5, 5),
        cpu_record(2, 90, 1, 1, ms_ticks=None),
    ]
    folder = landing.land(
        event_records=[
            *records,
            {**record_to_truncate, "event_data": record_to_truncate["event_data"][:-3]},
        ]
    )
    assert_rows(
        events.cpu_utilization_history(spark, folder),
        "event_time sql_cpu other_cpu is_newest",
        [(at(0), 70, -30, False), (at(60), 5, 90, True)],
    )


def test_ingest_deduplicates_events_and_quarantines_malformed_records(
    spark, tmp_path, store
):
    def write_events(file_name, part_name, *records, corrupt_lines=()):
        (tmp_path / f"file={file_name}").mkdir(exist_ok=True)
        lines = [
            json.dumps(
                {**record, "file_name": f"L:\\{file_name}"}, default=datetime.isoformat
            )
            for record in records
        ]
        (tmp_path / f"file={file_name}" / part_name).write_text(
            "\n".join([*lines, *corrupt_lines])
        )

    valid_event = event("error_reported", f"<event {TIMESTAMP_ATTRIBUTE}/>")
    truncated_event = event("error_reported", f"<event {TIMESTAMP_ATTRIBUTE}><da")
    write_events(
        "SYSTEM_health_0.XEL", "a.json", valid_event, valid_event, truncated_event
    )
    write_events(
        "custom_trace.xel",
        "a.json",
        event("error_reported", f"<event {TIMESTAMP_ATTRIBUTE}/>"),
    )
    columns = "family loaded rejected first_utc"
    assert_rows(
        ingest_event_files(spark, str(tmp_path), store),
        columns,
        [("system_health", 1, 1, EVENT_TIME_UTC)],
    )

    write_events(
        "SYSTEM_health_0.XEL",
        "b.json",
        valid_event,
        truncated_event,
        corrupt_lines=['{"event_id": 9'],
    )
    write_events("AlwaysOn_health.xel", "a.json", event("error_reported", None))
    expected = [
        ("system_health", 1, 1, EVENT_TIME_UTC),
        ("alwayson_health", 0, 1, None),
        (None, 0, 1, None),
    ]
    assert_rows(ingest_event_files(spark, str(tmp_path), store), columns, expected)
    expected_quarantined = [
        (truncated_event["event_data"], None),
        (None, None),
        (None, '{"event_id": 9'),
    ]
    assert_rows(QUARANTINE.read(store), "event_data damaged_line", expected_quarantined)
