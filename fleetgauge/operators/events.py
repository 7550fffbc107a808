"""Extract failovers, deadlocks and CPU utilization from event files and ring buffers."""

import re
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fleetgauge.functions import xml
from fleetgauge.functions.text import extract_file_name, format_template, folder_of
from fleetgauge.functions.times import HOUR, millis_to_interval, seconds
from fleetgauge.keys import SAMPLE, SERVER
from fleetgauge.operators import deadlock_xml
from fleetgauge.operators.skew import with_row_number, with_preceding_max_by_time
from fleetgauge.sources.workspace import checkpoint_frame

# Rollover file patterns for the event sessions that run on every server.
EVENT_FILE_GLOBS = {
    "alwayson_health": "AlwaysOn_health*.xel",
    "system_health": "system_health*.xel",
}

DEADLOCK_EVENT = "xml_deadlock_report"
REPLICA_CHANGE_EVENT = "availability_replica_state_change"
CPU_BUFFER = "RING_BUFFER_SCHEDULER_MONITOR"

_CPU_RECORD_SCHEMA = """_id string,
    SchedulerMonitorEvent struct<SystemHealth struct<ProcessUtilization string, SystemIdle string>>"""

# Pickle the parsers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(deadlock_xml)


def matches_file_glob(glob_pattern: str) -> Column:
    """Check whether the base name of ``file_name`` matches a ``*`` wildcard pattern, ignoring case."""
    like_pattern = re.sub(r"[\\%_]", r"\\\g<0>", glob_pattern).replace("*", "%")
    return F.lower(extract_file_name("file_name")).like(like_pattern.lower())


def with_parsed_event(records: DataFrame) -> DataFrame:
    """Add the parsed ``event`` and its ``event_utc``, which is null for malformed records."""
    parsed = records.withColumn(
        "event",
        F.explode_outer(xml.parse_document("event_data", "event", xml.EVENT_SCHEMA)),
    )
    return parsed.withColumn("event_utc", xml.parse_event_timestamp(F.col("event")))


def parse_valid_events(records: DataFrame, event_name: str) -> DataFrame:
    """Parse events named ``event_name``, drop malformed ones and add ``server_time``. Duplicates are kept."""
    events = with_parsed_event(records.where(F.col("object_name") == event_name)).where(
        "event_utc IS NOT NULL"
    )
    return events.withColumn(
        "server_time", F.col("event_utc") + seconds(F.col("utc_offset_hours") * HOUR)
    )


def failover_history(records: DataFrame) -> DataFrame:
    """Return availability replica state changes, ranked newest first per server."""
    event = F.col("event")
    alwayson_records = records.where(
        matches_file_glob(EVENT_FILE_GLOBS["alwayson_health"])
    )
    changes = parse_valid_events(alwayson_records, REPLICA_CHANGE_EVENT).select(
        "event_id",
        "server_name",
        F.col("server_time").alias("event_time"),
        xml.get_event_data_field(event, "availability_group_name", "value").alias(
            "group_name"
        ),
        xml.get_event_data_field(event, "previous_state", "text").alias(
            "previous_state"
        ),
        xml.get_event_data_field(event, "current_state", "text").alias("current_state"),
    )
    return with_row_number(
        changes.distinct(), SERVER, [F.desc("event_time"), F.desc("event_id")]
    )


def _parse_deadlock_column(extractor: Callable, element_type: str) -> Column:
    result_type = DataType.fromDDL(f"array<{element_type}>")
    return F.arrow_udf(
        deadlock_xml.make_deadlock_parser(extractor, to_arrow_type(result_type)),
        result_type,
    )("event_data")


def deadlock_graphs(records: DataFrame) -> DataFrame:
    """Return one row per deadlock, numbered within its event.

    An event with no deadlocks yields one row with null deadlock columns.
    """
    graphs = _parse_deadlock_column(
        deadlock_xml.graph, "struct<process_count int, victim_count int, graph string>"
    )
    reports = records.select(
        "event_id", "server_name", "utc_offset_hours", "object_name", "event_data"
    ).distinct()
    return (
        parse_valid_events(reports, DEADLOCK_EVENT)
        .select("*", F.posexplode_outer(graphs).alias("place", "deadlock"))
        .selectExpr(
            "event_id",
            "place + 1 AS deadlock_no",
            "server_name",
            "event_utc",
            "server_time",
            "deadlock.*",
        )
    )


def deadlock_hotspots(records: DataFrame) -> DataFrame:
    """Count deadlocks per object, ranked in descending order per server."""
    objects = _parse_deadlock_column(
        deadlock_xml.objects, "array<struct<object_name string, has_victim boolean>>"
    )
    event_key = [*SERVER, "event_id", "event_utc"]
    reports = parse_valid_events(records, DEADLOCK_EVENT)
    deadlocks = reports.select(
        *event_key, F.posexplode(objects).alias("place", "objects")
    )
    counts = (
        deadlocks.select(*event_key, "place", F.inline("objects"))
        .distinct()
        .groupBy(*SERVER, "object_name")
        .agg(
            F.count("*").alias("deadlocks"),
            F.count_if("has_victim").alias("victim_deadlocks"),
            F.max("event_utc").alias("last_utc"),
        )
    )
    return with_row_number(counts, SERVER, [F.desc("deadlocks"), "object_name"])


def event_file_patterns(records: DataFrame) -> DataFrame:
    """Return the rollover file glob per server and event session, with file and record counts."""
    path = F.col("path")
    session_name = F.regexp_replace(
        extract_file_name(path), r"(?:_[0-9]+_[0-9]+)?\.xel\z", ""
    )
    files = records.select(
        *SERVER, "event_id", "collected_at", F.lower("file_name").alias("path")
    )
    per_file = files.where(path.endswith(".xel")).distinct().groupBy(*SERVER, "path")
    per_file = per_file.agg(
        F.count("*").alias("records"), F.max("collected_at").alias("last_collected")
    )
    return per_file.groupBy(
        *SERVER,
        format_template("{}{}*.xel", folder_of(path), session_name).alias("pattern"),
    ).agg(
        F.count("*").alias("files"),
        F.sum("records").alias("records"),
        F.max("last_collected").alias("last_collected"),
    )


def cpu_records(records: DataFrame) -> DataFrame:
    """Parse and deduplicate the scheduler monitor's CPU readings.

    The ring buffer is polled repeatedly, so only the latest copy of each reading is kept.
    """
    health = F.col("record.SchedulerMonitorEvent.SystemHealth")
    readings = (
        records.where(F.col("object_name") == CPU_BUFFER)
        .withColumn(
            "record",
            F.explode(xml.parse_document("event_data", "Record", _CPU_RECORD_SCHEMA)),
        )
        .select(
            *SERVER,
            F.col("record._id").try_cast("bigint").alias("record_id"),
            (
                F.col("collected_at")
                - millis_to_interval(F.col("ms_ticks") - F.col("record_ticks"))
            ).alias("event_time"),
            "event_id",
            health["ProcessUtilization"].try_cast("int").alias("sql_cpu"),
            health["SystemIdle"].try_cast("int").alias("idle"),
        )
    )
    return (
        readings.dropna()
        .groupBy(*SERVER, "record_id", "event_time")
        .agg(
            F.max("event_id").alias("event_id"),
            F.max_by("sql_cpu", "event_id").alias("sql_cpu"),
            F.max_by("idle", "event_id").alias("idle"),
        )
        .withColumn("total_cpu", 100 - F.col("idle"))
    )


def cpu_utilization_history(records: DataFrame) -> DataFrame:
    """Return each server's CPU time series, split into database engine, other processes and idle time."""
    readings = checkpoint_frame(cpu_records(records))
    reading_key = [*SERVER, "record_id", "event_time"]
    latest = readings.groupBy(SERVER).agg(
        F.max(F.struct("event_time", "record_id")).alias("newest")
    )
    return readings.join(
        latest.select(*SERVER, "newest", "newest.*"), reading_key, "left"
    ).selectExpr(
        *reading_key,
        "sql_cpu",
        "idle",
        "total_cpu - sql_cpu AS other_cpu",
        "total_cpu",
        "newest IS NOT NULL AS is_newest",
    )


def cpu_at_samples(samples: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each sample to its server's latest CPU reading at or before the sample time.

    Samples and readings are unioned into one timeline to avoid comparing each sample with all earlier readings.
    """
    reading = F.struct("event_time", "event_id", "total_cpu", "sql_cpu").alias(
        "reading"
    )
    readings = cpu_records(records).select(
        *SERVER, F.col("event_time").alias("sampled_at"), reading
    )
    timeline = readings.unionByName(
        samples.select(SAMPLE).distinct(), allowMissingColumns=True
    )
    timeline = checkpoint_frame(timeline.withColumn("is_sample", F.isnull("reading")))
    forward_filled = with_preceding_max_by_time(
        timeline, SERVER, ["sampled_at", "is_sample"], F.col("reading"), "latest"
    )
    return forward_filled.where("is_sample").selectExpr(
        *SAMPLE, "latest.total_cpu AS server_cpu", "latest.sql_cpu"
    )
