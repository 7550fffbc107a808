"""Shred XML columns into rows: event fields, deadlock participants and cached plan operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import xpath
from fleetgauge.functions.columns import ColumnOrName, project_array_fields
from fleetgauge.functions.text import try_parse_bigint
from fleetgauge.keys import SERVER
from fleetgauge.operators.events import DEADLOCK_EVENT, with_parsed_event

_EVENT_COLUMNS = ["event_id", *SERVER, "event_utc"]
_PARTICIPANT_XPATHS = {
    "owner": "/*/owner-list/owner",
    "waiter": "/*/waiter-list/waiter",
}


def shred(
    df: DataFrame,
    xml: ColumnOrName,
    path: str,
    name: str,
    /,
    outer: bool = False,
    **value_paths: str,
) -> DataFrame:
    """Explode ``xml`` into one row per element matching the XPath ``path``.

    ``xml`` must come from ``xpath.well_formed_xml_or_null`` or be an element of such a document. Each match is stored
    in the column ``name``, with its 1-based position in ``<name>_no``. ``value_paths`` maps additional column names to
    XPaths in which ``/*`` is the matched element. With ``outer``, rows without a match are kept with nulls.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    position_col = f"{name}_no"
    shredded = df.select("*", explode(xpath.nodes(xml, path)).alias(position_col, name))
    shredded = shredded.withColumn(position_col, F.col(position_col) + 1)
    # Emit the values through a generator so that downstream filters on them do not re-evaluate the XPaths.
    return (
        shredded.select("*", F.inline(F.array(xpath.values(name, **value_paths))))
        if value_paths
        else shredded
    )


def _repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition to an explicit count to prevent AQE coalescing, since parsing costs far more than data size suggests."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _distinct_valid_events(records: DataFrame) -> DataFrame:
    deduplicated = _repartition_for_parsing(
        records.select("event_id", *SERVER, "object_name", "event_data"), "event_id"
    ).distinct()
    valid_events = (
        with_parsed_event(deduplicated)
        .where("event_utc IS NOT NULL")
        .withColumnRenamed("object_name", "event_name")
    )
    return valid_events.select(
        *_EVENT_COLUMNS,
        "event_name",
        F.explode(F.array(xpath.well_formed_xml_or_null("event_data"))).alias("event"),
    )


def event_fields(records: DataFrame, having: str | None = None) -> DataFrame:
    """Return one row per data element of valid file-based events, optionally only those matching the XPath ``having``."""
    events = _distinct_valid_events(records.where("file_name IS NOT NULL"))
    if having:
        events = events.where(xpath.exists("event", having))
    fields = shred(
        events,
        "event",
        "/event/data",
        "field",
        name="/*/@name",
        value="/*/value[not(*)]",
        text="/*/text",
    )
    return fields.select(
        "event_id",
        "field_no",
        *_EVENT_COLUMNS[1:],
        "event_name",
        "name",
        "value",
        "text",
    )


def deadlock_participants(records: DataFrame) -> DataFrame:
    """Return one row per owner and waiter of each deadlock resource, with process details and a victim flag."""

    def parse_process(process: Column) -> Column:
        attributes = {
            name: f"/*/@{name}" for name in ("id", "spid", "waittime", "loginname")
        }
        return xpath.values(process, **attributes, inputbuf="/*/inputbuf")

    def extract_participants(role: str) -> Column:
        return F.struct(
            F.lit(role).alias("role"),
            xpath.nodes("resource", _PARTICIPANT_XPATHS[role]).alias("entries"),
        )

    reports = _distinct_valid_events(
        records.where(F.col("object_name") == DEADLOCK_EVENT)
    )
    deadlocks = shred(
        reports, "event", "/event/data/value/deadlock", "deadlock"
    ).withColumns(
        {
            "processes": F.transform(
                xpath.nodes("deadlock", "/*/process-list/process"), parse_process
            ),
            "victims": F.xpath("deadlock", F.lit("/*/victim-list/victimProcess/@id")),
        }
    )
    resources = shred(
        deadlocks,
        "deadlock",
        "/*/resource-list/*",
        "resource",
        kind="name(/*)",
        name="/*/@objectname",
    )
    by_role = resources.select(
        "*", F.inline(F.array(*map(extract_participants, _PARTICIPANT_XPATHS)))
    )
    process_ids = F.transform("entries", lambda entry: xpath.value(entry, "/*/@id"))
    process = F.get(
        F.filter("processes", lambda candidate: candidate["id"] == F.col("process_id")),
        0,
    )
    participants = by_role.select(
        "*", F.posexplode(process_ids).alias("place", "process_id")
    ).withColumn("process", process)
    return participants.select(
        "event_id",
        "deadlock_no",
        "resource_no",
        "role",
        (F.col("place") + 1).alias("entry_no"),
        *_EVENT_COLUMNS[1:],
        F.col("kind").alias("resource_kind"),
        F.col("name").alias("object_name"),
        "process_id",
        try_parse_bigint("process.spid").alias("session_id"),
        try_parse_bigint("process.waittime").alias("wait_ms"),
        F.col("process.loginname").alias("login_name"),
        F.col("process.inputbuf").alias("input_buffer"),
        F.expr("coalesce(array_contains(victims, process_id), false) AS is_victim"),
    )


def plan_operators(batches: DataFrame, path: str = "//RelOp") -> DataFrame:
    """Aggregate cached statement counts, executions and CPU time across the fleet by table and plan operator.

    Each distinct plan is parsed once. A statement counts once per table and operator, even if its plan repeats the pair.
    """
    stats = F.inline(
        project_array_fields(
            "query_stats", "statement_plan", "execution_count", "total_worker_time"
        )
    )
    by_plan = (
        batches.select(stats)
        .where("statement_plan IS NOT NULL")
        .groupBy("statement_plan")
    )
    metrics = {
        "entries": F.lit(1),
        "executions": F.col("execution_count"),
        "total_cpu": F.col("total_worker_time"),
    }
    plans = _repartition_for_parsing(
        by_plan.agg(*[F.sum(value).alias(name) for name, value in metrics.items()]),
        "statement_plan",
    )
    operator_nodes = xpath.nodes(xpath.well_formed_xml_or_null("statement_plan"), path)
    table_operators = F.transform(
        operator_nodes,
        lambda node: xpath.values(node, table_name="/*/@table", operator="/*/@op"),
    )
    by_table_operator = plans.select(
        *metrics, F.inline(F.array_distinct(table_operators))
    ).groupBy("table_name", "operator")
    return by_table_operator.agg(*[F.sum(name).alias(name) for name in metrics])
