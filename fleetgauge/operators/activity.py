"""Session activity report: one row per request or idle session, with a configurable level of detail."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import tasks, times
from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.sessions import decode_session_settings, is_blocked
from fleetgauge.functions.statements import extract_statement_or_batch, statement
from fleetgauge.functions.transactions import (
    get_log_usage_by_database,
    build_log_usage_columns,
)
from fleetgauge.functions.xml_output import struct_to_element
from fleetgauge.keys import BATCH, REQUEST, SESSION
from fleetgauge.operators.activity_options import (
    DELTAS,
    FORMATTED_NUMBERS,
    ActivityOptions,
)
from fleetgauge.operators.blocked_resources import lock_wait_details
from fleetgauge.operators.deltas import request_deltas
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.jobs import agent_job_sessions
from fleetgauge.operators.locks import lock_documents, locks_as_xml
from fleetgauge.operators.plan_cache import batch_plan, statement_stat, avg_duration_ms
from fleetgauge.operators.samples import (
    SampleWindows,
    deduplicate_by_session,
    sample_intervals,
)
from fleetgauge.operators.session_filter import blocking_graphs, with_blockers
from fleetgauge.operators.tasks import request_top_wait
from fleetgauge.sources.telemetry import Telemetry

# Columns in both sessions and requests. A row uses the request's value, or the session's if it has no request.
_SHARED_COLUMNS = (
    "status",
    "database_name",
    "start_time",
    "sql_handle",
    "cpu_time",
    "logical_reads",
    "physical_reads",
    "writes",
    "tempdb_allocations",
    "tempdb_current",
)


def session_activity(
    telemetry: Telemetry, options: ActivityOptions = ActivityOptions()
) -> DataFrame:
    """Build the activity report for every sample, reading only the tables that supply a required column."""
    selected_cols = options.selected_columns()
    required_cols = {
        *selected_cols,
        *(options.sort_columns() if "position" in selected_cols else ()),
    }

    get_graphs = cache(
        partial(
            blocking_graphs, telemetry.sessions, telemetry.requests, options.sessions
        )
    )
    df = _join_sessions_and_requests(
        _build_session_rows(telemetry, options, get_graphs),
        _build_request_rows(telemetry, options, required_cols),
        options,
    )
    if required_cols & set(DELTAS.values()):
        df = _with_deltas(
            df, sample_intervals(telemetry.sessions, options.delta_seconds)
        )
    if "blocked_session_count" in required_cols:
        df = _with_blocked_session_count(df, get_graphs())
    if "additional_info" in required_cols:
        df = _with_additional_info_inputs(df, telemetry, options)
    sources = [telemetry.sessions, telemetry.requests]
    if required_cols & {"locks", "locks_part"}:
        df = _with_locks(df, telemetry)
        sources = [*sources, telemetry.locks]
    # Rows are partitioned by session up to here. Two shuffles remain: by sample, then for the SQL text join.
    df = _with_row_numbers_and_widths(df, options, SampleWindows(*sources))
    # Join SQL text and plans last to avoid shuffling a copy of them with every row.
    if required_cols & {"sql_text", "query_plan", "avg_elapsed_ms", "avg_duration"}:
        df = _with_sql_text(df, telemetry.batches, options)
    # Decode and format values after the last shuffle, because strings are larger than codes and numbers.
    if "additional_info" in required_cols:
        df = df.withColumn("additional_info", _additional_info(telemetry))
    df = _format_output(df, options).select(*REQUEST, *selected_cols)
    return _serialize_nested_as_xml(df) if options.nested == "xml" else df


def _build_session_rows(
    telemetry: Telemetry, options: ActivityOptions, get_graphs: Callable[[], Graphs]
) -> DataFrame:
    """Return the sessions to report, with all session-level columns. The optimizer prunes unused columns."""
    if options.add_blockers:
        sessions = with_blockers(telemetry.sessions, get_graphs(), options.sessions)
    else:
        sessions = telemetry.sessions.where(options.sessions.condition())
    if options.transactions:
        sessions = sessions.withColumn(
            "log_use", get_log_usage_by_database()
        ).withColumns(build_log_usage_columns("log_use"))
    last_end = F.col("last_request_end_time")
    idle_since = F.when(
        last_end != times.timestamp_literal(times.SENTINEL_DATETIME), last_end
    ).otherwise(F.col("login_time"))
    return deduplicate_by_session(
        sessions.withColumns(
            {"start_time": idle_since, **tasks.get_session_tempdb_usage()}
        )
    )


def _build_request_rows(
    telemetry: Telemetry, options: ActivityOptions, required_cols: set[str]
) -> DataFrame:
    derived_cols = {
        **{name: tasks.sum_task_counter(name) for name in tasks.TASK_COUNTERS},
        **tasks.get_request_tempdb_usage(),
        "tasks": tasks.task_count(),
        "waits": tasks.get_task_waits(),
        "blocking_session_id": F.when(is_blocked(), F.col("blocking_session_id")),
    }
    requests = telemetry.requests.withColumns(derived_cols).drop("database_id")
    if options.tasks == "all":
        requests = requests.withColumn("wait_info", tasks.format_wait_summary("waits"))
    requests = deduplicate_by_session(requests, "request_id")
    if options.tasks == "all" or "wait_info" not in required_cols:
        return requests
    top_waits = request_top_wait(telemetry.requests, telemetry.polls).select(
        *REQUEST, "wait_info"
    )
    return _with_request_value(requests, top_waits, "wait_info")


def _join_sessions_and_requests(
    sessions: DataFrame, requests: DataFrame, options: ActivityOptions
) -> DataFrame:
    shared_cols = {
        name: F.expr(f"if(request_id IS NULL, session_{name}, {name})")
        for name in _SHARED_COLUMNS
    }
    derived_cols = {
        **{name: F.rtrim(name) for name in ("login_name", "host_name", "program_name")},
        **{name: F.nullifzero(name) for name in ("tasks", "percent_complete")},
        "status": F.lower("status"),
        "used_memory": F.col("memory_pages") + null_to_zero("granted_pages"),
        "elapsed_ms": times.milliseconds_between("start_time", "sampled_at"),
        "sql_command": F.expr(
            "if(request_id IS NULL OR start_time = last_request_start_time, input_buffer, NULL)"
        ),
    }
    sessions = sessions.withColumnsRenamed(
        {name: f"session_{name}" for name in _SHARED_COLUMNS}
    )
    joined = sessions.join(
        requests, SESSION, "inner" if options.requests_only else "left"
    )
    return joined.withColumns(shared_cols).withColumns(derived_cols)


def _with_request_value(
    df: DataFrame, values: DataFrame, name: str, idle_request_id: int = -1
) -> DataFrame:
    """Add a per-request column from ``values``, joining by session to avoid shuffling the wide report rows."""
    request_id = F.coalesce("request_id", F.lit(idle_request_id))
    per_session = values.groupBy(SESSION).agg(
        F.map_from_entries(F.collect_list(F.struct(request_id, name))).alias(name)
    )
    return df.join(per_session, SESSION, "left").withColumn(
        name, F.try_element_at(name, request_id)
    )


def _with_deltas(df: DataFrame, intervals: DataFrame) -> DataFrame:
    deltas = request_deltas(
        df, intervals, [name for name in DELTAS if name != "cpu_time"]
    )
    delta_structs = deltas.select(*REQUEST, F.struct(*DELTAS.values()).alias("deltas"))
    return _with_request_value(df, delta_structs, "deltas").select("*", "deltas.*")


def _with_locks(df: DataFrame, telemetry: Telemetry) -> DataFrame:
    """Join each request's lock document, one row per part. An idle session's locks are listed under request 0."""
    documents = lock_documents(telemetry.locks, telemetry.objects, telemetry.principals)
    parts = documents.withColumnsRenamed({"request_id": "holder", "part": "locks_part"})
    parts = parts.withColumnsRenamed({name: f"held_{name}" for name in SESSION})
    same_session = [F.col(name) == F.col(f"held_{name}") for name in SESSION]
    # An equality predicate would make the request id a join key and reshuffle the wide rows.
    same_request = F.col("holder").between(
        null_to_zero("request_id"), null_to_zero("request_id")
    )
    return df.join(parts, [*same_session, same_request], "left").select(
        *df.columns, "locks_part", "locks"
    )


def _with_blocked_session_count(df: DataFrame, graphs: Graphs) -> DataFrame:
    counts = graphs.follower_counts().withColumnRenamed("node", "session_id")
    return df.join(counts, SESSION, "left").withColumn(
        "blocked_session_count", null_to_zero("followers")
    )


def _with_additional_info_inputs(
    df: DataFrame, telemetry: Telemetry, options: ActivityOptions
) -> DataFrame:
    """Join the columns that ``_additional_info`` needs from other tables."""
    waits = lock_wait_details(telemetry.requests, telemetry.objects).where(
        F.lit(options.tasks == "all")
    )
    first_wait = F.min_by(
        F.struct(*waits.drop(*REQUEST, "task_id").columns), "task_id"
    ).alias("block_info")
    jobs = agent_job_sessions(telemetry.sessions, telemetry.jobs).where(
        "job_id IS NOT NULL"
    )
    jobs = jobs.select(
        *SESSION,
        F.struct("job_id", "job_name", "step_id", "step_name").alias("agent_job"),
    )
    return (
        _with_request_value(df, waits.groupBy(REQUEST).agg(first_wait), "block_info")
        .join(jobs, SESSION, "left")
        .join(deduplicate_by_session(telemetry.options), SESSION, "left")
    )


def _additional_info(telemetry: Telemetry) -> Column:
    command = F.col("command").alias("command_type")
    settings = *decode_session_settings(), *telemetry.options.drop(*SESSION).columns
    return F.struct(
        *settings, command, "sql_handle", "plan_handle", "agent_job", "block_info"
    )


def _padded_columns(options: ActivityOptions) -> list[str]:
    return [
        name
        for name in options.selected_columns()
        if name in FORMATTED_NUMBERS and options.output == "padded"
    ]


def _with_row_numbers_and_widths(
    df: DataFrame, options: ActivityOptions, windows: SampleWindows
) -> DataFrame:
    """Number each sample's rows by raw value and add its ``widths``: day digits first, then each padded column."""
    selected_cols = options.selected_columns()
    if "position" in selected_cols:
        order_by = [
            F.desc(name) if descending else F.asc(name)
            for name, descending in options.sort_columns().items()
        ]
        order_by += ["session_id", "request_id"]
        if "locks_part" in df.columns:
            df = windows.with_shared_position(df, order_by, "locks_part")
        else:
            df = windows.with_position(df, order_by)
    if "session_number" in selected_cols:
        df = windows.with_session_number(df)
    if options.output == "raw":
        return df

    lengths = {
        f"{name}_width": F.length(_format_number_column(name))
        for name in _padded_columns(options)
    }
    widths = {"day_width": times.count_day_digits("elapsed_ms"), **lengths}
    return windows.with_maxima(df, widths).withColumn(
        "widths", F.array(*widths).cast("array<smallint>")
    )


def _format_number_column(name: str) -> Column:
    return F.format_number(name, FORMATTED_NUMBERS[name])


def _format_output(df: DataFrame, options: ActivityOptions) -> DataFrame:
    if options.output == "raw":
        return df
    formatted = {
        name: _format_number_column(name)
        for name in options.selected_columns()
        if name in FORMATTED_NUMBERS
    }
    for index, name in enumerate(_padded_columns(options), 1):
        formatted[name] = F.lpad(formatted[name], F.get("widths", index), F.lit(" "))
    return df.withColumns(
        {
            **formatted,
            "duration": times.format_duration("elapsed_ms", F.get("widths", 0)),
        }
    )


def _sql_text(mode: str) -> Column:
    batch_text = F.col("batch_text")
    if mode == "batch":
        return batch_text
    return (
        extract_statement_or_batch()
        if mode == "guarded"
        else F.when(F.isnull("request_id"), batch_text).otherwise(statement())
    )


def _with_sql_text(
    df: DataFrame, batches: DataFrame, options: ActivityOptions
) -> DataFrame:
    df = df.join(
        batches.select(*BATCH, "batch_text", "plans", "query_stats"), BATCH, "left"
    )
    if options.plans != "none":
        plan = (
            batch_plan()
            if options.plans == "batch"
            else statement_stat("statement_plan")
        )
        df = df.withColumn("query_plan", plan)
    if options.average_time:
        avg_duration = times.format_duration(
            "avg_elapsed_ms", times.count_day_digits("avg_elapsed_ms")
        )
        df = df.withColumn("avg_elapsed_ms", avg_duration_ms()).withColumn(
            "avg_duration", avg_duration
        )
    return df.withColumn("sql_text", _sql_text(options.text))


def _serialize_nested_as_xml(df: DataFrame) -> DataFrame:
    if "locks" in df.columns:
        df = df.withColumn("locks", locks_as_xml(F.col("locks")))
    if (name := "additional_info") in df.columns:
        df = df.withColumn(
            name, struct_to_element(name, F.col(name), df.schema[name].dataType)
        )
    return df
