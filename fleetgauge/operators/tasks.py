"""Waits, counters and pending I/O for the tasks (threads) that execute requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import resources, tasks
from fleetgauge.functions.columns import decode, extract_sorted_field
from fleetgauge.functions.numbers import list_sum
from fleetgauge.functions.text import (
    blank_to_null,
    regexp_extract_or_null,
    format_template,
)
from fleetgauge.keys import DATABASE, REQUEST, SAMPLE, SERVER, SESSION
from fleetgauge.operators.polls import databases
from fleetgauge.operators.samples import deduplicate_by_session
from fleetgauge.operators.skew import look_up

# Report labels for the allocation pages involved in tempdb contention, and the fallback label for other pages.
ALLOCATION_PAGES = {"PFS": "Is PFS Page", "GAM": "Is GAM Page", "SGAM": "Is SGAM Page"}
OTHER_PAGE = "Is Not PFS, GAM, or SGAM page"


def with_session_tasks(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and replace ``tasks`` with a summary of the tasks across all requests in the session.

    The summary columns are ``thread_count``, the ``wait_resources`` list, and ``first_resource``, that list's minimum.
    """
    request_columns = {
        "thread_count": tasks.task_count(),
        "wait_resources": tasks.wait_resources(),
        "first_resource": F.array_min(
            F.filter("tasks.resource", resources.is_reportable)
        ),
    }
    session_window = Window.partitionBy(SESSION)
    request_resources = F.collect_list(F.struct("request_id", "wait_resources")).over(
        session_window
    )
    session_columns = {
        "thread_count": F.sum("thread_count").over(session_window),
        "wait_resources": F.array_join(
            F.array_remove(
                extract_sorted_field(request_resources, "wait_resources"), ""
            ),
            ",",
        ),
        "first_resource": F.min("first_resource").over(session_window),
    }
    deduplicated = deduplicate_by_session(
        requests.withColumns(request_columns).drop("tasks"), "request_id"
    )
    return deduplicated.withColumns(session_columns).withColumn(
        "wait_resources", blank_to_null("wait_resources")
    )


def session_wait_resources(requests: DataFrame) -> DataFrame:
    """Return the thread count and combined list of wait resources for each waiting session."""
    summaries = with_session_tasks(requests.select(*REQUEST, "tasks")).where(
        "wait_resources IS NOT NULL"
    )
    return summaries.select(*SESSION, "thread_count", "wait_resources").distinct()


def pending_io_by_scheduler(requests: DataFrame) -> DataFrame:
    """Return the count and total age of pending I/Os per sample and scheduler."""
    fields = tasks.select_task_fields("task_id", "scheduler_id", "pending_io_ms")
    pending = requests.select(*REQUEST, F.inline(fields)).where(
        "scheduler_id IS NOT NULL AND size(pending_io_ms) > 0"
    )
    return (
        pending.repartition(*SAMPLE, "scheduler_id")
        .distinct()
        .groupBy(*SAMPLE, "scheduler_id")
        .agg(
            F.sum(F.size("pending_io_ms")).alias("pending_io_tasks"),
            F.sum(list_sum("pending_io_ms")).alias("pending_io_ms"),
        )
    )


def _with_wait_detail(waits: DataFrame, polls: DataFrame) -> DataFrame:
    page_database_id, _, _ = resources.parse_page_address("resource")
    database_names = databases(polls).select(*DATABASE, "database_name")
    enriched = look_up(
        waits.withColumn("database_id", page_database_id),
        database_names,
        DATABASE,
        waits.columns,
    )
    return enriched.withColumn(
        "detail", tasks.format_wait_detail("wait_type", "resource", "database_name")
    )


def request_top_wait(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """The most telling wait of each request that has one, labelled like '(12ms)PAGELATCH_UP:tempdb:1(PFS)'."""
    top_waits = (
        requests.select(*REQUEST, F.inline(F.array(tasks.top_wait())))
        .where("task_id IS NOT NULL")
        .distinct()
    )
    return _with_wait_detail(top_waits, polls).select(
        *REQUEST,
        "task_id",
        F.nullifzero("blocking_session_id").alias("blocking_session_id"),
        format_template("({}ms){}{}", "wait_ms", "wait_type", "detail").alias(
            "wait_info"
        ),
    )


def task_wait_labels(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Aggregate sampled waits by server, wait type and detail (file, latch class, plan node or remote session)."""
    fields = tasks.select_task_fields("task_id", "wait_type", "wait_ms", "resource")
    task_waits = (
        requests.select(*REQUEST, F.inline(fields))
        .where("wait_type IS NOT NULL AND wait_ms > 0")
        .distinct()
    )
    resource_totals = task_waits.groupBy(*SERVER, "wait_type", "resource").agg(
        F.count("*").alias("waiting_tasks"), F.sum("wait_ms").alias("wait_ms")
    )
    return (
        _with_wait_detail(resource_totals, polls)
        .groupBy(*SERVER, F.concat("wait_type", "detail").alias("wait_label"))
        .agg(
            F.sum("waiting_tasks").alias("waiting_tasks"),
            F.sum("wait_ms").alias("wait_ms"),
        )
    )


def task_wait_summary(requests: DataFrame) -> DataFrame:
    """Return the task count, counter totals and a one-line wait summary for each request that has tasks."""
    summaries = requests.select(
        *REQUEST,
        tasks.task_count().alias("tasks"),
        *[
            tasks.sum_task_counter(counter).alias(counter)
            for counter in tasks.TASK_COUNTERS
        ],
        tasks.get_task_waits().alias("waits"),
    )
    return (
        summaries.where("tasks > 0")
        .distinct()
        .withColumn("wait_info", tasks.format_wait_summary("waits"))
        .drop("waits")
    )


def tempdb_contention(requests: DataFrame) -> DataFrame:
    """Return tasks waiting on a tempdb page latch, labelled by whether the page is an allocation page."""
    field_names = ("task_id", "wait_type", "wait_ms", "blocking_session_id", "resource")
    task_waits = requests.select(
        *REQUEST, F.inline(tasks.select_task_fields(*field_names))
    )
    task_waits = task_waits.where(
        tasks.is_page_latch("wait_type")
        & F.col("resource").startswith(f"{resources.TEMPDB_ID}:")
    )
    page_label = F.coalesce(
        decode(resources.page_type("page_no"), ALLOCATION_PAGES), F.lit(OTHER_PAGE)
    )
    return (
        task_waits.distinct()
        .withColumn(
            "page_no",
            regexp_extract_or_null("resource", r":([0-9]{1,18})\z").cast("bigint"),
        )
        .withColumn("resource_type", page_label)
    )


def tempdb_usage(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the tempdb pages allocated and still in use per request, or per session if it has no request."""

    def select_usage(
        df: DataFrame, page_counts: dict[str, Column], output_col: str, *extra_keys: str
    ) -> DataFrame:
        return deduplicate_by_session(
            df.withColumns(page_counts).select(
                *SESSION, *extra_keys, F.struct(*page_counts).alias(output_col)
            ),
            *extra_keys,
        )

    session_usage = select_usage(
        sessions, tasks.get_session_tempdb_usage(), "of_session"
    )
    joined = session_usage.join(
        select_usage(
            requests, tasks.get_request_tempdb_usage(), "of_request", "request_id"
        ),
        SESSION,
        "left",
    )
    return joined.withColumn("pages", F.coalesce("of_request", "of_session")).select(
        *REQUEST, "pages.*"
    )
