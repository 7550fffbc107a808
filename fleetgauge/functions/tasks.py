"""Aggregations over a request's ``tasks`` array, computed per row to avoid shuffling tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions import resources
from fleetgauge.functions.columns import (
    ColumnOrName,
    as_column,
    entries,
    project_array_fields,
    aggregate_array_by_key,
    extract_sorted_field,
)
from fleetgauge.functions.numbers import list_sum, null_to_zero, integer_divide
from fleetgauge.functions.text import (
    regexp_extract_or_null,
    format_template,
    null_to_empty,
)

PARALLELISM_WAIT = "CXPACKET"
TASK_COUNTERS = ("physical_io", "context_switches", "thread_cpu_ms")

_REMOTE_SESSION_PATTERN = r"(?s)\A(.*) \(SPID=([0-9]+)\)\z"


def is_lock_wait(wait_type: ColumnOrName) -> Column:
    return as_column(wait_type).startswith("LCK_")


def is_page_latch(wait_type: ColumnOrName) -> Column:
    return as_column(wait_type).startswith("PAGE") & as_column(wait_type).contains(
        "LATCH_"
    )


def select_task_fields(*field_names: str) -> Column:
    return project_array_fields("tasks", *field_names)


def task_count() -> Column:
    return F.size(entries("tasks.task_id")).cast("bigint")


def sum_task_counter(field: str) -> Column:
    """Sum a counter across tasks, returning null if no task has a value."""
    return list_sum(f"tasks.{field}")


def _compute_tempdb_usage(
    user_alloc: Column,
    internal_alloc: Column,
    user_dealloc: Column,
    internal_dealloc: Column,
) -> dict:
    allocated = null_to_zero(user_alloc + internal_alloc)
    in_use = F.greatest(
        allocated - null_to_zero(user_dealloc + internal_dealloc), F.lit(0)
    )
    return {"tempdb_allocations": allocated, "tempdb_current": in_use}


_TEMPDB_COUNTERS = ("user_alloc", "internal_alloc", "user_dealloc", "internal_dealloc")


def get_request_tempdb_usage() -> dict[str, Column]:
    """Return the allocated and in-use tempdb page counts for a request's tasks."""
    return _compute_tempdb_usage(
        *[sum_task_counter(f"tempdb.{counter}") for counter in _TEMPDB_COUNTERS]
    )


def get_session_tempdb_usage() -> dict[str, Column]:
    """Return the allocated and in-use tempdb page counts from a session's own ``tempdb`` counters."""
    return _compute_tempdb_usage(
        *[F.col(f"tempdb.{counter}") for counter in _TEMPDB_COUNTERS]
    )


def wait_resources() -> Column:
    """Format the reportable resources as '(resource),(resource)' in task order, or '' if there are none."""
    waiting_tasks = F.filter(
        select_task_fields("task_id", "resource"),
        lambda task: resources.is_reportable(task.resource),
    )
    formatted = F.transform(
        extract_sorted_field(waiting_tasks, "resource"),
        lambda resource: format_template("({})", resource),
    )
    return F.array_join(formatted, ",")


def top_wait() -> Column:
    """Return the task with the top-ranked wait: lock waits first, then the longest. Parallelism waits are ignored."""

    def add_rank(task: Column) -> Column:
        blocker = F.when(
            task.blocking_session_id != F.col("session_id"), task.blocking_session_id
        ).otherwise(0)
        rank = F.struct(
            is_lock_wait(task.wait_type),
            task.wait_ms,
            blocker,
            F.bitwise_not(task.task_id),
        )
        return F.struct(
            rank.alias("rank"),
            task.withField("blocking_session_id", blocker).alias("task"),
        )

    tasks = select_task_fields(
        "task_id", "wait_type", "wait_ms", "blocking_session_id", "resource"
    )
    waiting_tasks = F.filter(
        tasks, lambda task: (task.wait_ms > 0) & (task.wait_type != PARALLELISM_WAIT)
    )
    return F.array_max(F.transform(waiting_tasks, add_rank)).getField("task")


def format_wait_detail(
    wait_type: ColumnOrName, resource: ColumnOrName, page_database: ColumnOrName
) -> Column:
    """Format the suffix for a wait type: the awaited page, latch class, plan node or remote session, otherwise ''."""
    wait_type = as_column(wait_type)
    _, file_id, page_no = resources.parse_page_address(resource)
    database = F.coalesce(page_database, F.lit("(null)"))
    remote_session = [
        regexp_extract_or_null(resource, _REMOTE_SESSION_PATTERN, group)
        for group in (1, 2)
    ]
    return null_to_empty(
        F.when(
            is_page_latch(wait_type),
            format_template(
                ":{}:{}({})", database, file_id, resources.page_type(page_no)
            ),
        )
        .when(
            wait_type.startswith("LATCH_"),
            format_template(" [{}]", resources.first_word(resource)),
        )
        .when(
            wait_type == PARALLELISM_WAIT,
            format_template(":{}", resources.item_id(resource, "nodeId")),
        )
        .when(wait_type == "OLEDB", format_template("[{}:{}]", *remote_session))
    )


def get_task_waits() -> Column:
    """Return the type and duration of each task's wait. Time queued for a CPU is reported as RUNNABLE."""

    def to_wait(task: Column) -> Column:
        wait_type = F.when(task.runnable_ms.isNotNull(), "RUNNABLE").when(
            task.wait_ms > 0, task.wait_type
        )
        return F.struct(
            wait_type.alias("kind"),
            F.coalesce(task.runnable_ms, task.wait_ms).alias("ms"),
        )

    waits = F.transform(
        select_task_fields("wait_type", "wait_ms", "runnable_ms"), to_wait
    )
    return F.filter(waits, lambda wait: wait.kind.isNotNull())


def format_wait_summary(waits: ColumnOrName) -> Column:
    """Format an array from ``get_task_waits`` like '(1x: 40ms)LCK_M_X, (3x: 2/5/9ms)CXPACKET', or null if empty."""

    def format_group(group: Column) -> Column:
        wait_type = group[0].kind
        count = F.size(group)
        min_ms = F.array_min(group.ms)
        max_ms = F.array_max(group.ms)
        durations = (
            F.when(min_ms == max_ms, min_ms.cast("string"))
            .when(count == 2, format_template("{}/{}", min_ms, max_ms))
            .otherwise(
                format_template(
                    "{}/{}/{}",
                    min_ms,
                    integer_divide(list_sum(group.ms), count),
                    max_ms,
                )
            )
        )
        rank = F.struct(~is_lock_wait(wait_type), -count, wait_type)
        return F.struct(
            rank.alias("rank"),
            format_template("({}x: {}ms){}", count, durations, wait_type).alias("text"),
        )

    return F.when(
        F.size(waits) > 0,
        F.array_join(
            extract_sorted_field(
                aggregate_array_by_key(waits, ["kind"], format_group), "text"
            ),
            ", ",
        ),
    )
