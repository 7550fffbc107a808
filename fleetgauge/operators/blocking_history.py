"""Blocking history: the sessions involved in blocking at each sample, their blocking chains, and a summary report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.statements import statement
from fleetgauge.functions.text import null_to_empty
from fleetgauge.functions.times import timestamp_literal
from fleetgauge.keys import BATCH, REQUEST, SAMPLE, SERVER, SESSION
from fleetgauge.operators.blocked_resources import with_resource_name
from fleetgauge.operators.catalog import with_module
from fleetgauge.operators.graph import Graphs
from fleetgauge.operators.samples import deduplicate_by_session
from fleetgauge.operators.skew import look_up, with_row_number
from fleetgauge.operators.tasks import with_session_tasks
from fleetgauge.operators.transactions import idle_transactions
from fleetgauge.sources.workspace import checkpoint_frame

# Maximum length of the history's statement column.
STATEMENT_WIDTH = 8_000

CLIENT_COLUMNS = ["login_name", "host_name", "program_name"]
COUNTERS = ["cpu_time", "physical_reads", "writes"]
REQUEST_DETAILS = [
    "database_name",
    "blocking_session_id",
    "wait_type",
    "wait_time",
    "start_time",
    *COUNTERS,
]

_STATEMENT_KEY = ["sql_handle", "start_offset", "end_offset"]


def _filter_blocked_or_blocking(
    requests: DataFrame, all_requests: DataFrame
) -> DataFrame:
    """Keep requests that are blocked, or whose session blocks a request in ``all_requests``."""
    blockers = all_requests.where("blocking_session_id > 0").selectExpr(
        *SAMPLE, "blocking_session_id AS session_id"
    )
    flagged = requests.join(
        blockers.distinct().withColumn("is_named", F.lit(True)), SESSION, "left"
    )
    return flagged.where("blocking_session_id > 0 OR is_named").drop("is_named")


def _truncated_statement() -> Column:
    return F.left(statement(), F.lit(STATEMENT_WIDTH))


def involved_requests(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return deduplicated blocked or blocking requests that have a SQL handle, with session task and client details.

    ``has_session`` is true, or null if there is no matching session row.
    """
    with_tasks = with_session_tasks(
        requests.select(*REQUEST, *REQUEST_DETAILS, *_STATEMENT_KEY, "tasks")
    )
    clients = sessions.selectExpr(*SESSION, *CLIENT_COLUMNS, "true AS has_session")
    involved = _filter_blocked_or_blocking(with_tasks, requests).join(
        clients, SESSION, "left"
    )
    return deduplicate_by_session(involved, "request_id").where(
        "sql_handle IS NOT NULL"
    )


def matched_requests(involved: DataFrame, batches: DataFrame) -> DataFrame:
    """Inner join ``involved_requests`` to their batches, adding the statement text and module ids."""
    batch_texts = batches.select(*BATCH, "database_id", "object_id", "batch_text")
    # An outer join could not broadcast the small requests side, and would sort all plan cache texts instead.
    return involved.join(batch_texts, BATCH).select(
        *REQUEST,
        *REQUEST_DETAILS,
        *CLIENT_COLUMNS,
        "database_id",
        "object_id",
        "thread_count",
        "wait_resources",
        "first_resource",
        _truncated_statement().alias("statement"),
        "sql_handle",
        "has_session",
    )


def blocking_history(
    requests: DataFrame,
    sessions: DataFrame,
    batches: DataFrame,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Return blocked or blocking requests, plus the open transactions of idle sessions (potential blockers).

    On request rows, ``database_id`` and ``object_id`` identify the module. On idle session rows, ``database_id``
    and ``transaction_id`` identify the transaction. Pass ``matched`` to reuse precomputed ``matched_requests``.
    """
    if matched is None:
        matched = matched_requests(involved_requests(requests, sessions), batches)
    active = (
        matched.where("has_session")
        .drop("sql_handle", "has_session")
        .withColumn("has_request", F.lit(True))
    )
    idle = idle_transactions(
        sessions, requests, *CLIENT_COLUMNS, *COUNTERS
    ).withColumnRenamed("begin_time", "start_time")
    idle = idle.selectExpr("*", "false AS has_request", "1L AS thread_count")
    return active.unionByName(idle, allowMissingColumns=True)


def missing_batches(
    requests: DataFrame, batches: DataFrame, involved: DataFrame | None = None
) -> DataFrame:
    """Return, per sample, the SQL handles whose requests are dropped from the history because the batch is missing.

    Pass ``involved`` to reuse precomputed ``involved_requests``.
    """
    if involved is None:
        candidates = requests.select(
            *SESSION, "blocking_session_id", "sql_handle"
        ).where("sql_handle IS NOT NULL")
        involved = _filter_blocked_or_blocking(candidates, requests)
    return (
        involved.select(*SAMPLE, "sql_handle")
        .distinct()
        .join(batches, BATCH, "left_anti")
    )


def _with_root_blocker(df: DataFrame, *detail_cols: str) -> DataFrame:
    """Return each blocked session's first row with its ``depth`` and the ``detail_cols`` of its ``root``'s first row."""
    row_number = F.row_number().over(
        Window.partitionBy(SESSION).orderBy(
            "request_id", F.asc_nulls_last("database_name")
        )
    )
    per_session = checkpoint_frame(
        df.withColumn("place", row_number).where("place = 1").drop("place")
    )

    blocked = per_session.where(is_blocked())
    roots = per_session.where(~F.coalesce(is_blocked(), F.lit(False)))
    edges = blocked.selectExpr(
        *SAMPLE, "blocking_session_id AS source", "session_id AS target"
    )
    start_nodes = roots.selectExpr(
        *SAMPLE, "session_id AS source", "session_id AS origin"
    )
    reachable = Graphs.of(
        edges.join(start_nodes, [*SAMPLE, "source"], "left"), SAMPLE
    ).reach()

    reachable = reachable.selectExpr(
        *SAMPLE, "node AS session_id", "origin AS root_session_id", "distance AS depth"
    )
    root_rows = roots.select(
        *SAMPLE,
        F.col("session_id").alias("root_session_id"),
        F.struct(*detail_cols).alias("root"),
    )
    return reachable.join(root_rows, [*SAMPLE, "root_session_id"]).join(
        blocked, SESSION
    )


def blocking_chains(
    requests: DataFrame, sessions: DataFrame, batches: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each blocked session in the history with its root blocker's statement.

    Chains without a root, such as cycles, are excluded. Traversal uses ids, handles and offsets, and the
    statement text is joined last.
    """
    projected = requests.select(
        *REQUEST, "database_name", "blocking_session_id", "wait_time", *_STATEMENT_KEY
    )
    active = (
        _filter_blocked_or_blocking(projected, requests)
        .join(sessions, SESSION, "left_semi")
        .join(batches, BATCH, "left_semi")
    )
    idle = idle_transactions(sessions, requests).select(*SESSION, "database_name")
    chains = _with_root_blocker(
        active.unionByName(idle, allowMissingColumns=True),
        "database_name",
        *_STATEMENT_KEY,
    )

    batch_texts = with_module(batches, objects).select(*BATCH, "batch_text", "module")
    chain_cols = [*SESSION, "blocking_session_id", "root_session_id", "depth"]
    with_root_keys = chains.join(batch_texts, BATCH).select(
        *chain_cols, _truncated_statement().alias("statement"), "wait_time", "root.*"
    )
    return look_up(with_root_keys, batch_texts, BATCH, SESSION).select(
        *chain_cols,
        F.col("database_name").alias("root_database"),
        F.col("module").alias("root_module"),
        _truncated_statement().alias("root_statement"),
        "statement",
        "wait_time",
    )


def blocking_report(
    history: DataFrame,
    objects: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Report the block count, total wait time and resource for each pair of root and blocked statements.

    ``since`` and ``until`` are both inclusive.
    """
    in_period = history.where(
        F.col("sampled_at").between(
            timestamp_literal(since or datetime.min),
            timestamp_literal(until or datetime.max),
        )
    )
    group_cols = {
        "database_name": F.col("root.database_name"),
        "blocker_module": null_to_empty("root.module"),
        "blocker_statement": F.col("root.statement"),
        "blocked_module": null_to_empty("module"),
        "blocked_statement": F.col("statement"),
    }
    detail_cols = ["database_name", "module", "statement"]
    enriched = with_module(in_period, objects, SESSION)
    totals = (
        _with_root_blocker(
            enriched.select(
                *REQUEST,
                *detail_cols,
                "blocking_session_id",
                "wait_time",
                "first_resource",
            ),
            *detail_cols,
        )
        .where("first_resource IS NOT NULL")
        .groupBy(*SERVER, *[column.alias(name) for name, column in group_cols.items()])
        .agg(
            F.count("*").alias("blocks"),
            F.sum("wait_time").alias("wait_time"),
            F.min("first_resource").alias("resource"),
        )
    )
    enriched = with_resource_name(totals, objects).withColumnRenamed(
        "resource_name", "blocked_resource"
    )
    return with_row_number(
        enriched.drop("database_id"),
        SERVER,
        [F.desc("blocks"), F.desc("wait_time"), *group_cols],
        "block_rank",
    )
