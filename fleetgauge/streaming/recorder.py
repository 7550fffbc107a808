"""Streaming collector and backfill for the blocking history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.tasks import select_task_fields
from fleetgauge.functions.transactions import get_write_transactions
from fleetgauge.keys import BATCH, REQUEST, SAMPLE, SESSION
from fleetgauge.operators.blocking_history import (
    blocking_history,
    involved_requests,
    matched_requests,
    missing_batches,
)
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.sources.workspace import checkpoint_frame
from fleetgauge.streaming.batches import Arrivals, Pace, run_stream, tagged, take_in

RECORDED_REQUESTS = AppendTable(
    "record_blocked_sessions_requests",
    """server_name string, sampled_at timestamp_ntz, session_id bigint, request_id bigint, database_name string,
    blocking_session_id bigint, wait_type string, wait_time bigint, start_time timestamp_ntz,
    cpu_time bigint, physical_reads bigint, writes bigint, sql_handle string, start_offset int, end_offset int,
    tasks array<struct<task_id bigint, resource string>>""",
    REQUEST,
)
RECORDED_SESSIONS = AppendTable(
    "record_blocked_sessions_sessions",
    """server_name string, sampled_at timestamp_ntz, session_id bigint,
    login_name string, host_name string, program_name string, cpu_time bigint, physical_reads bigint, writes bigint,
    open_trans array<struct<
        transaction_id bigint, database_id bigint, database_name string, begin_time timestamp_ntz,
        log_records bigint, log_bytes bigint>>""",
    SESSION,
)
BLOCKING_HISTORY = MergeTable(
    "blocking_history",
    """server_name string, sampled_at timestamp_ntz, session_id bigint, request_id bigint, has_request boolean,
    database_name string, blocking_session_id bigint, object_id bigint, statement string, wait_resources string,
    wait_type string, wait_time bigint, start_time timestamp_ntz, cpu_time bigint, physical_reads bigint,
    writes bigint, thread_count bigint, login_name string, host_name string, program_name string,
    database_id bigint, transaction_id bigint, first_resource string""",
    [*REQUEST, "transaction_id", "database_id"],
)
MISSING_BATCHES = MergeTable(
    "record_blocked_sessions_missing_batches",
    "server_name string, sampled_at timestamp_ntz, sql_handle string",
    [*SAMPLE, "sql_handle"],
)
_LOGS = (RECORDED_REQUESTS, RECORDED_SESSIONS)
TABLES = (*_LOGS, MISSING_BATCHES, BLOCKING_HISTORY)

# Internal columns, stored to identify rows and resolve names in reports but dropped from the returned history.
_BOOKKEEPING = ("database_id", "transaction_id", "first_resource")


def _build_log_rows(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    requests = requests.withColumn("tasks", select_task_fields("task_id", "resource"))
    return tagged(
        list(
            zip(
                _LOGS,
                [requests, sessions.withColumn("open_trans", get_write_transactions())],
            )
        )
    )


def _record_history(batches: DataFrame, arrivals: Arrivals) -> None:
    """Recompute the blocking history for the affected samples.

    Only idle-session rows can be deleted. Request rows remain even after their SQL batch leaves the plan cache.
    """
    requests, sessions = map(arrivals.whole_samples, _LOGS)
    involved = checkpoint_frame(involved_requests(requests, sessions))
    matched = checkpoint_frame(matched_requests(involved, batches))
    updated_history = blocking_history(requests, sessions, batches, matched)
    arrivals.replace_samples(BLOCKING_HISTORY, updated_history, lasting="has_request")
    _track_missing_batches(
        missing_batches(requests, matched.select(BATCH).distinct(), involved), arrivals
    )


def _track_missing_batches(missing: DataFrame, arrivals: Arrivals) -> None:
    """Track missing SQL batches. Must run after the history write, so a failure in between leaves samples pending."""
    arrivals.replace_samples(MISSING_BATCHES, missing)


def _reprocess_pending_samples(store: Store, batches: DataFrame) -> None:
    """Reprocess samples for which a missing SQL batch has since arrived. They stay pending until this succeeds."""
    if MISSING_BATCHES.is_empty(store):
        return
    resolved = checkpoint_frame(
        MISSING_BATCHES.read(store).join(batches, BATCH, "left_semi")
    )
    if not resolved.isEmpty():
        rows = tagged(
            [
                (MISSING_BATCHES, resolved),
                *[(log, log.read(store).limit(0)) for log in _LOGS],
            ]
        )
        _record_history(batches, Arrivals.of(store, rows, _LOGS))


def _process_batch(store: Store, batches: DataFrame, rows: DataFrame) -> None:
    take_in(_LOGS, [partial(_record_history, batches)], store, rows)


def record_blocked_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append blocked requests, their blockers and idle open transactions to the blocking history, and return it.

    A sample's requests, sessions and cached SQL batches may arrive separately; its rows are updated as they do.
    Missing SQL batches are rechecked at startup, and before each micro-batch if the plan cache has new files.
    """
    store, telemetry = store or Store.scratch(spark), Telemetry(spark, data_dir)
    seen_files: set[str] = set()

    def refresh_sql_batches() -> DataFrame:
        batches = telemetry.batches
        if not seen_files.issuperset(files := batches.inputFiles()):
            _reprocess_pending_samples(store, batches)
            seen_files.update(files)
        return batches

    for table in TABLES:
        table.create(store)
    refresh_sql_batches()
    samples = _build_log_rows(
        *[
            telemetry.stream(name, pace.batch_bytes)
            for name in ("request_samples", "session_samples")
        ]
    )
    run_stream(
        samples,
        store,
        "record_blocked_sessions",
        pace,
        lambda rows: _process_batch(store, refresh_sql_batches(), rows),
    )
    return BLOCKING_HISTORY.read(store).drop(*_BOOKKEEPING)


def backfill_blocking_history(
    spark: SparkSession, data_dir: DataDir, store: Store | None = None
) -> DataFrame:
    """Backfill the collector's store from a folder of samples in one pass, as if streamed, and return the history.

    Archived and live folders may overlap, and a sample may be split across them.
    """
    store = store or Store.scratch(spark)
    telemetry = Telemetry(spark, data_dir)
    for table in TABLES:
        table.create(store)
    _process_batch(
        store,
        telemetry.batches,
        _build_log_rows(telemetry.requests, telemetry.sessions),
    )
    return BLOCKING_HISTORY.read(store).drop(*_BOOKKEEPING)


def build_scratch_history_store(telemetry: Telemetry) -> Store:
    """Build a scratch store of blocking history for reports. It has no log tables, so collectors must not use it."""
    store = Store.scratch(telemetry.spark)
    history = blocking_history(
        telemetry.requests, telemetry.sessions, telemetry.batches
    )
    BLOCKING_HISTORY.merge(store, history, BLOCKING_HISTORY.read(store))
    return store
