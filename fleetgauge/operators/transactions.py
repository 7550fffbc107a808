"""Age, idle status and log usage of open transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, count_time_boundaries
from fleetgauge.functions.transactions import (
    get_log_usage_by_database,
    build_log_usage_columns,
    get_write_transactions,
)
from fleetgauge.keys import SAMPLE, SERVER, SESSION
from fleetgauge.operators.samples import SampleWindows, deduplicate_by_session

TRANSACTION_COLUMNS = ["transaction_id", "database_id", "database_name", "begin_time"]


def _explode_transactions(sessions: DataFrame, *session_columns: str) -> DataFrame:
    sessions_in_transaction = sessions.where("size(open_trans) > 0")
    transactions = sessions_in_transaction.select(
        *SESSION, *session_columns, F.inline(get_write_transactions())
    )
    return deduplicate_by_session(
        transactions.select(*SESSION, *TRANSACTION_COLUMNS, *session_columns),
        "transaction_id",
        "database_id",
    )


def idle_transactions(
    sessions: DataFrame, requests: DataFrame, *session_columns: str
) -> DataFrame:
    """Return the write transactions of sessions that have no request in the sample."""
    return _explode_transactions(sessions, *session_columns).join(
        requests, SESSION, "left_anti"
    )


def open_transactions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each sample's open write transactions, ranked oldest first."""
    active_sessions = (
        requests.select(SESSION).distinct().withColumn("is_busy", F.lit(True))
    )
    oldest_first = ["begin_time", "session_id", "transaction_id", "database_id"]
    sample_windows = SampleWindows(
        sessions.select(*SAMPLE, F.explode("open_trans.database_id"))
    )
    return (
        _explode_transactions(sessions)
        .join(active_sessions, SESSION, "left")
        .select(
            *SESSION,
            *TRANSACTION_COLUMNS,
            count_time_boundaries("begin_time", "sampled_at", MINUTE).alias("minutes"),
            F.isnull("is_busy").alias("is_idle"),
        )
        .transform(sample_windows.with_position, oldest_first)
    )


def idle_open_transactions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per transaction observed open in an idle session, with client details."""
    client_columns = ("login_name", "host_name", "program_name")
    return (
        idle_transactions(sessions, requests, *client_columns)
        .groupBy(
            *SERVER,
            "session_id",
            *TRANSACTION_COLUMNS,
            *[F.rtrim(name).alias(name) for name in client_columns],
        )
        .agg(
            F.count("*").alias("idle_samples"),
            F.min("sampled_at").alias("first_seen"),
            F.max("sampled_at").alias("last_seen"),
        )
    )


def transaction_log_use(sessions: DataFrame) -> DataFrame:
    """Return the log usage of each session's open transactions, per database and in total."""
    log_usage = sessions.where("size(open_trans) > 0").select(
        *SESSION, get_log_usage_by_database().alias("databases")
    )
    log_usage = deduplicate_by_session(
        log_usage.withColumns(build_log_usage_columns("databases")).drop("databases")
    )
    return log_usage.where("tran_log_writes IS NOT NULL")
