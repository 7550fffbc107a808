"""Aggregations over a session's ``open_trans`` array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import (
    ColumnOrName,
    as_column,
    aggregate_array_by_key,
    extract_sorted_field,
)
from fleetgauge.functions.numbers import list_sum, integer_divide
from fleetgauge.functions.text import format_template

INTERNAL_DATABASE_ID = 32_767


def get_write_transactions() -> Column:
    """Return the open transactions that have started writing, excluding the engine's internal database."""

    def is_writing(txn: Column) -> Column:
        return txn.begin_time.isNotNull() & (txn.database_id != INTERNAL_DATABASE_ID)

    return F.filter("open_trans", is_writing)


def get_log_usage_by_database() -> Column:
    """Return a session's transaction log usage per database as of the sample time, ordered by start time descending."""

    def is_open_at_sample(txn: Column) -> Column:
        has_started = txn.begin_time.isNull() | (txn.begin_time <= F.col("sampled_at"))
        return has_started & (txn.database_id < INTERNAL_DATABASE_ID)

    def aggregate_usage(txns: Column) -> Column:
        start = F.array_min(txns.begin_time)
        usage = F.struct(
            F.coalesce(F.array_min(txns.database_name), F.lit("(null)")).alias(
                "database_name"
            ),
            start.alias("start"),
            list_sum(txns.log_records).alias("records"),
            integer_divide(list_sum(txns.log_bytes), 1024).alias("kb"),
        )
        rank = F.struct(
            start.isNull(), F.col("sampled_at") - start, F.array_min(txns.database_id)
        )
        return F.struct(rank.alias("rank"), usage.alias("use"))

    return extract_sorted_field(
        aggregate_array_by_key(
            F.filter("open_trans", is_open_at_sample), ["database_id"], aggregate_usage
        ),
        "use",
    )


def build_log_usage_columns(log_usage: ColumnOrName) -> dict[str, Column]:
    """Build the report columns for an array from ``get_log_usage_by_database``. All are null if it is empty."""
    log_usage = as_column(log_usage)
    summaries = F.transform(
        log_usage,
        lambda usage: format_template(
            "{}: {} ({} kB)", usage.database_name, usage.records, usage.kb
        ),
    )
    return {
        "tran_start_time": F.get(log_usage.start, 0),
        "tran_log_writes": F.when(F.size(log_usage) > 0, F.array_join(summaries, ",")),
        "log_records": list_sum(log_usage.records),
        "log_kb": list_sum(log_usage.kb),
    }
