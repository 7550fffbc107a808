"""Keyed state with event-time timeouts: one pending deadline per server.

The watermark tracks the latest sample time across all servers. Each server's state is a single packed integer,
``mark``: twice its latest sample time in epoch microseconds, plus one if that sample shows blocking. Keeping the
maximum makes the state insensitive to row order and duplicates.
"""

import sys
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetgauge.functions.times import to_epoch_micros, from_epoch_micros
from fleetgauge.keys import SERVER

# Pickle this module's UDFs by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKS_SCHEMA = "server_name string, mark bigint"


def _max_marks_per_server(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to reduce shuffle volume, as Spark disallows aggregation before keyed state."""
    for batch in batches:
        max_marks = pa.table(batch).group_by("server_name").aggregate([("mark", "max")])
        yield from max_marks.rename_columns({"mark_max": "mark"}).to_batches()


def _update_deadline_state(
    timeout_micros: int, key: tuple, marks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a server's state on new rows or a timeout, and emit its mark if it is blocked and past its deadline."""
    previous_mark = state.get[0] if state.exists else -1
    mark = (
        previous_mark
        if state.hasTimedOut
        else max(previous_mark, *(int(pdf["mark"].max()) for pdf in marks))
    )
    state.update((mark,))
    last_seen_micros, is_blocked = divmod(mark, 2)
    if is_blocked and state.getCurrentWatermarkMs() > last_seen_micros + timeout_micros:
        yield pd.DataFrame({"server_name": key, "mark": mark})
    elif is_blocked:
        state.setTimeoutTimestamp(last_seen_micros + timeout_micros)


def detect_overdue_samples(observations: DataFrame, timeout_seconds: int) -> DataFrame:
    """Emit each server's latest sample if it shows blocking and the watermark has passed its timeout.

    Late-arriving rows from a server may cause its sample to be emitted again.
    """
    mark_col = 2 * to_epoch_micros("sampled_at") + F.isnotnull("session_id").cast(
        "bigint"
    )
    marks = observations.select(*SERVER, mark_col.alias("mark")).mapInArrow(
        _max_marks_per_server, _MARKS_SCHEMA
    )
    # Watermarks have millisecond precision, so pass microseconds as milliseconds. To avoid dropping late rows,
    # duplicate each mark: one copy advances the watermark, and the other continues with a null event time.
    event_time = F.explode(
        F.array(F.timestamp_millis(F.shiftright("mark", 1)), F.lit(None))
    )
    watermarked_df = (
        marks.withColumn("clock", event_time)
        .withWatermark("clock", "0 seconds")
        .where("clock IS NULL")
    )
    update_state = partial(_update_deadline_state, timeout_seconds * 1_000_000)
    overdue_df = watermarked_df.groupBy(SERVER).applyInPandasWithState(
        update_state,
        _MARKS_SCHEMA,
        "mark bigint",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return overdue_df.select(
        *SERVER, from_epoch_micros(F.shiftright("mark", 1)).alias("sampled_at")
    )
