"""Alerts for servers that stop sending samples while sessions are blocked.

An ongoing gap produces no input rows, so its alert is raised by a timeout in the server's keyed state. Incoming rows
are logged however late they arrive, and resolve, update or retract the alerts on either side of their sample.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import SERVER
from fleetgauge.operators.episodes import blocking_sightings
from fleetgauge.operators.silences import SILENCE_TIMEOUT_SECONDS, silence_alerts
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.parallel import run_concurrently
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import MergeTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.batches import (
    Arrivals,
    Pace,
    keep_settings,
    run_stream,
    tagged,
    take_in,
)
from fleetgauge.streaming.blocking import sightings_log
from fleetgauge.streaming.deadlines import detect_overdue_samples
from fleetgauge.streaming.intervals import hours_index, index_hours, touched_intervals

SILENCES = MergeTable(
    "silent_server_alerts",
    """server_name string, last_seen timestamp_ntz, alert_at timestamp_ntz, blocked_sessions bigint,
    max_wait_time bigint, resumed_at timestamp_ntz, still_blocked boolean""",
    [*SERVER, "last_seen"],
    "last_seen",
)
SIGHTINGS = sightings_log(SILENCES.name)
SAMPLED_HOURS = hours_index(SILENCES.name)
TABLES = (SILENCES, SIGHTINGS, SAMPLED_HOURS)

_ADAPTIVE = "spark.sql.adaptive.enabled"


def _get_open_intervals(arrivals: Arrivals) -> DataFrame:
    overdue = arrivals.rows.where("is_overdue")
    return overdue.selectExpr(
        *SERVER,
        "sampled_at AS previous_at",
        "CAST(NULL AS timestamp_ntz) AS sampled_at",
    )


def _replace_alerts(
    timeout_seconds: int,
    arrivals: Arrivals,
    intervals: DataFrame,
    region_filter: Column,
) -> None:
    intervals = broadcast_if_small(intervals)
    updated_alerts = silence_alerts(
        arrivals.known(SIGHTINGS, region_filter), intervals, timeout_seconds
    )
    interval_starts = intervals.withColumnRenamed("previous_at", "last_seen")
    existing_alerts = SILENCES.read(arrivals.store, region_filter).join(
        interval_starts, SILENCES.key, "left_semi"
    )
    SILENCES.merge(arrivals.store, updated_alerts, existing_alerts, region_filter)


def _update_alerts(timeout_seconds: int, arrivals: Arrivals, samples: Arrivals) -> None:
    closed_intervals, region_filter = touched_intervals(
        SAMPLED_HOURS, SIGHTINGS, samples
    )
    _replace_alerts(
        timeout_seconds,
        arrivals,
        closed_intervals.unionByName(_get_open_intervals(arrivals)),
        region_filter,
    )


def _update_tables(timeout_seconds: int, arrivals: Arrivals) -> None:
    """Update the alerts and the hour index.

    A micro-batch often contains only timeouts. It then adds no samples, so no hours or closed intervals change.
    """
    if arrivals.new(SIGHTINGS).isEmpty():
        _replace_alerts(
            timeout_seconds,
            arrivals,
            _get_open_intervals(arrivals),
            arrivals.region.condition(),
        )
    else:
        samples = arrivals.samples_only()
        update_index = partial(index_hours, SAMPLED_HOURS, samples)
        run_concurrently(
            arrivals.store.spark,
            update_index,
            partial(_update_alerts, timeout_seconds, arrivals, samples),
        )


def _process_batch(timeout_seconds: int, store: Store, rows: DataFrame) -> None:
    """Process a micro-batch with the caller's adaptive query execution (AQE) setting.

    Spark disables AQE in stateful streams, but only the streaming plan requires that, and it is already fixed at this
    point. Without AQE, every task writes a file for every day.
    """
    conf = rows.sparkSession.conf
    stream_aqe_setting = conf.get(_ADAPTIVE)
    conf.set(_ADAPTIVE, store.spark.conf.get(_ADAPTIVE))
    try:
        take_in([SIGHTINGS], [partial(_update_tables, timeout_seconds)], store, rows)
    finally:
        conf.set(_ADAPTIVE, stream_aqe_setting)


def silent_server_alerts(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
    timeout_seconds: int = SILENCE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Raise one alert when a server stops sending samples while sessions are blocked, and return all alerts.

    Timeouts use event time (the latest sample from any server), never processing time. ``resumed_at`` is set when
    the server reports again. An alert is retracted if a late sample shows that the gap never exceeded the timeout.
    """
    if timeout_seconds < 1:
        raise ValueError(f"timeout_seconds must be at least 1, not {timeout_seconds}")
    store = store or Store.scratch(spark)
    keep_settings(store, SILENCES.name, timeout_seconds=timeout_seconds)
    for table in TABLES:
        table.create(store)
    sightings = blocking_sightings(
        Telemetry(spark, data_dir).stream("request_samples", pace.batch_bytes)
    )
    overdue = detect_overdue_samples(sightings, timeout_seconds).withColumn(
        "is_overdue", F.lit(True)
    )
    combined_stream = tagged([(SIGHTINGS, sightings)]).unionByName(
        overdue, allowMissingColumns=True
    )
    run_stream(
        combined_stream,
        store,
        SILENCES.name,
        pace,
        partial(_process_batch, timeout_seconds, store),
    )
    return SILENCES.read(store)
