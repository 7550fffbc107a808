"""Detect servers that stop sending samples while sessions are blocked, which may indicate a hang."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, seconds
from fleetgauge.keys import SAMPLE, SERVER

SILENCE_TIMEOUT_SECONDS = 5 * MINUTE


def silence_alerts(
    observations: DataFrame,
    intervals: DataFrame,
    timeout_seconds: int = SILENCE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return an alert for each sample interval that starts with blocked sessions and exceeds the timeout.

    An interval runs from the sample at ``previous_at`` to the server's next sample at ``sampled_at``. A null
    ``sampled_at`` marks an ongoing silence that is already known to have exceeded the timeout.
    """
    alert_at = F.col("last_seen") + seconds(timeout_seconds)
    silences = intervals.selectExpr(
        *SERVER, "previous_at AS last_seen", "sampled_at AS resumed_at"
    )
    silences = silences.where(F.isnull("resumed_at") | (F.col("resumed_at") > alert_at))
    boundaries = silences.withColumn(
        "sampled_at", F.explode(F.array("last_seen", "resumed_at"))
    )
    is_start = F.col("sampled_at") == F.col("last_seen")
    alerts = boundaries.join(observations, SAMPLE).groupBy(
        *SERVER, "last_seen", alert_at.alias("alert_at")
    )
    return alerts.agg(
        F.count_distinct(F.when(is_start, F.col("session_id"))).alias(
            "blocked_sessions"
        ),
        F.max(F.when(is_start, F.col("wait_time"))).alias("max_wait_time"),
        F.max("resumed_at").alias("resumed_at"),
        F.bool_or(F.when(~is_start, F.isnotnull("session_id"))).alias("still_blocked"),
    ).where("blocked_sessions > 0")
