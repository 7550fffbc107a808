"""Per-server health timeline combining requests, CPU load, deadlocks and job failures."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.agent import get_failure_times
from fleetgauge.functions.sessions import is_blocked
from fleetgauge.functions.times import HOUR, truncate_time
from fleetgauge.keys import REQUEST, SERVER
from fleetgauge.operators.events import DEADLOCK_EVENT, cpu_records, parse_valid_events


def server_health_hourly(
    requests: DataFrame, records: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Aggregate health metrics per server and clock hour. Sources are unioned rather than joined to avoid fan-out."""

    def bucket_by_hour(df: DataFrame, time_col: str, metric: Column) -> DataFrame:
        return df.select(
            *SERVER, truncate_time(time_col, HOUR).alias("hour_start"), metric
        )

    sampled_requests = requests.select(
        *REQUEST, F.coalesce(is_blocked(), F.lit(False)).alias("is_blocked")
    ).distinct()
    deadlocks = (
        parse_valid_events(records, DEADLOCK_EVENT)
        .select(*SERVER, "server_time", "event_id")
        .distinct()
    )
    failures = jobs.select(*SERVER, F.explode(get_failure_times()).alias("failed_at"))
    sources = [
        bucket_by_hour(sampled_requests, "sampled_at", F.col("is_blocked")),
        bucket_by_hour(cpu_records(records), "event_time", F.col("total_cpu")),
        bucket_by_hour(
            deadlocks, "server_time", F.col("event_id").alias("deadlock_id")
        ),
        bucket_by_hour(failures, "failed_at", F.col("failed_at")),
    ]
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), sources
    )
    return unioned.groupBy(*SERVER, "hour_start").agg(
        F.count("is_blocked").alias("requests"),
        F.count_if("is_blocked").alias("blocked_requests"),
        F.avg("total_cpu").alias("avg_cpu"),
        F.count("deadlock_id").alias("deadlock_reports"),
        F.count("failed_at").alias("failed_runs"),
    )
