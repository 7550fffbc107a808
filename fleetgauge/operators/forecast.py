"""Forecast upcoming job starts from job schedules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.agent import hhmmss_to_seconds, parse_packed_timestamp
from fleetgauge.functions.columns import decode
from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    timestamp_literal,
    seconds,
)
from fleetgauge.keys import JOB, SERVER

# SQL Server Agent schedule codes: subday units, ordinals within a month, and days of the week (Sunday = 1).
SUBDAY_UNIT_SECONDS = {2: SECOND, 4: MINUTE, 8: HOUR}
RELATIVE_INTERVAL_ORDINALS = {1: 1, 2: 2, 4: 3, 8: 4, 16: -1}
DAYS_OF_WEEK = {
    **{day: [day] for day in range(1, 8)},
    8: [1, 2, 3, 4, 5, 6, 7],
    9: [2, 3, 4, 5, 6],
    10: [1, 7],
}


def _at_least_one(step: str) -> Column:
    return F.greatest(F.col(step).cast("bigint"), F.lit(1))


def _is_scheduled_on(day: Column, first_date: Column) -> Column:
    """Check whether the row's schedule fires on ``day``. Recurrence intervals are counted from ``first_date``."""
    freq_type = F.col("freq_type")
    interval = F.col("freq_interval")
    recurrence = _at_least_one("freq_recurrence_factor")
    elapsed_days = F.datediff(day, first_date)
    is_scheduled_week = (
        integer_divide(elapsed_days + F.dayofweek(first_date) - 1, 7) % recurrence == 0
    )
    is_scheduled_month = (
        12 * (F.year(day) - F.year(first_date)) + F.month(day) - F.month(first_date)
    ) % recurrence == 0
    month_dates = F.sequence(F.trunc(day, "month"), F.last_day(day))
    eligible_dates = F.filter(
        month_dates,
        lambda date: F.array_contains(
            decode(interval, DAYS_OF_WEEK), F.dayofweek(date)
        ),
    )
    scheduled_date = F.try_element_at(
        eligible_dates, decode("freq_relative_interval", RELATIVE_INTERVAL_ORDINALS)
    )
    return (
        F.when(freq_type == 1, elapsed_days == 0)
        .when(freq_type == 4, elapsed_days % _at_least_one("freq_interval") == 0)
        .when(
            freq_type == 8,
            is_scheduled_week & (F.bit_get(interval, F.dayofweek(day) - 1) == 1),
        )
        .when(freq_type == 16, is_scheduled_month & (F.dayofmonth(day) == interval))
        .when(freq_type == 32, is_scheduled_month & (day == scheduled_date))
    )


def job_start_forecast(jobs: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Count scheduled starts and distinct jobs per server and clock hour in the range ``[since, until)``.

    Each schedule is exploded to one row per scheduled day, then per hour. Starts within an hour are counted
    arithmetically, so a schedule that fires every second costs the same as one that fires hourly.
    """
    if until <= since:
        raise ValueError(
            f"The period must end after it begins, not run from {since} to {until}"
        )
    schedules = (
        jobs.where("enabled = 1")
        .select(*JOB, F.inline("schedules"))
        .where("enabled = 1 AND next_run_date > 0")
    )
    start_second = hhmmss_to_seconds("active_start_time")
    step = decode("freq_subday_type", SUBDAY_UNIT_SECONDS) * _at_least_one(
        "freq_subday_interval"
    )
    parsed_schedules = schedules.withColumns(
        {
            "first": parse_packed_timestamp("next_run_date", F.lit(0)).cast("date"),
            "begins": start_second,
            "ends": F.greatest(
                start_second,
                F.when(step.isNotNull(), hhmmss_to_seconds("active_end_time")),
            ),
            "step": F.coalesce(step, F.lit(DAY)),
        }
    )
    days = F.sequence(F.greatest("first", F.lit(since.date())), F.lit(until.date()))
    daily = parsed_schedules.where(F.col("first") <= until.date()).withColumn(
        "day", F.explode(days)
    )
    scheduled_days = daily.where(_is_scheduled_on(F.col("day"), F.col("first")))
    hourly = scheduled_days.withColumn(
        "hour",
        F.explode(
            F.sequence(integer_divide("begins", HOUR), integer_divide("ends", HOUR))
        ),
    )

    midnight = F.col("day").cast("timestamp_ntz")
    hour_offset = F.col("hour") * HOUR

    def to_second_of_day(time: datetime) -> Column:
        return F.ceil((timestamp_literal(time) - midnight).cast("decimal(18,6)")).cast(
            "bigint"
        )

    def count_starts_before(second: Column) -> Column:
        elapsed_seconds = F.least(second - 1, "ends") - F.col("begins")
        return F.when(
            elapsed_seconds >= 0, integer_divide(elapsed_seconds, "step") + 1
        ).otherwise(0)

    window_start = F.greatest(hour_offset, to_second_of_day(since))
    window_end = F.least(hour_offset + HOUR, to_second_of_day(until))
    starts = hourly.withColumn(
        "starts", count_starts_before(window_end) - count_starts_before(window_start)
    ).where("starts > 0")
    per_hour = starts.groupBy(
        *SERVER, (midnight + seconds(hour_offset)).alias("hour_start")
    )
    return per_hour.agg(
        F.sum("starts").alias("starts"), F.count_distinct("job_id").alias("jobs")
    )
