"""Arithmetic on server timestamps.

Server timestamps have no time zone. All arithmetic here uses intervals, so results are unaffected by the session
time zone and its daylight saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.numbers import integer_divide

SECOND, MINUTE, HOUR, DAY = 1, 60, 3_600, 86_400

# Sentinel value that the servers report for an event that has not occurred.
SENTINEL_DATETIME = datetime(1900, 1, 1)
EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def seconds(count: ColumnOrName | int) -> Column:
    """Convert a number of seconds to an interval."""
    return F.expr("INTERVAL 1 SECOND") * as_column(count)


def millis_to_interval(millis: ColumnOrName) -> Column:
    return F.expr("INTERVAL 0.001 SECOND") * as_column(millis)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def milliseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return ((as_column(end) - as_column(start)).cast("decimal(18,6)") * 1000).cast(
        "bigint"
    )


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert to epoch microseconds. Watermarks require an instant, and this derives one without using a time zone."""
    return (
        (as_column(timestamp) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
        * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_literal(EPOCH) + F.expr("INTERVAL 0.000001 SECOND") * as_column(
        micros
    )


def time_bucket_index(timestamp: ColumnOrName, unit_seconds: int) -> Column:
    """Return the index of the ``unit_seconds``-wide bucket containing the timestamp, counted from ``datetime.min``."""
    return integer_divide(
        seconds_between(timestamp_literal(datetime.min), timestamp), unit_seconds
    )


def truncate_time(timestamp: ColumnOrName, unit_seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``unit_seconds``."""
    return timestamp_literal(datetime.min) + seconds(
        time_bucket_index(timestamp, unit_seconds) * unit_seconds
    )


def count_time_boundaries(
    start: ColumnOrName, end: ColumnOrName, unit_seconds: int
) -> Column:
    """Count the unit boundaries crossed, like T-SQL DATEDIFF: 10:00:59 to 10:01:01 is one minute."""
    return time_bucket_index(end, unit_seconds) - time_bucket_index(start, unit_seconds)


def count_day_digits(duration_ms: ColumnOrName) -> Column:
    """Return the number of digits in a duration's day count, with a minimum of two."""
    days = integer_divide(F.greatest(duration_ms, F.lit(0)), DAY * 1000)
    return F.greatest(F.length(days.cast("string")), F.lit(2))


def format_duration(duration_ms: ColumnOrName, day_digits: Column) -> Column:
    """Format milliseconds as 'dd hh:mm:ss.mss', zero-padding days to ``day_digits``. Negative values show as zero."""
    ms = F.greatest(duration_ms, F.lit(0))
    formatted = F.format_string(
        "%s %02d:%02d:%02d.%03d",
        F.lpad(integer_divide(ms, DAY * 1000).cast("string"), day_digits, F.lit("0")),
        integer_divide(ms, HOUR * 1000) % 24,
        integer_divide(ms, MINUTE * 1000) % 60,
        integer_divide(ms, 1000) % 60,
        ms % 1000,
    )
    return F.when(F.isnotnull(duration_ms), formatted)
