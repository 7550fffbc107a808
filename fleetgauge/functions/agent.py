"""Decode SQL Server Agent values: job ids in program names, packed dates and times, and schedule codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column, decode
from fleetgauge.functions.numbers import integer_divide
from fleetgauge.functions.text import (
    regexp_extract_or_null,
    format_template,
    null_to_empty,
)
from fleetgauge.functions.times import HOUR, MINUTE, seconds

# Labels for the Agent's codes, as shown in schedule reports.
FREQUENCY_TYPES = {
    1: "Once",
    4: "Daily",
    8: "Weekly",
    16: "Monthly",
    32: "Monthly relative",
    64: "When SQL Server Agent starts",
    128: "Start whenever the CPU(s) become idle",
}
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
RELATIVE_WEEKS = {1: "First", 2: "Second", 4: "Third", 8: "Fourth", 16: "Last"}
RELATIVE_DAYS = dict(enumerate((*WEEKDAYS, "Day", "Weekday", "Weekend Day"), start=1))
SUBDAY_UNITS = {2: "Seconds(s)", 4: "Minute(s)", 8: "Hour(s)"}
FREQUENCY_TEMPLATES = {
    1: "O",
    4: "Every {} day(s)",
    8: "Every {} weeks(s) on {}",
    16: "Day {} of every {} month(s)",
    32: "The {} {} of every {} month(s)",
}
ONCE_DAILY_TEMPLATE = "Occurs once at {}"
RECURRING_TEMPLATE = "Occurs every {} {} between {} and {}"

JOB_STEP_PROGRAM = "SQLAgent - TSQL"
_JOB_STEP_PATTERN = (
    rf"\A{JOB_STEP_PROGRAM} JobStep \(Job 0x([0-9A-Fa-f]{{32}}) : Step ([0-9]+)\)"
)


def extract_job_id(program_name: ColumnOrName) -> Column:
    """Extract the job GUID from a program name, which holds it as hex bytes, the first three groups little-endian."""
    guid_hex = F.upper(regexp_extract_or_null(program_name, _JOB_STEP_PATTERN, 1))
    return F.regexp_replace(
        guid_hex,
        "(..)(..)(..)(..)(..)(..)(..)(..)(.{4})(.{12})",
        "$4$3$2$1-$6$5-$8$7-$9-$10",
    )


def extract_step_id(program_name: ColumnOrName) -> Column:
    return regexp_extract_or_null(program_name, _JOB_STEP_PATTERN, 2).try_cast("int")


def find_step_by_id(step_id: ColumnOrName) -> Column:
    """Return the element of a job's ``steps`` array with the given id, or null if there is none."""
    return F.get(F.filter("steps", lambda step: step.step_id == as_column(step_id)), 0)


def _split_packed_int(number: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split a YYYYMMDD or HHMMSS integer into its three components."""
    return (
        integer_divide(number, 10_000),
        integer_divide(number, 100) % 100,
        as_column(number) % 100,
    )


def hhmmss_to_seconds(hhmmss: ColumnOrName) -> Column:
    hours, minutes, secs = _split_packed_int(hhmmss)
    return hours * HOUR + minutes * MINUTE + secs


def format_hhmmss(hhmmss: ColumnOrName) -> Column:
    return F.format_string("%02d:%02d:%02d", *_split_packed_int(hhmmss))


def parse_packed_timestamp(yyyymmdd: ColumnOrName, hhmmss: ColumnOrName) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        *_split_packed_int(yyyymmdd), zero, zero, zero
    ) + seconds(hhmmss_to_seconds(hhmmss))


def get_job_outcomes() -> Column:
    """Return the job-level ``run_history`` entries, excluding those for individual steps."""
    return F.filter("run_history", lambda run: run.step_id == 0)


def get_failure_times() -> Column:
    """Return the start time of each failed run of a job."""
    failed_runs = F.filter(get_job_outcomes(), lambda run: run.run_status == 0)
    return F.transform(
        failed_runs, lambda run: parse_packed_timestamp(run.run_date, run.run_time)
    )


def occurs(schedule: Column) -> Column:
    return null_to_empty(decode(schedule.freq_type, FREQUENCY_TYPES))


def occurs_detail(schedule: Column) -> Column:
    """Return a description of the days on which a schedule runs."""
    freq_type = schedule.freq_type
    interval = schedule.freq_interval
    recurrence = schedule.freq_recurrence_factor
    enabled_days = [
        F.when(F.bit_get(interval, F.lit(bit)) == 1, day)
        for bit, day in enumerate(WEEKDAYS)
    ]
    weekdays = F.concat_ws(", ", *enabled_days)
    week = decode(schedule.freq_relative_interval, RELATIVE_WEEKS)
    day = decode(interval, RELATIVE_DAYS)
    template_args = {
        1: [],
        4: [interval],
        8: [recurrence, weekdays],
        16: [interval, recurrence],
        32: [week, day, recurrence],
    }
    descriptions = [
        F.when(freq_type == code, format_template(template, *template_args[code]))
        for code, template in FREQUENCY_TEMPLATES.items()
    ]
    return F.when(
        freq_type.isin(*FREQUENCY_TEMPLATES), F.coalesce(*descriptions)
    ).otherwise("")


def frequency(schedule: Column) -> Column:
    """Return a description of how often a schedule runs within a day."""
    start = format_hhmmss(schedule.active_start_time)
    end = format_hhmmss(schedule.active_end_time)
    unit = decode(schedule.freq_subday_type, SUBDAY_UNITS)
    recurring = format_template(
        RECURRING_TEMPLATE, schedule.freq_subday_interval, unit, start, end
    )
    return F.when(
        schedule.freq_subday_type == 1, format_template(ONCE_DAILY_TEMPLATE, start)
    ).otherwise(null_to_empty(recurring))
