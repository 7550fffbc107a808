"""Partition pruning and data skipping filters that limit scans of stored tables to the ranges covering given rows."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import EPOCH, MINUTE, time_bucket_index

# Parquet checks each row group and page against every range, so the closest ranges are merged above this limit.
MAX_SCAN_RANGES = 24


def to_epoch_minute(time_column: str) -> Column:
    """Convert a timestamp to a minute index, because Spark does not push TIMESTAMP_NTZ predicates down to Parquet."""
    return time_bucket_index(F.col(time_column).cast("timestamp_ntz"), MINUTE)


def _day() -> Column:
    """Extract the date from the partition name, which is a date plus an optional suffix; see ``partitions``."""
    return F.substring("period", 1, 10)


def days_filter(days: Iterable[date]) -> Column:
    """Build a partition filter for the given days."""
    return _day().isin([day.isoformat() for day in days])


def day_range_filter(start_date: date, end_date: date = date.max) -> Column:
    """Build a partition filter for an inclusive date range."""
    return _day().between(start_date.isoformat(), end_date.isoformat())


def since_micros_filter(epoch_micros: int) -> Column:
    """Build a stored-table filter that matches at least the rows at or after a Unix timestamp in microseconds."""
    start = EPOCH + timedelta(microseconds=epoch_micros)
    return day_range_filter(start.date()) & (
        F.col("minute") >= (start - datetime.min) // timedelta(minutes=1)
    )


class ScanRange(NamedTuple):
    """Inclusive bounds on the minute index and the server name."""

    first: int
    last: int
    lowest: str
    highest: str

    def days(self) -> list[date]:
        start, end = (
            (datetime.min + timedelta(minutes=max(minute, 0))).date()
            for minute in (self.first, self.last)
        )
        return [
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        ]


@dataclass(frozen=True)
class Region:
    """A bounded set of scan ranges covering given rows. A new sample and a row two days late yield two narrow ranges."""

    stretches: list[ScanRange]

    @classmethod
    def of(cls, df: DataFrame, time_column: str = "sampled_at") -> "Region":
        """Compute the region covering ``df``, collecting only one row per distinct minute to the driver."""
        server = F.coalesce("server_name", F.lit(""))
        bounds_df = df.groupBy(to_epoch_minute(time_column).alias("minute")).agg(
            F.min(server), F.max(server)
        )
        bounds = sorted(bounds_df.dropna().collect())
        gaps = [
            (current.minute - previous.minute, index)
            for index, (previous, current) in enumerate(pairwise(bounds), 1)
        ]
        split_indices = sorted(
            index
            for gap, index in sorted(gaps, reverse=True)[: MAX_SCAN_RANGES - 1]
            if gap > 1
        )
        segments = (
            zip(*bounds[start:end])
            for start, end in pairwise([0, *split_indices, len(bounds)])
            if bounds
        )
        return cls(
            [
                ScanRange(minutes[0], minutes[-1], min(min_servers), max(max_servers))
                for minutes, min_servers, max_servers in segments
            ]
        )

    def __bool__(self) -> bool:
        return bool(self.stretches)

    def condition(self, margin_seconds: int = 0, any_server: bool = False) -> Column:
        """Build a stored-table filter that matches at least the rows within ``margin_seconds`` of the region."""
        margin_minutes = -(-margin_seconds // MINUTE)
        padded_ranges = [
            bounds._replace(
                first=bounds.first - margin_minutes, last=bounds.last + margin_minutes
            )
            for bounds in self.stretches
        ]
        range_filter = F.isnull("minute")
        for bounds in padded_ranges:
            server_filter = (
                F.lit(True)
                if any_server
                else F.col("server_name").between(bounds.lowest, bounds.highest)
            )
            range_filter |= (
                F.expr(f"minute >= {bounds.first} AND minute <= {bounds.last}")
                & server_filter
            )
        return (
            days_filter(
                sorted({day for bounds in padded_ranges for day in bounds.days()})
            )
            & range_filter
        )
