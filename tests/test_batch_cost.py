"""Micro-batch read volume should stay roughly constant when the store holds ten times as many samples per day."""

import pytest

from fleetgauge.sources.regions import MAX_SCAN_RANGES, Region
from fleetgauge.streaming import recorder, waits
from tests.rows import at, batch, request, session, wait
from tests.support import count_rows_read

SECONDS_PER_DAY = 86_400


def land_samples(landing, times, session_ids=range(2, 42)):
    """Write session, request and wait samples in which blocking toggles every five minutes."""
    return landing.land(
        session_samples=[
            session(session_id, time) for time in times for session_id in session_ids
        ],
        request_samples=[
            request(session_id, time // 300 % 2, time)
            for time in times
            for session_id in session_ids
        ],
        wait_stats=[
            wait(f"w{session_id}", time, time, time)
            for time in times
            for session_id in session_ids
        ],
    )


def test_collector_scans_plan_cache_once_per_micro_batch(spark, landing, store):
    cached_batches = [batch(handle=f"h{i}") for i in range(5_000)]
    landing.land(cached_batches=cached_batches)
    folder = land_samples(landing, [300])
    rows_read = count_rows_read(
        spark, lambda: recorder.record_blocked_sessions(spark, folder, store)
    )
    assert len(cached_batches) < rows_read < 2 * len(cached_batches)


def test_region_merges_closest_scan_ranges(spark):
    rows = [(f"s{i}", at(60 * i**2)) for i in range(10, 60)]
    ranges = Region.of(
        spark.createDataFrame(rows, "server_name string, sampled_at timestamp_ntz")
    ).stretches
    assert len(ranges) == MAX_SCAN_RANGES
    assert (ranges[0].lowest, ranges[0].highest, ranges[0].last - ranges[0].first) == (
        "s10",
        "s36",
        1196,
    )
