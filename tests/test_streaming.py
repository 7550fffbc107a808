"""Test that streaming jobs converge to the full batch result regardless of arrival order, batching or restarts."""

import random
from itertools import accumulate

import pytest
from fleetgauge.plans.blocking import blocker_command_counts
from fleetgauge.plans.retention import compact_store, purge_store
from fleetgauge.streaming import (
    connections,
    monitor,
    recorder,
    recorder_sql,
    waits,
    waits_sql,
)
from tests.rows import at, batch, request, session, transaction, wait
from tests.support import Landing, assert_matches_sql, assert_rows, spark_settings

NUM_DELIVERIES = 3
REQUESTS = "request_samples"
SESSIONS = "session_samples"


def deliver_shuffled(source, landing, tables):
    """Land the tables' rows in randomly ordered batches with some duplicates, yielding after each batch."""
    rng = random.Random(11)
    rows_by_table = {name: source.rows(name) for name in tables}
    for rows in rows_by_table.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    for delivery_index in range(NUM_DELIVERIES):
        yield landing.land(
            **{
                name: rows[delivery_index::NUM_DELIVERIES]
                for name, rows in rows_by_table.items()
            }
        )


def random_timelines(make_rows, gaps):
    """Generate batches with out-of-order runs of samples and occasional late rows. Each server is a separate case."""
    rng = random.Random(5)
    deliveries = [[] for _ in range(NUM_DELIVERIES)]
    for server in range(150):
        times = list(accumulate(rng.choices(gaps, k=24), initial=-rng.randrange(1_200)))
        start = rng.randrange(len(times))
        reordered_times = times[start : start + rng.randrange(6)]
        main_delivery, reordered_delivery = rng.sample(deliveries, 2)
        for time in times:
            for row in make_rows(rng, time):
                delivery = (
                    rng.choice(deliveries)
                    if rng.random() < 0.02
                    else (
                        reordered_delivery if time in reordered_times else main_delivery
                    )
                )
                delivery.append({**row, "server_name": f"s{server}"})
    return deliveries


def test_late_wait_samples_recompute_all_affected_deltas(spark, landing, store):
    def make_waits(rng, time):
        return [
            wait(wait_type, time, rng.randrange(9), rng.randrange(9))
            for wait_type in rng.sample("abc", 2)
        ]

    for delivery in random_timelines(make_waits, [30, 30, 50_000, 200_000]):
        history_df = waits.wait_delta_stream(
            spark, landing.land(wait_stats=delivery), store
        )
    assert assert_matches_sql(history_df, landing, waits_sql.WAIT_DELTA_STREAM) > 100


def test_duplicate_row_after_backfill_leaves_history_unchanged(
    spark, landing, store, tmp_path
):
    archive = Landing.empty(tmp_path / "archive").land(
        session_samples=[
            session(1),
            session(2),
            session(3, open_trans=[transaction(1)]),
        ],
        request_samples=[request(1), request(2, 1)],
        cached_batches=[batch()],
    )
    assert_rows(
        recorder.backfill_blocking_history(spark, archive, store),
        "session_id",
        [1, 2, 3],
    )
    history_df = recorder.record_blocked_sessions(
        spark, landing.land(session_samples=[session(1)]), store
    )
    assert_rows(history_df, "session_id", [1, 2, 3])
    assert recorder.BLOCKING_HISTORY.stored(store).count() == 3


def test_cached_sql_batch_can_arrive_after_its_samples(spark, landing, store):
    folder = landing.land(
        session_samples=[session(1), session(2)],
        request_samples=[request(1), request(2, 1)],
    )
    assert recorder.record_blocked_sessions(spark, folder, store).isEmpty()
    history_df = recorder.record_blocked_sessions(
        spark, landing.land(cached_batches=[batch()]), store
    )
    assert (
        assert_matches_sql(history_df, landing, recorder_sql.RECORD_BLOCKED_SESSIONS)
        == 2
    )
    assert recorder.MISSING_BATCHES.read(store).isEmpty()


def test_late_request_retracts_idle_row_despite_clock_rollback(
    spark, landing, store, monkeypatch
):
    folder = landing.land(
        session_samples=[session(1, open_trans=[transaction(1)]), session(2)],
        cached_batches=[batch()],
    )
    assert_rows(
        recorder.record_blocked_sessions(spark, folder, store),
        "session_id has_request",
        [(1, False)],
    )
    monkeypatch.setattr("time.time_ns", lambda: 0)
    monkeypatch.setattr("time.time", lambda: 0.0)
    landing.land(request_samples=[request(1), request(2, 1)])
    expected = [(1, True), (2, True)]
    assert_rows(
        recorder.record_blocked_sessions(spark, folder, store),
        "session_id has_request",
        expected,
    )


def test_late_sample_splits_a_long_interval(spark, landing, store):
    week = 7 * 86_400
    folder = landing.land(
        wait_stats=[
            wait("a", 0, 1, 10),
            wait("a", 2 * week, 5, 50),
            wait("b", 2 * week, 1, 1),
        ]
    )
    waits.wait_delta_stream(spark, folder, store)
    landing.land(wait_stats=[wait("a", week, 2, 20), wait("b", week, 1, 1)])
    assert_rows(
        waits.wait_delta_stream(spark, folder, store),
        "wait_type previous_at sampled_at wait_time_ms",
        [
            ("a", at(0), at(week), 10),
            ("b", at(0), at(week), 1),
            ("a", at(week), at(2 * week), 30),
        ],
    )


def test_wait_deltas_without_adaptive_execution(spark, landing):
    folder = landing.land(wait_stats=[wait("a", 0, 1, 10), wait("a", 30, 2, 25)])
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows(waits.wait_delta_stream(spark, folder), "wait_time_ms", [15])


def test_empty_input_returns_no_rows(spark, landing):
    assert monitor.blocking_monitor(spark, landing.folder).isEmpty()


def test_connection_windows_include_start_and_exclude_end(spark, landing):
    start, end = 180, 480
    rows = [
        *[session(1, time) for time in (start - 1e-6, start, end - 1e-6, end)],
        session(2, start + 60, login_time=at(start), database_name="LEDGER"),
        session(2, start + 120, login_time=at(start + 100)),
        session(2, end, login_time=at(start + 100)),
        session(3, start + 60, login_time=at(start - 1e-6)),
        session(4, start, database_name="TempDB"),
        session(5, start, is_user_process=False),
    ]
    assert_rows(
        connections.connection_window_counts(
            spark, landing.land(session_samples=rows * 2)
        ),
        "database_name window_start sightings connections new_connections",
        [
            ("ledger", at(start - 300), 1, 1, 0),
            ("ledger", at(start), 5, 4, 2),
            ("ledger", at(end), 2, 2, 0),
        ],
    )
