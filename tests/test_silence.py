"""Test alerts for servers that stop reporting. Each call restarts the job from its persisted state."""

from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import MergeTable
from fleetgauge.streaming import silence
from fleetgauge.streaming.silence import (
    SAMPLED_HOURS,
    SIGHTINGS,
    SILENCES,
    silent_server_alerts,
)
from fleetgauge.streaming.silence_sql import SILENT_SERVER_ALERTS
from tests.rows import at, request
from tests.support import assert_rows, count_rows_read

COLUMNS = "last_seen alert_at blocked_sessions max_wait_time resumed_at still_blocked"


def other_server_request(time):
    return request(1, time=time, server_name="beta")


def test_alert_is_raised_once_on_timeout_then_updated_and_retracted(
    spark, landing, store
):
    def ingest_and_get_alerts(*rows):
        return silent_server_alerts(spark, landing.land(request_samples=rows), store)

    blocked = [
        request(2, 1, wait_time=7),
        request(2, 1, request_id=1, wait_time=9),
        request(1, wait_time=50),
    ]
    assert ingest_and_get_alerts(*blocked, other_server_request(300)).isEmpty()
    store = Store.open(spark, "silence_restarted", store.location)
    assert_rows(
        ingest_and_get_alerts(other_server_request(300.000001)),
        COLUMNS,
        [(at(0), at(300), 1, 9, None, None)],
    )
    assert (
        ingest_and_get_alerts(
            *blocked, request(1, time=-60), other_server_request(9_000)
        ).count()
        == 1
    )
    assert SILENCES.stored(store).count() == 1

    resumed = [request(3, 1, wait_time=1), request(2, 1, 8_900)]
    assert_rows(
        ingest_and_get_alerts(*resumed),
        COLUMNS,
        [(at(0), at(300), 2, 9, at(8_900), True)],
    )
    assert ingest_and_get_alerts(request(1, time=300)).isEmpty()


def test_lagging_server_alerts_once_despite_failure_before_commit(
    spark, landing, store, monkeypatch
):
    def run_alerts():
        return silent_server_alerts(spark, landing.folder, store, timeout_seconds=60)

    original_merge = MergeTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise RuntimeError("stopped before the batch was committed")

    landing.land(request_samples=[other_server_request(200_000)])
    assert run_alerts().isEmpty()
    landing.land(request_samples=[request(2, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(MergeTable, "merge", merge_then_fail)
        run_alerts()
    assert_rows(run_alerts(), COLUMNS, [(at(0), at(60), 1, 0, None, None)])
    assert SILENCES.stored(store).count() == 1
    with pytest.raises(ValueError, match="needs a new store"):
        silent_server_alerts(spark, landing.folder, store)


def test_small_batch_writes_one_file_per_day_to_log_and_index(spark, landing, store):
    rows = [
        request(2, 1, day * 86_400, server_name=f"s{server}")
        for server in range(40)
        for day in range(3)
    ]
    assert (
        silent_server_alerts(spark, landing.land(request_samples=rows), store).count()
        == 80
    )
    assert [
        len(table.stored(store).inputFiles()) for table in (SIGHTINGS, SAMPLED_HOURS)
    ] == [3, 3]


def test_timeout_batch_reads_timed_out_samples_once(spark, landing, store):
    blocked = [request(session_id, 1) for session_id in range(2, 5_002)]
    folder = landing.land(request_samples=[*blocked, other_server_request(9_000)])
    rows_read = count_rows_read(
        spark, lambda: silent_server_alerts(spark, folder, store)
    )
    assert_rows(
        SILENCES.read(store), COLUMNS, [(at(0), at(300), len(blocked), 0, None, None)]
    )
    # The stream itself reads each row twice: once for the log and once to track timeouts.
    assert 3 * len(blocked) <= rows_read < 4 * len(blocked)


def test_hour_index_and_interval_lookup_receive_one_row_per_sample(
    spark, landing, store, monkeypatch
):
    for name in ("index_hours", "touched_intervals"):
        monkeypatch.setattr(silence, name, Mock(wraps=getattr(silence, name)))
    rows = [
        request(session_id, 1, time) for session_id in range(2, 52) for time in (0, 400)
    ]
    alerts_df = silent_server_alerts(spark, landing.land(request_samples=rows), store)
    assert_rows(alerts_df, COLUMNS, [(at(0), at(300), 50, 0, at(400), True)])
    for spy in (silence.index_hours, silence.touched_intervals):
        assert_rows(spy.call_args.args[-1].rows, "sampled_at", [at(0), at(400)])


def test_handles_empty_input_nulls_and_duplicates(spark, landing, store):
    assert silent_server_alerts(
        spark, landing.land(request_samples=[]), store
    ).isEmpty()
    rows = [
        request(2, 1, wait_time=None),
        request(None, 1, 400),
        request(2, None, 800),
        request(3, 1, 1_200, wait_time=5),
        request(4, 1, sampled_at=None),
        request(2, 1, server_name=None),
        request(2, 1, 60, server_name=""),
        other_server_request(9_000),
    ]
    expected = [
        ("alpha", at(0), at(300), 1, None, at(400), False),
        ("alpha", at(1_200), at(1_500), 1, 5, None, None),
        ("", at(60), at(360), 1, 0, None, None),
    ]
    alerts_df = silent_server_alerts(
        spark, landing.land(request_samples=rows * 2), store
    )
    assert_rows(alerts_df, f"server_name {COLUMNS}", expected)
