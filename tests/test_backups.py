import math
import statistics
from datetime import timedelta

import pytest

from fleetgauge.plans import backups
from tests.rows import backup, poll
from tests.support import assert_rows

# Base log sequence number (LSN), large enough that the test LSNs would be indistinguishable as doubles.
BASE = 10**24


def test_restore_chain(spark, landing):
    def make_backup(backup_id, backup_type, first_offset, last_offset, **overrides):
        return backup(
            backup_id, backup_type, BASE + first_offset, BASE + last_offset, **overrides
        )

    rows = [
        make_backup(1, "D", 0, 1),
        make_backup(2, "D", 2, 3, devices=["a", "b"]),
        make_backup(3, "I", 2, 9),
        make_backup(4, "I", 4, 5),
        make_backup(5, "L", 3, 4),
        make_backup(6, "L", 5, 6),
        make_backup(7, "F", 0, 6),
        make_backup(8, "L", 6, 7, devices=[]),
        make_backup(9, "L", 5, 6, database_name="never_full"),
        backup(10, "L", BASE + 7, None),
    ]
    assert_rows(
        backups.restore_chain(spark, landing.land(backup_sets=rows * 2)),
        "device type_name",
        [
            ("a", "Full"),
            ("b", "Full"),
            ("disk4", "Differential"),
            ("disk6", "Transaction Log"),
            ("disk7", None),
        ],
    )


def test_overlapping_lsn_ranges_are_not_reported_as_gaps(spark, landing):
    lsn_ranges = [(1, 10), (2, 3), (9, 12), (13, 14), (14, 15), (20, 21)]
    rows = [
        backup(backup_id, "L", BASE + first, BASE + last)
        for backup_id, (first, last) in enumerate(lsn_ranges)
    ]
    folder = landing.land(
        backup_sets=[
            *rows,
            *rows,
            backup(9, "D", None, BASE + 13),
            backup(10, "L", None, BASE + 99),
        ]
    )
    expected = [(BASE + 12, BASE + 13, False), (BASE + 15, BASE + 20, True)]
    assert_rows(
        backups.log_chain_gaps(spark, folder),
        "gap_from gap_to after_last_full",
        expected,
    )


def test_last_location_override_takes_precedence_even_if_null(spark, landing):
    overrides = [("A", "x"), ("a", "y"), ("b", "z"), ("b", None)]
    latest_poll = poll(
        default_backup_share="share",
        database_list=[
            {"database_id": database_id, "name": name}
            for database_id, name in enumerate("abc")
        ],
        control_rows=[
            {"subject": "Backup_Location_Override", "detail01": name, "detail02": path}
            for name, path in overrides
        ],
    )
    assert_rows(
        backups.backup_locations(
            spark,
            landing.land(
                fleet_polls=[poll(-60), latest_poll, poll(60, error_text="timeout")]
            ),
        ),
        "database_name location is_override",
        [("a", "y", True), ("b", "share", False), ("c", "share", False)],
    )


def test_duration_model_beats_median_baseline_without_target_leakage(
    spark, fleet, landing
):
    valid_backups = fleet.query("""
        SELECT DISTINCT server_name, backup_set_id, backup_start_date,
               date_diff('second', backup_start_date, backup_finish_date)
        FROM backup_sets WHERE backup_type IS NOT NULL AND backup_size > 0 AND len(devices) > 0
        AND backup_finish_date >= backup_start_date""").fetchall()
    median = statistics.median(
        seconds for *_, start, seconds in valid_backups if start < backups.ONE_WEEK_AGO
    )
    holdout = [
        (server, backup_id, seconds)
        for server, backup_id, start, seconds in valid_backups
        if start >= backups.ONE_WEEK_AGO
    ]

    rows = sorted(backups.backup_duration_model(spark, fleet.folder).collect())
    assert [row[:3] for row in rows] == sorted(holdout)
    model_error = sum(
        abs(math.log1p(row.predicted_seconds) - math.log1p(row.seconds)) for row in rows
    )
    assert model_error <= 0.75 * sum(
        abs(math.log1p(median) - math.log1p(row.seconds)) for row in rows
    )

    perturbed_backups = fleet.rows("backup_sets")
    for row in perturbed_backups:
        if (row["server_name"], row["backup_set_id"]) in {
            record[:2] for record in holdout
        }:
            row["backup_finish_date"] += timedelta(hours=5)
    rerun_rows = sorted(
        backups.backup_duration_model(
            spark, landing.land(backup_sets=perturbed_backups)
        ).collect()
    )
    assert [row.predicted_seconds for row in rerun_rows] == pytest.approx(
        [row.predicted_seconds for row in rows]
    )


def test_duration_model_with_little_or_no_training_data(spark, landing):
    def make_backup(backup_id, backup_type, start, **overrides):
        timestamps = {
            "backup_start_date": start,
            "backup_finish_date": start + timedelta(seconds=30),
        }
        return backup(
            backup_id,
            backup_type,
            1,
            2,
            backup_size=10 ** (6 * backup_id),
            **timestamps,
            **overrides
        )

    folder = landing.land(
        backup_sets=[
            make_backup(
                3, "Z", backups.ONE_WEEK_AGO, server_name="new", database_name=None
            )
        ]
    )
    assert_rows(
        backups.backup_duration_model(spark, folder),
        "seconds predicted_seconds",
        [(30, 0.0)],
    )
    landing.land(
        backup_sets=[make_backup(1, "D", backups.ONE_WEEK_AGO - timedelta(days=1))]
    )
    assert_rows(
        backups.backup_duration_model(spark, folder), "predicted_seconds", [30.0]
    )
