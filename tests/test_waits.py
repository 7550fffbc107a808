from collections import Counter
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from fleetgauge.operators import wait_profiles
from fleetgauge.operators.waits import IDLE_WAIT_TYPES
from fleetgauge.plans import waits, waits_sql
from fleetgauge.sources.telemetry import Telemetry
from tests.rows import at, wait
from tests.support import assert_rows


def test_deltas_skip_counter_resets_and_use_zero_baseline_for_new_types(spark, landing):
    first_sample = [
        wait("rose", 0, 1, 10, 4),
        wait("reset", 0, 9, 90),
        wait("still", 0, 1, 10),
        wait("gone", 0, 1, 10),
    ]
    second_sample = [
        wait("rose", 30, 3, 25, 2),
        wait("reset", 30, 1, 5),
        wait("still", 30, 1, 20),
        wait("new", 30, 0, 7),
    ]
    third_sample = [wait("gone", 900_000, 2, 30), wait("zero", 900_000, 4, 0)]
    assert_rows(
        waits.wait_deltas(
            spark,
            landing.land(
                wait_stats=first_sample + second_sample + second_sample + third_sample
            ),
        ),
        "wait_type previous_at is_new waiting_tasks_count wait_time_ms signal_wait_time_ms",
        [
            ("rose", at(0), False, 2, 15, -2),
            ("new", at(0), True, 0, 7, 0),
            ("gone", at(30), True, 2, 30, 0),
        ],
    )


def test_cpu_pressure_report_cuts_off_tied_wait_types_at_95_percent(spark, landing):
    landing_dir = landing.land(
        wait_stats=[wait(f"T{n:02}", 0, 1, 70) for n in range(20)]
        + [wait("WAITFOR", 0, 1, 10**9)]
    )
    expected = [(f"T{n:02}", Decimal(5 * n + 5)) for n in range(19)]
    assert_rows(
        waits.cpu_pressure_report(spark, landing_dir), "wait_type running_pct", expected
    )


def test_report_parameters(spark, landing):
    second_sample = [
        wait("nap", 30, 5, 9_000),
        wait("a", 30, 0, 605),
        wait("b", 30, 3, 395),
    ]
    landing_dir = landing.land(wait_stats=[wait("nap", 0, 1, 1), *second_sample])
    assert_rows(
        waits.wait_sample_report(
            spark, landing_dir, idle_types=["nap"], threshold=60.5
        ),
        "wait_type wait_s percentage avg_wait_s",
        [("a", Decimal("0.61"), Decimal("60.50"), None)],
    )
    with pytest.raises(ValueError, match="threshold"):
        waits.wait_sample_report(spark, landing_dir, threshold=0)


def test_clustering_halves_variance_and_is_deterministic(spark, fleet):
    top_waits = fleet.query(waits_sql.TOP_WAITS)
    latest_pdf = pd.DataFrame(top_waits.fetchall(), columns=top_waits.columns)
    non_idle_pdf = latest_pdf[
        ~latest_pdf.wait_type.isin(IDLE_WAIT_TYPES) & (latest_pdf.wait_time_ms > 0)
    ]
    wait_times_pdf = non_idle_pdf.pivot(
        index="server_name", columns="wait_type", values="wait_time_ms"
    ).fillna(0)
    shares_pdf = wait_times_pdf.div(wait_times_pdf.sum(axis=1), axis=0)

    clusters_pdf = (
        waits.wait_profile_clusters(spark, fleet.folder)
        .toPandas()
        .set_index("server_name")
        .sort_index()
    )
    distances = np.linalg.norm(
        shares_pdf - shares_pdf.groupby(clusters_pdf.cluster_id).transform("mean"),
        axis=1,
    )
    assert set(clusters_pdf.cluster_id) <= set(range(5))
    assert list(clusters_pdf.top_wait_type) == list(shares_pdf.idxmax(axis=1))
    assert np.allclose(clusters_pdf.top_share, shares_pdf.max(axis=1))
    assert np.allclose(clusters_pdf.distance, distances)
    assert (distances**2).sum() <= (
        (shares_pdf - shares_pdf.mean()) ** 2
    ).to_numpy().sum() / 2

    repartitioned_df = Telemetry(spark, fleet.folder).waits.repartition(5)
    rerun_pdf = (
        wait_profiles.wait_profile_clusters(repartitioned_df)
        .toPandas()
        .set_index("server_name")
        .sort_index()
    )
    pd.testing.assert_series_equal(rerun_pdf.cluster_id, clusters_pdf.cluster_id)


def test_clustering_recovers_synthetic_groups(spark, landing):
    def build_server_waits(wait_type, server_no):
        wait_times = {
            wait_type: 1_000 * server_no,
            "shared": server_no**2,
            "WAITFOR": 10**9,
            "never": 0,
        }
        stale_row = wait("stale", -30, 1, 10**9, server_name=f"{wait_type}{server_no}")
        return [
            stale_row,
            *[
                wait(name, 0, 1, ms, server_name=f"{wait_type}{server_no}")
                for name, ms in wait_times.items()
            ],
        ]

    rows = [
        row
        for wait_type in "abcde"
        for server_no in range(1, 7)
        for row in build_server_waits(wait_type, server_no)
    ]
    assignments = waits.wait_profile_clusters(
        spark, landing.land(wait_stats=rows + rows[::3])
    ).collect()
    assert (
        sorted(
            Counter((row.top_wait_type, row.cluster_id) for row in assignments).values()
        )
        == [6] * 5
    )
    assert max(row.distance for row in assignments) < 0.01


def test_clustering_handles_few_or_no_servers(spark, landing):
    assert waits.wait_profile_clusters(
        spark, landing.land(wait_stats=[wait("WAITFOR", 0, 1, 5)])
    ).isEmpty()
    landing_dir = landing.land(
        wait_stats=[wait("a", 0, 1, ms, server_name=f"s{ms}") for ms in (5, 50)]
    )
    assert_rows(
        waits.wait_profile_clusters(spark, landing_dir),
        "top_share cluster_id distance",
        [(1.0, 0, 0.0)] * 2,
    )


def test_clustering_warns_when_not_converged(spark, landing, monkeypatch):
    monkeypatch.setattr(wait_profiles, "MOST_PASSES", 1)
    wait_times = [
        (f"s{ms}", wait_type, wait_ms)
        for ms in range(1, 40)
        for wait_type, wait_ms in (("a", ms), ("b", 40))
    ]
    landing_dir = landing.land(
        wait_stats=[
            wait(wait_type, 0, 1, wait_ms, server_name=name)
            for name, wait_type, wait_ms in wait_times
        ]
    )
    with pytest.warns(UserWarning, match="still moving"):
        waits.wait_profile_clusters(spark, landing_dir)
