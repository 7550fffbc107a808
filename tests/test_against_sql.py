"""Compare each job that has reference SQL against DuckDB's result on a month of fleet telemetry."""

import importlib
import importlib.util
from functools import partial

import pytest

from fleetgauge.cli import Job, discover_jobs
from fleetgauge.operators import samples
from fleetgauge.plans import waits, waits_sql
from tests import rows
from tests.support import (
    Landing,
    assert_matches_sql,
    executed_plan,
    run_cases_concurrently,
    spark_settings,
)


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


def compare(spark, landing, name):
    return assert_matches_sql(
        JOBS_WITH_SQL[name](spark, landing.folder),
        landing,
        get_reference_sql(JOBS_WITH_SQL[name]),
    )


@pytest.fixture(scope="module")
def matching_rows(request, spark, fleet):
    return run_cases_concurrently(request, partial(compare, spark, fleet))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(matching_rows, name):
    assert matching_rows[name].result() > 0


@pytest.fixture(scope="module")
def rows_among_copies(request, spark, tmp_path_factory):
    program = f"SQLAgent - TSQL JobStep (Job 0x{'A' * 32} : Step 1)"
    landing = Landing.empty(tmp_path_factory.mktemp("copies"))
    landing.land(
        session_samples=[rows.session(1, program_name=program), rows.session(2)]
        * 30_000,
        request_samples=[rows.request(1), rows.request(2, 1, tasks=[rows.task(1)])]
        * 30_000,
        cached_batches=[rows.batch()],
        agent_jobs=[rows.job("nightly", job_id="AAAAAAAA-AAAA-AAAA-AAAA-AAAAAAAAAAAA")],
    )
    return run_cases_concurrently(request, partial(compare, spark, landing))


@pytest.mark.parametrize(
    "name",
    [
        "blocked_log",
        "blocking_by_agent_job",
        "blocking_chains",
        "requests_by_cpu",
        "root_blockers",
        "session_activity_preset",
    ],
)
def test_duplicate_rows_do_not_cause_join_fan_out(rows_among_copies, name):
    assert rows_among_copies[name].result() > 0


@pytest.mark.parametrize("name", ["running_requests", "session_activity_formatted"])
def test_samples_above_window_row_limit_are_split(
    spark, small_fleet, name, monkeypatch
):
    monkeypatch.setattr(samples, "WINDOW_ROWS", 10)
    job = JOBS_WITH_SQL[name]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = job(spark, small_fleet.folder)
    assert "_slice" in executed_plan(result_df)
    assert assert_matches_sql(result_df, small_fleet, get_reference_sql(job)) > 0


def test_comparison_detects_small_difference(spark, fleet):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            waits.cpu_pressure_report(spark, fleet.folder, threshold=94),
            fleet,
            waits_sql.CPU_PRESSURE_REPORT,
        )
