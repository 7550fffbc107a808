"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from fleetgauge.plans import (
    activity,
    blocking,
    catalog,
    events,
    fleet,
    jobs,
    layout,
    requests,
    requests_sql,
    security,
    waits,
)
from fleetgauge.sources.telemetry import SESSION_TABLES, Excerpt
from tests.rows import START
from tests.support import assert_matches_sql, assert_rows, spark_settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
    "spark.sql.debug.maxToStringFields": "1000",
}


@pytest.fixture
def plan_of(spark, small_fleet):
    def explain(job, **subset_options):
        with spark_settings(spark, LARGE_TABLE_CONF):
            return (
                job(spark, Excerpt(small_fleet.folder, **subset_options))
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return explain


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (catalog.constraint_ddl, 0),
        (catalog.statistics_ddl, 0),
        (catalog.script_lines, 0),
        (jobs.job_schedule_report, 0),
        (fleet.recent_failed_jobs, 0),
        (requests.task_wait_summary, 1),
        (requests.session_wait_resources, 1),
        (requests.tempdb_usage, 2),
        (blocking.blocker_lock_counts, 2),
    ],
)
def test_number_of_shuffles(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "job",
    [
        waits.wait_sample_report,
        requests.requests_by_cpu,
        blocking.blocked_resources,
        catalog.schema_drift,
        fleet.snapshots_on_secondaries,
        security.replica_login_mismatches,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan_of(job)
    )


def test_scans_use_predicate_pushdown_and_nested_schema_pruning(plan_of):
    plan = plan_of(blocking.blocked_resource_ids)
    assert "GreaterThan(blocking_session_id,0)" in plan
    assert "tasks:array<struct<task_id:bigint,wait_ms:bigint,resource:string>>" in plan


@pytest.mark.parametrize(
    "job", [requests.session_wait_resources, activity.session_activity_all_options]
)
def test_task_summaries_prune_unused_fields(plan_of, job):
    assert "pending_io_ms" not in plan_of(job)


def test_full_activity_report_does_not_shuffle_for_locks_or_after_formatting(plan_of):
    plan = plan_of(activity.session_activity_all_options)
    assert not re.search("Exchange .*(holder|request_id.*_slice)", plan)
    assert not re.search("lpad|ReadCommitted", plan.partition("Exchange")[2])


def test_bucketed_tables_are_joined_without_a_shuffle(
    spark, small_fleet, store, plan_of
):
    counts_df = layout.bucket_samples(spark, small_fleet.folder, store, buckets=4)
    assert_rows(
        counts_df,
        "table_name row_count",
        [(name, len(small_fleet.rows(name))) for name in SESSION_TABLES],
    )
    assert "Exchange" not in plan_of(requests.tempdb_usage, bucketed_in=store)
    running_df = requests.running_requests(
        spark, Excerpt(small_fleet.folder, bucketed_in=store)
    )
    assert (
        assert_matches_sql(running_df, small_fleet, requests_sql.RUNNING_REQUESTS) > 0
    )


def test_subset_filters_are_pushed_down_to_every_scan(plan_of):
    filters = re.findall(
        r"PushedFilters: \[.*",
        plan_of(requests.tempdb_usage, servers=["alpha"], since=START),
    )
    assert len(filters) == 2
    assert all(
        "EqualTo(server_name,alpha)" in line and "GreaterThanOrEqual(sampled_at" in line
        for line in filters
    )


def test_xml_is_parsed_once_per_source(plan_of):
    assert plan_of(events.server_health_hourly).count("from_xml(") == 2


def test_requests_are_not_shuffled_by_job_id_and_permissions_join_is_salted(plan_of):
    assert not re.search("Exchange .*job_id", plan_of(requests.requests_by_cpu))
    assert re.search(
        "Exchange .*source_id.*_salt", plan_of(security.effective_permissions)
    )
