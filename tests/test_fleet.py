from datetime import datetime
from decimal import Decimal

import pytest

from fleetgauge.plans import fleet
from fleetgauge.plans.troubleshooting import troubleshooting_pack
from fleetgauge.sources.json_files import read_fleet_results
from tests.rows import SERVER, at, job, poll, request, run, session, wait
from tests.support import assert_rows


def test_baseline_findings(spark, landing):
    control_row = {"subject": "JOB_CONTROL_base", "detail01": "x"}
    servers = (SERVER, "PreProd")
    folder = landing.land(
        agent_jobs=[
            job(
                "base 01",
                run_history=[run(20240109, 1, 0), run(20240110, 0, 0, step_id=1)],
            ),
            job("BASE 02", run_history=[run(20240109, 0, 0)]),
            job("BASELINE", run_history=[run(20240110, 0, 0)]),
            *[
                job("Base 00 - Controller", server_name=server)
                for server in servers * 2
            ],
        ],
        fleet_polls=[
            poll(server_name=server, control_rows=[control_row, control_row])
            for server in servers
        ],
    )
    assert_rows(
        fleet.baseline_status_check(spark, folder, now=datetime(2024, 1, 11)),
        "finding server_name name last_failure",
        [
            ("failure", SERVER, "base 01", datetime(2024, 1, 9, 0, 0, 1)),
            *[("running", SERVER, "JOB_CONTROL_base", None)] * 2,
        ],
    )


def test_average_deploy_minutes_include_requests_of_any_status(spark, landing):
    def build_deploy_request(deploy_id, status, start, end=None, process="Full"):
        timestamps = {"start_date": start and at(start), "mod_date": end and at(end)}
        return {
            "deploy_id": deploy_id,
            "server_name": SERVER,
            "database_name": "d",
            "process": process,
            "status": status,
            **timestamps,
        }

    deploy_requests = [
        build_deploy_request(1, "completed", -1, -601, "FULL  "),
        build_deploy_request(2, "Pending ", -121),
        build_deploy_request(3, "in-work ERROR  ", None),
        build_deploy_request(4, "in-work", -1, process=None),
    ]
    folder = landing.land(
        deploy_requests=deploy_requests, agent_jobs=[job("sqldeploy 1")]
    )
    assert_rows(
        fleet.deploy_queue_check(spark, folder, at(0)),
        "deploy_id elapsed_minutes average_minutes is_error",
        [(2, 3, -3, False), (3, None, -3, True), (4, 1, None, False)],
    )
    assert_rows(
        fleet.deploy_queue_check(spark, folder, at(0), errors_only=True),
        "deploy_id",
        [3],
    )


def test_snapshot_file_reports(spark, landing):
    def build_database_file(database_id, file_id, path):
        counters = {
            "num_of_reads": 19,
            "io_stall_read_ms": 3 * file_id,
            "num_of_writes": 0,
            "io_stall_write_ms": 0,
        }
        return {
            "database_id": database_id,
            "file_id": file_id,
            "physical_name": path,
            **counters,
        }

    primary_by_group = {"mine": SERVER.upper(), "theirs": "beta", "unknown": None}
    poll_with_snapshot = poll(
        database_list=[
            {"database_id": 5, "name": "d"},
            {"database_id": 6, "name": "s", "source_database_id": 5},
        ],
        database_files=[
            build_database_file(5, 1, "D:\\data\\d.mdf"),
            build_database_file(6, 1, "S:\\one\\a.ss"),
            build_database_file(6, 2, "S:\\two\\b.ss"),
        ],
        disk_files=[
            "s:\\ONE\\A.ss",
            "S:\\Two\\a.ss",
            "S:\\one\\deep\\c.ss",
            "D:\\data\\x.ss",
            "\\\\alpha\\alpha_nxt\\y",
        ],
        availability_groups=[
            {"name": name, "primary_replica": server}
            for name, server in primary_by_group.items()
        ],
    )
    poll_without_snapshot = poll(
        server_name="beta", disk_files=["\\\\BETA\\beta_nxt\\z.ss", "S:\\one\\a.ss"]
    )
    deploy_jobs = [
        job("SQLDeploy 1", server_name=server) for server in (SERVER, "beta")
    ]
    folder = landing.land(
        fleet_polls=[poll_with_snapshot, poll_without_snapshot], agent_jobs=deploy_jobs
    )
    expected_orphans = [("S:\\Two\\", "a.ss"), ("\\\\BETA\\beta_nxt\\", "z.ss")]
    assert_rows(
        fleet.snapshot_orphans(spark, folder), "folder_name file_name", expected_orphans
    )
    assert_rows(
        fleet.snapshots_on_secondaries(spark, folder),
        "group_name file_id",
        [("theirs", 1), ("theirs", 2)],
    )
    expected_stalls = [
        ("s", Decimal("0.3"), 1),
        ("d", Decimal("0.2"), 2),
        ("s", Decimal("0.2"), 3),
    ]
    assert_rows(
        fleet.io_stalls(spark, folder),
        "database_name avg_io_stall_ms position",
        expected_stalls,
    )


def test_read_fleet_results_unions_files_with_different_schemas_for_one_run(
    spark, tmp_path
):
    json_by_partition = {
        "run_id=1/server_name=007": '{"id": 1, "seen": "2024-03-10T02:30:00.000001"}',
        "run_id=1/server_name=a%5Cb": '{"id": 2, "notes": ""}\n{"id": 3, "notes": " é\\r\\n"}',
        "run_id=1/server_name=__HIVE_DEFAULT_PARTITION__": '{"id": 4}',
        # This record is intentionally malformed.
        "run_id=2/server_name=007": '{"id": "four"}',
    }
    for partition_path, content in json_by_partition.items():
        (tmp_path / partition_path).mkdir(parents=True)
        (tmp_path / partition_path / "result.json").write_text(content)
    schema = "id bigint, seen timestamp_ntz, notes string"
    assert_rows(
        read_fleet_results(spark, str(tmp_path), 1, schema),
        "run_id server_name seen notes",
        [
            (1, "007", datetime(2024, 3, 10, 2, 30, 0, 1), None),
            (1, "", None, None),
            (1, "a\\b", None, ""),
            (1, "a\\b", None, " é\r\n"),
        ],
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_fleet_results(spark, str(tmp_path), 2, schema).collect()


def test_troubleshooting_pack_overwrites_previous_output(spark, landing, store):
    folder = landing.land(
        session_samples=[session(1)],
        request_samples=[request(1)],
        wait_stats=[wait("a", 0, 1, 1)],
    )
    assert_rows(
        troubleshooting_pack(spark, folder, store),
        "section row_count",
        [("running", 1), ("waits", 1)],
    )
    landing.land(session_samples=[session(1, 60)])
    assert_rows(
        troubleshooting_pack(spark, folder, store), "section row_count", [("waits", 1)]
    )
