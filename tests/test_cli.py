from datetime import datetime

import pytest

from fleetgauge import cli
from fleetgauge.plans import activity
from tests.rows import at, login, session, wait
from tests.support import assert_rows

JOBS = cli.discover_jobs()


def test_list_prints_every_job(capsys):
    cli.main(["--list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )


def test_job_arguments_are_cast_to_parameter_types():
    parsed = cli.parse_job_arguments(
        JOBS["deploy_queue_check"],
        ["now=2024-02-01 08:00", "errors_only=true", "jobs=a=%"],
    )
    assert parsed == {
        "now": datetime(2024, 2, 1, 8),
        "errors_only": True,
        "jobs": "a=%",
    }
    assert cli.parse_job_arguments(JOBS["wait_sample_report"], ["idle_types=A,B"]) == {
        "idle_types": ["A", "B"]
    }
    assert cli.parse_job_arguments(JOBS["running_requests"], ["session_id=7"]) == {
        "session_id": 7
    }


def test_dotted_arguments_are_merged_into_default_options():
    arguments = ["options.locks=true", "options.sessions.sleeping=all"]
    options = cli.parse_job_arguments(JOBS["session_activity_preset"], arguments)[
        "options"
    ]
    assert (options.locks, options.sessions.sleeping, options.columns) == (
        True,
        "all",
        activity.ON_CALL_OPTIONS.columns,
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job --data x",
        "top_waits",
        "top_waits --data x --store ops",
        "top_waits --data x --append-to a.b.c.d",
        "top_queries --data x top=many",
        "top_queries --data x top.ten=1",
        "top_queries --data x ten",
        "session_activity_report --data x options.plans=both",
        "purge_store --store ops",
        "purge_store now=2024-01-01",
        "ingest_event_files --data x --server a",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(arguments.split())


def test_runs_jobs_end_to_end(spark, landing, store, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    folder = landing.land(
        wait_stats=[wait("WRITELOG", 0, 1, 5)], session_samples=[session(1)]
    )
    landing.land(
        wait_stats=[
            wait("LATER", 60, 1, 5),
            wait("ELSEWHERE", 0, 1, 5, server_name="beta"),
        ]
    )
    filter_args = ["--server", "alpha", "--since", str(at(0)), "--until", str(at(0))]
    cli.main(
        [
            "top_waits",
            "--data",
            folder,
            *filter_args,
            "--append-to",
            f"{store.database}.ranking",
        ]
    )
    assert_rows(store.read("ranking"), "wait_type position", [("WRITELOG", 1)])
    cli.main(["collect_connections", "--data", folder, "--store", store.database])
    assert "svc_app" in capsys.readouterr().out
    cli.main(["purge_store", "--store", store.database, "now=2025-01-01"])
    assert store.read("connection_history").isEmpty()


def test_export_without_store_logs_output_path(spark, landing, caplog, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "login_migration_script",
            "--data",
            landing.land(security_principals=[login(10, "ann", "U")]),
        ]
    )
    [output_path] = [
        message.split()[-1]
        for message in caplog.messages
        if message.startswith("Wrote login_scripts")
    ]
    assert "CREATE LOGIN [ann]" in spark.read.text(output_path).first().value
