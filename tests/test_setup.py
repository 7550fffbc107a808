"""Test Agent job and Database Mail scripts. All accounts and addresses are fictitious."""

from fleetgauge.plans import setup
from tests.rows import SERVER, job
from tests.support import assert_rows, read_script


def test_job_is_created_in_a_transaction_after_its_category(spark, landing, store):
    steps = [
        {"step_id": 10, "step_name": "b", "subsystem": "TSQL"},
        {"step_id": 9, "step_name": "", "subsystem": "TSQL"},
    ]
    folder = landing.land(
        agent_jobs=[
            job(
                "it's",
                steps=steps,
                schedules=[{"schedule_id": 4, "active_start_time": 500}],
            )
        ]
    )
    calls = [
        ("job", "@enabled = 0, @category_name = N'c'"),
        ("jobstep", "@step_id = 9, @step_name = N'', @subsystem = N'TSQL'"),
        ("jobstep", "@step_id = 10, @step_name = N'b', @subsystem = N'TSQL'"),
        ("jobschedule", "@name = N'schedule 4', @active_start_time = 500"),
        ("jobserver", "@server_name = N'(local)'"),
    ]
    statements = [
        f"EXEC msdb.dbo.sp_add_{suffix} @job_name = N'it''s', {params};"
        for suffix, params in calls
    ]
    assert_rows(
        setup.agent_job_migration_script(spark, folder, store),
        "position script",
        enumerate(statements, 1),
    )
    category, begin, *body, end, go = read_script(
        store, "job_scripts", "server_name=alpha"
    ).splitlines()
    assert category.startswith("IF NOT EXISTS") and category.endswith("@name = N'c';")
    assert (begin, body, go) == ("BEGIN TRY BEGIN TRANSACTION;", statements, "GO")
    assert "ROLLBACK" in end


def test_mail_script_creates_only_if_missing_and_comments_out_multiline_drops(
    spark, landing, store
):
    profile_accounts = [
        {"account_id": account_id, "sequence_number": 2} for account_id in (7, 99)
    ]
    folder = landing.land(
        mail_profiles=[
            {
                "server_name": SERVER,
                "profile_id": 1,
                "profile_name": "o'\nSHUTDOWN",
                "account_list": profile_accounts,
            }
        ],
        mail_accounts=[
            {
                "server_name": SERVER,
                "account_id": 7,
                "account_name": "a",
                "mail_server": {"port": 25},
            }
        ],
    )
    [row] = setup.mail_configuration_script(spark, folder, store).collect()
    assert row.profile_script.endswith(
        "_profile_sp @profile_name = 'o''\nSHUTDOWN', @description = '';"
    )
    assert (
        "@port = '25', @username = NULL, @password = NULL, @use_default_credentials = 0"
        in row.account_script
    )

    script = read_script(store, "mail_scripts", "server_name=alpha")
    offsets = [
        script.index(part)
        for part in (
            "Mail XPs",
            *[f") {statement}" for statement in row[-3:]],
            "-- EXECUTE",
        )
    ]
    assert offsets == sorted(offsets)
    assert script.count("IF NOT EXISTS") == script.count("sysmail_delete") == 3
    assert all(line.startswith("-- ") for line in script[offsets[-1] :].splitlines())
    assert_rows(
        setup.mail_script_lines(spark, folder),
        "line_no line",
        enumerate(script.splitlines(), 1),
    )
