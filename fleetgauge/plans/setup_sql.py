"""DuckDB reference queries for the SQL Agent job and Database Mail setup scripts."""

from fleetgauge.plans.shared_sql import quote_literal


def _format_procedure_args(**values: str) -> str:
    return "concat_ws(', ', {})".format(
        ", ".join(f"'@{name} = ' || {value}" for name, value in values.items())
    )


def _unicode_literals(**columns: str) -> dict[str, str]:
    return {name: f"'N' || {quote_literal(column)}" for name, column in columns.items()}


def _nullable_string_literals(qualifier: str, field_names: str) -> dict[str, str]:
    return {
        name: f"coalesce({quote_literal(f'{qualifier}.{name}::VARCHAR')}, 'NULL')"
        for name in field_names.split()
    }


_JOB_ARGS = _format_procedure_args(
    enabled="0",
    **_unicode_literals(
        description="description",
        category_name="category",
        owner_login_name="owner_name",
    ),
)
_STEP_ARGS = _format_procedure_args(
    step_id="s.step_id",
    **_unicode_literals(
        step_name="s.step_name", subsystem="s.subsystem", command="s.command"
    ),
)
_SCHEDULE_FIELDS = """enabled freq_type freq_interval freq_subday_type freq_subday_interval freq_relative_interval
    freq_recurrence_factor active_start_time active_end_time"""
_SCHEDULE_ARGS = _format_procedure_args(
    **_unicode_literals(name="'schedule ' || s.schedule_id"),
    **{name: f"s.{name}" for name in _SCHEDULE_FIELDS.split()},
)

AGENT_JOB_MIGRATION_SCRIPT = f"""
WITH statements AS (
    SELECT server_name, job_id, job_name, 1 AS part, 0 AS id, 'job' AS kind, {_JOB_ARGS} AS items FROM agent_jobs
    UNION ALL SELECT server_name, job_id, job_name, 2, s.step_id, 'jobstep', {_STEP_ARGS}
    FROM (SELECT *, unnest(steps) AS s FROM agent_jobs)
    UNION ALL SELECT server_name, job_id, job_name, 3, s.schedule_id, 'jobschedule', {_SCHEDULE_ARGS}
    FROM (SELECT *, unnest(schedules) AS s FROM agent_jobs)
    UNION ALL SELECT server_name, job_id, job_name, 4, 0, 'jobserver', '@server_name = N''(local)''' FROM agent_jobs)
SELECT server_name, job_id, row_number() OVER (PARTITION BY server_name, job_id ORDER BY part, id)::INT AS position,
       kind, 'EXEC msdb.dbo.sp_add_' || kind || ' @job_name = N' || {quote_literal("job_name")}
       || ', ' || items || ';' AS script
FROM statements
"""

_PROFILE_ARGS = _format_procedure_args(
    **_nullable_string_literals("p", "profile_name"),
    description=quote_literal("coalesce(p.description, '')"),
)
_ACCOUNT_ARGS = _format_procedure_args(
    **_nullable_string_literals(
        "a", "account_name email_address display_name replyto_address description"
    ),
    **_nullable_string_literals(
        "a.mail_server", "mailserver_name mailserver_type port username"
    ),
    password="if(a.mail_server.username IS NULL, 'NULL', '''NotTheRealPassword''')",
    use_default_credentials="if(a.mail_server.use_default_credentials, 1, 0)",
    enable_ssl="if(a.mail_server.enable_ssl, 1, 0)",
)
_PROFILE_ACCOUNT_ARGS = _format_procedure_args(
    **_nullable_string_literals("p", "profile_name"),
    **_nullable_string_literals("a", "account_name"),
    sequence_number="sequence_number",
)

MAIL_CONFIGURATION_SCRIPT = f"""
SELECT server_name, profile_id, account_id, sequence_number,
       'EXECUTE msdb.dbo.sysmail_add_profile_sp ' || {_PROFILE_ARGS} || ';' AS profile_script,
       'EXECUTE msdb.dbo.sysmail_add_account_sp ' || {_ACCOUNT_ARGS} || ';' AS account_script,
       'EXECUTE msdb.dbo.sysmail_add_profileaccount_sp ' || {_PROFILE_ACCOUNT_ARGS} || ';' AS link_script
FROM (SELECT *, unnest(account_list, recursive := true) FROM mail_profiles) p
JOIN mail_accounts a USING (server_name, account_id)
"""
