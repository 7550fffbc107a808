"""Generate scripts that recreate Agent jobs and Database Mail settings on another server, without real passwords."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column, entries
from fleetgauge.functions.text import format_template, null_to_empty, quoted
from fleetgauge.keys import JOB, SERVER
from fleetgauge.operators.skew import with_row_number

# Parameters of sp_add_jobschedule, in signature order.
SCHEDULE_PARAMETERS = (
    "enabled",
    "freq_type",
    "freq_interval",
    "freq_subday_type",
    "freq_subday_interval",
    "freq_relative_interval",
    "freq_recurrence_factor",
    "active_start_time",
    "active_end_time",
)
PLACEHOLDER_PASSWORD = "NotTheRealPassword"
# Sort key for the statements in a generated script.
ORDER = ["section", "item", "position"]

_BEGIN_JOB = "BEGIN TRY BEGIN TRANSACTION;"
_END_JOB = (
    "COMMIT; END TRY BEGIN CATCH IF @@TRANCOUNT > 0 ROLLBACK; THROW; END CATCH;\nGO"
)
_ENABLE_MAIL_SQL = "\n".join(
    f"EXEC sp_configure '{option}', 1; RECONFIGURE;"
    for option in ("show advanced options", "Database Mail XPs")
)
_LINE_BREAK = r"\r\n|\r|\n"


def _procedure_call(exec_prefix: str, parameters: Mapping[str, Column]) -> Column:
    """Build a stored procedure call, omitting parameters whose formatted value is null."""
    arguments = [
        format_template(f"@{name} = {{}}", value.cast("string"))
        for name, value in parameters.items()
    ]
    return format_template(f"{exec_prefix} {{}};", F.concat_ws(", ", *arguments))


def _unicode_literal(text: ColumnOrName) -> Column:
    return format_template("N{}", quoted(text))


def _union_sections(
    sections: Sequence[tuple[DataFrame, ColumnOrName, ColumnOrName, Column]],
) -> DataFrame:
    """Union sections given as ``(df, item, position, script)`` tuples, numbering them in input order."""
    section_dfs = [
        df.select(*SERVER, F.lit(section_no), *columns)
        for section_no, (df, *columns) in enumerate(sections)
    ]
    return reduce(DataFrame.union, section_dfs).toDF(*SERVER, *ORDER, "script")


def _job_statements() -> Column:
    def build_add_call(kind: str, **parameters: Column) -> Column:
        script = _procedure_call(
            f"EXEC msdb.dbo.sp_add_{kind}",
            {"job_name": _unicode_literal("job_name"), **parameters},
        )
        return F.struct(F.lit(kind).alias("kind"), script.alias("script"))

    def build_step_call(step: Column) -> Column:
        text_params = {
            name: _unicode_literal(step[name])
            for name in ("step_name", "subsystem", "command")
        }
        return build_add_call("jobstep", step_id=step.step_id, **text_params)

    def build_schedule_call(schedule: Column) -> Column:
        name = _unicode_literal(
            format_template("schedule {}", schedule.schedule_id.cast("string"))
        )
        return build_add_call(
            "jobschedule",
            name=name,
            **{param: schedule[param] for param in SCHEDULE_PARAMETERS},
        )

    text_columns = {
        "description": "description",
        "category_name": "category",
        "owner_login_name": "owner_name",
    }
    return F.concat(
        F.array(
            build_add_call(
                "job",
                enabled=F.lit(0),
                **{
                    name: _unicode_literal(column)
                    for name, column in text_columns.items()
                },
            )
        ),
        F.transform(F.sort_array(entries("steps")), build_step_call),
        F.transform(F.sort_array(entries("schedules")), build_schedule_call),
        F.array(
            build_add_call("jobserver", server_name=_unicode_literal(F.lit("(local)")))
        ),
    )


def job_statements(jobs: DataFrame) -> DataFrame:
    """Build the calls that create each job (disabled), then add its steps, schedules and target server, in order."""
    exploded = jobs.select(
        *JOB, F.posexplode(_job_statements()).alias("place", "statement")
    )
    return exploded.selectExpr(*JOB, "place + 1 AS position", "statement.*")


def job_script(jobs: DataFrame) -> DataFrame:
    """Build a script per server that creates missing categories, then each job in its own transaction."""
    category_name = _unicode_literal("category")
    zero = F.lit(0)
    category_sql = format_template(
        "IF NOT EXISTS (SELECT 1 FROM msdb.dbo.syscategories WHERE category_class = 1 AND name = {}) "
        "EXEC msdb.dbo.sp_add_category @class = N'JOB', @type = N'LOCAL', @name = {};",
        category_name,
        category_name,
    )
    job_sql = F.concat_ws(
        "\n", F.lit(_BEGIN_JOB), _job_statements()["script"], F.lit(_END_JOB)
    )
    categories = jobs.select(*SERVER, "category").dropna().distinct()
    return _union_sections(
        [(categories, "category", zero, category_sql), (jobs, "job_id", zero, job_sql)]
    )


def _string_literal(value: ColumnOrName) -> Column:
    return F.coalesce(quoted(as_column(value).cast("string")), F.lit("NULL"))


def _mail_call(
    action: str, entity_type: str, *text_columns: str, **extra_params: Column
) -> Column:
    text_params = {
        path.rpartition(".")[2]: _string_literal(path) for path in text_columns
    }
    return _procedure_call(
        f"EXECUTE msdb.dbo.sysmail_{action}_{entity_type}_sp",
        text_params | extra_params,
    )


def _add_profile_call() -> Column:
    return _mail_call(
        "add",
        "profile",
        "profile_name",
        description=_string_literal(null_to_empty("description")),
    )


def _add_account_call() -> Column:
    account_columns = (
        "account_name",
        "email_address",
        "display_name",
        "replyto_address",
        "description",
    )
    server_columns = [
        f"mail_server.{name}"
        for name in ("mailserver_name", "mailserver_type", "port", "username")
    ]
    password = _string_literal(
        F.when(F.isnotnull("mail_server.username"), PLACEHOLDER_PASSWORD)
    )
    flags = {
        name: F.expr(f"if(mail_server.{name}, 1, 0)")
        for name in ("use_default_credentials", "enable_ssl")
    }
    return _mail_call(
        "add", "account", *account_columns, *server_columns, password=password, **flags
    )


def _profile_account_links(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    account_scripts = accounts.select(
        *SERVER,
        "account_id",
        "account_name",
        _add_account_call().alias("account_script"),
    )
    profile_accounts = profiles.select(
        "*", _add_profile_call().alias("profile_script"), F.inline("account_list")
    ).drop("account_list")
    link_script = _mail_call(
        "add",
        "profileaccount",
        "profile_name",
        "account_name",
        sequence_number=F.col("sequence_number"),
    )
    return profile_accounts.join(account_scripts, [*SERVER, "account_id"]).withColumn(
        "link_script", link_script
    )


def mail_statements(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each link between a profile and an existing account, build the calls that create both and link them."""
    link_columns = "profile_id", "account_id", "sequence_number"
    return _profile_account_links(profiles, accounts).select(
        *SERVER, *link_columns, "profile_script", "account_script", "link_script"
    )


def mail_script(profiles: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build a script per server that enables Database Mail and creates missing profiles, accounts and links.

    The corresponding delete statements are appended as comments.
    """

    def wrap_if_not_exists(
        from_clause: str, script: ColumnOrName, **name_columns: str
    ) -> Column:
        predicate = " AND ".join(f"{alias}.name = {{}}" for alias in name_columns)
        return format_template(
            f"IF NOT EXISTS (SELECT 1 FROM {from_clause} WHERE {predicate}) {{}}",
            *map(quoted, name_columns.values()),
            script,
        )

    def build_commented_delete(entity_type: str, *name_columns: str) -> Column:
        # Names may contain line breaks, so every continuation line must be commented out too.
        return format_template(
            "-- {}",
            F.regexp_replace(
                _mail_call("delete", entity_type, *name_columns), _LINE_BREAK, "$0-- "
            ),
        )

    profile_table = "msdb.dbo.sysmail_profile p"
    account_table = "msdb.dbo.sysmail_account a"
    link_tables = f"msdb.dbo.sysmail_profileaccount l JOIN {profile_table} ON p.profile_id = l.profile_id"
    link_tables += f" JOIN {account_table} ON a.account_id = l.account_id"
    links = _profile_account_links(profiles, accounts)
    zero = F.lit(0)
    return _union_sections(
        [
            (
                profiles.select(SERVER).union(accounts.select(SERVER)).distinct(),
                zero,
                zero,
                F.lit(_ENABLE_MAIL_SQL),
            ),
            (
                profiles,
                "profile_id",
                zero,
                wrap_if_not_exists(
                    profile_table, _add_profile_call(), p="profile_name"
                ),
            ),
            (
                accounts,
                "account_id",
                zero,
                wrap_if_not_exists(
                    account_table, _add_account_call(), a="account_name"
                ),
            ),
            (
                links,
                "profile_id",
                "account_id",
                wrap_if_not_exists(
                    link_tables, "link_script", p="profile_name", a="account_name"
                ),
            ),
            (
                links,
                "profile_id",
                "account_id",
                build_commented_delete(
                    "profileaccount", "profile_name", "account_name"
                ),
            ),
            (
                accounts,
                "account_id",
                zero,
                build_commented_delete("account", "account_name"),
            ),
            (
                profiles,
                "profile_id",
                zero,
                build_commented_delete("profile", "profile_name"),
            ),
        ]
    )


def numbered_lines(script: DataFrame) -> DataFrame:
    """Split a script into lines, numbered from 1 per server."""
    lines = script.select(
        *SERVER,
        *ORDER,
        F.posexplode(F.split("script", _LINE_BREAK)).alias("place", "line"),
    )
    return with_row_number(lines, SERVER, [*ORDER, "place"], "line_no").select(
        *SERVER, "line_no", "line"
    )
