"""Session activity report jobs with commonly used option presets."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import session_filter
from fleetgauge.operators.activity import session_activity
from fleetgauge.operators.activity_options import ActivityOptions
from fleetgauge.operators.session_filter import SessionFilter
from fleetgauge.sources.store import Store, append_to_table, table_identifier
from fleetgauge.sources.telemetry import DataDir, Telemetry

# Storage preset: the standard columns, unformatted.
STORED_OPTIONS = ActivityOptions(
    output="raw",
    columns="""[status][database_name][start_time][elapsed_ms][sql_text][wait_type][blocking_session_id][cpu_time]
        [%reads][writes][used_memory][percent_complete][open_tran_count][login_name][host_name][program_name]""",
)
# On-call preset: everything needed to triage a long-running or blocking request.
ON_CALL_OPTIONS = ActivityOptions(
    text="batch",
    plans="statement",
    outer_command=True,
    transactions=True,
    average_time=True,
    block_leaders=True,
    output="raw",
    columns="[sql_text][query_plan][avg_elapsed_ms][sql_command][tran_start_time][blocked_session_count]",
)
# Display preset: each sample's requests by descending CPU time, in aligned columns.
HEAVIEST_FIRST_OPTIONS = ActivityOptions(
    sessions=SessionFilter(sleeping="all"),
    add_blockers=False,
    requests_only=True,
    columns="[dur%][%reads][cpu%][position][session_number]",
    sort="[cpu_time] DESC [start_time] ASC",
)
ALL_FEATURES_OPTIONS = ActivityOptions(
    text="guarded",
    plans="statement",
    tasks="all",
    outer_command=True,
    transactions=True,
    locks=True,
    average_time=True,
    additional_info=True,
    block_leaders=True,
    deltas=True,
    sort="[blocked_session_count] DESC [start_time] ASC",
)
ACTIVE_SERVICES_FILTER = SessionFilter(
    include="svc%",
    include_by="login",
    exclude="report%",
    exclude_by="program",
    sleeping="none",
)


def session_activity_report(
    spark: SparkSession,
    data_dir: DataDir,
    options: ActivityOptions = STORED_OPTIONS,
    destination: str | None = None,
) -> DataFrame:
    """Append every sample's activity to ``destination`` (a one- to three-part table name) and return the table's contents.

    The table is created if it does not exist; ``options.table_definition`` gives its definition without reading any data.
    """
    table = (
        Store.scratch(spark).name_of("session_activity")
        if destination is None
        else table_identifier(destination)
    )
    return append_to_table(session_activity(Telemetry(spark, data_dir), options), table)


def session_activity_preset(
    spark: SparkSession, data_dir: DataDir, options: ActivityOptions = ON_CALL_OPTIONS
) -> DataFrame:
    """Return activity with batch text, query plan, outer command, transaction start, average duration and block leaders."""
    return session_activity(Telemetry(spark, data_dir), options)


def session_activity_formatted(
    spark: SparkSession,
    data_dir: DataDir,
    options: ActivityOptions = HEAVIEST_FIRST_OPTIONS,
) -> DataFrame:
    """Return activity for display, with selected columns, ordered rows, and formatted durations and numbers."""
    return session_activity(Telemetry(spark, data_dir), options)


def session_activity_all_options(
    spark: SparkSession,
    data_dir: DataDir,
    options: ActivityOptions = ALL_FEATURES_OPTIONS,
) -> DataFrame:
    """Return activity for any combination of options, with every feature enabled by default."""
    return session_activity(Telemetry(spark, data_dir), options)


def filtered_sessions_with_blockers(
    spark: SparkSession,
    data_dir: DataDir,
    filter_spec: SessionFilter = ACTIVE_SERVICES_FILTER,
) -> DataFrame:
    """Return the sessions matching a filter plus all their blockers, so that blocking chains stay complete."""
    tables = Telemetry(spark, data_dir)
    return session_filter.filtered_sessions_with_blockers(
        tables.sessions, tables.requests, filter_spec
    )
