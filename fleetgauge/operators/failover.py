"""Readiness checks for a planned failover: objects missing on secondaries and work that would be interrupted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.agent import extract_job_id
from fleetgauge.functions.sessions import SYSTEM_DATABASES
from fleetgauge.keys import SERVER
from fleetgauge.operators import principals as p
from fleetgauge.operators.polls import control_rows, databases, latest_successful_polls
from fleetgauge.operators.samples import filter_to_latest_samples
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

GROUP_JOB_SUBJECT = "ag_job"

_REPLICA_PAIR_KEY = ["secondary_server", "primary_server"]


def _secondary_replicas(polls: DataFrame) -> DataFrame:
    """Return each secondary's availability groups and their primary, using the name casing the primary reports."""
    latest_polls = latest_successful_polls(polls, "availability_groups")
    canonical_names = latest_polls.groupBy(F.lower("server_name").alias("primary")).agg(
        F.min("server_name").alias("primary_server")
    )
    groups = latest_polls.select(*SERVER, F.inline("availability_groups")).withColumn(
        "primary", F.lower("primary_replica")
    )
    secondaries = groups.where(F.col("primary") != F.lower("server_name")).join(
        canonical_names, "primary"
    )
    return secondaries.selectExpr(
        "server_name AS secondary_server", "name AS group_name", "primary_server"
    )


def _count_missing_on_secondary(
    replica_pairs: DataFrame, required: DataFrame, available: DataFrame, count_col: str
) -> DataFrame:
    """Count, per replica pair, the primary's ``required`` rows missing from the secondary's ``available`` rows.

    The comparison is null-safe.
    """
    primary_rows = required.withColumnRenamed("server_name", "primary_server").join(
        replica_pairs, "primary_server"
    )
    secondary_rows = available.withColumnRenamed(
        "server_name", "secondary_server"
    ).distinct()
    return (
        join_aggregate(
            primary_rows, secondary_rows, secondary_rows.columns, "left_anti"
        )
        .groupBy(_REPLICA_PAIR_KEY)
        .agg(F.count("*").alias(count_col))
    )


def _latest_primary_activity(sessions: DataFrame) -> DataFrame:
    [latest] = filter_to_latest_samples(sessions)
    open_tran_session_id = F.expr(
        "if(is_user_process AND open_tran_count > 0, session_id, NULL)"
    )
    return latest.groupBy(F.col("server_name").alias("primary_server")).agg(
        F.max("sampled_at").alias("active_at"),
        F.count_distinct(extract_job_id("program_name")).alias("running_jobs"),
        F.count_distinct(open_tran_session_id).alias("open_sessions"),
    )


def failover_readiness(
    polls: DataFrame, principals: DataFrame, jobs: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count missing databases, password logins and jobs per secondary and group, with the primary's latest activity."""
    report = checkpoint_frame(_secondary_replicas(polls))
    replica_pairs = report.select(_REPLICA_PAIR_KEY).distinct()
    key_cols = report.columns

    all_databases = databases(polls)
    database_name = F.lower("database_name").alias("name")
    user_databases = all_databases.where(
        (F.col("database_id") > len(SYSTEM_DATABASES)) & F.isnull("source_database_id")
    )
    accounts = p.filter_server_scope(principals)
    login_name = F.lower("principal_name").alias("name")
    password_logins = accounts.where(
        p.is_type(p.PASSWORD_ACCOUNT)
        & (login_name != "sa")
        & ~login_name.startswith("##")
    )
    group_jobs = control_rows(polls, GROUP_JOB_SUBJECT).select(
        *SERVER, F.lower("detail01").alias("name")
    )
    comparisons = {
        "missing_databases": (
            user_databases.select(*SERVER, database_name),
            all_databases.select(*SERVER, database_name),
        ),
        "missing_logins": (
            password_logins.select(*SERVER, login_name, "sid"),
            accounts.select(*SERVER, login_name, "sid"),
        ),
        "missing_jobs": (
            group_jobs.dropna().distinct(),
            jobs.select(*SERVER, F.lower("job_name").alias("name")),
        ),
    }
    for count_col, (required, available) in comparisons.items():
        report = report.join(
            _count_missing_on_secondary(replica_pairs, required, available, count_col),
            _REPLICA_PAIR_KEY,
            "left",
        )
    report = report.join(_latest_primary_activity(sessions), "primary_server", "left")
    return report.select(
        *key_cols, *comparisons, "active_at", "running_jobs", "open_sessions"
    ).fillna(0)
