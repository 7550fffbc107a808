"""Reports on database connections, clients and session settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.functions.sessions import decode_session_settings, is_user_connection
from fleetgauge.functions.text import equals_ignore_case, normalize_text
from fleetgauge.functions.times import MINUTE, truncate_time
from fleetgauge.keys import DATABASE, SERVER, SESSION
from fleetgauge.operators.backups import FULL
from fleetgauge.operators.polls import databases
from fleetgauge.operators.skew import with_row_number

LAST_SYSTEM_DATABASE_ID = 4
COUNT_WINDOW = 5 * MINUTE

CONNECTION_COLUMNS = [
    "database_name",
    "nt_domain",
    "nt_username",
    "login_name",
    "program_name",
    "host_name",
    "login_time",
    "cmd",
    "net_address",
]
_PADDED_COLUMNS = [
    name for name in CONNECTION_COLUMNS if name not in ("database_name", "login_time")
]

# 2**14 registers give a standard error of 0.8 percent.
_HLL_PRECISION = 14


def user_connections(sessions: DataFrame) -> DataFrame:
    """Return connection history rows, trimming the trailing spaces that some servers add. Duplicates are kept."""
    connections = sessions.where(is_user_connection()).select(
        *SESSION, *CONNECTION_COLUMNS
    )
    return connections.withColumns({name: F.rtrim(name) for name in _PADDED_COLUMNS})


def connection_observations(sessions: DataFrame) -> DataFrame:
    """Return each observed connection with its user database and five-minute window. Duplicates are kept."""
    return sessions.where(is_user_connection()).select(
        *SESSION,
        F.lower("database_name").alias("database_name"),
        "login_time",
        truncate_time("sampled_at", COUNT_WINDOW).alias("window_start"),
    )


def connections_by_database(sessions: DataFrame) -> DataFrame:
    """Count connection observations per user database, ranked in descending order per server."""
    observations = (
        connection_observations(sessions).select(*SESSION, "database_name").distinct()
    )
    counts = observations.groupBy(*SERVER, "database_name").agg(
        F.count("*").alias("connection_count")
    )
    return with_row_number(
        counts, SERVER, [F.desc("connection_count"), "database_name"]
    )


def connection_detail(sessions: DataFrame, database: str) -> DataFrame:
    """Return the distinct connections to ``database``, with all string columns lowercased."""
    connections = sessions.where(
        F.col("is_user_process") & equals_ignore_case("database_name", database)
    )
    normalized_cols = {
        name: normalize_text(name) for name in ("database_name", *_PADDED_COLUMNS)
    }
    return (
        connections.select(*SERVER, *CONNECTION_COLUMNS)
        .withColumns(normalized_cols)
        .distinct()
    )


def connection_window_counts(observations: DataFrame) -> DataFrame:
    """Count observations, connections and new connections per database in five-minute windows."""
    window_key = [*SERVER, "database_name", "window_start"]
    per_connection = (
        observations.repartition(*window_key, "session_id")
        .groupBy(*window_key, "session_id", "login_time")
        .agg(F.count_distinct("sampled_at").alias("sightings"))
    )
    return per_connection.groupBy(window_key).agg(
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("connections"),
        F.count_if(F.col("login_time") >= F.col("window_start")).alias(
            "new_connections"
        ),
    )


def distinct_clients_approx(sessions: DataFrame) -> DataFrame:
    """Estimate distinct clients per database across the fleet, daily and overall (null ``day``).

    Only fixed-size HyperLogLog sketches are shuffled, and the overall estimate merges the daily sketches.
    """
    client_cols = [
        normalize_text(name) for name in ("login_name", "host_name", "program_name")
    ]
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    client_hash = F.xxhash64(*client_cols, *[column.isNull() for column in client_cols])
    daily = (
        sessions.where(is_user_connection())
        .groupBy(
            F.lower("database_name").alias("database_name"),
            F.to_date("sampled_at").alias("day"),
        )
        .agg(
            F.hll_sketch_agg(client_hash, _HLL_PRECISION).alias("sketch"),
            F.max("sampled_at").alias("last_seen"),
        )
    )
    return daily.groupingSets(
        [["database_name", "day"], ["database_name"]], "database_name", "day"
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("clients"),
        F.max("last_seen").alias("last_seen"),
    )


def session_settings(sessions: DataFrame) -> DataFrame:
    """Count the connections that use each combination of session options."""
    connection_key = [*SERVER, "session_id", "login_time"]
    observations = (
        sessions.where("is_user_process")
        .select(*SESSION, "login_time", "settings")
        .distinct()
    )
    per_connection = observations.groupBy(*connection_key, "settings").agg(
        F.count("*").alias("sightings")
    )
    decoded = per_connection.select(
        *connection_key, "sightings", *decode_session_settings()
    )
    return decoded.groupBy(
        decoded.drop("session_id", "login_time", "sightings").columns
    ).agg(
        F.count_distinct("session_id", "login_time").alias("connections"),
        F.sum("sightings").alias("sightings"),
    )


def database_usage_audit(
    polls: DataFrame, sessions: DataFrame, backups: DataFrame
) -> DataFrame:
    """Return the last connection time and last full backup time for each user database."""
    user_databases = databases(polls).where(
        (F.col("database_id") > LAST_SYSTEM_DATABASE_ID)
        & F.isnull("source_database_id")
    )
    usage = sessions.where("is_user_process").groupBy(DATABASE)
    usage = usage.agg(
        F.count_distinct("session_id", "login_time").alias("connections"),
        F.max("sampled_at").alias("last_connection"),
    )
    full_backups = backups.where(F.col("backup_type") == FULL).groupBy(
        *SERVER, F.lower("database_name").alias("lower_name")
    )
    full_backups = full_backups.agg(
        F.max("backup_finish_date").alias("last_full_backup")
    )
    return (
        user_databases.withColumn("lower_name", F.lower("database_name"))
        .join(usage, DATABASE, "left")
        .join(full_backups, [*SERVER, "lower_name"], "left")
        .select(
            *DATABASE,
            "database_name",
            null_to_zero("connections").alias("connections"),
            "last_connection",
            F.isnull("connections").alias("is_unused"),
            "last_full_backup",
        )
    )
