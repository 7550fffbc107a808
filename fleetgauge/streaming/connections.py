"""Streaming jobs that maintain connection history and windowed connection counts."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.keys import SAMPLE, SERVER, SESSION
from fleetgauge.operators import connections
from fleetgauge.operators.samples import filter_to_samples
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.regions import Region
from fleetgauge.sources.store import Store
from fleetgauge.sources.tables import AppendTable, MergeTable
from fleetgauge.sources.telemetry import DataDir, Telemetry
from fleetgauge.streaming.batches import Arrivals, Pace, keys_of, run_logged, run_stream

CONNECTION_HISTORY = AppendTable(
    "connection_history",
    """server_name string, sampled_at timestamp_ntz, session_id bigint, database_name string,
    nt_domain string, nt_username string, login_name string, program_name string, host_name string,
    login_time timestamp_ntz, cmd string, net_address string""",
    SESSION,
)
CONNECTION_SIGHTINGS = AppendTable(
    "connection_window_counts_log",
    """server_name string, sampled_at timestamp_ntz, session_id bigint, database_name string,
    login_time timestamp_ntz, window_start timestamp_ntz""",
    SESSION,
)
WINDOW_COUNTS = MergeTable(
    "connection_window_counts",
    """server_name string, database_name string, window_start timestamp_ntz,
    sightings bigint, connections bigint, new_connections bigint""",
    [*SERVER, "database_name", "window_start"],
    "window_start",
)
TABLES = (CONNECTION_HISTORY, CONNECTION_SIGHTINGS, WINDOW_COUNTS)


def collect_connections(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Record every user connection to a user database in the connection history table and return the table."""
    store = store or Store.scratch(spark)
    CONNECTION_HISTORY.create(store)

    def append_batch(batch_df: DataFrame) -> None:
        existing_df = CONNECTION_HISTORY.read(store, Region.of(batch_df).condition())
        CONNECTION_HISTORY.add_new(
            store, batch_df, filter_to_samples(existing_df, keys_of(batch_df, SAMPLE))
        )

    sessions = Telemetry(spark, data_dir).stream("session_samples", pace.batch_bytes)
    run_stream(
        connections.user_connections(sessions),
        store,
        "collect_connections",
        pace,
        append_batch,
    )
    return CONNECTION_HISTORY.read(store)


def _recount_windows(arrivals: Arrivals) -> None:
    affected_keys = keys_of(arrivals.new(CONNECTION_SIGHTINGS), WINDOW_COUNTS.key)

    def filter_to_affected(df: DataFrame) -> DataFrame:
        return join_aggregate(df, affected_keys, WINDOW_COUNTS.key, "left_semi")

    predicate = arrivals.region.condition(connections.COUNT_WINDOW)
    counts = connections.connection_window_counts(
        filter_to_affected(arrivals.known(CONNECTION_SIGHTINGS, predicate))
    )
    WINDOW_COUNTS.merge(
        arrivals.store,
        counts,
        filter_to_affected(WINDOW_COUNTS.read(arrivals.store, predicate)),
        predicate,
    )


def connection_window_counts(
    spark: SparkSession,
    data_dir: DataDir,
    store: Store | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain user connection counts per database in five-minute tumbling windows, and return the counts."""
    store = store or Store.scratch(spark)
    WINDOW_COUNTS.create(store)
    observations = connections.connection_observations(
        Telemetry(spark, data_dir).stream("session_samples", pace.batch_bytes)
    )
    run_logged(
        [(CONNECTION_SIGHTINGS, observations)],
        [_recount_windows],
        store,
        "connection_window_counts",
        pace,
    )
    return WINDOW_COUNTS.read(store)
