"""Jobs that analyze server wait statistics."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import wait_profiles, waits
from fleetgauge.operators.waits import DOMINANT_PERCENT, IDLE_WAIT_TYPES
from fleetgauge.sources.telemetry import DataDir, Telemetry


def wait_deltas(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the deltas between consecutive samples for each wait type in a single pass."""
    return waits.wait_deltas(Telemetry(spark, data_dir).waits)


def wait_sample_report(
    spark: SparkSession,
    data_dir: DataDir,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Return the wait types that account for most of the wait time in each sampling interval."""
    return waits.wait_sample_report(
        Telemetry(spark, data_dir).waits, idle_types, threshold
    )


def cpu_pressure_report(
    spark: SparkSession,
    data_dir: DataDir,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
    threshold: float = DOMINANT_PERCENT,
) -> DataFrame:
    """Return each server's dominant waits since startup. A large share of scheduler yields indicates CPU pressure."""
    return waits.cpu_pressure_report(
        Telemetry(spark, data_dir).waits, idle_types, threshold
    )


def top_waits(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank all wait types on each server by wait time."""
    return waits.top_waits(Telemetry(spark, data_dir).waits)


def wait_profile_clusters(
    spark: SparkSession,
    data_dir: DataDir,
    num_clusters: int = 5,
    idle_types: Collection[str] = IDLE_WAIT_TYPES,
) -> DataFrame:
    """Cluster servers by wait profile so that similar servers can be diagnosed together."""
    return wait_profiles.wait_profile_clusters(
        Telemetry(spark, data_dir).waits, num_clusters, idle_types
    )
