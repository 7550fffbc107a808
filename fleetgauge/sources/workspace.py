"""Shared storage for checkpoints and for output with no caller-specified location."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    # Aliasing assigns new expression IDs. Without it, Spark can fail to analyze a join back to the source.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_iteration(df: DataFrame) -> DataFrame:
    """Apply ``checkpoint_frame`` and reset plan statistics, for use between loop iterations.

    A checkpoint retains Spark's size estimate, which for a join is the product of both sides. In a loop, its digit
    count doubles every iteration until planning takes longer than execution. Rebuilding from the RDD discards it.
    """
    spark = df.sparkSession
    checkpointed_jdf = checkpoint_frame(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )
