"""Helpers for reading corpus tables and filtering documents by id."""

import uuid
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.skew import broadcast_if_small

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_session_cache: WeakKeyDictionary[SparkSession, dict[str, SparkSession]] = (
    WeakKeyDictionary()
)
_session_cache_lock = Lock()


def _get_or_clone_session(spark: SparkSession, batch_size: str) -> SparkSession:
    """Return the cached session clone for this Arrow batch size, syncing all other settings from ``spark``."""
    with _session_cache_lock:
        clone = (
            _session_cache.setdefault(spark, {}).get(batch_size) or spark.newSession()
        )
        settings = {**spark.conf.getAll, ARROW_BATCH_SETTING: batch_size}
        for key in clone.conf.getAll.keys() - settings.keys():
            clone.conf.unset(key)
        # Pass the settings as options so they can include builder-only configs, such as the checkpoint directory.
        _session_cache[spark][batch_size] = SparkSession(
            spark.sparkContext, clone._jsparkSession, settings
        )
        return _session_cache[spark][batch_size]


def with_arrow_batch_size(df: DataFrame, batch_size: str = "4m") -> DataFrame:
    """Limit the size of the Arrow batches that ``df`` sends to Python, unless its session already sets a limit.

    Executors hold several off-heap copies of each task's batch. The batch size does not affect results. It is set on
    a cloned session, leaving the caller's unchanged. Executors keep one Python worker pool per session, so the clone
    is reused across calls, and a pipeline should route all of its Python-bound input through this function.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    if spark.conf.get(ARROW_BATCH_SETTING, None) is not None:
        return df
    session = _get_or_clone_session(spark, batch_size)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns used by every operator, replacing null text with an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate on ``doc_id``, keeping the row with the lexicographically greatest text.

    Duplicate detection reads only the ids, so a table without duplicates is returned without shuffling its text.
    """
    non_null_docs = documents.where(F.col("doc_id").isNotNull())
    duplicate_ids = broadcast_if_small(
        non_null_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return non_null_docs
    duplicates = non_null_docs.join(duplicate_ids, "doc_id", "left_semi").select(
        F.struct("*").alias("row")
    )
    deduped = duplicates.groupBy("row.doc_id").agg(
        F.max_by("row", F.struct("row.text", F.to_json("row"))).alias("row")
    )
    return exclude_documents(non_null_docs, duplicate_ids).unionByName(
        deduped.select("row.*")
    )


def filter_documents(documents: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``included_ids``."""
    return documents.join(
        broadcast_if_small(included_ids.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``, preserving column order."""
    ids = broadcast_if_small(excluded_ids.select("doc_id"))
    return documents.alias("kept").join(
        ids.alias("gone"), F.col("kept.doc_id") == F.col("gone.doc_id"), "left_anti"
    )


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good``, ignoring labels other than 0 or 1 and dropping documents whose labels conflict."""
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("low"), F.max("quality").alias("high")
    )
    return label_ranges.where("low = high").select(
        "doc_id", (F.col("low") == 1).alias("good")
    )
