"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage consumes the previous stage's output. The first three filter by ``doc_id``, so they drop rows with a null id
and deduplicate on it (``deduplicate_by_id``). All but the last pass through every column, regardless of its name. Empty
input produces empty output, and texts are never truncated.

All input to Python workers goes through ``with_arrow_batch_size``, so the stages share one worker pool per executor
and no stage runs alongside another's idle workers. No task needs more than one worker, so the pool holds one per core.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_pairs import Vocabulary, encode_documents
from fleetgauge.llm.corpus import (
    with_arrow_batch_size,
    deduplicate_by_id,
    read_table,
    exclude_documents,
)
from fleetgauge.llm.decontamination import find_leaks
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.quality_rules import apply_quality_rules
from fleetgauge.llm.secret_scan import redact_secrets
from fleetgauge.sources.workspace import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Rules are calibrated on ``labels``."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        apply_quality_rules(docs, read_table(spark, sf_dir, "labels")).where(
            "NOT kept"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Texts with no words are always kept.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        JaccardJoin(with_arrow_batch_size(docs))
        .groups()
        .where("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    return exclude_documents(
        docs, find_leaks(with_arrow_batch_size(docs), with_arrow_batch_size(benchmark))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. All rows are kept and null texts stay null."""
    redacted_df = redact_secrets(with_arrow_batch_size(docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for null or empty text) and a SHA-256 of the decoded text for auditing."""
    vocabulary = Vocabulary.load()
    return vocabulary.decode(
        encode_documents(with_arrow_batch_size(docs), vocabulary, one_worker=True)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
