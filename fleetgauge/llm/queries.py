"""Queries that run each operator on a full table and return a flat report with one row per document or vector.

Long outputs are reported as SHA-256 digests so that two runs, or two implementations, can be compared cheaply.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_pairs import Vocabulary, encode_documents
from fleetgauge.llm.centroid_clustering import KMeansConfig, cluster_vectors
from fleetgauge.llm.corpus import with_arrow_batch_size, read_table
from fleetgauge.llm.decontamination import find_leaks
from fleetgauge.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    frame_documents,
    with_digests,
)
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.jaccard_tiles import SimilarityConfig
from fleetgauge.llm.labelers import ENTITY_KINDS
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.personal_data import find_personal_data
from fleetgauge.llm.quality_classifier import score_quality
from fleetgauge.llm.quality_rules import apply_quality_rules
from fleetgauge.llm.repeated_strings import remove_repeated_strings
from fleetgauge.llm.secret_scan import BASE_PATTERNS, find_secrets
from fleetgauge.llm.sharding import assign_shards


def _summarize_spans(
    spans_df: DataFrame, base_kinds: Sequence[str], sort_fields: Sequence[str]
) -> DataFrame:
    """Count base spans per kind and list spans as ``kind:start:end``, sorted by ``sort_fields`` (rank, kind, start)."""

    def to_sort_struct(span: Column) -> Column:
        position = F.array_position(F.lit(list(base_kinds)), span["kind"])
        ranked = span.withField(
            "rank", F.when(position > 0, position).otherwise(len(base_kinds) + 1)
        )
        label = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(
            *(ranked[field].alias(field) for field in sort_fields), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sort_struct))["label"], ","
        )

    def has_kind(kind: str) -> Callable[[Column], Column]:
        return lambda span: span["kind"] == kind

    base_spans = F.filter("spans", lambda span: span["base"])
    counts = (
        F.size(F.filter(base_spans, has_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and whether it passes the base rules and its language's certified thresholds."""
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", broken_rules
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, sorted by kind and then start offset."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _summarize_spans(
        spans_df,
        [kind.name for kind in ENTITY_KINDS if kind.decisive],
        ["rank", "kind", "start"],
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the containment score of the best-matching notice."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    licenses = F.sort_array(F.array_distinct("notices.license"))
    return scanned.select(
        "doc_id",
        F.size(licenses).cast("long").alias("n_licenses"),
        F.array_join(licenses, ",").alias("licenses"),
        F.array_max("notices.containment").alias("containment"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    documents = with_arrow_batch_size(read_table(spark, data_dir, "documents"))
    vocabulary = Vocabulary.load(rank_file)
    return vocabulary.decode(encode_documents(documents, vocabulary)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    ).groups()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, sorted by start offset and then kind."""
    spans_df = find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(spans_df, list(BASE_PATTERNS), ["start", "rank", "kind"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with ``benchmark`` items, along with its most similar item."""
    documents = read_table(spark, data_dir, "documents")
    leaks = find_leaks(documents, read_table(spark, data_dir, "benchmark")).groupBy(
        "doc_id"
    )
    closest = F.min_by("item_id", F.struct(-F.col("similarity"), "item_id"))
    stats = leaks.agg(
        F.count("*").alias("n_items"),
        closest.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    all_documents = (
        documents.select("doc_id").dropna().distinct().join(stats, "doc_id", "left")
    )
    filled = all_documents.fillna(0, ["n_items", "similarity"])
    return filled.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards. Balancing by bytes gives no placement guarantee if a 17th is added."""
    assignments = assign_shards(read_table(spark, data_dir, "documents"))
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed and kept per document after dropping 50-byte substrings seen in earlier documents."""
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The table has no URLs, so ``source`` is used as host and ``lang`` as path."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return score_quality(documents, labels, host="source", path="lang")


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector in ``embeddings`` to one of 40 clusters and report per-cluster and total inertia."""
    config = KMeansConfig(clusters=40, dimensions=64, rounds=5, scale=256, seed=2)
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"), config)
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    joined = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with digests of the training example and the restored text."""
    config = InfillingConfig(seed=1, percent=90, spm_percent=20)
    examples = fill_in_middle(
        frame_documents(read_table(spark, data_dir, "documents"), config), config
    )
    return with_digests(examples, config).withColumnRenamed("n_chars", "n")
