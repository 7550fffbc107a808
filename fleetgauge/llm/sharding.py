"""Partition a corpus into shards of roughly equal byte size while co-locating related documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import deduplicate_by_id, select_id_and_text
from fleetgauge.llm.label_propagation import BalanceConfig, propagate_labels
from fleetgauge.operators.skew import join_aggregate, with_row_number
from fleetgauge.sources.workspace import checkpoint_frame

MIN_LINE_BYTES = 60
# Edge weight for a line shared by two texts. If more texts share the line, the weight is divided among its edges.
LINE_EDGE_WEIGHT = 10_000


def _line_hashes(text: Column) -> Column:
    """Return the distinct hashes of all long lines, any of which may link the text to others."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.octet_length(line) >= MIN_LINE_BYTES
    )
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def _with_node_ids(metadata: DataFrame, num_shards: int) -> DataFrame:
    """Map identical texts to one graph node, splitting groups too large for a shard into the fewest nodes that fit."""
    capacity = (metadata.agg(F.sum("size")).first()[0] or 1) / num_shards
    # Safe to collect: there are always fewer oversized groups than shards.
    oversized = (
        metadata.groupBy("text_hash")
        .agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > capacity)
        .collect()
    )
    is_oversized = F.col("text_hash").isin([group.text_hash for group in oversized])
    unsplit = metadata.where(~is_oversized).withColumn("node", F.xxhash64("text_hash"))
    if not oversized:
        return unsplit
    copies = with_row_number(
        metadata.where(is_oversized), ["text_hash"], ["doc_id"], "copy", "long"
    )
    salt = F.floor(
        (F.col("copy") - 1) / F.greatest(F.floor(capacity / F.col("size")), F.lit(1))
    )
    return unsplit.unionByName(
        copies.withColumn("node", F.xxhash64("text_hash", salt)).drop("copy")
    )


def _shared_line_edges(documents: DataFrame) -> DataFrame:
    """Connect nodes that share a line to the one with the smallest id, avoiding all-pairs edges."""
    node_lines = documents.select("node", F.explode("lines").alias("line")).distinct()
    line_stats = node_lines.groupBy("line").agg(
        F.min("node").alias("neighbour"), F.count("*").alias("holders")
    )
    edges = join_aggregate(node_lines, line_stats.where("holders > 1"), ["line"])
    return edges.select(
        "node",
        "neighbour",
        F.ceil(LINE_EDGE_WEIGHT / (F.col("holders") - 1)).alias("strength"),
    )


def _explicit_edges(documents: DataFrame, links: DataFrame) -> DataFrame:
    nodes = documents.select("doc_id", "node")
    edges = (
        links.select("doc_id", "other_id")
        .join(nodes, "doc_id")
        .join(nodes.toDF("other_id", "neighbour"), "other_id")
    )
    return edges.select("node", "neighbour", F.lit(LINE_EDGE_WEIGHT).alias("strength"))


def assign_shards(
    documents: DataFrame,
    links: DataFrame | None = None,
    balance: BalanceConfig = BalanceConfig(),
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` is the zero-based position within the shard, ordered by id. ``size`` is the text's UTF-8 byte length plus
    one for a separator. Identical texts share a shard unless their combined size exceeds it, in which case they fill as
    few shards as possible. ``links`` holds ``doc_id`` and ``other_id`` pairs, such as hyperlinks or similar documents;
    if omitted, texts are linked by the long lines they share. Ties are broken as in ``propagate_labels``.

    Null texts are treated as empty. A text larger than the mean shard size gets its own shard, and with few documents
    some shards stay empty. Rows are deduplicated with ``deduplicate_by_id``, and the result is independent of row order.
    """
    text = F.col("text")
    metadata = deduplicate_by_id(select_id_and_text(documents)).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        _line_hashes(text).alias("lines"),
    )
    doc_nodes = checkpoint_frame(
        _with_node_ids(checkpoint_frame(metadata), balance.shards)
    )
    nodes = doc_nodes.groupBy("node").agg(F.sum("size").alias("weight"))
    edges = (
        _shared_line_edges(doc_nodes)
        if links is None
        else _explicit_edges(doc_nodes, links)
    )
    sharded = join_aggregate(
        doc_nodes, propagate_labels(nodes, edges, balance), ["node"]
    )
    assignments = checkpoint_frame(
        sharded.select("doc_id", "size", "text_crc32", "shard")
    )
    return with_row_number(
        assignments, ["shard"], ["doc_id"], "slot", "long"
    ).withColumn("slot", F.col("slot") - 1)


def write_shards(documents: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write the texts to a new directory as Parquet, partitioned by shard and sorted by slot across files."""
    sharded = deduplicate_by_id(select_id_and_text(documents)).join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
