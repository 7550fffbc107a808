import logging
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from fleetgauge.llm import queries
from fleetgauge.llm.label_propagation import (
    BalanceConfig,
    approve_moves,
    propagate_labels,
)
from fleetgauge.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import by_id, make_documents_df, generate_prose


def get_shard_sizes(sharded_df):
    return [total for _, total in sharded_df.groupBy("shard").sum("size").collect()]


def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, corpus
):
    sharded_df = queries.balanced_shards(spark, corpus.folder).cache()
    encoded_texts = {doc_id: text.encode() for doc_id, text in corpus.texts.items()}
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_texts.items()
    }
    assert by_id(sharded_df, "size", "text_crc32", "law", "grown_shard") == expected
    slots = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, (shard, slot) in sorted(by_id(sharded_df, "shard", "slot").items()):
        slots[shard].append(slot)
        shards_by_text[encoded_texts[doc_id]].add(shard)
    assert slots == {shard: list(range(len(slots[shard]))) for shard in range(16)}
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    *other_sizes, max_size = sorted(get_shard_sizes(sharded_df))
    assert max_size == max(map(len, encoded_texts.values())) + 1
    assert max(other_sizes) < 1.1 * min(other_sizes)


@pytest.mark.parametrize("given_links", [False, True])
def test_propagation_reduces_edge_cut_within_balance_tolerance(spark, given_links):
    documents_df = make_documents_df(
        spark,
        [
            f"{generate_prose(-1 - i // 4, 20)}\n{generate_prose(10_000 + i, 5)}"
            for i in range(4000)
        ],
    )
    pairs = [(i, i // 4 * 4) for i in range(4000) if i % 4]
    edges_df = spark.createDataFrame(
        [*pairs, (1, 1), (2, None), (3, -5)], "doc_id long, other_id long"
    )

    def compute_edge_cut_ratio(passes):
        sharded_df = assign_shards(
            documents_df,
            edges_df if given_links else None,
            BalanceConfig(4, slack=0.02, passes=passes),
        )
        assignments = by_id(sharded_df, "shard")
        sizes = get_shard_sizes(sharded_df)
        assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.02)
        return sum(assignments[src] != assignments[dst] for src, dst in pairs) / len(
            pairs
        )

    assert compute_edge_cut_ratio(0) > 0.7
    assert compute_edge_cut_ratio(4) < 0.15


def test_colocates_multiline_texts_that_share_one_line(spark):
    def make_text(doc_id):
        unique_lines = [
            f"Line {line} of text {doc_id}".ljust(70, ".") for line in range(30)
        ]
        return "\n".join([*unique_lines, generate_prose(doc_id // 4, 20)])

    sharded_df = assign_shards(
        make_documents_df(spark, map(make_text, range(4000))),
        balance=BalanceConfig(4, slack=0.02),
    )
    assignments = by_id(sharded_df, "shard")
    sizes = get_shard_sizes(sharded_df)
    pairs = [(i, i // 4 * 4) for i in range(4000) if i % 4]
    assert sizes == pytest.approx([sum(sizes) / 4] * 4, rel=0.02)
    assert (
        sum(assignments[src] != assignments[dst] for src, dst in pairs) / len(pairs)
        < 0.15
    )


def test_sharding_of_skewed_duplicates_is_balanced_and_order_independent(spark):
    documents_df = make_documents_df(
        spark, [generate_prose(i if i % 3 else 0, 20) for i in range(6000)]
    )
    sharded_df = assign_shards(documents_df)
    assert max(get_shard_sizes(sharded_df)) < 1.03 * min(get_shard_sizes(sharded_df))
    assert by_id(sharded_df, "shard", "slot") == by_id(
        assign_shards(documents_df.repartition(5)), "shard", "slot"
    )


def test_approves_offsetting_moves_and_defers_lowest_priority():
    MoveRequest = Row("source", "target", "urgency", "lot")
    forward = MoveRequest(0, 1, 5, 0)
    reverse = MoveRequest(1, 0, 5, 0)
    low_priority = MoveRequest(0, 1, 1, 0)
    approved, new_loads = approve_moves(
        [(forward, 30), (reverse, 30), (low_priority, 10)], [100, 100], slack=0.05
    )
    assert (set(approved), new_loads) == ({forward, reverse}, [100, 100])


def test_write_shards_preserves_shard_slot_and_text(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [generate_prose(seed, 9) for seed in range(40)]
    )
    sharded_df = assign_shards(documents_df, balance=BalanceConfig(shards=3, passes=1))
    write_shards(documents_df, sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert by_id(written_df, "shard", "slot", "text") == by_id(
        sharded_df.join(documents_df, "doc_id"), "shard", "slot", "text"
    )


def test_oversized_group_is_split_across_fewest_shards(spark):
    texts = [generate_prose(0 if i % 100 < 7 else i, 20) for i in range(3000)]
    sharded_df = assign_shards(make_documents_df(spark, texts))
    assert (
        len(
            {
                shard
                for doc_id, shard in by_id(sharded_df, "shard").items()
                if texts[doc_id] == texts[0]
            }
        )
        == 2
    )
    assert max(get_shard_sizes(sharded_df)) < 1.03 * min(get_shard_sizes(sharded_df))


def reference_label_propagation(assignments, edges, shards, passes):
    """Run label propagation in plain Python, without shard capacity constraints."""
    neighbours = defaultdict(list)
    for src, dst, weight in edges:
        neighbours[src].append((dst, weight))
        neighbours[dst].append((src, weight))

    def choose_next_shard(node, pass_index):
        affinity = Counter()
        higher_rank_shards = set()
        current = assignments[node]
        for dst, weight in neighbours[node]:
            affinity[assignments[dst]] += weight
            if (len(neighbours[dst]), dst) > (len(neighbours[node]), node):
                higher_rank_shards.add(assignments[dst])
        best = max(
            affinity,
            key=lambda target: (affinity[target], target in higher_rank_shards, target),
            default=current,
        )
        is_forward = ((best - current) % shards, current) < (
            (current - best) % shards,
            best,
        )
        is_allowed = (
            is_forward == (pass_index % 4 == 1)
            if pass_index % 2
            else best in higher_rank_shards
        )
        return best if affinity[best] > affinity[current] and is_allowed else current

    for pass_index in range(passes):
        assignments = {
            node: choose_next_shard(node, pass_index) for node in assignments
        }
    return assignments


def test_propagation_with_ties_matches_reference_and_logs_convergence(spark, caplog):
    def run_propagation(passes, edges):
        edges_df = spark.createDataFrame(
            edges, "node long, neighbour long, strength long"
        )
        nodes_df = spark.range(120).selectExpr("id AS node", "1L AS weight")
        return dict(
            propagate_labels(
                nodes_df, edges_df, BalanceConfig(4, slack=3, passes=passes)
            ).collect()
        )

    caplog.set_level(logging.INFO, "fleetgauge.llm")
    rng = random.Random(6)
    edges = [(*rng.sample(range(120), 2), rng.choice([1, 1, 2])) for _ in range(200)]
    initial = run_propagation(4, [])
    assert (
        run_propagation(4, edges)
        == reference_label_propagation(initial, edges, shards=4, passes=4)
        != initial
    )
    assert [message[:34] for message in caplog.messages] == [
        "The shards settled after 0 passes.",
        "The shards had not settled by pass",
    ]
