import random
from collections import Counter
from functools import partial

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.jaccard_tiles import SimilarityConfig
from fleetgauge.parallel import run_concurrently
from tests.llm import brute_force
from tests.llm.corpora import by_id, make_documents_df, generate_prose


def expected_groups(texts, width, percent):
    pairs = list(brute_force.similar_pairs(texts, width, percent))
    components = brute_force.components(list(texts), pairs)
    degrees = Counter(node for pair in pairs for node in pair)
    return {
        key: (len(brute_force.shingle_set(text, width)), components[key], degrees[key])
        for key, text in texts.items()
    }


def test_groups_match_brute_force(spark, corpus):
    actual = by_id(
        queries.jaccard_groups(spark, corpus.folder), "n_shingles", "component_id"
    )
    assert actual == {
        doc_id: row[:2] for doc_id, row in expected_groups(corpus.texts, 4, 85).items()
    }


def generate_near_duplicates(count):
    """Generate texts by applying small word edits to earlier ones, so many pairs fall near a similarity threshold."""
    rng = random.Random(8)
    texts = [generate_prose(size, size).split() for size in (2, 9, 30, 70, 150)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[position : position + rng.randrange(3)] = rng.choices(
            "abc", k=rng.randrange(3)
        )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize(
    ("width", "percent", "block_sets"),
    [(4, 85, 3), (5, 80, 512), (1, 50, 8), (2, 100, 8)],
)
def test_finds_each_similar_pair_exactly_once(spark, width, percent, block_sets):
    texts = dict(enumerate(generate_near_duplicates(400)))
    join = JaccardJoin(
        make_documents_df(spark, texts.values()),
        SimilarityConfig(width, percent),
        block_sets,
    )
    expected = expected_groups(texts, width, percent)
    counts_df, groups_df, pairs_df = run_concurrently(
        spark, partial(join.groups, count_links=True), join.groups, join.pairs
    )
    assert by_id(counts_df, "n_shingles", "component_id", "n_links") == expected
    assert by_id(groups_df, "n_shingles", "component_id") == {
        doc_id: row[:2] for doc_id, row in expected.items()
    }
    representative_texts = {
        doc_id: texts[doc_id]
        for doc_id in by_id(join.members, "representative").values()
    }
    pairs = [((row.doc_id, row.other_id), row.jaccard) for row in pairs_df.collect()]
    assert sorted(pairs) == sorted(
        brute_force.similar_pairs(representative_texts, width, percent).items()
    )


def test_tile_count_is_linear_in_block_count_for_large_near_duplicate_group(
    spark, monkeypatch
):
    def spy_in_tiles(join, blocks, tiles, *args):
        tile_counts.append(tiles.count())
        return original_in_tiles(join, blocks, tiles, *args)

    tile_counts = []
    original_in_tiles = JaccardJoin._in_tiles
    words = generate_prose(1, 150).split()
    monkeypatch.setattr(JaccardJoin, "_in_tiles", spy_in_tiles)
    texts = [
        " ".join([*words[: i % 150], f"edit{i}", *words[i % 150 + i % 4 :]])
        for i in range(4_000)
    ]
    groups_df = JaccardJoin(make_documents_df(spark, texts), block_sets=40).groups()
    assert set(by_id(groups_df, "component_id").values()) == {0}
    assert sum(tile_counts) < 10 * 4_000 / 40, tile_counts


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        generate_prose(1, 103),
        generate_prose(1, 88),
        generate_prose(2, 103),
        generate_prose(2, 87),
    ]
    groups_df = JaccardJoin(
        make_documents_df(spark, texts), SimilarityConfig(4, 85)
    ).groups()
    assert by_id(groups_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_shared_boilerplate_produces_no_candidates(spark):
    texts = [
        f"{generate_prose(0, 70)} {generate_prose(seed, 30)}" for seed in range(1, 500)
    ]
    assert JaccardJoin(make_documents_df(spark, texts)).members.isEmpty()


def test_connected_components_on_shuffled_chain_and_sparse_graph(spark):
    rng = random.Random(9)
    chain = rng.sample(range(500), 500)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randint(500, 999), rng.randint(500, 999)) for _ in range(300)),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "one long, other long")
        ).collect()
    )
    assert actual == {
        node: root
        for node, root in brute_force.components(list(range(1000)), edges).items()
        if node != root
    }
