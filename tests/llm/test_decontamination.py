import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.decontamination import align, find_candidate_passages, find_leaks
from tests.llm.brute_force import alignment_score
from tests.llm.corpora import by_id, make_documents_df, generate_prose
from tests.support import assert_rows

WORDS = st.lists(st.integers(0, 3), max_size=14)


@given(WORDS, WORDS)
def test_alignment_matches_full_dp_table(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == alignment_score(item, passage)
        == alignment_score(item, passage[start:end])
    )


def test_leaks_match_brute_force_ngram_overlap(spark, corpus):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in corpus.rows("benchmark"))
    )
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in corpus.texts.items()
    }
    assert (
        by_id(queries.benchmark_leaks(spark, corpus.folder), "contaminated") == expected
    )
    assert 5 < sum(expected.values()) < 100


def make_benchmark_df(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_scores_edited_copies_and_ignores_short_fragments(spark):
    item = generate_prose(1, 40).split()
    copies = [
        [word.upper() + "," for word in item],
        ["other" if i % 5 == 4 else word for i, word in enumerate(item)],
        [*item[:10], "an", "added", "aside", *item[10:25], *item[27:]],
        item[20:33],
        item[20:32],
        item[::-1],
    ]
    texts = [
        f"{generate_prose(10 + i, 300)} {' '.join(words)} {generate_prose(20 + i, 300)}"
        for i, words in enumerate(copies)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, (7, " ".join(item)))
    )
    expected = [
        (0, 80, 300, 340),
        (1, 57, 300, 339),
        (2, 71, 300, 341),
        (3, 26, 300, 313),
    ]
    assert_rows(leaks_df, "doc_id score first_word end_word", expected)


def test_detects_item_leaked_into_every_document(spark):
    texts = [
        f"{generate_prose(seed, 20)} {generate_prose(0, 15)}" for seed in range(1, 400)
    ]
    assert find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, (1, generate_prose(0, 15))),
    ).count() == len(texts)


def find_leaks_for_shared_copy(spark, item, leaked_words, num_docs):
    texts = [
        f"{generate_prose(10 + i, 30)} {' '.join(leaked_words)} {generate_prose(1000 + i, 30)}"
        for i in range(num_docs)
    ]
    return find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, (7, " ".join(item)))
    )


def test_detects_excerpt_shared_by_many_documents(spark):
    item = generate_prose(1, 60).split()
    leaks_df = find_leaks_for_shared_copy(spark, item, item[20:33], 300)
    assert_rows(
        leaks_df,
        "doc_id score first_word end_word",
        [(doc_id, 26, 30, 43) for doc_id in range(300)],
    )


def test_detects_edited_copy_shared_by_many_documents(spark):
    item = generate_prose(1, 40).split()
    # Synthetic test data: a copy with every fourth word corrupted.
    edited_copy = ["other" if i % 4 == 3 else word for i, word in enumerate(item)]
    leaks_df = find_leaks_for_shared_copy(spark, item, edited_copy, 300)
    assert_rows(
        leaks_df,
        "doc_id score first_word end_word",
        [(doc_id, 51, 30, 69) for doc_id in range(300)],
    )


def test_handles_null_short_and_duplicate_benchmark_items(spark):
    short = "red green blue"
    long = generate_prose(2, 20)
    benchmark_df = make_benchmark_df(
        spark,
        (1, None),
        (2, ""),
        (3, "red green"),
        (4, short),
        (5, long),
        (5, long),
        (None, long),
    )
    leaks_df = find_leaks(
        make_documents_df(
            spark, [f"{short} and {short}", long, "red green grey", None]
        ),
        benchmark_df,
    )
    assert_rows(
        leaks_df,
        "doc_id item_id similarity first_word",
        [(0, 4, 1, 0), (1, 5, 1, 0), (1, None, 1, 0)],
    )


def test_detects_copies_with_no_shared_trigrams(spark):
    item = generate_prose(1, 60).split()
    # Synthetic test data: one copy with every third word corrupted, another with every second.
    texts = [
        " ".join(
            "other" if i % step == step - 1 else word for i, word in enumerate(item)
        )
        for step in (3, 2)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, (7, " ".join(item)))
    )
    assert_rows(leaks_df, "doc_id score", [(0, 61), (1, 31)])


def test_boilerplate_phrase_produces_no_candidates(spark):
    items = [f"Which of the following {generate_prose(i, 30)}" for i in range(1_000)]
    texts = [
        f"So which of the following {' '.join(f'w{i}x{j}' for j in range(30))}"
        for i in range(1_000)
    ]
    documents_df = make_documents_df(spark, [*texts, items[5]]).select("doc_id", "text")
    passages_df = find_candidate_passages(
        documents_df,
        make_benchmark_df(spark, *enumerate(items)).toDF("wording", "text"),
    )
    assert_rows(passages_df, "doc_id wording", [(1_000, 5)])


def test_copy_with_only_frequent_seeds_matches_every_item(spark):
    shared_text = generate_prose(1, 13)
    items = [
        (item_id, f"{generate_prose(100 + item_id, 20)} {shared_text}")
        for item_id in range(30)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [f"{generate_prose(2, 50)} {shared_text}"]),
        make_benchmark_df(spark, *items),
    )
    assert_rows(leaks_df, "item_id score", [(item_id, 26) for item_id in range(30)])


def test_recall_against_all_pairs_alignment(spark):
    rng = random.Random(4)
    items = [generate_prose(i, 14 + 5 * i).replace(".", "").split() for i in range(10)]
    texts = []
    for doc_id in range(500):
        # Synthetic test data: copies with up to half of their words replaced, deleted or followed by an insertion.
        weights = [100 - doc_id % 50, *[doc_id % 50 / 3] * 3]
        edits = (
            rng.choices([[word], ["x"], [], [word, "y"]], weights)[0]
            for word in items[doc_id // 50]
        )
        texts.append(["z"] * (doc_id % 70) + [word for edit in edits for word in edit])
    pairs = [
        (doc_id, item_id)
        for doc_id in range(len(texts))
        for item_id in range(len(items))
    ]
    scores = {
        (doc_id, item_id): align(np.array(items[item_id]), np.array(texts[doc_id]))[0]
        for doc_id, item_id in pairs
    }
    expected = {
        (*pair, score)
        for pair, score in scores.items()
        if score >= max(16, min(26, len(items[pair[1]])))
    }
    leaks_df = find_leaks(
        make_documents_df(spark, map(" ".join, texts)),
        make_benchmark_df(spark, *enumerate(map(" ".join, items))),
    )
    actual = set(map(tuple, leaks_df.select("doc_id", "item_id", "score").collect()))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 400
