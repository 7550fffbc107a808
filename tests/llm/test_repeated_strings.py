import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.prefix_free import PrefixFreeParsing
from fleetgauge.llm.repeated_strings import remove_repeated_strings
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import by_id, make_documents_df, generate_prose, sha256
from tests.support import executed_plan


def test_removal_matches_brute_force_with_a_single_file_scan(spark, corpus):
    texts = corpus.texts
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = {
        doc_id: (
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in remove_repeated_spans(texts, 50).items()
    }
    result_df = queries.repeated_strings(spark, corpus.folder)
    assert (
        by_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
    )
    assert executed_plan(result_df).count("FileScan") == 1


@pytest.mark.parametrize(
    ("length", "common_trigger", "chunk_bytes"),
    [(50, 50_000, 1 << 20), (50, 2, 1_500), (10, 5, 20_000), (23, 0, 9_000)],
)
def test_spliced_and_periodic_texts(spark, length, common_trigger, chunk_bytes):
    rng = random.Random(11)
    sources = [
        generate_prose(1, 80),
        "".join(rng.choices("ab", k=400)),
        "\0" * 300,
        "abc" * 100,
        "é😀" * 100,
    ]

    def sample_substring():
        start = rng.randrange(200)
        return rng.choice(sources)[start : start + rng.randrange(90)]

    texts = [
        "".join(sample_substring() for _ in range(rng.randrange(6))) for _ in range(400)
    ]
    result_df = remove_repeated_strings(
        make_documents_df(spark, texts), length, common_trigger, chunk_bytes
    )
    assert by_id(result_df, "removed", "kept") == remove_repeated_spans(
        dict(enumerate(texts)), length
    )


def test_ignores_repeats_spanning_documents_or_within_one_document(spark):
    passage = generate_prose(1, 30)[:50]
    other = generate_prose(2, 30)
    texts = [
        passage[:25],
        passage[25:],
        passage,
        f"({passage[:49]})",
        f"<{passage}>",
        other * 3,
    ]
    result = by_id(remove_repeated_strings(make_documents_df(spark, texts)), "removed")
    assert result == {0: [], 1: [], 2: [], 3: [], 4: [(1, 51)], 5: []}


@given(
    st.integers(10, 60),
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=60, max_size=60),
)
def test_every_string_contains_a_complete_trigger(depth, text):
    parsing = PrefixFreeParsing(depth)
    assert (
        len(parsing.triggers(np.array(text + [0] * 70, np.uint8), 0, parsing.reach + 1))
        > 0
    )
