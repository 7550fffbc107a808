import re
from statistics import mean

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetgauge.llm.fingerprints import (
    MinHashConfig,
    compare_pairs,
    fingerprint_documents,
    fingerprint_to_hex,
)
from tests.llm.brute_force import shingle_set
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, make_documents_df, generate_prose
from tests.support import assert_rows, executed_plan

SIZES = 1, 4, 5, 6, 20, 100, 400, 3_000


def reference_xxhash64(value, bin_index):
    """Compute Spark's xxhash64 of a long and an int."""
    value_hash = xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True), 42)
    return xxhash.xxh64_intdigest(bin_index.to_bytes(4, "little"), value_hash)


def reference_fingerprint(hashes, minhash):
    minima = {
        (value + 2**63) * minhash.bins >> 64: value
        for value in sorted(hashes, reverse=True)
    }
    packed = 0
    for bin_index in range(minhash.bins):
        source_bin = next(
            probe for probe in minhash.probes(bin_index) if probe in minima
        )
        value = (
            minima[bin_index]
            if bin_index in minima
            else reference_xxhash64(minima[source_bin], bin_index)
        )
        packed = packed << minhash.bits | value % 2**minhash.bits
    return f"{packed:0{minhash.bins * minhash.bits // 4}x}"


def compute_similarities(spark, pairs, minhash=MinHashConfig()):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, [text for pair in pairs for text in pair]), minhash
    )
    pairs_df = spark.range(len(pairs)).selectExpr(
        "2 * id AS doc_id", "2 * id + 1 AS other_id"
    )
    return [
        value
        for _, value in sorted(
            by_id(compare_pairs(pairs_df, fingerprints_df, minhash), "likeness").items()
        )
    ]


@pytest.mark.parametrize(
    "minhash",
    [
        MinHashConfig(),
        MinHashConfig(shingle_words=1, bins=64, bits=1),
        MinHashConfig(bins=64, bits=16),
    ],
)
def test_binning_densification_and_packing_match_python_reference(spark, minhash):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *(generate_prose(size, size) for size in SIZES)]
    )
    hashes = by_id(
        documents_df.withColumn("hashes", minhash.shingle_hashes(F.col("text"))),
        "hashes",
    )
    fingerprints_df = fingerprint_documents(documents_df, minhash).withColumn(
        "hex", fingerprint_to_hex(F.col("fingerprint"))
    )
    assert by_id(fingerprints_df, "hex") == {
        doc_id: reference_fingerprint(values, minhash)
        for doc_id, values in hashes.items()
    }
    shingle_counts = [len(hashes[len(EDGE_CASE_TEXTS) + i]) for i in range(len(SIZES))]
    assert shingle_counts == [
        max(size - minhash.shingle_words + 1, 1) for size in SIZES
    ]


@pytest.mark.parametrize(("bits", "words"), [(4, 30), (4, 600), (1, 600)])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, words):
    pairs = []
    for seed in range(200):
        num_shared = words // 2 + seed % (words // 2)
        pairs.append(
            [
                f"{generate_prose(seed, num_shared)} {generate_prose(seed + offset, words - num_shared)}"
                for offset in (1_000, 2_000)
            ]
        )
    shingle_sets = [[shingle_set(text, 5) for text in pair] for pair in pairs]
    estimates = compute_similarities(spark, pairs, MinHashConfig(bits=bits))
    errors = [
        estimate - len(a & b) / len(a | b)
        for estimate, (a, b) in zip(estimates, shingle_sets)
    ]
    assert abs(mean(errors)) < 0.015
    assert mean(map(abs, errors)) < (0.045 if bits > 1 else 0.07)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            compute_similarities(
                spark, [(f"left {i}", f"right {i}") for i in range(300)]
            )
        )
        < 0.15
    )


def test_similarity_handles_case_whitespace_and_cjk_text(spark):
    cjk_text = "".join(chr(0x4E00 + i) for i in range(300))
    pairs = [
        (None, " \n"),
        (generate_prose(1, 50), generate_prose(1, 50).upper().replace(" ", "\t ")),
        (cjk_text, cjk_text[:-10]),
    ]
    *equivalent_scores, truncated_score, empty_score = compute_similarities(
        spark, [*pairs, ("", generate_prose(1, 50))]
    )
    assert equivalent_scores == [1, 1]
    assert truncated_score > 0.9 > 0.1 > empty_score


def test_handles_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (None, "a b", "clash"),
        (1, "a b", "clash"),
        (1, "a b", None),
        (2, None, "clash"),
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string"
    )
    expected = by_id(
        fingerprint_documents(make_documents_df(spark, ["a b", ""])), "fingerprint"
    )
    fingerprints_df = fingerprint_documents(documents_df)
    assert_rows(
        fingerprints_df,
        "doc_id fingerprint",
        [(doc_id, expected[text is None]) for doc_id, text, _ in rows],
    )
    assert not re.search("Python|Arrow|Exchange", executed_plan(fingerprints_df))
    assert fingerprint_documents(documents_df.limit(0)).collect() == []
    pairs_df = spark.createDataFrame(
        [(2, 2, 0), (2, 9, 0), (None, 2, 0)], "doc_id long, other_id long, other int"
    )
    assert_rows(
        compare_pairs(pairs_df, fingerprints_df),
        "doc_id other_id likeness",
        [(2, 2, 1), (2, 9, None), (None, 2, None)],
    )


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(bins=100)
