import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.quality_rules import (
    RiskTolerance,
    apply_quality_rules,
    binomial_cdf,
    calibrate_cutoffs,
    apply_cutoffs,
    compute_quality_metrics,
)
from tests.llm import brute_force
from tests.llm.corpora import by_id, make_documents_df, generate_prose, table

COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_counts_match_brute_force(spark, corpus):
    result = by_id(queries.quality_rules(spark, corpus.folder), *COUNT_COLUMNS, "kept")
    assert {doc_id: row[:-1] for doc_id, row in result.items()} == {
        doc_id: brute_force.text_counts(text) for doc_id, text in corpus.texts.items()
    }
    assert {row[-2:] for row in result.values()} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_overlapping_repeats_and_length_and_repetition_thresholds(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=size)) for size in range(60)]
    texts += [
        generate_prose(1, 19),
        generate_prose(1, 20),
        *(
            f"{generate_prose(2, 9)} {generate_prose(3, gap)} {generate_prose(2, 9)}"
            for gap in (41, 42)
        ),
    ]
    result = by_id(
        compute_quality_metrics(make_documents_df(spark, texts)), *COUNT_COLUMNS
    )
    assert result == dict(enumerate(map(brute_force.text_counts, texts)))
    assert [result[doc_id][-1] for doc_id in range(60, 64)] == [
        True,
        False,
        True,
        False,
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 200), (700, 15_000)]
    actual = (
        spark.range(1)
        .select(*(binomial_cdf(F.lit(k), F.lit(n), 0.05) for k, n in cases))
        .first()
    )
    exact = [
        Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        for k, n in cases
    ]
    assert list(actual) == pytest.approx([float(value) for value in exact], rel=1e-8)


def generate_text_with_symbols(rng, lang, is_good):
    """Generate text whose symbol ratio is typically high if bad, moderate for good code and low for good prose."""
    symbol_ratio = (
        rng.uniform(0.1, 0.9)
        if not is_good
        else rng.uniform(0, 0.5) if lang == "code" else rng.uniform(0, 0.05)
    )
    return " ".join(
        word + "#" * (rng.random() < symbol_ratio)
        for word in generate_prose(rng.random(), 60).split()
    )


def test_false_rejection_bound_holds_per_stratum_on_held_out_texts(spark):
    rng = random.Random(2)
    cases = (
        [("en", True)] * 1200
        + [("en", False)] * 4000
        + [("code", True)] * 600
        + [(None, True), (None, False)] * 20
    )
    rng.shuffle(cases)
    rows = [
        {"doc_id": i, "text": generate_text_with_symbols(rng, *case), "lang": case[0]}
        for i, case in enumerate(cases)
    ]
    labels = [
        {"doc_id": i, "quality": int(is_good)}
        for i, (_, is_good) in enumerate(cases)
        if i % 2
    ]
    metrics_df = compute_quality_metrics(
        spark.createDataFrame(table("documents", rows))
    ).cache()
    calibration_df = calibrate_cutoffs(
        metrics_df, spark.createDataFrame(table("labels", labels))
    )
    kept_by_id = by_id(apply_cutoffs(metrics_df, calibration_df), "kept")

    def get_rejection_rate(case):
        rejections = [
            not kept_by_id[i]
            for i, doc_case in enumerate(cases)
            if doc_case == case and i % 2 == 0
        ]
        return sum(rejections) / len(rejections)

    assert (
        get_rejection_rate(("en", True)) <= 0.05
        and get_rejection_rate(("code", True)) <= 0.05
    )
    assert get_rejection_rate(("en", False)) > 0.85
    assert get_rejection_rate((None, False)) == 0
    calibrations = {row.stratum: row for row in calibration_df.collect()}
    assert calibrations.keys() == {"en", "code"}
    assert calibrations["code"].cutoffs.symbols > 2 * calibrations["en"].cutoffs.symbols
    assert all(row.p_value <= 0.05 / 3 for row in calibrations.values())


def test_calibration_ignores_duplicates_and_conflicting_labels(spark):
    uppercase = [generate_prose(seed, 30).upper() for seed in range(50)]
    texts = [
        *uppercase,
        *[generate_prose(seed % 10, 30) for seed in range(300)],
        *[generate_prose(seed, 30) for seed in range(300)],
    ]
    labels = (
        [(i, int(i >= 50)) for i in range(650)]
        + [(i, 0) for i in range(350, 650)]
        + [(None, 1), (1, None)]
    )
    result_df = apply_quality_rules(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    assert result_df.where("NOT kept").isEmpty()


def test_risk_tolerance_rejects_out_of_range_rate():
    with pytest.raises(ValueError, match="between"):
        RiskTolerance(false_rejection=0)
