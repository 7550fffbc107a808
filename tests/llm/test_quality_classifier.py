import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import read_table
from fleetgauge.llm.logistic import logit, sigmoid
from fleetgauge.llm.ngram_evidence import NUM_BUCKETS, hash_to_buckets
from fleetgauge.llm.quality_classifier import (
    pool_by_site,
    score_quality,
    with_host_and_path,
)
from tests.llm.corpora import by_id, make_documents_df, generate_prose, table
from tests.support import assert_rows


@pytest.mark.parametrize("training_rows", [50_000, 150])
def test_accuracy_on_held_out_labels(spark, corpus, training_rows):
    documents_df, labels_df = (
        read_table(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        documents_df,
        labels_df.where("doc_id % 3 > 0"),
        "source",
        "lang",
        training_rows=training_rows,
    )
    kept_by_id = by_id(scored_df, "kept")
    assert kept_by_id.keys() == corpus.texts.keys()
    for quality, min_recall in ((1, 0.97), (0, 0.8)):
        held_out = [
            row["doc_id"]
            for row in corpus.rows("labels")
            if row["doc_id"] % 3 == 0 and row["quality"] == quality
        ]
        assert sum(
            kept_by_id[doc_id] == quality for doc_id in held_out
        ) >= min_recall * len(held_out)


@pytest.mark.parametrize(
    ("text", "per_view"),
    [
        ("", [0, 0, 0]),
        (" \n", [0, 0, 0]),
        ("one", [1, 0, 0]),
        ("on no on no", [2, 2, 1]),
        ("Él va. 😀😀", [4, 4, 3]),
    ],
)
def test_hashes_distinct_unigrams_bigrams_and_shapes(text, per_view):
    assert (
        np.bincount(hash_to_buckets(text) // NUM_BUCKETS, minlength=3).tolist()
        == per_view
    )
    assert (
        hash_to_buckets(text).tolist()
        == hash_to_buckets(text.replace(" ", " \t") + "\n").tolist()
    )


def score_text_quality(spark, texts, labels):
    label_table = table(
        "labels",
        ({"doc_id": doc_id, "quality": quality} for doc_id, quality in labels.items()),
    )
    scored_df = score_quality(
        make_documents_df(spark, texts),
        spark.createDataFrame(label_table),
        "source",
        "lang",
    )
    return by_id(scored_df, "text_quality")


def test_distinguishes_prose_from_shuffled_words(spark, corpus):
    rng, source_texts, texts = random.Random(5), corpus.texts, []
    for text in sorted(
        {
            source_texts[row["doc_id"]]
            for row in corpus.rows("labels")
            if row["quality"] == 1
        }
    ):
        words = text.split()
        texts += [" ".join(rng.sample(words, len(words))), " ".join(words)]
    labels = {doc_id: doc_id % 2 for doc_id in range(len(texts)) if doc_id // 2 % 3}
    quality = score_text_quality(spark, texts, labels)
    accuracy = np.mean(
        [
            (quality[doc_id] > 0.5) == doc_id % 2
            for doc_id in quality.keys() - labels.keys()
        ]
    )
    assert accuracy >= 0.9


def test_does_not_overfit_random_labels_even_with_duplicates(spark):
    texts = [generate_prose(seed, 40) for seed in range(300)] * 2
    quality = score_text_quality(
        spark, texts, {doc_id: doc_id % 2 for doc_id in range(600)}
    )
    assert (
        np.mean([(score > 0.5) == doc_id % 2 for doc_id, score in quality.items()])
        < 0.65
    )


def reference_prior_strength(stats_by_parent, within_variance):
    """Return the ratio of within-group to between-group variance, given the (size, mean) of each parent's groups."""
    excess_sum_squares = effective_size = 0
    for group_stats in stats_by_parent:
        sizes, means = np.array(group_stats).T
        excess_sum_squares += sizes @ (
            means - np.average(means, weights=sizes)
        ) ** 2 - within_variance * (len(group_stats) - 1)
        effective_size += sizes @ (1 - sizes / sizes.sum())
    return (
        max(within_variance * effective_size / excess_sum_squares, 1)
        if excess_sum_squares > 0
        else 1e9
    )


def reference_pooled_quality(rows):
    """Yield each row's quality, using a leave-one-out prior from its path's other rows and its host's other paths."""
    hosts = defaultdict(lambda: defaultdict(list))
    global_mean = np.mean([row.verdict for row in rows])
    for row in rows:
        hosts[row.host][row.path].append(row.verdict)
    all_groups = [group for paths in hosts.values() for group in paths.values()]
    within_variance = sum(len(group) * np.var(group) for group in all_groups) / (
        len(rows) - len(all_groups)
    )
    path_strength = reference_prior_strength(
        [
            [(len(group), np.mean(group)) for group in paths.values()]
            for paths in hosts.values()
        ],
        within_variance,
    )

    def get_effective_size_and_mean(paths):
        sizes = [1 / (1 / len(group) + 1 / path_strength) for group in paths]
        return (
            (sum(sizes), np.average([np.mean(group) for group in paths], weights=sizes))
            if sizes
            else (0, global_mean)
        )

    host_strength = reference_prior_strength(
        [[get_effective_size_and_mean(paths.values()) for paths in hosts.values()]],
        within_variance,
    )
    for row in rows:
        size, host_mean = get_effective_size_and_mean(
            [group for path, group in hosts[row.host].items() if path != row.path]
        )
        host_prior, group = (
            np.average([host_mean, global_mean], weights=[size, host_strength]),
            hosts[row.host][row.path],
        )
        prior = (sum(group) - row.verdict + path_strength * host_prior) / (
            len(group) - 1 + path_strength
        )
        yield sigmoid(
            row.logit + logit(np.clip(prior, 0.01, 0.99)) - logit(global_mean)
        )


def test_site_pooling_matches_numpy_reference(spark):
    pages_df = read_table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1", "pages")
    rng = random.Random(8)
    random_effects = defaultdict(lambda: rng.gauss(0, 1))
    # Generate synthetic verdicts whose rates vary by host and path.
    rows = [
        (
            host,
            path,
            float(
                rng.random()
                < sigmoid(random_effects[host] + random_effects[host, path])
            ),
            rng.gauss(0, 1),
        )
        for host, path in with_host_and_path(pages_df)
        .orderBy("page_id")
        .select("host", "path")
        .collect()
    ]
    pooled = pool_by_site(
        spark.createDataFrame(
            rows, "host string, path string, verdict double, logit double"
        )
    )
    pooled = pooled.collect()
    assert [row.quality for row in pooled] == pytest.approx(
        list(reference_pooled_quality(pooled))
    )
    assert np.mean([(row.quality > 0.5) != (row.logit > 0) for row in pooled]) > 0.1


def run_site_pooling(spark, rows):
    df = spark.createDataFrame(rows, "host string, path string, verdict double")
    return pool_by_site(df.withColumn("logit", F.lit(0.0)))


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng, true_rates, rows = random.Random(12), {}, []
    for host in range(100):
        host_rate = rng.betavariate(2, 2)
        for path in range(8):
            rate = true_rates[str(host), str(path)] = rng.betavariate(
                20 * host_rate, 20 * (1 - host_rate)
            )
            rows += [
                (str(host), str(path), float(rng.random() < rate))
                for _ in range(rng.choice([1, 3, 30]))
            ]
    sites_df = (
        run_site_pooling(spark, rows)
        .groupBy("host", "path")
        .agg(F.avg("verdict"), F.avg("path_quality"), F.avg("host_quality"))
    )
    estimates = sites_df.collect()
    raw_error, shrinkage_error, host_error = (
        sum((row[i] - true_rates[row[:2]]) ** 2 for row in estimates) for i in (2, 3, 4)
    )
    assert shrinkage_error < raw_error / 3
    assert shrinkage_error < host_error


def test_neutral_text_uses_site_prior_excluding_its_own_label(spark):
    rows = [
        (host, "old", float((i % 10 > 0) == (host == "good")))
        for host in ("good", "bad")
        for i in range(200)
    ]
    rows += [
        ("good", "new", 0.0),
        ("bad", "new", 1.0),
        (None, "new", 1.0),
        ("lone", "new", 0.0),
    ]
    quality = dict(
        run_site_pooling(spark, rows)
        .where("path = 'new'")
        .select("host", "quality")
        .collect()
    )
    assert quality["good"] >= 0.5 >= quality["bad"]
    assert [quality[None], quality["lone"]] == pytest.approx([0.5, 0.5])
    old_path_quality = dict(
        run_site_pooling(spark, rows)
        .where("path = 'old'")
        .groupBy("host")
        .avg("quality")
        .collect()
    )
    assert old_path_quality == pytest.approx({"good": 0.9, "bad": 0.1}, abs=0.01)


def test_keeps_all_documents_when_there_are_no_labels(spark):
    documents_df = make_documents_df(spark, [generate_prose(1, 30), "###", None])
    scored_df = score_quality(
        documents_df, spark.createDataFrame(table("labels", [])), "source", "lang"
    )
    assert_rows(scored_df, "quality kept", [(0.5, True)] * 3)


def test_extracts_host_and_path_from_urls(spark):
    urls = [
        ("https://News.Example.org/en/a/1?x=/y/",),
        ("http://example.org/page",),
        ("not a url",),
        (None,),
    ]
    expected = [
        ("news.example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
    assert_rows(
        with_host_and_path(spark.createDataFrame(urls, "url string")),
        "host path",
        expected,
    )
