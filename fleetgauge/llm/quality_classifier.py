"""Score document quality from text features and host- and path-level priors, using hierarchical empirical Bayes.

A logistic classifier scores each text from its hashed n-grams (``ngram_evidence``) and text statistics. Its
predictions, or the labels where available, are aggregated per path and per host. The variance between paths within a
host, and between hosts, is estimated from those aggregates by the method of moments (the hierarchical credibility
model of Jewell, 1975). This determines how far a sparse path shrinks towards its host, and a sparse host towards the
corpus. Each document gets a leave-one-out prior, which is combined with its own text score by Bayes' rule.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import clean_quality_labels, select_id_and_text
from fleetgauge.llm.expressions import find_all, let
from fleetgauge.llm.logistic import fit_logistic
from fleetgauge.llm.ngram_evidence import (
    count_ngrams,
    score_ngrams,
    compute_ngram_weights,
)
from fleetgauge.operators.skew import join_aggregate
from fleetgauge.sources.workspace import checkpoint_frame

TRAINING_ROWS = 50_000
L2_PENALTY = 1.0
# Bounds on the parent level's prior strength, in documents. The maximum applies when groups do not differ at all.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9
# Clip priors away from 0 and 1 so that a text's own score can always outweigh its site's prior.
PRIOR_MARGIN = 0.01


def with_host_and_path(documents: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path`` (the first directory) from a URL column. Both are null if the URL cannot be parsed."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    path = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return documents.withColumns({"host": host, "path": path})


def _extract_text_features(text: Column) -> Column:
    def build_features(words: Column, lines: Column) -> Column:
        n_words = F.size(words) + 1
        n_chars = F.length(text) + 1
        char_patterns = (r"\p{Lu}", r"\p{Nd}", r"\p{P}", r"\p{S}", "[.?]")
        return F.array(
            F.log(n_words),
            F.log(n_chars / n_words),
            F.log(n_words / (F.size(F.array_distinct(words)) + 1)),
            F.size(F.array_distinct(lines)) / F.size(lines),
            *(
                F.sqrt(F.regexp_count(text, F.lit(pattern)) / n_chars)
                for pattern in char_patterns
            ),
        )

    return let(
        find_all(text, r"\S+"),
        lambda words: let(
            F.split(text, "\n"), lambda lines: build_features(words, lines)
        ),
    )


def _fit_text_classifier(labelled_df: DataFrame, training_rows: int) -> Column:
    """Fit the classifier on a hash-based sample of about ``training_rows`` rows and return its logit expression."""
    deduped_df = checkpoint_frame(
        labelled_df.select("doc_id", "good", "features").distinct()
    )
    fraction = training_rows / max(deduped_df.count(), 1)
    sample_df = deduped_df.where(
        F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 40)) < fraction * (1 << 40)
    )
    sample = sorted(sample_df.collect())
    if not sample:
        return F.lit(0.0)
    features = np.array([row.features for row in sample])
    labels = np.array([row.good for row in sample], float)
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design_matrix = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    intercept, *weights = fit_logistic(
        design_matrix, labels, np.ones(len(labels)), L2_PENALTY
    )
    coefficients = weights / scale
    terms = (
        F.col("features")[i] * coefficient
        for i, coefficient in enumerate(coefficients.tolist())
    )
    return sum(terms, F.lit(float(intercept - coefficients @ mean)))


def _estimate_prior_strength(
    groups_df: DataFrame, parent_keys: list[str], within_var: float
) -> float:
    """Estimate the parent's prior strength, in documents, as the ratio of within-group to between-group variance.

    ``groups_df`` must have the columns ``n`` and ``total``.
    """
    n, total = F.col("n"), F.col("total")
    parents_df = groups_df.groupBy(*parent_keys).agg(
        (
            F.sum(total * total / n)
            - F.sum(total) ** 2 / F.sum(n)
            - within_var * (F.count("*") - 1)
        ).alias("excess"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("exposure"),
    )
    excess, exposure = (
        parents_df.agg(F.sum("excess"), F.sum("exposure")).fillna(0.0).first()
    )
    if min(excess, exposure) < 1e-6:
        return MAX_STRENGTH
    return min(max(within_var * exposure / excess, MIN_STRENGTH), MAX_STRENGTH)


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(PRIOR_MARGIN)), F.lit(1 - PRIOR_MARGIN)
    )
    return F.log(clipped / (1 - clipped))


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)


def pool_by_site(scored_df: DataFrame) -> DataFrame:
    """Combine each row's ``logit`` with the ``verdict`` (from 0 to 1) of the other rows in its ``host`` and ``path``.

    Adds ``host_quality`` and ``path_quality``, the posterior means of both levels, and the document's ``quality``.
    """
    verdict = F.col("verdict")
    n = F.col("n")
    total = F.col("total")
    paths_df = checkpoint_frame(
        scored_df.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.sum(verdict).alias("total"),
            F.var_pop(verdict).alias("variance"),
        )
    )
    moments = F.try_divide(F.sum(total), F.sum(n)), F.try_divide(
        F.sum(n * F.col("variance")), F.sum(n - 1)
    )
    mean, within_var = paths_df.agg(
        F.coalesce(moments[0], F.lit(0.5)), F.coalesce(moments[1], F.lit(0.25))
    ).first()
    path_strength = _estimate_prior_strength(paths_df, ["host"], within_var)

    # A path contributes at most ``path_strength`` effective documents to its host, regardless of its size.
    shrinkage = path_strength / (n + path_strength)
    hosts_df = checkpoint_frame(
        paths_df.groupBy("host").agg(
            F.sum(shrinkage * n).alias("n"), F.sum(shrinkage * total).alias("total")
        )
    )
    host_strength = _estimate_prior_strength(hosts_df, [], within_var)
    hosts_df = hosts_df.select(
        "host",
        (n + host_strength).alias("host_n"),
        (total + host_strength * mean).alias("host_total"),
    )

    joined_df = join_aggregate(
        scored_df, join_aggregate(paths_df, hosts_df, ["host"]), ["host", "path"]
    )
    other_paths_mean = (F.col("host_total") - shrinkage * total) / (
        F.col("host_n") - shrinkage * n
    )
    prior = (total - verdict + path_strength * other_paths_mean) / (
        n - 1 + path_strength
    )
    return joined_df.select(
        *scored_df.columns,
        (F.col("host_total") / F.col("host_n")).alias("host_quality"),
        ((total + path_strength * other_paths_mean) / (n + path_strength)).alias(
            "path_quality"
        ),
        _sigmoid(F.col("logit") + _logit(prior) - _logit(F.lit(mean))).alias("quality"),
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: str = "host",
    path: str = "path",
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_quality``, ``host_quality``, ``path_quality``, ``quality`` and ``kept``.

    Only the classifier's few coefficients are fitted on a sample, of at most about ``training_rows`` rows. The n-gram
    counts use all labelled texts, and the site statistics use all rows. A document's own label is excluded from its
    n-gram features and from its prior. ``threshold`` is inclusive.

    Every input row produces a result, including duplicates and rows with a null id. Null text is treated as empty,
    texts are never truncated, and a null host or path forms its own group. Null and conflicting labels are ignored.
    With no labels, every quality score is 0.5.
    """
    site_cols = F.col(host).cast("string").alias("host"), F.col(path).cast(
        "string"
    ).alias("path")
    clean_labels = clean_quality_labels(labels)
    text = F.coalesce("text", F.lit(""))
    weights = compute_ngram_weights(
        count_ngrams(select_id_and_text(documents), clean_labels)
    )
    features = F.concat(
        _extract_text_features(text),
        score_ngrams(documents.sparkSession, text, weights),
    )
    features_df = checkpoint_frame(
        documents.select("doc_id", *site_cols, features.alias("features")).join(
            clean_labels, "doc_id", "left"
        )
    )
    scored_df = features_df.withColumn(
        "logit",
        _fit_text_classifier(features_df.where("good IS NOT NULL"), training_rows),
    ).drop("features")
    text_quality = _sigmoid(F.col("logit"))
    pooled_df = pool_by_site(
        scored_df.withColumn(
            "verdict", F.coalesce(F.col("good").cast("double"), text_quality)
        )
    )
    quality_cols = (
        text_quality.alias("text_quality"),
        "host_quality",
        "path_quality",
        "quality",
    )
    return pooled_df.select(
        "doc_id", *quality_cols, (F.round("quality", 9) >= threshold).alias("kept")
    )
