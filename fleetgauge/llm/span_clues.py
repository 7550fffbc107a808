"""Hashed context and spelling features that let the span classifier generalize beyond the labelers.

Soft labels are summed per feature over the candidates that received a vote. A feature that mostly co-occurs with PII,
such as a verb following a name or a name's suffix, then also provides evidence for candidates on which every labeler
abstained. The weights are a single array of ``NUM_HASH_BUCKETS`` floats, regardless of corpus size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.expressions import find_all, let, literal
from fleetgauge.llm.labelers import ENTITY_KINDS

NUM_HASH_BUCKETS = 1 << 17
# Smoothing pseudo-count: each feature starts with this many candidates at its kind's base rate.
PRIOR_CANDIDATES = 5
# Features come in highly correlated pairs, so each gets half weight.
FEATURE_SCALE = 0.5
SUFFIX_CHARS = 3


def extract_hashed_features(kind: Column, match: Column) -> Column:
    """Return hash buckets for a match's adjacent unigrams and bigrams, its first and last tokens, and their suffixes.

    Text is lowercased and all digits are normalized to zero.
    """

    def tokenize(part: str) -> Column:
        return find_all(
            F.translate(F.lower(match[part]), "123456789", "0" * 9),
            r"[\p{L}\p{N}]++|[^ \t]",
        ).alias(part)

    def hash_features(tokens: Column) -> Column:
        ngrams = (
            F.slice(side, 1, n)
            for side in (F.reverse(tokens["before"]), tokens["after"])
            for n in (1, 2)
        )
        words = [
            F.try_element_at(tokens["value"], F.lit(position)) for position in (1, -1)
        ]
        features = (
            *ngrams,
            *words,
            *(F.right(word, F.lit(SUFFIX_CHARS)) for word in words),
        )
        hashes = (
            F.xxhash64(kind, F.lit(index), feature)
            for index, feature in enumerate(features)
        )
        return F.array(
            *(
                F.pmod(feature, F.lit(NUM_HASH_BUCKETS)).cast("int")
                for feature in hashes
            )
        )

    return let(F.struct(*map(tokenize, ("before", "value", "after"))), hash_features)


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def fit_feature_weights(labeled: DataFrame) -> DataFrame:
    """Fit one row of per-bucket ``weights`` from the candidates' ``kind``, ``clues`` and soft label ``personal``.

    Labeled candidates are a biased sample, so a feature only gets weight to the extent that its PII rate falls outside
    the range between the kind's base rate and the rate among its labeled candidates. Duplicate candidates count once.
    """
    distinct = labeled.select("kind", "clues", "personal").distinct()
    kind_rates = distinct.groupBy("kind").agg(F.avg("personal").alias("usual"))
    sums = distinct.select(
        "kind", "personal", F.explode("clues").alias("bucket")
    ).groupBy("kind", "bucket")
    sums = sums.agg(F.sum("personal").alias("personal"), F.count("*").alias("n")).join(
        F.broadcast(kind_rates), "kind"
    )

    base_rate = literal(
        {kind.name: kind.base_rate for kind in ENTITY_KINDS}, "map<string,double>"
    )[F.col("kind")]
    pii_rate = (F.col("personal") + PRIOR_CANDIDATES * base_rate) / (
        F.col("n") + PRIOR_CANDIDATES
    )
    expected = F.sort_array(F.array(pii_rate, base_rate, "usual"))[1]
    weights = sums.groupBy("bucket").agg(
        F.sum(FEATURE_SCALE * (_logit(pii_rate) - _logit(expected))).alias("weight")
    )

    all_buckets = (
        labeled.sparkSession.range(0, NUM_HASH_BUCKETS, 1, 1)
        .toDF("bucket")
        .join(F.broadcast(weights), "bucket", "left")
    )
    entry = F.struct(
        "bucket", F.coalesce("weight", F.lit(0.0)).cast("float").alias("weight")
    )
    return all_buckets.agg(
        F.sort_array(F.collect_list(entry))["weight"].alias("weights")
    )


def feature_log_odds(features: Column, weights: Column) -> Column:
    """Return the total contribution of a candidate's features to its log odds."""
    return F.aggregate(
        features, F.lit(0.0), lambda total, bucket: total + weights[bucket]
    )
