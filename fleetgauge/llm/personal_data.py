"""Detect personal data (PII) with weak supervision, without any labelled spans.

Regex patterns extract candidates, and the labelers vote on each. Spark counts how often every combination of votes
occurs in the corpus. From those counts, expectation-maximisation estimates each labeler's reliability, which turns the
votes into soft labels. The span classifier is trained on them and applied as a column expression: a logistic model of
the votes, plus log odds from each candidate's context and spelling features (``span_clues``).

The texts are scanned once, using built-in functions. The counts table has at most
``len(ENTITY_KINDS) * 3 ** len(LABELERS) * 2 ** len(FEATURE_EXTRACTORS)`` rows, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.expressions import running_max_ends, let, literal, find_match_spans
from fleetgauge.llm.labelers import (
    ENTITY_KINDS,
    LABELERS,
    FEATURE_EXTRACTORS,
    EntityKind,
)
from fleetgauge.llm.logistic import fit_logistic, logit, sigmoid
from fleetgauge.llm.span_clues import (
    feature_log_odds,
    extract_hashed_features,
    fit_feature_weights,
)
from fleetgauge.sources.workspace import checkpoint_frame

# Prior on each labeler's accuracy: its mean, and its strength as a number of pseudo-votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
EM_ITERATIONS = 200
L2_PENALTY = 0.02


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and classifier weights (intercept, ``votes``, ``traits``) for each entity kind.

    ``clue_weights`` is a checkpointed single-row DataFrame of hashed feature weights, shared by all kinds.
    """

    reliabilities: dict[str, dict[str, float]]
    weights: dict[str, list[float]]
    clue_weights: DataFrame


def _compute_vote_log_odds(
    candidate: Column, weights: dict[str, list[float]]
) -> Column:
    """Return the log odds from ``votes`` and ``traits``, or null for an entity kind not seen in training."""
    kind_weights = literal(weights, "map<string,array<double>>")[candidate["kind"]]
    features = F.concat(F.array(F.lit(1)), candidate["votes"], candidate["traits"])
    terms = F.zip_with(kind_weights, features, lambda weight, feature: weight * feature)
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _extract_candidates(kind: EntityKind, text: Column) -> Column:
    def build_candidate(match: Column) -> Column:
        is_valid = kind.check(match["value"]) if kind.check else F.lit(True)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (F.lit(kind.decisive) & is_valid).alias("base"),
            F.array(*(labeler(kind, match) for labeler in LABELERS.values())).alias(
                "votes"
            ),
            F.array(
                *(
                    extractor(match).cast("int")
                    for extractor in FEATURE_EXTRACTORS.values()
                )
            ).alias("traits"),
            match.alias("match"),
        )

    matches = find_match_spans(text, kind.pattern, both_sides=True)
    return F.transform(
        F.filter(matches, lambda match: match["value"].rlike(kind.plausible)),
        build_candidate,
    )


def find_candidates(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, with their votes and features but without the matched text."""

    def add_features(candidate: Column) -> Column:
        return candidate.withField(
            "clues", extract_hashed_features(candidate["kind"], candidate["match"])
        ).dropFields("match")

    candidates = F.transform(
        F.concat(*(_extract_candidates(kind, F.col("text")) for kind in ENTITY_KINDS)),
        add_features,
    )
    return select_id_and_text(documents).select(
        "doc_id", candidates.alias("candidates")
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using only its agreement with the other labelers.

    Assumes a uniform class prior. A lone vote then carries no information about its labeler,
    and heavy class imbalance cannot flip the classes.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(EM_ITERATIONS):
        pii_prob = sigmoid(votes @ logit(reliability))[:, None]
        expected_correct = counts @ (
            pii_prob * (votes > 0) + (1 - pii_prob) * (votes < 0)
        )
        estimate = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability = np.clip(estimate, 0.5, 0.99)
    return reliability


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Fit the labeler reliabilities and the span classifier on all candidates in a corpus."""
    combinations = sorted(
        candidates.select(F.inline("candidates"))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    reliabilities, weights = {}, {}
    for kind in ENTITY_KINDS:
        if rows := [row for row in combinations if row.kind == kind.name]:
            votes, traits, counts = (
                np.array([row[name] for row in rows])
                for name in ("votes", "traits", "count")
            )
            reliability = estimate_reliabilities(votes, counts)
            soft_labels = sigmoid(logit(kind.base_rate) + votes @ logit(reliability))
            features = np.column_stack([np.ones(len(rows)), votes, traits])
            reliabilities[kind.name] = dict(zip(LABELERS, reliability.tolist()))
            weights[kind.name] = fit_logistic(
                features, soft_labels, counts, L2_PENALTY
            ).tolist()
    exploded_df = candidates.select(F.explode("candidates").alias("candidate"))
    train_df = exploded_df.where(F.exists("candidate.votes", lambda vote: vote != 0))
    pii_prob = _sigmoid(_compute_vote_log_odds(F.col("candidate"), weights)).alias(
        "personal"
    )
    return SpanModel(
        reliabilities,
        weights,
        checkpoint_frame(fit_feature_weights(train_df.select("candidate.*", pii_prob))),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Sort the spans and drop non-base spans that are contained in another span."""

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return F.when(start_diff != 0, start_diff).otherwise(right["end"] - left["end"])

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: span["base"] | (span["end"] > max_ends[i])
        )

    sorted_spans = F.array_sort(spans, compare_spans)
    return let(
        sorted_spans,
        lambda bound: let(
            running_max_ends(bound), lambda max_ends: drop_nested(bound, max_ends)
        ),
    )


def classify_spans(
    candidates: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the base spans and any other candidates whose predicted probability exceeds ``threshold``."""

    def score_candidate(candidate: Column, feature_weights: Column) -> Column:
        log_odds = _compute_vote_log_odds(candidate, model.weights) + feature_log_odds(
            candidate["clues"], feature_weights
        )
        return candidate.withField("probability", _sigmoid(log_odds)).dropFields(
            "votes", "traits", "clues"
        )

    def select_spans(feature_weights: Column) -> Column:
        spans = F.transform(
            "candidates", lambda candidate: score_candidate(candidate, feature_weights)
        )
        return F.filter(
            spans, lambda span: span["base"] | (span["probability"] > threshold)
        )

    with_weights_df = candidates.withColumn("clue_weights", model.clue_weights.scalar())
    return with_weights_df.select(
        "doc_id",
        _drop_nested_spans(let(F.col("clue_weights"), select_spans)).alias("spans"),
    )


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: kind, start, end (code points, exclusive), base and probability.

    Base spans are the e-mail addresses, IP addresses, card numbers and international phone numbers that pass
    validation; they are kept regardless of the classifier's score. Spans are sorted by start, longest first, as
    ``redact_spans`` expects. Every input row produces a result, including duplicates and rows with a null id. A null
    or empty text has no spans, and texts are never truncated.
    """
    candidates = checkpoint_frame(find_candidates(documents))
    return classify_spans(candidates, train_span_model(candidates), threshold)
