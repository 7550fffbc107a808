"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled texts are split in two. The proposal split selects a cutoff for each rule. The other split is a holdout:
in each stratum, all cutoffs are loosened together until an exact binomial test shows that the false rejection rate is
within tolerance. This is "Learn then Test" (Angelopoulos et al., 2021). Only built-in functions are used, and no text
is shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import clean_quality_labels
from fleetgauge.llm.expressions import find_all, let, word_ngram_hashes, word_ngrams
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.sources.workspace import checkpoint_frame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
REPEAT_NGRAM_SIZE = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule caps a ratio of two counts, given as (numerator, denominator). Ratios and cutoffs are integer thousandths.
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
RATIO_SCALE = 1000
PROPOSAL_SPLIT_MODULUS = 3
# A proposed cutoff must reject more than this many bad documents for each good document it rejects.
GOOD_DOCUMENT_WEIGHT = 3


@dataclass(frozen=True)
class RiskTolerance:
    """With the given ``confidence``, the cutoffs' false rejection rate is at most ``false_rejection`` in every stratum.

    The guarantee covers distinct texts that pass the base rules and follow the same distribution as the labelled texts.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1."
            )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram. Hashing rules out most texts; the rest are compared exactly."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    all_unique = let(
        word_ngram_hashes(words, REPEAT_NGRAM_SIZE),
        lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes),
    )
    ngrams = word_ngrams(words, REPEAT_NGRAM_SIZE)
    entries = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    return F.when(all_unique, 0).otherwise(
        let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_punctuation": F.regexp_count(text, F.lit(r"\p{P}")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        find_all(text, WORD_PATTERN),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's ``doc_id``, ``stratum``, ``text_hash``, the counts used by the rules, and ``base_failed``."""
    text = F.coalesce("text", F.lit(""))
    counts_df = documents.select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.xxhash64(text).alias("text_hash"),
        F.inline(F.array(_compute_text_counts(text))),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RATIO_RULES[rule]
    return F.ceil(RATIO_SCALE * F.col(numerator) / F.greatest(denominator, F.lit(1)))


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes`` successes, summed in log space to avoid underflow."""

    def add_term(state: Column, count: Column) -> Column:
        term = (
            state["term"]
            + F.log((trials - count + 1) / count)
            + math.log(rate / (1 - rate))
        )
        total = F.greatest(state["total"], term) + F.log1p(
            F.exp(-F.abs(state["total"] - term))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_p_zero = trials * math.log1p(-rate)
    counts = F.array_remove(F.sequence(F.lit(0), successes.cast("int")), 0)
    return F.exp(
        F.aggregate(
            counts,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        )["total"]
    )


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, int]:
    """Return the midpoint cutoff that best separates bad from good texts per rule. Rules with no gain are disabled."""
    ratios = F.create_map(
        *(column for rule in RATIO_RULES for column in (F.lit(rule), _rule_ratio(rule)))
    )
    rejection_gain = F.when(F.col("good"), -GOOD_DOCUMENT_WEIGHT).otherwise(1)
    histogram = labelled_df.select(
        "good", F.explode(ratios).alias("rule", "share")
    ).groupBy("rule", "share")
    descending_window = Window.partitionBy("rule").orderBy(F.desc("share"))
    candidates_df = histogram.agg(F.sum(rejection_gain).alias("worth")).select(
        "rule",
        F.sum("worth").over(descending_window).alias("gain"),
        F.floor((F.col("share") + F.lead("share").over(descending_window)) / 2).alias(
            "cutoff"
        ),
    )
    best_df = (
        candidates_df.where("gain > 0 AND cutoff IS NOT NULL")
        .groupBy("rule")
        .agg(F.max(F.struct("gain", "cutoff")))
    )
    return dict.fromkeys(RATIO_RULES, RATIO_SCALE) | {
        rule: candidate.cutoff for rule, candidate in best_df.collect()
    }


def _validate_cutoffs(
    good_df: DataFrame, proposed: dict[str, int], risk: RiskTolerance
) -> DataFrame:
    """Return the strictest cutoffs that pass the holdout test in each stratum, loosening the proposal as needed.

    The significance level is split equally across strata (Bonferroni correction). Within a stratum, looser cutoffs
    never reject more, so testing from loose to strict is a fixed-sequence test and needs no further correction.
    """
    required_loosening = F.greatest(
        F.lit(0), *(_rule_ratio(rule) - cutoff for rule, cutoff in proposed.items())
    )
    histogram = checkpoint_frame(
        good_df.groupBy("stratum", required_loosening.alias("loosening")).count()
    )
    alpha = (1 - risk.confidence) / max(
        1, histogram.select("stratum").distinct().count()
    )
    stratum_window = Window.partitionBy("stratum")
    n_good = F.sum("count").over(stratum_window)
    n_rejected = n_good - F.sum("count").over(stratum_window.orderBy("loosening"))
    candidates_df = histogram.select(
        "stratum", "loosening", n_good.alias("n_good"), n_rejected.alias("n_rejected")
    )
    below_tolerance = F.col("n_rejected") < risk.false_rejection * F.col("n_good")
    p_value = F.when(
        below_tolerance,
        binomial_cdf(F.col("n_rejected"), F.col("n_good"), risk.false_rejection),
    )
    passed_df = candidates_df.withColumn("p_value", p_value).where(
        F.col("p_value") <= alpha
    )
    best_df = passed_df.groupBy("stratum").agg(
        F.min(F.struct("loosening", "n_good", "n_rejected", "p_value")).alias("test")
    )
    cutoffs = (
        F.least(F.col("test.loosening") + cutoff, F.lit(RATIO_SCALE)).alias(rule)
        for rule, cutoff in proposed.items()
    )
    return best_df.select(
        "stratum",
        F.struct(*cutoffs).alias("cutoffs"),
        "test.n_good",
        "test.n_rejected",
        "test.p_value",
    )


def calibrate_cutoffs(
    metrics_df: DataFrame, labels: DataFrame, risk: RiskTolerance = RiskTolerance()
) -> DataFrame:
    """Return one row of ``cutoffs`` and test statistics for each stratum with enough good holdout texts."""
    eligible_df = metrics_df.where("NOT base_failed").join(
        clean_quality_labels(labels), "doc_id"
    )
    labelled_df = checkpoint_frame(eligible_df.drop("doc_id").distinct())
    in_proposal_split = F.pmod("text_hash", F.lit(PROPOSAL_SPLIT_MODULUS)) == 0
    return _validate_cutoffs(
        labelled_df.where(~in_proposal_split & F.col("good")),
        _propose_cutoffs(labelled_df.where(in_proposal_split)),
        risk,
    )


def apply_cutoffs(metrics_df: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``broken_rules`` and ``kept``. The calibration may come from a different corpus."""
    cutoffs_df = broadcast_if_small(
        calibration.select(F.col("stratum").alias("calibrated"), "cutoffs")
    )
    violations = F.array(
        *(
            F.when(_rule_ratio(rule) > F.col("cutoffs")[rule], rule)
            for rule in RATIO_RULES
        )
    )
    joined_df = metrics_df.join(
        cutoffs_df, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
    )
    evaluated_df = joined_df.select(
        *metrics_df.columns, F.array_compact(violations).alias("broken_rules")
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    ).drop("text_hash")


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskTolerance = RiskTolerance(),
) -> DataFrame:
    """Compute the quality metrics, calibrate the cutoffs and apply them.

    Every input row produces a result, including duplicates and rows with a null id. A null or empty text has no words
    and fails the base rules; texts are never truncated. Null forms its own stratum. In a stratum with too few labels
    for the guarantee, only the base rules apply. Texts are deduplicated in the holdout, null or conflicting labels are
    ignored, and a ratio equal to its cutoff passes.
    """
    metrics_df = checkpoint_frame(compute_quality_metrics(documents, stratum))
    return apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels, risk))
