"""Text quality features from naive Bayes over hashed n-grams.

Spark counts the good and bad labelled texts that contain each n-gram bucket. Texts are assigned to folds by hash and
scored with out-of-fold counts. This prevents a label from leaking into the score of its own text or of a duplicate,
so a classifier trained on these features weights them by how well they generalise to unseen texts.

The counts have at most ``len(NGRAM_VIEWS) * NUM_BUCKETS`` rows and the weights take 6 MB, regardless of corpus size.
"""

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import hash_ngrams, find_run_starts, mix_hashes
from fleetgauge.operators.skew import broadcast_if_small

# The unit and n-gram size of each view. Shape n-grams generalise to texts whose words are all out of vocabulary.
NGRAM_VIEWS = (("tokens", 1), ("tokens", 2), ("shapes", 3))
NUM_BUCKETS = 1 << 17
NUM_FOLDS = 4
# Additive smoothing per bucket, split between good and bad in their overall proportions. Unseen buckets get weight 0.
PRIOR_PSEUDOCOUNT = 4.0


def _assign_fold(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(NUM_FOLDS)).cast("int")


def _get_char_shape(character: str) -> str:
    """Map capitals to ``A``, other letters and accents to ``a``, digits to ``0`` and whitespace to a space."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "A" if category in ("Lu", "Lt") else "a"
    return "0" if category[0] == "N" else " " if character.isspace() else character


# Shape lookup for the Basic Multilingual Plane. Higher code points are clipped to its last entry, a non-word character.
_CHAR_SHAPES = np.array(
    [ord(_get_char_shape(chr(code_point))) for code_point in range(1 << 16)], np.uint16
)
_IS_WORD_CHAR = np.isin(_CHAR_SHAPES, list(b"Aa0"))


def _tokenize(text: str) -> dict[str, np.ndarray]:
    """Return each token's hash and the shape of its first character.

    Punctuation and symbols are tokens too, so that n-grams capture sentence boundaries.
    """
    code_points = np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32)
    shapes = _CHAR_SHAPES.take(code_points[1:], mode="clip")
    in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
    continues_word = in_word[1:] & in_word[:-1]
    is_non_space = shapes != ord(" ")
    starts = np.flatnonzero(is_non_space & ~continues_word)
    # A token's hash is the sum of its character bigram hashes.
    hashes = (
        mix_hashes(
            (code_points[:-1] * continues_word).astype(np.uint64) << 32
            | code_points[1:]
        )
        * is_non_space
    )
    return {
        "tokens": np.add.reduceat(hashes, starts),
        "shapes": shapes[starts].astype(np.uint64),
    }


def hash_to_buckets(text: str) -> np.ndarray:
    """Return the sorted, distinct hash buckets of a text's n-grams. Each view uses a separate bucket range."""
    units = _tokenize(text)
    views = (
        mix_hashes(hash_ngrams(units[unit], width)) & (NUM_BUCKETS - 1)
        for unit, width in NGRAM_VIEWS
    )
    buckets = np.sort(
        np.concatenate(
            [view.astype(np.int32) + i * NUM_BUCKETS for i, view in enumerate(views)]
        )
    )
    return buckets[find_run_starts(buckets)]


def _hash_batch_to_buckets(texts: pa.Array) -> pa.Array:
    return pa.array(
        [hash_to_buckets(text.as_py()) for text in texts], pa.list_(pa.int32())
    )


def count_ngrams(texts: DataFrame, labels: DataFrame) -> np.ndarray:
    """Count labelled texts by fold, label (bad first) and bucket. Duplicate texts are counted under a single id."""
    labelled_df = texts.join(broadcast_if_small(labels), "doc_id")
    min_ids_df = labelled_df.groupBy(F.xxhash64("text"), "good").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduped_df = texts.join(
        broadcast_if_small(min_ids_df.select("doc_id", "good").distinct()), "doc_id"
    )

    text, cells = F.col("text"), range(2 * NUM_FOLDS)
    # Compute the (fold, label) cell before the explode to avoid rehashing the text for each of its buckets.
    cells_df = deduped_df.select(
        "text", (2 * _assign_fold(text) + F.col("good").cast("int")).alias("cell")
    )
    buckets_df = cells_df.select(
        "cell",
        F.explode(F.arrow_udf(_hash_batch_to_buckets, "array<int>")(text)).alias(
            "bucket"
        ),
    )
    count_exprs = (
        F.count_if(F.col("cell") == cell).alias(f"n{cell}") for cell in cells
    )
    bucket_counts = buckets_df.groupBy("bucket").agg(*count_exprs).toArrow()

    counts = np.zeros((len(cells), len(NGRAM_VIEWS) * NUM_BUCKETS))
    counts[:, bucket_counts["bucket"].to_numpy()] = [
        bucket_counts[f"n{cell}"].to_numpy() for cell in cells
    ]
    return counts.reshape(NUM_FOLDS, 2, -1)


def compute_ngram_weights(counts: np.ndarray) -> np.ndarray:
    """Return the out-of-fold log-likelihood ratio of good to bad texts for each fold and bucket."""
    out_of_fold_counts = counts.sum(axis=0) - counts
    totals = out_of_fold_counts.sum(axis=2, keepdims=True) + 1
    class_proportions = totals / totals.sum(axis=1, keepdims=True)
    log_likelihoods = np.log(out_of_fold_counts / class_proportions + PRIOR_PSEUDOCOUNT)
    return (log_likelihoods[:, 1] - log_likelihoods[:, 0]).astype(np.float32)


def score_ngrams(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """Return the text's mean bucket weight per view, or 0 for a view with no n-grams. ``text`` must not be null."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    def compute_mean_weights(buckets: np.ndarray, fold: int) -> np.ndarray:
        view_ids = buckets // NUM_BUCKETS
        totals = np.bincount(
            view_ids, broadcast_weights.value[fold, buckets], len(NGRAM_VIEWS)
        )
        return totals / np.maximum(np.bincount(view_ids, minlength=len(NGRAM_VIEWS)), 1)

    def score_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        means = [
            compute_mean_weights(hash_to_buckets(doc.as_py()), fold)
            for doc, fold in zip(texts, folds.to_pylist())
        ]
        return pa.array(means, pa.list_(pa.float64()))

    return F.arrow_udf(score_batch, "array<double>")(text, _assign_fold(text))
