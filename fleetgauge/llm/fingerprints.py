"""Short fingerprints whose likeness estimates how many shingles two texts share, from built-in functions alone.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the least hash of every bin. An
empty bin borrows from the first filled one along its own random sequence of bins, which is optimal densification
(Shrivastava, 2017). Only the lowest bits of each bin are stored, and likeness allows for their chance agreement.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.expressions import find_all, let, literal, word_ngram_hashes

# Kana and Chinese characters. They are written without blanks, so each counts as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORD_PATTERN = rf"[^\x20\x09-\x0D{_CJK_RANGES}]+|[{_CJK_RANGES}]"
# Most empty bins find a filled one this soon, and never look at the rest of their sequence.
_QUICK_PROBES = 6


@dataclass(frozen=True)
class MinHashConfig:
    """A fingerprint has ``bits`` bits for each of its ``bins``. Only those of equal settings can be compared."""

    shingle_words: int = 5
    bins: int = 128
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.bins not in (64, 128, 256, 512)
            or self.bits not in (1, 2, 4, 8, 16)
        ):
            raise ValueError(
                f"Shingles need a word; bins (64 to 512) and bits (1 to 16) are powers of two: {self}"
            )

    def probes(self, empty_bin: int) -> list[int]:
        """All bins, in the order in which the hashes of this bin and an attempt's number first name them."""
        named = {}
        for attempt in count():
            named.setdefault(
                xxhash.xxh64_intdigest(attempt.to_bytes(4), seed=empty_bin) % self.bins
            )
            if len(named) == self.bins:
                return list(named)

    def shingle_hashes(self, text: Column) -> Column:
        """A hash per shingle, in any case. A text with too few words for one, or none, is a single shingle."""

        def hashed(words: Column) -> Column:
            is_short = F.size(words) < self.shingle_words
            return F.when(is_short, F.array(F.xxhash64(words))).otherwise(
                word_ngram_hashes(words, self.shingle_words)
            )

        return let(find_all(F.lower(F.coalesce(text, F.lit(""))), WORD_PATTERN), hashed)

    def _minima(self, hashes: Column) -> Column:
        """The least hash of each bin, or null. A hash's leading bits name its bin, so one sort orders them all."""
        shift = 65 - self.bins.bit_length()
        # Each bin is given its own greatest value, which comes first only where the bin is empty.
        ceilings = literal(
            [((at + 1 - self.bins // 2) << shift) - 1 for at in range(self.bins)],
            "array<long>",
        )

        def leaders(ordered: Column) -> Column:
            def opens_bin(own: Column, at: Column) -> Column:
                return ~F.shiftright(
                    own.bitwiseXOR(F.get(ordered, at - 1)), shift
                ).eqNullSafe(0)

            return F.filter(ordered, opens_bin)

        least = let(F.sort_array(F.concat(hashes, ceilings)), leaders)
        return F.zip_with(
            least, ceilings, lambda value, ceiling: F.when(value != ceiling, value)
        )

    def _densified(self, minima: Column) -> Column:
        def borrowed(probes: Column) -> Column:
            quick = (
                F.get(minima, F.get(probes, attempt))
                for attempt in range(_QUICK_PROBES)
            )
            first_filled = F.get(
                F.filter(probes, lambda probe: F.get(minima, probe).isNotNull()), 0
            )
            return F.coalesce(*quick, F.get(minima, first_filled))

        def filled(probes: Column, at: Column) -> Column:
            # A borrowed hash is mixed with its new bin. Otherwise all its copies would agree by chance together.
            return F.coalesce(F.get(minima, at), F.xxhash64(borrowed(probes), at))

        return F.transform(
            literal([self.probes(at) for at in range(self.bins)], "array<array<int>>"),
            filled,
        )

    def _packed(self, values: Column) -> Column:
        per_long = 64 // self.bits

        def shifted_in(packed: Column, value: Column) -> Column:
            return F.shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        def long_from(start: Column) -> Column:
            return F.aggregate(
                F.slice(values, start, per_long), F.lit(0).cast("long"), shifted_in
            )

        return F.transform(F.lit(list(range(1, self.bins, per_long))), long_from)

    def fingerprint(self, text: Column) -> Column:
        """The bins' low bits, packed into an array of longs. A null text counts as empty."""
        return let(
            let(self._minima(self.shingle_hashes(text)), self._densified), self._packed
        )

    def likeness(self, one: Column, other: Column) -> Column:
        """The Jaccard similarity of two texts' shingles as their fingerprints estimate it: 0 to 1, or null for null.

        Bins with different shingles still agree with a chance of 2 ** -bits, which is taken out.
        """
        lowest_bits = F.expr(
            f"{sum(1 << at for at in range(0, 64, self.bits)) if self.bits > 1 else -1}L"
        )

        def differing(left: Column, right: Column) -> Column:
            spread = (
                F.shiftrightunsigned(left.bitwiseXOR(right), step)
                for step in range(self.bits)
            )
            return F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), spread).bitwiseAND(lowest_bits)
            )

        unequal = F.aggregate(
            F.zip_with(one, other, differing),
            F.lit(0),
            lambda total, part: total + part,
        )
        estimate = 1 - unequal / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex digits, for reports and keys."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda part: F.lpad(F.hex(part), 16, "0")), ""
        )
    )


def fingerprint_documents(
    documents: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Each row's ``doc_id`` and ``fingerprint``, without a shuffle.

    Every row gets one, also a repeated row or one without an id, and equal texts get equal ones. Null, empty and
    wordless texts all share a fingerprint. Texts of any length are read whole, and further columns are ignored.
    """
    return select_id_and_text(documents).select(
        "doc_id", minhash.fingerprint(F.col("text")).alias("fingerprint")
    )


def compare_pairs(
    pairs: DataFrame, fingerprints: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Each row's ``doc_id`` and ``other_id`` with their ``likeness``, which is null if either has no fingerprint.

    ``fingerprints`` is a result of ``fingerprint_documents``, best a stored one, because it is read twice. An id that
    it holds several times gives a row for each.
    """
    others = fingerprints.select(
        F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("other")
    )
    joined = pairs.select("doc_id", "other_id").join(others, "other_id", "left")
    joined = joined.join(fingerprints.select("doc_id", "fingerprint"), "doc_id", "left")
    return joined.select(
        "doc_id",
        "other_id",
        minhash.likeness(F.col("fingerprint"), F.col("other")).alias("likeness"),
    )
