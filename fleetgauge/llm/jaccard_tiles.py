"""Task-level kernels for the Jaccard join: build a chunk's shingle sets and prefixes, or compare sets in a tile."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetgauge.llm.arrays import (
    hash_ngrams,
    to_hash_list_array,
    concat_arrays,
    from_hash_list_array,
    word_hashes,
)
from fleetgauge.llm.chunks import Chunk

BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and threshold: two texts match if their shingle sets have a Jaccard similarity >= ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    yields a single shingle. Each shingle is represented by its 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.percent not in range(1, 101):
            raise ValueError(
                "A shingle needs a word, and the percentage must be a whole number from 1 to 100."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.lower().split())
        sorted_hashes = np.sort(
            hash_ngrams(words, min(self.shingle_words, max(len(words), 1)))
        )
        return np.delete(
            sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        )

    def reached_by(self, overlap: np.ndarray, sum_of_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (sum_of_sizes - overlap)

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that must contain the first shingle shared with a match, in any fixed order."""
        return size * (100 - self.percent) // 100 + 1

    def lead_length(self, size: int) -> int:
        """Return the tighter prefix length that applies to the smaller set of a matching pair."""
        return size * (100 - self.percent) // (100 + self.percent) + 1


def describe_sets(
    similarity: SimilarityConfig, chunk: Chunk, counts: pa.Table
) -> pa.Table:
    """Compute each set's size and prefix, ordered rarest first and excluding shingles unique to the document.

    A set with an empty prefix cannot match any other, so its shingles are dropped. This applies to most sets.
    """
    sets = [similarity.shingles(text) for text in chunk.texts]
    sizes = [len(shingles) for shingles in sets]
    candidate_sets = []
    prefixes = []
    lead_lengths = []
    for shingles, doc_freqs in zip(
        sets, np.split(chunk.totals(concat_arrays(sets), counts), np.cumsum(sizes))
    ):
        n_unique = np.count_nonzero(doc_freqs == 1)
        prefix_length = similarity.prefix_length(len(shingles))
        is_candidate = n_unique < prefix_length
        candidate_sets.append(shingles if is_candidate else shingles[:0])
        prefixes.append(
            shingles[np.argsort(doc_freqs, kind="stable")[n_unique:prefix_length]]
            if is_candidate
            else shingles[:0]
        )
        lead_lengths.append(similarity.lead_length(len(shingles)) - n_unique)
    digests = [
        hashlib.sha256(shingles).digest() if len(shingles) else None
        for shingles in candidate_sets
    ]
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": to_hash_list_array(candidate_sets),
            "prefix": to_hash_list_array(prefixes),
            "n_leading": pa.array(lead_lengths, pa.int64()),
        }
    )


def _build_bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, where each shingle sets the bit indexed by its hash."""
    width = 64 * (BITS_PER_SHINGLE * int(sizes.max()) // 64 + 1)
    bits = np.zeros((len(sets), width), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets) % width] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class _Tile:
    """Shingle sets to compare pairwise, either within one block or across two blocks."""

    def __init__(self, similarity: SimilarityConfig, rows: pa.Table) -> None:
        self.similarity = similarity
        self.sets = from_hash_list_array(rows["shingles"])
        self.blocks = rows["block"].to_numpy()
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.bitmaps = _build_bitmaps(self.sets, self.sizes)

    def meetings(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield rows with their comparison candidates, covering each pair exactly once."""
        left_rows = np.flatnonzero(self.blocks == self.blocks[0])
        right_rows = np.flatnonzero(self.blocks != self.blocks[0])
        return (
            (row, right_rows if len(right_rows) else left_rows[row + 1 :])
            for row in left_rows
        )

    def hopeful(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the bitmap filter, in ascending order of Hamming distance."""
        size_sums = self.sizes[row] + self.sizes[candidates]
        # Each differing bit implies a shingle that is present in only one of the two sets.
        distances = np.bitwise_count(self.bitmaps[row] ^ self.bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - distances) // 2,
            np.minimum(self.sizes[row], self.sizes[candidates]),
        )
        meets_threshold = self.similarity.reached_by(max_overlap, size_sums)
        return candidates[meets_threshold][np.argsort(distances[meets_threshold])]

    def linked(self, row: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates by exact intersection of sorted shingles, and return the matches and their similarities."""
        if not len(candidates):
            return candidates, np.empty(0)
        shingles = self.sets[row]
        sizes = self.sizes[candidates]
        candidate_shingles = np.concatenate([self.sets[i] for i in candidates])
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        overlap = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        size_sums = len(shingles) + sizes
        meets_threshold = self.similarity.reached_by(overlap, size_sums)
        return (
            candidates[meets_threshold],
            (overlap / (size_sums - overlap))[meets_threshold],
        )


def _find_similar_pairs(
    similarity: SimilarityConfig, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of every matching pair in a tile."""
    tile = _Tile(similarity, rows)
    left_rows = []
    right_rows = []
    similarities = []
    for row, candidates in tile.meetings():
        matches, scores = tile.linked(row, tile.hopeful(row, candidates))
        left_rows.append(np.full(len(matches), row))
        right_rows.append(matches)
        similarities.append(scores)
    return (
        concat_arrays(left_rows, np.int64),
        concat_arrays(right_rows, np.int64),
        concat_arrays(similarities, np.float64),
    )


def connect(similarity: SimilarityConfig, rows: pa.Table) -> pa.Table:
    """Merge the ``known`` components linked in this tile, mapping each relabeled one to its minimum reachable ID.

    Sets already in the same component are not compared. For each other component, the best candidate is verified first,
    and the rest only if it does not match. Near-duplicates therefore cost one intersection per set, not one per pair.
    """
    tile = _Tile(similarity, rows)
    initial_labels = rows["known"].to_numpy()
    labels = initial_labels.copy()
    for row, candidates in tile.meetings():
        if not len(
            ranked := tile.hopeful(row, candidates[labels[candidates] != labels[row]])
        ):
            continue
        best_per_component = np.unique(labels[ranked], return_index=True)[1]
        for batch in (
            ranked[best_per_component],
            np.delete(ranked, best_per_component),
        ):
            matches, _ = tile.linked(row, batch[labels[batch] != labels[row]])
            if len(matches):
                merged_labels = labels[np.append(matches, row)]
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
    merges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"doc_id": merges[:, 0], "reached": merges[:, 1]})


def list_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    left, right, jaccard = _find_similar_pairs(similarity, tile)
    ids = tile["doc_id"].to_numpy()
    min_ids = np.minimum(ids[left], ids[right])
    max_ids = np.maximum(ids[left], ids[right])
    return pa.table({"doc_id": min_ids, "other_id": max_ids, "jaccard": jaccard})


def sum_up_links(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Aggregate links to one row per matched set, with its minimum reachable ID in the tile and its link count."""
    left, right, _ = _find_similar_pairs(similarity, tile)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    ids = tile["doc_id"].to_numpy()
    labels = ids.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    n_links = np.bincount(src, tile["copies"].to_numpy()[dst], len(ids)).astype(
        np.int64
    )
    return pa.table({"doc_id": ids, "reached": labels, "n_links": n_links}).filter(
        n_links > 0
    )
