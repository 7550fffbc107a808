"""Prefix-free parsing (Boucher et al., 2019) and the fixed-depth suffix ordering derived from it.

A *trigger* is a byte window whose minimum rolling hash is in the first or last position (closed syncmers; Edgar, 2021).
This depends only on the window and, unlike a hash-modulo condition, bounds the gap between triggers.
A *phrase* runs from just after one trigger's start to the end of the next trigger. The text at every position thus
begins with a phrase suffix that contains exactly one trigger, at its end, and no such suffix is a prefix of another.
Positions are therefore ordered by their phrase suffixes in the dictionary, with ties broken by the parses that follow.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetgauge.llm.arrays import concat_arrays, find_run_starts, mix_hashes

HASHED_BYTES = 5
SLICE_BYTES = 1 << 18


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the ``width`` bytes at each start offset. ``width`` must be at least 8."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8] if len(starts) else []:
        hashes = mix_hashes(hashes + _sliding_uint64_view(data)[starts + offset])
    return hashes


def rank_distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row of bytes, in sorted order, and the dense rank of every row."""
    rows = np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()
    return np.unique(rows, return_index=True, return_inverse=True)[1:]


@dataclass(frozen=True)
class PrefixFreeParsing:
    """A parsing in which every substring of ``depth`` bytes contains a complete trigger.

    An *entry* is a phrase in context: the trigger plus up to ``reach`` bytes on either side, the most its substrings
    can cover. Its substrings start ``first`` to ``last`` bytes before the trigger; that offset is their *lead*.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 10 <= self.depth <= 500:
            raise ValueError("Repeated strings must be from 10 to 500 bytes long.")

    @property
    def trigger(self) -> int:
        return (self.depth + HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        return self.depth - self.trigger

    @property
    def entry(self) -> np.dtype:
        context = ("context", "u1", self.depth + self.reach)
        return np.dtype(
            [
                context,
                ("first", "u1"),
                ("last", "u1"),
                ("doc_id", "i8"),
                ("number", "u4"),
            ]
        )

    def triggers(self, data: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the trigger offsets in ``[start, end)``. ``data`` must extend ``depth`` + 8 bytes past ``end``."""
        span = self.trigger - HASHED_BYTES
        positions = []
        for offset in range(start, end, SLICE_BYTES):
            count = min(SLICE_BYTES, end - offset)
            # Read each k-gram of bytes as a base-256 integer, then map it to 32 bits by multiplicative hashing.
            kgrams = _sliding_uint64_view(data)[
                offset : offset + count + span
            ] & np.uint64(256**HASHED_BYTES - 1)
            hashes = (kgrams * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.uint32)
            window_min, window_size = hashes, 1
            while window_size <= span:
                step = min(window_size, span + 1 - window_size)
                window_min = np.minimum(window_min[:-step], window_min[step:])
                window_size = window_size + step
            positions.append(
                offset
                + np.flatnonzero(
                    (window_min == hashes[:count]) | (window_min == hashes[span:])
                )
            )
        return concat_arrays(positions, np.int64)

    def contexts(self, data: np.ndarray, triggers: np.ndarray) -> np.ndarray:
        return sliding_window_view(data, self.depth + self.reach)[triggers - self.reach]

    def distinct_entries(
        self,
        contexts: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        doc_ids: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the deduplicated entries, each with its minimum ``doc_id``, and each input phrase's entry index."""
        offsets = np.arange(contexts.shape[1]) - self.reach
        is_covered = (-offsets <= last[:, None]) & (
            self.depth - offsets > first[:, None]
        )
        keys = np.column_stack(
            [contexts * is_covered, first.astype(np.uint8), last.astype(np.uint8)]
        )
        unique_idx, entry_ids = rank_distinct_rows(keys)
        entries = np.empty(len(unique_idx), self.entry)
        entries["context"], entries["first"], entries["last"] = (
            keys[unique_idx, :-2],
            first[unique_idx],
            last[unique_idx],
        )
        min_doc_ids = doc_ids[unique_idx]
        np.minimum.at(min_doc_ids, entry_ids, doc_ids)
        entries["doc_id"], entries["number"] = min_doc_ids, np.arange(len(entries))
        return entries, entry_ids

    def leads(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return an (entry, lead) mask that is true where the entry has a substring with that lead."""
        leads = np.arange(self.reach + 1)
        return (first[:, None] <= leads) & (leads <= last[:, None])

    def repeated(self, entries: np.ndarray) -> np.ndarray:
        """Return an (entry, lead) mask of the substrings that also occur in an entry with a smaller ``doc_id``.

        Dictionary suffixes are ranked inductively by increasing length. Parse suffixes are ranked once, by their
        bytes. Sorting by both ranks gives the suffix order of the positions with a given lead, in which equal
        substrings are adjacent; substrings with different leads are never equal.
        """
        phrases = entries["context"][:, : self.depth]
        right_contexts = entries["context"][:, self.depth :]
        unique_idx, phrase_ids = rank_distinct_rows(phrases)
        dictionary = phrases[unique_idx]
        unique_idx, parse_rank = rank_distinct_rows(right_contexts)
        parses = right_contexts[unique_idx]
        lcp_lengths = np.concatenate([[0], (parses[1:] != parses[:-1]).argmax(axis=1)])

        has_lead = self.leads(entries["first"], entries["last"])
        doc_ids = entries["doc_id"].copy()
        is_duplicate = np.zeros_like(has_lead)
        _, suffix_rank = rank_distinct_rows(dictionary[:, self.reach :])
        for lead in range(self.reach + 1):
            if lead:
                suffix_keys = (
                    dictionary[:, self.reach - lead].astype(np.int64) * len(dictionary)
                    + suffix_rank
                )
                _, suffix_rank = np.unique(suffix_keys, return_inverse=True)
            rows = np.flatnonzero(has_lead[:, lead])
            rows = rows[
                np.argsort(
                    suffix_rank[phrase_ids[rows]] * len(parses) + parse_rank[rows]
                )
            ]
            parse_run = np.cumsum(lcp_lengths < self.reach - lead)
            runs = find_run_starts(
                suffix_rank[phrase_ids[rows]] * (len(parses) + 1)
                + parse_run[parse_rank[rows]]
            )
            min_doc_ids = np.repeat(
                np.minimum.reduceat(doc_ids[rows], runs),
                np.diff(runs, append=len(rows)),
            )
            is_duplicate[rows, lead] = doc_ids[rows] > min_doc_ids
        return is_duplicate
