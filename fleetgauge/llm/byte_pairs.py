"""Byte-level BPE for a given rank table, equivalent to tiktoken's encoding without special tokens.

Spark higher-order functions apply the merges as a fold over each distinct word, and also handle decoding. The fold
runs between two Arrow steps: the first dictionary-encodes the words in a block of documents, and the second
reassembles their token ids in text order. No shuffle is needed. A corpus-wide word dictionary would save some folds,
but joining it back would shuffle every word in the corpus twice.
"""

import base64
import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import release_memory
from fleetgauge.llm.corpus import select_id_and_text
from fleetgauge.llm.expressions import let, literal, with_constant_arrays
from fleetgauge.sources.workspace import checkpoint_frame

# The pre-tokenization pattern for the rank files, with the most common case first.
SPLIT_PATTERN = (
    r" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The fold is quadratic in a word's byte length, so longer words use an equivalent heap-based merge.
_POSITION_BITS = 8
MAX_SHORT_WORD_BYTES = 1 << _POSITION_BITS
MAX_RANK = (1 << 31 - _POSITION_BITS) - 1
# Documents share one word dictionary until their total size reaches this many bytes.
BLOCK_BYTES = 32 << 20
OUTPUT_BATCH_ROWS = 256
_SPLIT_BATCH_SIZE = 512
_SLOT_BITS = 23
# Lead bytes of UTF-8 whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to ranks, which are also their token ids. All 256 single bytes must have a rank."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        if sorted(self.ranks.values()) != list(
            range(min(len(self.ranks), MAX_RANK + 1))
        ):
            raise ValueError(
                f"Ranks must count from 0 without gaps, up to {MAX_RANK} at most."
            )

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a rank file, defaulting to the multilingual one in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def _pair_ranks(self, codes: np.ndarray) -> pa.MapArray:
        """Build the rank lookup for all mergeable token pairs. Ranks are left-shifted to leave room for a position.

        Spark map lookups are linear scans, so pairs are bucketed by the XOR of their codes, then keyed by left code.
        """
        splits = (
            (token, split_at, rank)
            for token, rank in self.ranks.items()
            for split_at in range(1, len(token))
        )
        merges = (
            (self.ranks.get(token[:split_at]), self.ranks.get(token[split_at:]), rank)
            for token, split_at, rank in splits
        )
        left, right, rank = np.fromiter(
            (merge for merge in merges if None not in merge), (np.int32, 3)
        ).T
        slots = codes[left] ^ codes[right]
        order = np.argsort(slots, kind="stable")
        offsets = np.searchsorted(slots[order], np.arange(len(codes) + 1))
        return pa.MapArray.from_arrays(
            offsets, codes[left[order]], rank[order] << _POSITION_BITS
        )

    def with_fold(
        self,
        df: DataFrame,
        name: str,
        build_column: Callable[[Callable[[Column], Column]], Column],
    ) -> DataFrame:
        """Add a column by calling ``build_column`` with an encoder for words of up to ``MAX_SHORT_WORD_BYTES`` bytes.

        During the fold, tokens are represented by codes (randomly permuted ids) to keep the lookup buckets balanced.
        """
        codes = (
            np.random.default_rng(0)
            .permutation(1 << max(self.ranks.values()).bit_length())
            .astype(np.int32)
        )
        byte_codes = literal(
            [int(codes[self.ranks[bytes([byte])]]) for byte in range(256)], "array<int>"
        )
        lookup_tables = (
            self._pair_ranks(codes),
            pa.array(codes),
            pa.array(np.argsort(codes), pa.int32()),
        )
        return with_constant_arrays(
            df,
            name,
            lookup_tables,
            lambda *lookup_cols: build_column(
                partial(self._merged, byte_codes, *lookup_cols)
            ),
        )

    @staticmethod
    def _merged(
        byte_codes: Column,
        pair_ranks: Column,
        id_to_code: Column,
        code_to_id: Column,
        word: Column,
    ) -> Column:
        """Merge the lowest-ranked pair, leftmost on ties, until no mergeable pair remains."""
        # Inside a lambda, an array lookup is cheaper than an overflow-checked addition.
        next_position = literal(list(range(1, MAX_SHORT_WORD_BYTES + 1)), "array<int>")

        def merge_best_pair(tokens: Column, size_if_still_merging: Column) -> Column:
            def pack_rank_and_position(left: Column, index: Column) -> Column:
                return F.get(
                    pair_ranks,
                    left.bitwiseXOR(F.get(tokens, F.get(next_position, index))),
                )[left].bitwiseOR(index)

            def apply_merge(best_pair: Column, position: Column) -> Column:
                merged_token = F.get(
                    id_to_code, F.shiftright(best_pair, _POSITION_BITS)
                )
                remaining = F.filter(tokens, lambda _, index: index != position)
                return F.transform(
                    remaining,
                    lambda token, index: F.call_function(
                        "if", index == position, merged_token, token
                    ),
                )

            def merge_if_found(best_pair: Column) -> Column:
                return F.when(
                    best_pair.isNotNull(),
                    let(
                        best_pair.bitwiseAND(MAX_SHORT_WORD_BYTES - 1),
                        partial(apply_merge, best_pair),
                    ),
                )

            merged_tokens = let(
                F.array_min(F.transform(tokens, pack_rank_and_position)), merge_if_found
            )
            return F.coalesce(
                F.when(F.size(tokens) == size_if_still_merging, merged_tokens), tokens
            )

        initial_codes = F.transform(word, lambda byte: F.get(byte_codes, byte))
        merged_codes = F.aggregate(
            F.sequence(F.size(word), F.lit(2)), initial_codes, merge_best_pair
        )
        return F.transform(merged_codes, lambda code: F.get(code_to_id, code))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column. Null input stays null, and unknown ids raise an error."""
        tokens = pa.array(sorted(self.ranks, key=self.ranks.get), pa.binary())

        def decode_ids(token_lookup: Column) -> Column:
            # Only strings can be concatenated in linear time. The casts preserve the bytes, even for invalid UTF-8.
            decoded = F.concat_ws(
                "",
                F.transform(
                    "ids", lambda token_id: F.get(token_lookup, token_id).cast("string")
                ),
            ).cast("binary")
            has_unknown_id = (F.array_min("ids") < 0) | (
                F.array_max("ids") >= len(tokens)
            )
            return F.when(
                has_unknown_id, F.raise_error("An id is not in the vocabulary.")
            ).when(F.isnotnull("ids"), decoded)

        return with_constant_arrays(encoded_df, "decoded", [tokens], decode_ids)


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n) with a heap, skipping stale pairs. ``ends`` and ``starts`` link adjacent tokens."""
    ends = {index: index + 1 for index in range(len(word))}
    starts = {index + 1: index for index in range(len(word))}
    heap = []

    def push_pair(start: int | None, middle: int, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, middle, end))

    for index in range(1, len(word)):
        push_pair(index - 1, index, index + 1)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends.get(start) == middle and ends.get(middle) == end:
            del ends[middle], starts[middle]
            ends[start], starts[end] = end, start
            push_pair(starts.get(start), start, end)
            push_pair(start, end, ends.get(end))
    return [ranks[word[start:end]] for start, end in ends.items()]


def _get_list_offsets(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def _get_offsets_and_bytes(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and data buffers of a binary array as NumPy arrays."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    return offsets, np.frombuffer(data or b"", np.uint8, offsets[-1])


def _hash_ngrams_to_slots(data: np.ndarray, size: int) -> np.ndarray:
    """Hash each n-gram of ``size`` bytes to a slot in the filter from ``_build_token_ngram_filter``."""
    slots = np.full(max(len(data) - size + 1, 0), size, np.uint32)
    for offset in range(size):
        slots += data[offset : offset + len(slots)]
        slots *= np.uint32(0x9E3779B1)
    slots >>= 32 - _SLOT_BITS
    return slots


def _build_token_ngram_filter(tokens: pa.BinaryArray) -> np.ndarray:
    """Build a hash filter containing every 2- or 3-byte token and every 4-byte n-gram of longer tokens."""
    offsets, data = _get_offsets_and_bytes(tokens)
    ngram_filter = np.zeros(1 << _SLOT_BITS, bool)
    for size in (2, 3):
        ngram_filter[
            _hash_ngrams_to_slots(data, size)[offsets[:-1][np.diff(offsets) == size]]
        ] = True
    ngram_filter[_hash_ngrams_to_slots(data, 4)] = True
    return ngram_filter


def _split_at_mask(
    offsets: np.ndarray, data: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Split each byte string before every byte flagged in ``split_mask``."""
    split_mask[offsets] = True
    split_offsets = np.flatnonzero(split_mask).astype(np.int32)
    parts = pa.Array.from_buffers(
        pa.binary(),
        len(split_offsets) - 1,
        [None, pa.py_buffer(split_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(split_offsets, offsets), parts)


def _split_at_merge_boundaries(
    words: pa.BinaryArray, ngram_filter: np.ndarray
) -> pa.ListArray:
    """Split words at boundaries no token can span. The parts merge independently and repeat far more often."""
    offsets, data = _get_offsets_and_bytes(words)
    is_boundary = np.ones(len(data) + 1, bool)
    for size in (2, 3, 4):
        not_in_filter = ~ngram_filter[_hash_ngrams_to_slots(data, size)]
        for offset in range(1, size):
            is_boundary[offset : offset + len(not_in_filter)] &= not_in_filter
    return _split_at_mask(offsets, data, is_boundary)


def _split_at_spaces(texts: pa.BinaryArray) -> pa.ListArray:
    """Split each text before spaces not followed by whitespace, where a ``SPLIT_PATTERN`` match always starts."""
    offsets, data = _get_offsets_and_bytes(texts)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[space_positions] = ~_IS_WHITESPACE_LEAD_BYTE[data[space_positions + 1]]
    # Do not split at the last byte of a text: the following byte belongs to the next text.
    split_mask[offsets - 1] = False
    return _split_at_mask(offsets, data, split_mask)


def _pretokenize(segments: pa.BinaryArray) -> pa.ListArray:
    """Return the ``SPLIT_PATTERN`` matches in each text segment. Most segments are a single run of letters."""
    find_words = regex.compile(SPLIT_PATTERN).findall
    texts = segments.view(pa.string())
    is_word = pc.match_substring_regex(texts, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    indices_to_split = np.flatnonzero(~is_word)
    matches = [pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)]
    for start in range(0, len(indices_to_split), _SPLIT_BATCH_SIZE):
        segment_batch = segments.take(
            indices_to_split[start : start + _SPLIT_BATCH_SIZE]
        ).to_numpy(zero_copy_only=False)
        matches.append(
            pa.array(
                [
                    find_words(segment.decode(errors="replace"))
                    for segment in segment_batch
                ],
                matches[0].type,
            )
        )
    order = np.arange(len(texts))
    order[indices_to_split] = len(texts) + np.arange(len(indices_to_split))
    return pa.concat_arrays(matches).take(order).view(pa.list_(pa.binary()))


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches into blocks, dictionary-encoding each batch's text segments as it arrives."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        encoded_segments, offsets = _dictionary_encode_lists(
            _split_at_spaces(batch["text"].cast(pa.binary()))
        )
        segments = pa.ListArray.from_arrays(offsets, encoded_segments)
        # Copy the ids, because referencing a column keeps its entire batch in memory.
        buffer.append(
            pa.record_batch(
                {"doc_id": pa.concat_arrays([batch["doc_id"]]), "stretches": segments}
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        block, buffer = pa.concat_batches(buffer), []
        yield block


def _dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened items, dictionary-encoded in first-seen order, and the list offsets."""
    return lists.flatten().dictionary_encode(), _get_list_offsets(lists)


def _count_distinct_before(indices: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the distinct values before each offset, given dictionary indices assigned in first-seen order."""
    running_max = np.concatenate([[-1], indices.to_numpy()], dtype=np.int32)
    return np.maximum.accumulate(running_max, out=running_max)[offsets] + 1


def _dictionary_encode_batch(
    batch: pa.RecordBatch, ranks: dict[bytes, int]
) -> tuple[pa.Table, pa.ListArray]:
    """Return the batch as segment indices, plus each segment's part indices. Rows store bytes only for new parts.

    ``ready_ids`` holds precomputed ids for words that are already a token and for parts too long for the fold.
    """
    tokens = pa.array(list(ranks), pa.binary())
    offsets = _get_list_offsets(batch["stretches"])
    segments = batch["stretches"].flatten()
    release_memory()
    words, word_offsets = _dictionary_encode_lists(_pretokenize(segments.dictionary))
    release_memory()
    split_words = _split_at_merge_boundaries(
        words.dictionary, _build_token_ngram_filter(tokens)
    )
    release_memory()
    parts, part_offsets = _dictionary_encode_lists(split_words)
    # A whole word that is a token skips merging, so it needs a separate entry from the same bytes within a word.
    is_token = np.repeat(
        pc.is_in(words.dictionary, tokens).to_numpy(zero_copy_only=False),
        np.diff(part_offsets),
    )
    tagged_parts = pa.array(2 * parts.indices.to_numpy() + is_token).dictionary_encode()
    release_memory()
    part_indices, is_whole_token = np.divmod(tagged_parts.dictionary.to_numpy(), 2)
    distinct_parts = parts.dictionary.take(part_indices)
    byte_offsets, data = _get_offsets_and_bytes(distinct_parts)
    precomputed_ids = [None] * len(distinct_parts)
    for index in np.flatnonzero(
        is_whole_token | (np.diff(byte_offsets) > MAX_SHORT_WORD_BYTES)
    ):
        word = distinct_parts[index].as_py()
        precomputed_ids[index] = (
            [ranks[word]] if is_whole_token[index] else _encode_long_word(word, ranks)
        )

    seen_word_counts = _count_distinct_before(
        words.indices, word_offsets[_count_distinct_before(segments.indices, offsets)]
    )
    seen_part_counts = _count_distinct_before(
        tagged_parts.indices, part_offsets[seen_word_counts]
    )
    columns = {
        "doc_id": batch["doc_id"],
        "numbers": pa.ListArray.from_arrays(offsets, segments.indices),
        "n_known": seen_part_counts[:-1],
        "new_words": pa.ListArray.from_arrays(
            seen_part_counts,
            pa.ListArray.from_arrays(byte_offsets, data.astype(np.int32)),
        ),
        "ready_ids": pa.ListArray.from_arrays(
            seen_part_counts, pa.array(precomputed_ids, pa.list_(pa.int32()))
        ),
    }
    parts_by_word = pa.ListArray.from_arrays(part_offsets, tagged_parts.indices)
    return pa.table(columns), _expand_indices(
        pa.ListArray.from_arrays(word_offsets, words.indices), parts_by_word
    )


def _dictionary_encode_words(
    ranks: dict[bytes, int], block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode the parts of each block's distinct words in first-seen order."""

    def iter_output_batches(
        indexed_table: pa.Table, parts_by_segment: pa.ListArray
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in indexed_table.to_batches(OUTPUT_BATCH_ROWS):
            yield batch.set_column(
                1, "numbers", _expand_indices(batch["numbers"], parts_by_segment)
            )

    for block in _blocks(batches, block_bytes):
        yield from iter_output_batches(*_dictionary_encode_batch(block, ranks))
        release_memory()


def _expand_indices(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Replace each index with the corresponding entry of ``lists`` and flatten the result within each row."""
    selected = lists.take(indices.flatten())
    return pa.ListArray.from_arrays(
        _get_list_offsets(selected)[_get_list_offsets(indices)], selected.flatten()
    )


def _resolve_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace dictionary indices with token ids. The dictionary resets at each row where ``n_known`` is 0."""
    dictionary = empty = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        is_reset = batch["n_known"].to_numpy() == 0
        slice_starts = np.flatnonzero(
            is_reset | (np.arange(len(batch)) % OUTPUT_BATCH_ROWS == 0)
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            rows = batch[start:end]
            new_entries = rows["new_ids"].flatten().cast(empty.type)
            dictionary = pa.concat_arrays(
                [empty if is_reset[start] else dictionary, new_entries]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "ids": _expand_indices(rows["numbers"], dictionary),
                }
            )
        release_memory()


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    one_worker: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``. ``vocabulary.decode`` restores the text's UTF-8 bytes.

    Every row is encoded, including duplicates and rows with a null id. Null or empty text yields no tokens, and texts
    and words are never truncated. Letters and digits follow the ``regex`` package's definitions.
    ``block_bytes`` trades memory for fewer folds and does not affect the output.

    By default, a task runs both Arrow steps concurrently in separate Python workers. ``one_worker`` trades disk for the
    second worker's memory: merged words are eagerly checkpointed to shared storage, and a later job resolves the ids.
    """

    def encode_new_words(encode_word: Callable[[Column], Column]) -> Column:
        return F.zip_with(
            "new_words",
            "ready_ids",
            lambda word, precomputed_ids: F.coalesce(
                precomputed_ids, encode_word(word)
            ),
        )

    indexed_df = select_id_and_text(documents).mapInArrow(
        partial(_dictionary_encode_words, vocabulary.ranks, block_bytes),
        "doc_id long, numbers array<int>, n_known int, new_words array<array<int>>, ready_ids array<array<int>>",
    )
    encoded_df = vocabulary.with_fold(indexed_df, "new_ids", encode_new_words).select(
        "doc_id", "numbers", "n_known", "new_ids"
    )
    # Dictionary indices need intact, ordered partitions. A checkpoint preserves them, whereas files may be split on read.
    return (checkpoint_frame(encoded_df) if one_worker else encoded_df).mapInArrow(
        _resolve_token_ids, "doc_id long, ids array<int>"
    )
