"""Exact substring deduplication across documents, using a suffix order built from prefix-free parsing.

Equal substrings share their first trigger, so suffixes can be sorted independently per trigger group, and the shuffle
carries phrases rather than individual positions. Triggers are counted first: one that occurs once cannot start a
duplicate, so only the repetitive part of the corpus remains. Each chunk sends its distinct phrases once. To avoid skew,
phrases with a very common trigger are split into individual substrings, each partitioned by its own hash. Hashes are
used only for routing; duplicates are confirmed by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import concat_arrays
from fleetgauge.llm.chunks import CHUNK_BYTES, Chunk, DocumentChunks
from fleetgauge.llm.corpus import deduplicate_by_id, select_id_and_text
from fleetgauge.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Post, unpack_messages
from fleetgauge.llm.prefix_free import PrefixFreeParsing, hash_windows

COMMON_TRIGGER_THRESHOLD = 50_000
PHRASES_PER_SLICE = 1 << 16


class _ParsedChunk:
    """A chunk's texts concatenated in ``data`` at offsets ``bounds``, and the phrases where a full substring starts."""

    def __init__(self, parsing: PrefixFreeParsing, chunk: Chunk) -> None:
        padding = bytes(parsing.depth + 8)
        self.data = np.frombuffer(b"".join([padding, *chunk.texts, padding]), np.uint8)
        self.bounds = np.cumsum([len(padding), *map(len, chunk.texts)])
        triggers = parsing.triggers(self.data, self.bounds[0], self.bounds[-1])
        text_idx = np.searchsorted(self.bounds, triggers, side="right") - 1
        first = np.maximum(triggers + parsing.depth - self.bounds[text_idx + 1], 0)
        last = np.minimum(
            np.diff(triggers, prepend=0) - 1, triggers - self.bounds[text_idx]
        )
        is_valid = first <= last
        self.triggers = triggers[is_valid]
        self.doc_ids = chunk.doc_ids[text_idx[is_valid]]
        self.first = first[is_valid].astype(np.uint8)
        self.last = last[is_valid].astype(np.uint8)
        self.keys = hash_windows(self.data, self.triggers, parsing.trigger)


class _PhraseLookup:
    """A chunk's phrase lookup requests, built identically when sending ``entries`` and when reading the responses."""

    def __init__(
        self, parsing: PrefixFreeParsing, common: int, chunk: Chunk, counts: pa.Table
    ) -> None:
        self.parsing = parsing
        self.parse = _ParsedChunk(parsing, chunk)
        parsed = self.parse
        trigger_counts = chunk.totals(parsed.keys, counts)
        self.phrases = np.flatnonzero(trigger_counts > 1)
        self.whole, self.whole_of = self._distinct_by_slice()
        phrase_idx = np.empty(len(self.whole), np.int64)
        phrase_idx[self.whole_of] = self.phrases
        is_common = trigger_counts[phrase_idx] > common

        rare = np.flatnonzero(~is_common)
        frequent = np.flatnonzero(is_common)
        rows, leads = np.nonzero(
            parsing.leads(self.whole["first"][frequent], self.whole["last"][frequent])
        )
        self.sources = np.concatenate([rare, frequent[rows]])
        exploded = self.whole[frequent[rows]]
        substrings, substring_idx = parsing.distinct_entries(
            exploded["context"], leads, leads, exploded["doc_id"]
        )
        self.entries = np.concatenate([self.whole[rare], substrings])
        self.entries["number"] = np.arange(len(self.entries))
        self.entry_of = np.concatenate(
            [np.arange(len(rare)), len(rare) + substring_idx]
        )
        width = substrings["context"].shape[1]
        substring_keys = hash_windows(
            substrings["context"].ravel(), np.arange(len(substrings)) * width, width
        )
        self.buckets = np.concatenate(
            [parsed.keys[phrase_idx[rare]], substring_keys]
        ) % np.uint64(chunk.post.groups)

    def _distinct_by_slice(self) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate phrases slice by slice to bound memory: in a run of identical bytes, each byte is a phrase."""
        parsed, entries, indices = self.parse, [], []
        for offset in range(0, len(self.phrases), PHRASES_PER_SLICE):
            batch = self.phrases[offset : offset + PHRASES_PER_SLICE]
            contexts = self.parsing.contexts(parsed.data, parsed.triggers[batch])
            distinct, inverse = self.parsing.distinct_entries(
                contexts, parsed.first[batch], parsed.last[batch], parsed.doc_ids[batch]
            )
            indices.append(inverse + sum(map(len, entries)))
            entries.append(distinct)
        return concat_arrays(entries, self.parsing.entry), concat_arrays(
            indices, np.int64
        )

    def repeated_starts(self, responses: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets whose substring also occurs in a document with a smaller id."""
        parsing, parsed = self.parsing, self.parse

        def propagate(
            duplicate_mask: np.ndarray,
            entries: np.ndarray,
            indices: np.ndarray,
            doc_ids: np.ndarray,
        ) -> np.ndarray:
            is_later = doc_ids > entries["doc_id"][indices]
            all_leads = parsing.leads(
                entries["first"][indices], entries["last"][indices]
            )
            return duplicate_mask[indices] | (all_leads & is_later[:, None])

        entry_mask = np.zeros((len(self.entries), parsing.reach + 1), bool)
        entry_mask[responses["number"]] = np.unpackbits(
            responses["leads"], axis=1, count=parsing.reach + 1
        )
        rows, leads = np.nonzero(
            propagate(
                entry_mask,
                self.entries,
                self.entry_of,
                self.whole["doc_id"][self.sources],
            )
        )
        distinct_mask = np.zeros((len(self.whole), parsing.reach + 1), bool)
        distinct_mask[self.sources[rows], leads] = True
        phrase_mask = propagate(
            distinct_mask, self.whole, self.whole_of, parsed.doc_ids[self.phrases]
        )
        starts = np.zeros(len(parsed.data), bool)
        triggers = parsed.triggers[self.phrases]
        for lead in range(parsing.reach + 1):
            starts[triggers[phrase_mask[:, lead]] - lead] = True
        return starts


def _response_dtype(parsing: PrefixFreeParsing) -> np.dtype:
    return np.dtype([("number", "u4"), ("leads", "u1", (parsing.reach // 8 + 1,))])


def _build_lookup_requests(
    parsing: PrefixFreeParsing, common: int, chunk: Chunk, counts: pa.Table
) -> pa.Table:
    lookup = _PhraseLookup(parsing, common, chunk, counts)
    return chunk.post.parcels(lookup.entries, lookup.buckets, chunk.number)


def _resolve_lookup_requests(
    parsing: PrefixFreeParsing, post: Post, bucket: int, mail: pa.Table
) -> pa.Table:
    entries, senders = unpack_messages(mail, parsing.entry)
    repeated = parsing.repeated(entries)
    has_repeat = repeated.any(axis=1)
    responses = np.empty(np.count_nonzero(has_repeat), _response_dtype(parsing))
    responses["number"], responses["leads"] = entries["number"][
        has_repeat
    ], np.packbits(repeated[has_repeat], axis=1)
    return post.parcels(responses, senders[has_repeat], bucket)


def _remove_duplicate_spans(
    parsing: PrefixFreeParsing, common: int, chunk: Chunk, mail: pa.Table
) -> pa.Table:
    lookup = _PhraseLookup(
        parsing, common, chunk, mail.filter(pc.invert(mail["is_answer"]))
    )
    responses, _ = unpack_messages(
        mail.filter(mail["is_answer"]), _response_dtype(parsing)
    )
    run_bounds = np.flatnonzero(np.diff(lookup.repeated_starts(responses))) + 1
    text_bounds = lookup.parse.bounds
    runs_by_text = np.split(
        run_bounds.reshape(-1, 2), np.searchsorted(run_bounds[::2], text_bounds[1:-1])
    )
    removed_spans, cleaned_texts = [], []
    for text, text_start, runs in zip(chunk.texts, text_bounds, runs_by_text):
        spans = []
        for start, run_end in (runs - text_start).tolist():
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, run_end - 1 + parsing.depth))
        offsets = [0, *(offset for span in spans for offset in span), len(text)]
        removed_spans.append(spans)
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_bytes": np.diff(text_bounds),
            "removed": pa.array(
                removed_spans,
                pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            ),
            "kept": pa.array(cleaned_texts, pa.binary()),
        }
    )


def remove_repeated_strings(
    documents: DataFrame,
    length: int = 50,
    common_trigger_threshold: int = COMMON_TRIGGER_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns each document's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (UTF-8 byte offsets, end exclusive)
    and the ``kept`` bytes, which may begin or end mid-character. Substrings are matched against the original input and
    never cross document boundaries; repeats within a single document are kept. The last three parameters only control
    how the work is distributed and do not affect the result.

    Null, empty and short texts are left unchanged, and long texts are never truncated. Rows are first deduplicated with
    ``deduplicate_by_id``, so a duplicate row does not cause its own text to be removed.
    """
    parsing = PrefixFreeParsing(length)
    chunks = DocumentChunks(
        deduplicate_by_id(select_id_and_text(documents)), chunk_bytes, fan_out
    )
    counts = chunks.count_keys(lambda chunk: _ParsedChunk(parsing, chunk).keys)
    requests = chunks.receive(
        counts,
        partial(_build_lookup_requests, parsing, common_trigger_threshold),
        MESSAGE_SCHEMA,
    )
    responses = chunks.post.answered(
        requests, partial(_resolve_lookup_requests, parsing, chunks.post)
    )
    messages = counts.withColumn("is_answer", F.lit(False)).union(
        responses.withColumn("is_answer", F.lit(True))
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return chunks.receive(
        messages,
        partial(_remove_duplicate_spans, parsing, common_trigger_threshold),
        schema,
    )
