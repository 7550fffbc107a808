"""Corpus-wide counts for keys too numerous to store one per row, such as all shingles of all documents.

Documents are hash-partitioned by id into chunks of bounded size. Each chunk pre-aggregates its key counts and sends
them to buckets as fixed-width records packed into a few messages (see ``parcels``). Each bucket sums the counts and
replies to each chunk with the totals of keys that occur more than once. Even a hot key reaches its bucket only once
per chunk. Steps of the same query that revisit the chunks reuse a single shuffle of the texts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import release_memory_and_return
from fleetgauge.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, Post, unpack_messages

CHUNK_BYTES = 8 << 20

_KEY_COUNT_DTYPE = np.dtype([("fingerprint", "u4"), ("count", "u4")])
_MAX_COUNT = np.iinfo("u4").max


def _compact_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each key's bucket (high 32 bits) and fingerprint (low 32 bits). Keys that collide on both count as one."""
    return ((keys >> 32) % np.uint64(num_buckets)) << 32 | (
        keys & np.uint64(0xFFFFFFFF)
    )


def _build_key_count_records(
    fingerprints: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    records = np.empty(len(counts), _KEY_COUNT_DTYPE)
    records["fingerprint"], records["count"] = fingerprints, np.minimum(
        counts, _MAX_COUNT
    )
    return records


def _sum_bucket_counts(post: Post, bucket: int, mail: pa.Table) -> pa.Table:
    records, senders = unpack_messages(mail, _KEY_COUNT_DTYPE)
    _, key_indices = np.unique(records["fingerprint"], return_inverse=True)
    totals = np.bincount(key_indices, records["count"])[key_indices]
    is_repeated = totals > 1
    return post.parcels(
        _build_key_count_records(
            records["fingerprint"][is_repeated], totals[is_repeated]
        ),
        senders[is_repeated],
        bucket,
    )


@dataclass(frozen=True)
class Chunk:
    """A task-local view of the documents in chunk ``number``, sorted by id."""

    number: int
    post: Post
    doc_ids: np.ndarray
    texts: list[bytes]

    @classmethod
    def of(cls, key: tuple, post: Post, rows: pa.Table) -> "Chunk":
        sorted_rows = rows.sort_by("doc_id")
        return cls(
            key[0].as_py(),
            post,
            sorted_rows["doc_id"].to_numpy(),
            sorted_rows["text"].to_pylist(),
        )

    def totals(self, keys: np.ndarray, mail: pa.Table) -> np.ndarray:
        """Look up each key's corpus-wide count in the ``count_keys`` replies. Counts are consistent across chunks.

        Keys are never undercounted. About one in 4,000 is overcounted because its compacted key collides with another.
        """
        records, buckets = unpack_messages(mail, _KEY_COUNT_DTYPE)
        repeated_keys = buckets.astype(np.uint64) << 32 | records["fingerprint"]
        indices = pc.index_in(
            _compact_keys(keys, self.post.groups), value_set=pa.array(repeated_keys)
        ).fill_null(len(repeated_keys))
        return np.append(records["count"], np.uint32(1))[indices.to_numpy()]


class DocumentChunks:
    """Documents with unique ids, hash-partitioned into chunks of about ``chunk_bytes`` of text."""

    def __init__(
        self,
        documents: DataFrame,
        chunk_bytes: int = CHUNK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> None:
        total_bytes = documents.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
        num_chunks = max(
            math.ceil(total_bytes / chunk_bytes),
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        self.post = Post(num_chunks, fan_out)
        chunk_id = (
            F.pmod(F.xxhash64("doc_id"), F.lit(num_chunks)).cast("int").alias("chunk")
        )
        self._groups = self.post.grouped(
            documents.select(chunk_id, "doc_id", F.col("text").cast("binary")), "chunk"
        )

    def count_keys(self, extract_keys: Callable[[Chunk], np.ndarray]) -> DataFrame:
        """Count uniformly distributed 64-bit keys across all chunks and return the messages for ``Chunk.totals``."""
        router = self.post

        def count_chunk_keys(key: tuple, rows: pa.Table) -> pa.Table:
            chunk = Chunk.of(key, router, rows)
            keys, counts = np.unique(
                _compact_keys(extract_keys(chunk), router.groups), return_counts=True
            )
            return router.parcels(
                _build_key_count_records(keys.astype(np.uint32), counts),
                keys >> 32,
                chunk.number,
            )

        partial_counts = self._groups.applyInArrow(
            lambda key, rows: release_memory_and_return(count_chunk_keys(key, rows)),
            MESSAGE_SCHEMA,
        )
        return router.answered(partial_counts, partial(_sum_bucket_counts, router))

    def receive(
        self,
        mail: DataFrame,
        handler: Callable[[Chunk, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``handler`` on each non-empty chunk with the forwarded messages addressed to it."""
        router = self.post
        cogrouped = self._groups.cogroup(router.grouped(mail))
        return cogrouped.applyInArrow(
            lambda key, rows, messages: release_memory_and_return(
                handler(Chunk.of(key, router, rows), messages)
            ),
            schema,
        )
