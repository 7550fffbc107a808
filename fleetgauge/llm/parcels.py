"""Exchange fixed-width records between numbered groups, batched into messages of one shuffle row each.

In a direct all-to-all exchange, the row count would grow quadratically with the number of groups until each row held
a single record. Each group therefore sends at most ``fan_out`` messages. With more groups than that, records are
routed over multiple hops, each of which resolves one digit of the target id and rebatches the records. At the default
fan-out, two hops support 65,536 groups.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from fleetgauge.llm.arrays import (
    concat_arrays,
    find_run_starts,
    release_memory_and_return,
)

FAN_OUT = 256
GROUPS_PER_TASK = 2
MESSAGE_SCHEMA = "stop int, routes binary, payload binary"

# Run-length encoded routing metadata: one entry per run of records with the same target and sender.
_ROUTE_DTYPE = np.dtype([("target", "i4"), ("sender", "i4"), ("records", "i4")])


def _packed(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the records into batches at ``starts``, then transpose each batch into byte planes and compress it."""
    compress = zstandard.ZstdCompressor(level=1).compress
    raw = records.view(np.uint8).reshape(-1, records.itemsize)
    return pa.array(
        [compress(batch.T.tobytes()) for batch in np.split(raw, starts)[1:]],
        pa.binary(),
    )


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = (
        np.frombuffer(decompress(blob.as_py()), np.uint8).reshape(dtype.itemsize, -1)
        for blob in packed
    )
    return concat_arrays([plane.T.ravel() for plane in planes], np.uint8).view(dtype)


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in the messages and the sender of each record."""
    routes = _unpack_records(messages["routes"], _ROUTE_DTYPE)
    return _unpack_records(messages["payload"], dtype), np.repeat(
        routes["sender"], routes["records"]
    )


@dataclass(frozen=True)
class Post:
    """Multi-hop message router for groups numbered from 0 to ``groups - 1``."""

    groups: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError(f"fan_out must be at least 2, not {self.fan_out}")

    @property
    def hops(self) -> int:
        return next(hops for hops in count(1) if self.fan_out**hops >= self.groups)

    def parcels(
        self,
        records: np.ndarray,
        targets: np.ndarray,
        senders: np.ndarray | int,
        hop: int = 1,
    ) -> pa.Table:
        """Batch the records into one message per next-hop group.

        That group's id, ``stop``, takes its leading digits from the target and the rest from the sender.
        """
        base = next(base for base in count(1) if base**self.hops >= self.groups)
        stride = base ** (self.hops - hop)
        # Senders within a group share their unresolved low digits, so sorting by target also sorts by next hop.
        order = np.argsort(targets, kind="stable")
        targets = targets[order].astype(np.int32)
        senders = np.broadcast_to(np.int32(senders), order.shape)[order]
        starts = np.union1d(find_run_starts(targets), find_run_starts(senders))
        routes = np.empty(len(starts), _ROUTE_DTYPE)
        routes["target"], routes["sender"] = targets[starts], senders[starts]
        routes["records"] = np.diff(starts, append=len(order))
        next_hops = routes["target"] // stride * stride + routes["sender"] % stride
        batch_starts = find_run_starts(next_hops)
        payload = _packed(records[order], starts[batch_starts])
        return pa.table(
            {
                "stop": next_hops[batch_starts],
                "routes": _packed(routes, batch_starts),
                "payload": payload,
            }
        )

    def grouped(self, df: DataFrame, group_col: str = "stop") -> GroupedData:
        """Repartition and group by ``group_col``. More groups produce more tasks rather than larger ones."""
        num_partitions = max(
            math.ceil(self.groups / GROUPS_PER_TASK),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        return df.repartition(num_partitions, group_col).groupBy(group_col)

    def _repacked(self, hop: int, _group_id: int, messages: pa.Table) -> pa.Table:
        routes = _unpack_records(messages["routes"], _ROUTE_DTYPE)
        targets, senders = (
            np.repeat(routes[field], routes["records"])
            for field in ("target", "sender")
        )
        width = sum(
            map(zstandard.frame_content_size, messages["payload"].to_pylist())
        ) // len(targets)
        return self.parcels(
            _unpack_records(messages["payload"], np.dtype(f"V{width}")),
            targets,
            senders,
            hop,
        )

    def _at_stops(
        self, messages: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        return self.grouped(messages).applyInArrow(
            lambda key, table: release_memory_and_return(
                handler(key[0].as_py(), table)
            ),
            MESSAGE_SCHEMA,
        )

    def forwarded(self, messages: DataFrame) -> DataFrame:
        """Route new messages through all hops but the last, so that ``stop`` holds their target group."""
        for hop in range(2, self.hops + 1):
            messages = self._at_stops(messages, partial(self._repacked, hop))
        return messages

    def answered(
        self, messages: DataFrame, handler: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Deliver new messages, call ``handler`` on all messages of each target group, and route the responses."""
        return self.forwarded(self._at_stops(self.forwarded(messages), handler))
