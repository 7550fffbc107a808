"""Resolve the live partitions of a stored table using only partition names and commit markers.

Each compaction starts a new *generation*. It writes the compacted days to partitions suffixed with its commit name,
then creates an empty commit marker with that name. The marker makes those partitions visible and supersedes all
earlier-generation partitions for the same days. Appends go to a partition of the current generation. Readers therefore
see either a day's old files or its new ones, never both, regardless of which application ran the compaction or where
it was interrupted. No files are deleted.

    2024-01-10                          appended before any compaction
    2024-01-10_g000001_by_3fa85f64      rewritten by the first compaction
    2024-01-10_g000001                  appended after the first compaction
"""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property

# Partition for rows with a null timestamp. It is never compacted.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_of(partition: str) -> str:
    return partition[:10]


def _parse_generation(name: str) -> int:
    return int(match[1]) if (match := re.search(r"g([0-9]+)", name)) else 0


def is_rewritten(partition: str) -> bool:
    return "_by_" in partition


@dataclass(frozen=True)
class PartitionListing:
    """A table's partition names (``names``) and sorted commit markers (``commits``)."""

    names: list[str]
    commits: list[str]

    @property
    def generation(self) -> int:
        return _parse_generation(self.commits[-1]) if self.commits else 0

    @property
    def suffix(self) -> str:
        """Return the partition name suffix for appends in the current generation."""
        return f"_g{self.generation:06}" if self.commits else ""

    def next_commit(self) -> str:
        """Generate the next commit name. It is unique per attempt, so files from an aborted compaction stay invisible."""
        return f"g{self.generation + 1:06}_by_{uuid.uuid4().hex[:8]}"

    @property
    def misses_a_commit(self) -> bool:
        """Return whether the partition names come from a stale catalog that is missing the latest compaction."""
        return bool(self.commits) and not any(
            name.endswith(self.commits[-1]) for name in self.names
        )

    @cached_property
    def live(self) -> list[str]:
        commits = set(self.commits)
        committed = [
            name
            for name in self.names
            if not is_rewritten(name) or name.partition("_")[2] in commits
        ]
        generation_by_day = {
            day_of(name): _parse_generation(name)
            for name in sorted(committed)
            if is_rewritten(name)
        }
        return [
            name
            for name in committed
            if _parse_generation(name) >= generation_by_day.get(day_of(name), 0)
        ]

    @property
    def superseded(self) -> list[str]:
        """Return permanently obsolete partitions, excluding the output of a compaction that may still be running."""
        live = set(self.live)
        return [
            name
            for name in self.names
            if name not in live and _parse_generation(name) <= self.generation
        ]
