"""Small NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import platform
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to distribute unsigned 64-bit integers uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(words: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per n-gram of ``width`` hashed words, in text order."""
    num_ngrams = max(len(words) - width + 1, 0)
    hashes = words[:num_ngrams]
    for offset in range(1, width):
        hashes = mix_hashes(hashes) + words[offset : offset + num_ngrams]
    return hashes


def concat_arrays(arrays: Sequence[np.ndarray], dtype: type = np.uint64) -> np.ndarray:
    """Concatenate zero or more arrays."""
    return np.concatenate([np.empty(0, dtype), *arrays])


def to_hash_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert hash arrays to an Arrow column matching Spark's ``array<long>`` type."""
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32),
        concat_arrays(rows).view(np.int64),
    )


def from_hash_list_array(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert an Arrow column back to hash arrays. Inverse of ``to_hash_list_array``."""
    return [row.view(np.uint64) for row in lists.to_numpy(zero_copy_only=False)]


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])[
            : len(sorted_values)
        ]
    )


def release_memory() -> None:
    """Return unused memory to the OS. Workers outlive their tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    # NumPy and Python allocate from the C heap, which the Arrow call does not trim.
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def release_memory_and_return(result: pa.Table) -> pa.Table:
    """Release unused memory after a memory-intensive step and return its result."""
    release_memory()
    return result
