import mmap
from pathlib import Path

import numpy as np

from fleetgauge.llm.arrays import release_memory


def resident_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_freed_numpy_memory_to_os():
    release_memory()
    # Small arrays are allocated on the C heap. The few still referenced fragment it and prevent automatic trimming.
    arrays = [np.ones(64 << 10, np.uint8) for _ in range(1600)]
    rss_before = resident_bytes()
    arrays = arrays[49::50]
    release_memory()
    assert rss_before - resident_bytes() > 80 << 20
