"""Hands memory that a task has freed back to the system.

Spark keeps Python workers between tasks. By default their allocators keep what
earlier tasks used, which leaves less of an executor's memory to its JVM.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa

# Parameters of glibc's mallopt.
_TRIM_THRESHOLD, _MMAP_THRESHOLD, _ARENA_MAX = -1, -3, -8


def return_freed_memory() -> None:
    """Sets this process's allocators to keep little; without glibc, only Arrow's."""
    pa.set_memory_pool(pa.system_memory_pool())
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)
    if mallopt is not None:
        mallopt(_TRIM_THRESHOLD, 4_000_000)
        mallopt(_MMAP_THRESHOLD, 1_000_000)
        mallopt(_ARENA_MAX, 2)
