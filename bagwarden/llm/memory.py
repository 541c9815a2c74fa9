"""Memory management for Python workers, which Spark reuses across tasks and which count toward executor memory."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release freed memory retained by the Arrow and libc allocators back to the OS.

    Neither allocator can reuse the other's memory, so a worker would otherwise grow to the sum of their peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
