"""Limit the memory footprint of reused Python workers."""

import ctypes
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa


@contextmanager
def memory_returned() -> Iterator[None]:
    """Release the worker's unused memory to the OS before and after the `with` block.

    Arrow's memory pool and the C heap (used by NumPy and tokenizers) otherwise retain freed memory,
    so the peak usage of all earlier stages would add to the executor's footprint.
    """
    _release_unused()
    try:
        yield
    finally:
        _release_unused()


def _release_unused() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
