"""Gives memory back to the system when a Python worker has done its task.

Workers stay for later tasks, and what the C library keeps for them counts
against the executor although nothing uses it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def tidy(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A task that yields what ``task`` does and then frees unused memory."""
    @wraps(task)
    def run(*batches: Iterator) -> Iterator:
        yield from task(*batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
    return run
