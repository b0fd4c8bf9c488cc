"""Memory of Python workers, which outlive the tasks that they run."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release() -> None:
    """Return freed memory to the system: Arrow's, and what the C library keeps
    for numpy and others (glibc only; elsewhere it stays)."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def gives_back(step: Step) -> Step:
    """A step for ``mapInArrow`` that ends by returning freed memory, which an
    idle worker would otherwise keep while others need it."""
    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        release()

    return run
