"""Memory of Python workers, which Spark keeps for later tasks.

An allocator holds on to freed memory, so idle workers of earlier steps would
take room from the step that runs.  These helpers hand it back to the system.
"""

from __future__ import annotations

import ctypes
from functools import wraps

import pyarrow as pa


def release() -> None:
    """Return freed memory to the system, as far as the allocators can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(run):
    """A function for ``mapInArrow`` that runs ``run`` and releases its memory when the task is done."""
    @wraps(run)
    def tidied(batches):
        try:
            yield from run(batches)
        finally:
            release()

    return tidied
