"""What a Python worker keeps from one task to the next.

Spark reuses its workers. A helper that took long to build is worth keeping for the next
task of a stage, but it must not take memory from the stages after it.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def kept(build: Callable, *args: Any) -> Any:
    """``build(*args)``, built once for tasks that follow each other. It replaces what was kept before."""
    key = (build.__qualname__, *args)
    if key not in _kept:
        release()
        _kept[key] = build(*args)
    return _kept[key]


def release() -> None:
    """Let go of what earlier stages have kept, and give unused memory back to the system.

    A worker that waits for its next task holds on to freed memory otherwise, while others need it.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # only some C libraries have it
    if trim:
        trim(0)


def released_after(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A function over the batches of a task that frees memory when the task ends."""
    def run(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            release()

    return run
