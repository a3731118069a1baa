"""Tables that a Python worker keeps from task to task, and gives up for other work.

Spark hands idle workers to whatever comes next.  A table that one operator has built would stay in
memory beside the arrays of the others, once in every worker of a machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa

_forget: list[Callable[[], None]] = []


def kept_by_worker(make: Callable[..., Any]) -> Callable[..., Any]:
    """``make``, whose last result all tasks of a Python worker share until ``free_tables``."""
    kept = lru_cache(maxsize=1)(make)
    _forget.append(kept.cache_clear)
    return kept


def free_tables() -> None:
    """Give up the tables that earlier tasks left in this worker, and the memory that Arrow holds in reserve."""
    for forget in _forget:
        forget()
    pa.default_memory_pool().release_unused()


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, so that less of them is in memory twice."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
