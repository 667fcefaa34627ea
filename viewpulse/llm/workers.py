"""Keep Python workers small between their tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Rows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(rows: Rows) -> Rows:
    """``rows``, a function for ``mapInArrow``, that returns Arrow's free memory to the system when its task ends.

    Spark keeps workers for later tasks, also more of them than run at once. Without this each would
    hold as much as its largest batches took.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from rows(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return run
