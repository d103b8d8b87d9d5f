"""Arrow batches in slices that a Python worker can hold with all it makes of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_portions(batch: pa.RecordBatch, column: str, size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about ``size`` bytes of text each; a longer text is a slice of its own."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        held = before[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(before, held + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop
