"""Arrow batches in slices, so that a task's Python objects stay few however long the rows are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most`` bytes of text; a longer text has one to itself."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
