"""Helpers shared by the text operators: bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once by a Python worker; lists of words take about ten
# times the memory of the text they come from.
SLICE_BYTES = 4 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the text of ``column`` passes ``max_bytes``.

    A row is never split, so one very long text makes a slice of its own."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            parts = np.cumsum(sizes, dtype=np.int64) // max_bytes
            cuts = (np.flatnonzero(np.diff(parts)) + 1).tolist()
            for a, b in pairwise([0, *cuts, batch.num_rows]):
                yield batch.slice(a, b - a)


def column_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts of a column as UTF-8 bytes, nulls as empty."""
    values = pc.fill_null(batch.column(column), "")
    return values.cast(pa.binary()).to_pylist()


def column_texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, nulls as empty."""
    return pc.fill_null(batch.column(column), "").to_pylist()
