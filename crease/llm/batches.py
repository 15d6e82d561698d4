"""Slices of Arrow batches, so that a task holds a few megabytes of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def small_slices(batches: Iterable[pa.RecordBatch], text_col: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``size`` bytes of text or of one longer text."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(pc.binary_length(batch.column(text_col)).fill_null(0).to_numpy().astype(np.int64)) // size
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                yield batch.slice(low, high - low)
