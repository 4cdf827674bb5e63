"""Vectors of many rows at once, as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_ROWS = 8192


def matrices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a list column as matrices of doubles, each with its row numbers: one matrix
    for every length, at most `SLICE_ROWS` rows long. Vectors that are null, empty or hold a null
    or non-finite component are left out."""
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.asarray(column.offsets)
    lengths = np.where(np.asarray(column.is_valid()), np.diff(starts), 0)
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        for first in range(0, len(own), SLICE_ROWS):
            rows = own[first:first + SLICE_ROWS]
            matrix = values[starts[rows][:, None] + np.arange(length)]
            whole = np.isfinite(matrix).all(axis=1)
            if whole.any():
                yield rows[whole], matrix[whole]
