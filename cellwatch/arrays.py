"""Vectorized conversions between Arrow nested lists and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equally shaped, possibly nested lists to a NumPy array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    shape = [len(column)]
    while pa.types.is_list(column.type):
        shape.append(len(column[0]))
        column = column.flatten()
    return column.to_numpy().reshape(shape)


def to_arrow(array: np.ndarray) -> pa.Array:
    """Convert an array to one nested list per entry of its first axis (inverse of ``to_numpy``)."""
    column = pa.array(array.ravel())
    for size in reversed(array.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, np.int32), column
        )
    return column
