"""Compute one tile of the product of a sparse binary matrix and its transpose."""

from __future__ import annotations

import numpy as np

from cellwatch.llm.words import RaggedArray

# Approximate cost of enumerating one pair, relative to one cell of a dense multiplication.
_DENSE_SPEEDUP = 256
_PAIRS_PER_BATCH = 2**20
_COLUMNS_PER_BATCH = 2048


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    Only columns present on both sides are processed. Sparse columns are counted by enumerating
    their row pairs, and dense columns by batched matrix multiplication.
    """
    (left_keys, a), (right_keys, b) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    _, a_idx, b_idx = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    pair_counts = a.sizes[a_idx] * b.sizes[b_idx]
    counts = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts * _DENSE_SPEEDUP > counts.size

    sparse_cols = np.flatnonzero(~is_dense)
    boundaries = (
        np.flatnonzero(np.diff(pair_counts[sparse_cols].cumsum() // _PAIRS_PER_BATCH))
        + 1
    )
    for columns in np.split(sparse_cols, boundaries):
        x = a.take(a_idx[columns])
        y = b.take(b_idx[columns])
        right_rows = y.take(x.rows)
        flat_idx = (
            np.repeat(x.values, right_rows.sizes) * len(right) + right_rows.values
        )
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)

    dense_cols = np.flatnonzero(is_dense)
    for start in range(0, len(dense_cols), _COLUMNS_PER_BATCH):
        columns = dense_cols[start : start + _COLUMNS_PER_BATCH]
        x = a.take(a_idx[columns])
        y = b.take(b_idx[columns])
        counts += (_to_dense(x, len(left)).T @ _to_dense(y, len(right))).astype(
            np.int64
        )
    return counts


def _build_inverted_index(sets: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct values and the rows that contain each one."""
    order = np.argsort(sets.values)
    sorted_values = RaggedArray(sets.values[order], np.array([0, len(order)]))
    starts = np.flatnonzero(~sorted_values.repeats_previous())
    return sorted_values.values[starts], RaggedArray(
        sets.rows[order], np.append(starts, len(order))
    )


def _to_dense(matrix: RaggedArray, width: int) -> np.ndarray:
    dense = np.zeros((len(matrix), width), np.float32)
    dense[matrix.rows, matrix.values] = 1
    return dense
