"""Executor-side conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D array, preserving order."""
    return np.asarray(pc.list_flatten(lists))


def parent_indices(lists: ArrowColumn) -> np.ndarray:
    """Return the source row index of each element of `flatten_lists(lists)`."""
    return np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1 if len(lists) else 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is missing or null."""
    return np.asarray(
        pc.index_in(values, value_set=value_set, skip_nulls=True).fill_null(-1)
    )


def top_k_per_row(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and 1-based ranks of each row's top `k` scores.

    Ties are broken by lowest column index. Scores of negative infinity are never selected.
    """
    cutoff = np.full((len(scores), 1), np.finfo(scores.dtype).min)
    if scores.shape[1] > k:
        cutoff = np.maximum(cutoff, np.partition(scores, -k, axis=1)[:, [-k]])
    rows, columns = np.nonzero(scores >= cutoff)
    columns = columns[np.lexsort((-scores[rows, columns], rows))]
    ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
    is_top_k = ranks <= k
    return rows[is_top_k], columns[is_top_k], ranks[is_top_k].astype(np.int32)
