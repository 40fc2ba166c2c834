"""Conversions between Arrow list columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_ragged_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a list column to row offsets and flattened values. Null lists are treated as empty."""
    lists = column.combine_chunks()
    return lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix. The column must be non-empty, with equal-length rows."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index in its group. ``group_ids`` must be non-negative and ascending."""
    return (
        np.arange(len(group_ids))
        - lengths_to_offsets(np.bincount(group_ids))[group_ids]
    )
