"""Conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert an Arrow column to a NumPy array; null doubles become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(list_column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_vector(pc.list_flatten(list_column)).reshape(len(list_column), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def lookup_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return to_vector(pc.index_in(values, value_set=value_set).fill_null(-1))
