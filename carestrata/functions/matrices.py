"""Conversion between Arrow list arrays and NumPy matrices, for code that runs on executors."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length, non-null lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
