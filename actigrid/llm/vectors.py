"""Helpers for validating vector columns and converting them between Arrow and NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, lit

from actigrid.functions.numeric import is_finite

# Maximum number of elements per working matrix in a task.
BLOCK_VALUES = 1 << 19


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite elements."""
    return coalesce(forall(vector, is_finite), lit(False))


def as_matrix(vectors: pa.Array, dim: int, dtype: type = np.float64) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dim`` columns."""
    if not dim:
        return np.zeros((len(vectors), 0), dtype)
    lengths = pc.list_value_length(vectors).to_numpy()
    if (lengths > dim).any():
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_blocks(n_rows: int, values_per_row: int) -> Iterator[slice]:
    """Yield row slices of at most ``BLOCK_VALUES`` elements, with a minimum of one row each."""
    block_size = max(BLOCK_VALUES // max(values_per_row, 1), 1)
    return (slice(start, start + block_size) for start in range(0, n_rows, block_size))
