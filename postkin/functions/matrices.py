"""Executor-side helpers for processing Arrow vector columns as NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORE_DECIMALS = 6

# 3 MB per slice for 384-dimensional float64 vectors.
SLICE_ROWS = 1024


def slice_batches[Rows: (pa.Array, pa.RecordBatch, np.ndarray)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Yield slices of at most `SLICE_ROWS` rows to limit peak memory, much of which idle Python workers retain."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch[start : start + SLICE_ROWS]


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix, one row per vector. `dtype=None` keeps the source dtype and avoids a copy."""
    if vectors.null_count or len(pc.list_value_length(vectors).unique()) > 1:
        raise ValueError("unusable vectors: some are null or differ in length")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one vector per row."""
    n_rows, dimension = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dimension, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.sqrt(squared_norms(matrix))
    return matrix / np.where(norms == 0, 1, norms)[:, None]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores in place to the stored precision and normalize -0.0 to 0.0."""
    np.round(scores, SCORE_DECIMALS, out=scores)
    scores += 0.0
    return scores


def find_run_starts(*columns: pa.Array) -> np.ndarray:
    """Return the row indices where any column changes value, including row 0. Columns must not contain nulls."""
    changed = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in columns
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(changed, axis=0)]))
