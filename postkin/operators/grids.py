"""Grids: small score matrices of left rows against right rows, each stored as a single DataFrame row.

One row per pair duplicates both payloads, and Spark spends far longer serializing and writing them than
computing the score. A grid stores its `lefts` and `rights` once. Its `scores` are fixed-point integers
(millionths) in row-major order, with `width` values per left row and null where two rows do not form a pair.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postkin.functions.matrices import SCORE_DECIMALS

# Maximum number of rows on each side of a grid.
GRID_SIDE = 128

_SCALE = 10**SCORE_DECIMALS
_OUTPUT_SCORES = 65_536

# (left row indices, right row indices, score matrix). A cell is a pair only if left index < right index.
Grid = tuple[np.ndarray, np.ndarray, np.ndarray]


def grid_schema(payload_type: str) -> str:
    """Return the DDL schema for grids whose rows have the struct type `payload_type`."""
    return f"lefts array<{payload_type}>, rights array<{payload_type}>, width int, scores array<int>"


def pack_grids(
    grids: Iterable[Grid], payloads: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Pack grids and their row payloads into Arrow batches of similar size, regardless of grid size."""
    records = payloads.to_struct_array()
    buffered_grids = []
    n_scores = 0
    for grid in grids:
        buffered_grids.append(grid)
        n_scores += grid[2].size
        if n_scores >= _OUTPUT_SCORES:
            yield _build_grid_batch(buffered_grids, records)
            buffered_grids, n_scores = [], 0
    if buffered_grids:
        yield _build_grid_batch(buffered_grids, records)


def unpack_grids(grids: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode grids into one row per pair, with `left` and `right` structs, `score` and the grid's `extra_cols`."""
    cells = grids.selectExpr(
        "lefts", "rights", "width", *extra_cols, "posexplode(scores) AS (place, scaled)"
    )
    return cells.filter("scaled IS NOT NULL").selectExpr(
        "lefts[int(place div width)] AS left",
        "rights[place % width] AS right",
        f"scaled / {_SCALE}D AS score",
        *extra_cols,
    )


def _build_grid_batch(grids: Sequence[Grid], records: pa.StructArray) -> pa.RecordBatch:
    left_indices, right_indices, scores = zip(*grids)
    null_mask = np.concatenate(
        list(map(np.greater_equal.outer, left_indices, right_indices)), axis=None
    )
    scaled_scores = pa.array(
        np.rint(np.concatenate(scores, axis=None) * _SCALE), mask=null_mask
    ).cast(pa.int32())
    return pa.record_batch(
        {
            "lefts": _to_list_array(
                left_indices, records.take(np.concatenate(left_indices))
            ),
            "rights": _to_list_array(
                right_indices, records.take(np.concatenate(right_indices))
            ),
            "width": pa.array(map(len, right_indices), pa.int32()),
            "scores": _to_list_array(scores, scaled_scores),
        }
    )


def _to_list_array(chunks: Sequence[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *(chunk.size for chunk in chunks)], dtype=np.int32), values
    )
