"""Tiled similarity join: score the vectors that share a bucket, in tiles of bounded size.

A row-level join would carry two vectors in every pair and send a hot bucket to a single task. Instead,
each bucket is split into blocks, and each pair of blocks to be compared forms a tile. Spark shuffles rows
to their tiles, which spreads a hot bucket across the cluster. A tile is scored with one matrix product,
and a selector chooses which scores the task emits. When a row is compared with very many blocks, as in a
cross join, both sides are stored once as `Blocks`, so rows are not replicated through the shuffle.

Inputs have an `embedding`, a `bucket` and any payload columns, which together uniquely identify a row
within its bucket. Inputs are read twice, so pass stored or checkpointed DataFrames. The result has the
two payloads as the structs `left` and `right`, and their `score`.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from postkin.functions.matrices import (
    SCORE_DECIMALS,
    round_scores,
    find_run_starts,
    squared_norms,
    to_matrix,
    unit_rows,
)
from postkin.operators.blocks import Blocks, partition_and_sort, unpack_block_pairs
from postkin.operators.grids import GRID_SIDE, Grid, grid_schema, pack_grids
from postkin.operators.tiling import BOTH_SIDES, RIGHT_SIDE, shuffle_to_tiles

# A full tile has 1024 x 1024 scores (8 MB) and costs about as much to score as to shuffle.
BLOCK_ROWS = 1024
# Grid scores are so cheap that replicating the vectors would dominate the cost of a smaller tile.
GRID_BLOCK_ROWS = 4096

_OUTPUT_BATCH_ROWS = 65_536
# Tiles with more scores than this are processed in strips of left rows.
_SCORES_PER_STRIP = BLOCK_ROWS**2
# Up to this many scores per row are cheaper to compute individually than as a matrix product with a block.
_SMALL_TILE_SCORES = 32


@dataclass(frozen=True)
class Tile:
    """The score matrix of two blocks, with negative infinity for excluded pairs."""

    scores: np.ndarray
    left: np.ndarray
    right: slice
    columns: Callable[[str], tuple[np.ndarray, np.ndarray]]

    def sides(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a payload column for both sides. Arrays become matrices; strings become order-preserving integers."""
        left, right = self.columns(name)
        return left[self.left], right[self.right]


# The row index, column index and score of each pair that a selector keeps.
ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]
Selector = Callable[[Tile], ScoredPairs]


@dataclass(frozen=True)
class Metric:
    """A similarity metric: `prepare` preprocesses each row once, then `score` compares all rows (higher is better)."""

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    prepare: Callable[[np.ndarray], np.ndarray] = unit_rows


cosine_metric = Metric(lambda left, right: left @ right.T)


def threshold_selector(min_score: float) -> Selector:
    """Build a selector that keeps every pair scoring at least `min_score`."""

    def select_by_threshold(tile: Tile) -> ScoredPairs:
        row_idx, col_idx = np.nonzero(tile.scores >= min_score)
        return row_idx, col_idx, tile.scores[row_idx, col_idx]

    return select_by_threshold


select_all_pairs = threshold_selector(np.finfo(np.float64).min)


def score_within(
    df: DataFrame,
    selector: Selector,
    *,
    also_with: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score each same-bucket pair in `df` once, and each row of `df` against its bucket's rows in `also_with`."""
    return _score_buckets(
        df, also_with, selector, cosine_metric, block_rows, left_with_left=True
    )


def score_in_grids(
    df: DataFrame,
    *,
    also_with: DataFrame | None = None,
    block_rows: int = GRID_BLOCK_ROWS,
) -> DataFrame:
    """Score the same pairs as `score_within` with `select_all_pairs`, and pack the result for `unpack_grids`."""
    tiled_df, payload_schema = _partition_by_tile(
        df, also_with, block_rows, left_with_left=True
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield from pack_grids(
                _iter_cosine_grids(batch), batch.select(payload_schema.names)
            )

    return tiled_df.mapInArrow(
        score_partition, grid_schema(payload_schema.simpleString())
    )


def score_between(
    left: DataFrame,
    right: DataFrame,
    selector: Selector,
    *,
    measure: Metric = cosine_metric,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score each left row against the right rows in its bucket."""
    return _score_buckets(
        left, right, selector, measure, block_rows, left_with_left=False
    )


def score_exhaustively(
    left: DataFrame,
    right: DataFrame,
    selector: Selector,
    *,
    measure: Metric = cosine_metric,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score each left row against all right rows; neither side has a `bucket`.

    If the left side fits in one block, it is broadcast and the right side is not shuffled. Otherwise both sides
    are packed into `Blocks`.
    """
    left, right = _align_columns(left, right), _align_columns(right, left)
    left_head = left.limit(block_rows + 1).toArrow()
    payload_schema = left.drop("embedding").schema
    if left_head.num_rows > block_rows:
        sides = partition_and_sort(
            left, payload_schema.names, to_all_cores=True
        ), partition_and_sort(right, payload_schema.names)
        return score_blocks(
            *(Blocks.of(side, payload_schema.names) for side in sides),
            selector,
            measure=measure,
        )

    left_broadcast = left.sparkSession.sparkContext.broadcast(
        left_head.combine_chunks()
    )
    n_left = left_head.num_rows

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left_batch,) = left_broadcast.value.to_batches()
            tiles = [
                (np.arange(n_left), slice(offset, offset + block_rows))
                for offset in range(0, batch.num_rows, block_rows)
            ]
            scored_pairs = _score_tiles(left_batch, batch, tiles, selector, measure)
            yield from _to_record_batches(
                scored_pairs,
                left_batch.select(payload_schema.names),
                batch.select(payload_schema.names),
            )

    return (
        right.select(left.columns)
        .filter(F.lit(n_left > 0))
        .mapInArrow(score_partition, _result_schema(payload_schema))
    )


def score_blocks(
    left: Blocks,
    right: Blocks,
    selector: Selector,
    *,
    key: str | None = None,
    measure: Metric = cosine_metric,
    keep: int | None = None,
) -> DataFrame:
    """Score each left row against all right rows, or only those whose `key` is in its `buckets`.

    Right rows with the same `key` must be contiguous. With `keep`, each block pair emits only the top `keep` pairs
    per left row, including ties. A left row is never paired with an `id` in its `barred` list.

    For dot-product metrics, left rows may have a `floor` column with the minimum score to emit. If only a few
    of a row's scores reach it, they are all selected without calling `selector`.
    """
    left_cols = left.payload.names
    right_cols = right.payload.names

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left_batch, right_batch in unpack_block_pairs(batches):
            full_tiles = [
                (np.arange(left_batch.num_rows), slice(0, right_batch.num_rows))
            ]
            tiles = (
                full_tiles
                if key is None
                else _iter_matching_tiles(left_batch["buckets"], right_batch[key])
            )
            scored_pairs = _score_tiles(
                left_batch, right_batch, tiles, selector, measure
            )
            if keep is not None:
                scored_pairs = [_top_k_pairs(scored_pairs, keep)]
            yield from _to_record_batches(
                scored_pairs,
                left_batch.select(left_cols),
                right_batch.select(right_cols),
            )

    return left.meet(right, key).mapInArrow(
        score_partition, _result_schema(left.payload, right.payload)
    )


def _iter_matching_tiles(
    buckets: pa.ListArray, keys: pa.Array
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each run of equal `keys`, yield the left rows whose `buckets` contain the key, and the run's slice."""
    probe_keys = buckets.flatten().to_numpy()
    order = np.argsort(probe_keys, kind="stable")
    row_idx = pc.list_parent_indices(buckets).to_numpy()[order]
    run_starts = find_run_starts(keys)
    lower_bounds, upper_bounds = (
        probe_keys[order].searchsorted(keys.to_numpy()[run_starts], side)
        for side in ("left", "right")
    )
    for start, end, low, high in zip(
        run_starts, [*run_starts[1:], len(keys)], lower_bounds, upper_bounds
    ):
        if low < high:
            yield row_idx[low:high], slice(start, end)


def _top_k_pairs(scored_pairs: Iterable[ScoredPairs], k: int) -> ScoredPairs:
    row_idx, col_idx, scores = map(np.concatenate, zip(*scored_pairs))
    order = np.lexsort((-scores, row_idx))
    counts = np.bincount(row_idx)
    cutoff_idx = np.cumsum(counts) - counts + np.minimum(counts, k) - 1
    top_idx = order[(scores >= scores[order[cutoff_idx[row_idx]]])[order]]
    return row_idx[top_idx], col_idx[top_idx], scores[top_idx]


def _align_columns(df: DataFrame, other: DataFrame) -> DataFrame:
    return df.unionByName(other.limit(0), allowMissingColumns=True)


def _result_schema(left: StructType, right: StructType | None = None) -> StructType:
    return (
        StructType()
        .add("left", left)
        .add("right", right or left)
        .add("score", DoubleType())
        .toNullable()
    )


def _score_buckets(
    left: DataFrame,
    right: DataFrame | None,
    selector: Selector,
    measure: Metric,
    block_rows: int,
    left_with_left: bool,
) -> DataFrame:
    tiled_df, payload_schema = _partition_by_tile(
        left, right, block_rows, left_with_left
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            payloads = batch.select(payload_schema.names)
            yield from _to_record_batches(
                _score_tiles(batch, batch, _iter_tile_rows(batch), selector, measure),
                payloads,
                payloads,
            )

    return tiled_df.mapInArrow(score_partition, _result_schema(payload_schema))


def _partition_by_tile(
    left: DataFrame, right: DataFrame | None, block_rows: int, left_with_left: bool
) -> tuple[DataFrame, StructType]:
    """Union both sides and shuffle the rows to their tiles. Return the result and the payload schema."""
    df = left.withColumn("_is_left", F.lit(True))
    if right is not None:
        df = df.unionByName(
            right.withColumn("_is_left", F.lit(False)), allowMissingColumns=True
        )
    payload_schema = df.drop("bucket", "embedding", "_is_left").schema
    return (
        shuffle_to_tiles(df, payload_schema.names, block_rows, left_with_left),
        payload_schema,
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        last_tile_start = find_run_starts(combined["bucket"], combined["_tile"])[-1]
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_tile_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield the left row indices and right slice of each tile. A block paired with itself is on both sides."""
    sides = batch["_side"].to_numpy()
    tile_starts = find_run_starts(batch["bucket"], batch["_tile"]).tolist()
    for start, end in zip(tile_starts, [*tile_starts[1:], batch.num_rows]):
        right_start = start + int(sides[start:end].searchsorted(RIGHT_SIDE))
        if sides[start] == BOTH_SIDES:
            yield np.arange(start, end), slice(start, end)
        elif start < right_start < end:
            yield np.arange(start, right_start), slice(right_start, end)


def _iter_cosine_grids(batch: pa.RecordBatch) -> Iterator[Grid]:
    """Yield score grids for all pairs in a batch's tiles. Each left strip uses only the right rows after its first row."""
    vectors = to_matrix(batch["embedding"], None)
    for left_idx, right_slice in _iter_tile_rows(batch):
        right_block = unit_rows(vectors[right_slice].astype(np.float64))
        for start in range(0, len(left_idx), GRID_SIDE):
            strip_idx = left_idx[start : start + GRID_SIDE]
            first_col = max(right_slice.start, strip_idx[0] + 1)
            col_idx = np.arange(first_col, right_slice.stop)
            scores = (
                unit_rows(vectors[strip_idx].astype(np.float64))
                @ right_block[first_col - right_slice.start :].T
            )
            for offset in range(0, len(col_idx), GRID_SIDE):
                yield strip_idx, col_idx[offset : offset + GRID_SIDE], scores[
                    :, offset : offset + GRID_SIDE
                ]


def _score_tiles(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    tiles: Iterable[tuple[np.ndarray, slice]],
    selector: Selector,
    measure: Metric,
) -> Iterator[ScoredPairs]:
    """Yield the selected pairs as row indices into the two batches. Only one tile at a time is held in float64."""
    left_vectors = to_matrix(left["embedding"], None)
    right_vectors = to_matrix(right["embedding"], None)
    min_scores = (
        left["floor"].fill_null(-np.inf).to_numpy()
        if "floor" in left.column_names
        else None
    )
    is_excluded = (
        _exclusion_mask(left["barred"], right["id"])
        if "barred" in left.column_names
        else None
    )

    @cache
    def get_column_values(name: str) -> tuple[np.ndarray, np.ndarray]:
        sides = [left] if left is right else [left, right]
        tables = [
            pa.table(
                {name: side[name] if name in side.column_names else pa.nulls(len(side))}
            )
            for side in sides
        ]
        values = _dense_rank(
            pa.concat_tables(tables, promote_options="permissive")[
                name
            ].combine_chunks()
        )
        return values[: left.num_rows], values[-right.num_rows :]

    for left_idx, right_slice in tiles:
        right_block = measure.prepare(right_vectors[right_slice].astype(np.float64))
        prefilter = None if min_scores is None else _Rough.of(right_block)
        strip_size = max(1, _SCORES_PER_STRIP // max(len(right_block), BLOCK_ROWS))
        for start in range(0, len(left_idx), strip_size):
            strip_idx = left_idx[start : start + strip_size]
            left_strip = measure.prepare(
                left_vectors[strip_idx].astype(np.float64, copy=False)
            )
            if min_scores is not None:
                hit_rows, hit_cols, has_many_hits = prefilter.reached_by(
                    left_strip, min_scores[strip_idx]
                )
                exact_scores = round_scores(
                    _paired_dot_products(left_strip, hit_rows, right_block, hit_cols)
                )
                keep_mask = exact_scores >= min_scores[strip_idx[hit_rows]]
                if is_excluded is not None:
                    keep_mask &= ~is_excluded[
                        strip_idx[hit_rows], hit_cols + right_slice.start
                    ]
                yield strip_idx[hit_rows[keep_mask]], hit_cols[
                    keep_mask
                ] + right_slice.start, exact_scores[keep_mask]
                if not has_many_hits.any():
                    continue
                strip_idx = strip_idx[has_many_hits]
                left_strip = left_strip[has_many_hits]
            scores = round_scores(measure.score(left_strip, right_block))
            if is_excluded is not None:
                scores[is_excluded[strip_idx, right_slice]] = -np.inf
            if left is right and left_idx[0] == right_slice.start:
                scores[np.tri(*scores.shape, start, dtype=bool)] = -np.inf
            selected_rows, selected_cols, selected_scores = selector(
                Tile(scores, strip_idx, right_slice, get_column_values)
            )
            keep_mask = (
                slice(None)
                if min_scores is None
                else selected_scores >= min_scores[strip_idx[selected_rows]]
            )
            yield strip_idx[selected_rows[keep_mask]], selected_cols[
                keep_mask
            ] + right_slice.start, selected_scores[keep_mask]


@dataclass(frozen=True)
class _Rough:
    """Float32 vectors for prefiltering, with a bound on the rounding error of their dot product with a unit vector."""

    vectors: np.ndarray
    error: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> "_Rough":
        max_norm = np.sqrt(squared_norms(vectors).max())
        return cls(
            vectors.astype(np.float32),
            (vectors.shape[1] + 2) * np.finfo(np.float32).eps * max_norm,
        )

    def reached_by(
        self, left: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of dot products that may reach `min_scores`. Rows with many hits are only flagged in a mask."""
        thresholds = (
            min_scores - self.error * np.sqrt(squared_norms(left)) - 10**-SCORE_DECIMALS
        )
        hits = np.flatnonzero(
            left.astype(np.float32) @ self.vectors.T
            >= thresholds.astype(np.float32)[:, None]
        )
        row_idx, col_idx = np.divmod(hits, len(self.vectors))
        has_many_hits = np.bincount(row_idx, minlength=len(left)) > _SMALL_TILE_SCORES
        keep_mask = ~has_many_hits[row_idx]
        return row_idx[keep_mask], col_idx[keep_mask], has_many_hits


def _exclusion_mask(exclusion_lists: pa.ListArray, ids: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking which `ids` appear in each exclusion list. `ids` must be unique."""
    positions = pc.index_in(exclusion_lists.flatten(), ids)
    mask = np.zeros((len(exclusion_lists), len(ids)), bool)
    mask[
        pc.list_parent_indices(exclusion_lists).filter(positions.is_valid()).to_numpy(),
        positions.drop_null().to_numpy(),
    ] = True
    return mask


def _paired_dot_products(
    left: np.ndarray, row_idx: np.ndarray, right: np.ndarray, col_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(row_idx))
    for start in range(0, len(row_idx), BLOCK_ROWS):
        batch_slice = slice(start, start + BLOCK_ROWS)
        products[batch_slice] = np.einsum(
            "ij,ij->i", left[row_idx[batch_slice]], right[col_idx[batch_slice]]
        )
    return products


def _dense_rank(values: pa.Array) -> np.ndarray:
    if pa.types.is_integer(values.type):
        return values.fill_null(0).to_numpy()
    if pa.types.is_list(values.type):
        return to_matrix(values, np.int64)
    return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)


def _to_record_batches(
    scored_pairs: Iterable[ScoredPairs], left: pa.RecordBatch, right: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Attach both payloads to the scored pairs and yield evenly sized batches, regardless of tile size."""
    left_structs, right_structs = (
        pa.StructArray.from_arrays(side.columns, side.column_names)
        for side in (left, right)
    )

    def flush(chunks: list[ScoredPairs]) -> Iterator[pa.RecordBatch]:
        row_idx, col_idx, scores = map(np.concatenate, zip(*chunks))
        for start in range(0, len(scores), _OUTPUT_BATCH_ROWS):
            batch_slice = slice(start, start + _OUTPUT_BATCH_ROWS)
            payloads = {
                "left": left_structs.take(row_idx[batch_slice]),
                "right": right_structs.take(col_idx[batch_slice]),
            }
            yield pa.record_batch({**payloads, "score": scores[batch_slice]})

    buffer, n_buffered = [], 0
    for chunk in scored_pairs:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _OUTPUT_BATCH_ROWS:
            yield from flush(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield from flush(buffer)
