"""All-pairs comparison of the texts in a bucket, using bounded-size tiles and without emitting a row per pair.

Each bucket is partitioned into blocks, and each pair of blocks forms one tile. Two texts may share many buckets;
the pair is assigned to the first of them, so it is compared and counted only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import Texts, align_batches_to_groups
from postkin.llm.shingles import SKETCH_BINS, Sets, estimate_jaccard, build_shingle_sets
from postkin.operators.components import local_connected_components

TILE_KEYS = ("path", "low_block", "high_block")

# A tile holds two blocks and must fit in the memory of a single task.
_SHINGLES_PER_BLOCK = 1 << 19

# Skip the exact comparison if a pair's sketch estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_PAIRS_PER_BATCH = 1 << 13


def required_block_count(texts_per_block: int, condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by members matching `condition`, by text and shingle count."""
    n_texts = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    return F.least(
        F.ceil(F.greatest(n_texts / texts_per_block, n_shingles / _SHINGLES_PER_BLOCK)),
        n_texts,
    )


def assign_block(block_count_col: str) -> Column:
    """Hash each member to a block index, taking the number of blocks from `block_count_col`."""
    return F.pmod(F.xxhash64("path", "text_id"), block_count_col)


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that pairs its `block` with one of the bucket's first `n_partners` blocks."""
    paired = members.filter("n_partners > 0").selectExpr(
        "*", "explode(sequence(0, n_partners - 1)) AS other"
    )
    tiled = paired.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )
    return tiled.drop("other", "n_partners")


@dataclass(frozen=True)
class TileComparer:
    """Compares the texts in each tile in two steps: a sketch prefilter, then exact verification.

    Both steps take one row per text and tile, with `earlier` listing the text's preceding buckets.
    """

    threshold: float
    shingle_words: int

    def screen(self, tile_members: DataFrame) -> DataFrame:
        """Keep the rows whose `sketch` indicates a candidate match within their tile."""
        output_schema = tile_members.drop("sketch").schema
        return _partition_by_tile(tile_members).mapInArrow(self._screen, output_schema)

    def verify(self, tile_members: DataFrame) -> DataFrame:
        """Verify candidates by computing the exact Jaccard similarity of their `text`.

        Returns one row per tile and linked text, with its link counts and the smallest text in its
        connected component within the tile (`reaches`).
        """
        output_schema = (
            "text_id bigint, reaches bigint, linked_texts bigint, linked_rows bigint"
        )
        return _partition_by_tile(tile_members).mapInArrow(self._verify, output_schema)

    def _screen(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutoff = self.threshold - _STANDARD_ERRORS * np.sqrt(
            self.threshold * (1 - self.threshold) / SKETCH_BINS
        )
        for batch, bounds in align_batches_to_groups(batches, *TILE_KEYS):
            sketches = Texts.of(batch["sketch"]).data.reshape(-1, SKETCH_BINS)
            is_candidate = np.zeros(len(batch), bool)
            for left, right, is_unseen in _iter_unseen_pairs(batch, bounds):
                pairs = np.argwhere(is_unseen) + (left.start, right.start)
                for start in range(0, len(pairs), _PAIRS_PER_BATCH):
                    chunk = pairs[start : start + _PAIRS_PER_BATCH]
                    is_candidate[
                        chunk[
                            estimate_jaccard(
                                sketches[chunk[:, 0]], sketches[chunk[:, 1]]
                            )
                            >= cutoff
                        ]
                    ] = True
            yield batch.drop_columns("sketch").filter(is_candidate)

    def _verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in align_batches_to_groups(batches, *TILE_KEYS):
            n_rows = batch["n_rows"].to_numpy()
            roots, linked_texts, linked_rows = np.zeros((3, len(batch)), np.int64)
            for left, right, is_unseen in _iter_unseen_pairs(batch, bounds):
                is_linked = is_unseen & self._are_similar(batch["text"], left, right)
                for side, other_side, adjacency in (
                    (left, right, is_linked),
                    (right, left, is_linked.T),
                ):
                    linked_texts[side] += adjacency.sum(axis=1)
                    linked_rows[side] += adjacency @ n_rows[other_side]
                edges = (np.argwhere(is_linked) + (0, right.start - left.start)).T
                roots[left.start : right.stop] = (
                    left.start
                    + local_connected_components(edges, right.stop - left.start)
                )
            edge_cols = {
                "text_id": batch["text_id"],
                "reaches": batch["text_id"].take(roots),
            }
            count_cols = {"linked_texts": linked_texts, "linked_rows": linked_rows}
            yield pa.record_batch(edge_cols | count_cols).filter(linked_texts > 0)

    def _are_similar(self, texts: pa.Array, left: slice, right: slice) -> np.ndarray:
        left_sets = build_shingle_sets(Texts.of(texts[left]), self.shingle_words)
        right_sets = (
            left_sets
            if left == right
            else build_shingle_sets(Texts.of(texts[right]), self.shingle_words)
        )
        n_shared = left_sets.overlaps(right_sets)
        return (
            n_shared / (left_sets.sizes()[:, None] + right_sets.sizes() - n_shared)
            >= self.threshold
        )


def _partition_by_tile(tile_members: DataFrame) -> DataFrame:
    return tile_members.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "text_id"
    )


def _iter_unseen_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the row slices of each tile's two blocks and a mask of the pairs that share no earlier bucket."""
    earlier_buckets = Sets(
        batch["earlier"].values.to_numpy(), batch["earlier"].offsets.to_numpy()
    )
    blocks, low_blocks, high_blocks = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    for start, end in pairwise(bounds.tolist()):
        if low_blocks[start] == high_blocks[start]:
            left = right = slice(start, end)
            buckets = earlier_buckets[left]
            is_unseen = np.triu(buckets.overlaps(buckets) == 0, 1)
        else:
            boundary = start + int(blocks[start:end].searchsorted(high_blocks[start]))
            left = slice(start, boundary)
            right = slice(boundary, end)
            is_unseen = earlier_buckets[left].overlaps(earlier_buckets[right]) == 0
        if is_unseen.any():
            yield left, right, is_unseen
