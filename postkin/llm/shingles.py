"""Word shingle sets stored as sorted 64-bit hashes, with sampling and comparison helpers for similarity joins."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from postkin.llm.buffers import (
    GOLDEN_RATIO_64,
    Texts,
    counts_to_offsets,
    run_start_mask,
    mix64,
    counts_to_group_ids,
    ranges,
)

SKETCH_BINS = 128

# The top bits of a hash give its position on a hash ring of this size.
_HASH_RING_BITS = 40
_HASH_RING_SIZE = 1 << _HASH_RING_BITS

# Number of set elements per matrix multiplication when computing intersection sizes.
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class Sets:
    """Sorted integer sets stored in one flat array. Set `i` is `values[bounds[i] : bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, set_slice: slice) -> "Sets":
        bounds = self.bounds[set_slice.start : set_slice.stop + 1]
        return Sets(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between these sets and those in `other`."""
        counts = np.zeros((len(self.bounds) - 1, len(other.bounds) - 1), np.int64)
        if other is self:
            values, n_sets = np.unique(self.values, return_counts=True)
            shared_values = values[n_sets > 1]
        else:
            shared_values = np.intersect1d(self.values, other.values)
        for batch_start in range(0, len(shared_values), _COLUMNS_PER_BATCH):
            columns = shared_values[batch_start : batch_start + _COLUMNS_PER_BATCH]
            incidence = self._incidence(columns)
            counts += (
                incidence
                @ (incidence if other is self else other._incidence(columns)).T
            ).astype(np.int64)
        if other is self:
            np.fill_diagonal(counts, self.sizes())
        return counts

    def sample(
        self, set_indices: np.ndarray, paths: np.ndarray, expected_count: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Branch each path on about `expected_count` random elements of its set. Return parent indices and new paths.

        A path selects the elements in an arc of the hash ring starting at the path's own hash. Sets on the same
        path therefore all select a shared element if it falls within the shortest of their arcs.
        """
        sizes = self.sizes()[set_indices]
        arc_starts = (paths >> 64 - _HASH_RING_BITS).view(np.int64)
        arc_ends = arc_starts + (
            np.minimum(expected_count / np.maximum(sizes, 1), 1) * _HASH_RING_SIZE
        ).astype(np.int64)
        start_ranks = self._rank(set_indices, arc_starts)
        end_ranks = self._rank(set_indices, arc_ends % _HASH_RING_SIZE) + sizes * (
            arc_ends >= _HASH_RING_SIZE
        )
        parents = counts_to_group_ids(end_ranks - start_ranks)
        sampled_indices = (
            self.bounds[set_indices[parents]]
            + ranges(start_ranks, end_ranks - start_ranks) % sizes[parents]
        )
        return parents, mix64(
            paths[parents] * GOLDEN_RATIO_64 + self.values[sampled_indices]
        )

    def sketches(self) -> np.ndarray:
        """Compute one-permutation MinHash (Li et al., NeurIPS 2012): one byte per bin's minimum hash, or 0 if empty."""
        bin_indices = self._positions // (_HASH_RING_SIZE // SKETCH_BINS)
        min_indices = np.flatnonzero(run_start_mask(bin_indices))
        sketches = np.zeros((len(self.bounds) - 1, SKETCH_BINS), np.uint8)
        sketches.ravel()[bin_indices[min_indices]] = self.values[min_indices] % 255 + 1
        return sketches

    @cached_property
    def _positions(self) -> np.ndarray:
        """Each element's set index and ring position packed into one integer, in ascending order."""
        return counts_to_group_ids(self.sizes()) << _HASH_RING_BITS | (
            self.values >> 64 - _HASH_RING_BITS
        ).view(np.int64)

    @cached_property
    def _by_value(self) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.values)
        return self.values[order], counts_to_group_ids(self.sizes())[order]

    def _rank(self, set_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._positions, set_indices << _HASH_RING_BITS | positions)
            - self.bounds[set_indices]
        )

    def _incidence(self, columns: np.ndarray) -> np.ndarray:
        """Build a 0/1 incidence matrix with one row per set and one column per element of the sorted `columns`."""
        values, set_indices = self._by_value
        value_slice = slice(
            values.searchsorted(columns[0]), values.searchsorted(columns[-1], "right")
        )
        values = values[value_slice]
        set_indices = set_indices[value_slice]
        column_indices = columns.searchsorted(values)
        is_match = columns[column_indices] == values
        matrix = np.zeros((len(self.bounds) - 1, len(columns)), np.float32)
        matrix[set_indices[is_match], column_indices[is_match]] = 1
        return matrix


def build_shingle_sets(texts: Texts, n_words: int) -> Sets:
    """Build each text's set of `n_words`-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = texts.words()
    word_counts = words.counts()
    # Zero padding after each text stops shingles from crossing into the next text and completes short ones.
    text_offsets = counts_to_offsets(word_counts + n_words)
    hashes = np.zeros(text_offsets[-1], np.uint64)
    hashes[ranges(text_offsets[:-1], word_counts)] = texts.hashes(
        words.starts, words.ends
    )
    n_shingles = np.maximum(word_counts - n_words + 1, np.minimum(word_counts, 1))
    shingles = hashes[:-n_words]
    for offset in range(1, n_words):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[offset : offset - n_words]
    values = mix64(shingles[ranges(text_offsets[:-1], n_shingles)])
    text_indices = counts_to_group_ids(n_shingles)
    for start, end in pairwise(counts_to_offsets(n_shingles).tolist()):
        values[start:end].sort()
    distinct_mask = run_start_mask(values, text_indices)
    return Sets(
        values[distinct_mask],
        np.searchsorted(text_indices[distinct_mask], np.arange(len(texts) + 1)),
    )


def estimate_jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity for each pair of MinHash sketches."""
    n_both_empty = np.count_nonzero(left | right == 0, axis=1)
    return (np.count_nonzero(left == right, axis=1) - n_both_empty) / np.maximum(
        SKETCH_BINS - n_both_empty, 1
    )
