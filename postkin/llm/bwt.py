"""Burrows-Wheeler transforms (BWTs) of string collections, merged by interleave refinement.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding each suffix. Symbols are
byte values plus one, which cannot overflow for UTF-8, and `END_MARKER`. Each string has its own end marker,
which sorts by string index and never matches another symbol.

Merging follows Holt and McMillan (Bioinformatics, 2014): after pass h the shards' rows are sorted by their
first h symbols, and adjacent rows first separated in pass h have a longest common prefix (LCP) of h - 1
symbols. As Egidi and Manzini (SPIRE, 2017) observe, most blocks of rows do not change in a pass, so each
pass only processes the rows whose block was split in the previous pass.
"""

from collections.abc import Sequence

import numpy as np

from postkin.llm.buffers import (
    LOW_BYTE_MASKS,
    Texts,
    counts_to_offsets,
    run_start_mask,
    eight_byte_windows,
    ranges,
)

END_MARKER = 0


def burrows_wheeler(strings: Texts) -> np.ndarray:
    """Compute the BWT of one shard."""
    symbols = np.insert(strings.data + 1, strings.bounds[1:], END_MARKER)
    return np.roll(symbols, 1)[_build_suffix_array(symbols)]


class BwtShards:
    """Concatenated BWT shards with global row indices. Requires only the transforms, not the original strings."""

    def __init__(self, transforms: Sequence[np.ndarray]):
        self.symbols = np.concatenate(transforms)
        offsets = counts_to_offsets([len(transform) for transform in transforms])
        symbol_order = np.concatenate(
            [
                np.argsort(shard, kind="stable") + offset
                for shard, offset in zip(transforms, offsets)
            ]
        )
        self.first_symbols = self.symbols[symbol_order]
        # LF mapping: the row, in the same shard, of the suffix that starts one symbol earlier.
        self.longer = np.empty(len(symbol_order), np.int32)
        self.longer[symbol_order] = np.arange(len(symbol_order))

    def interleave(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sorted by their first `depth` symbols, and each row's LCP with the previous row.

        LCP values are capped at `depth`. When `depth` is the length of the longest string, `symbols[rows]` is
        the merged BWT.
        """
        rows = np.argsort(self.first_symbols, kind="stable").astype(np.int32)
        is_boundary = run_start_mask(self.first_symbols[rows]) | (
            self.first_symbols[rows] == END_MARKER
        )
        lcp = np.where(is_boundary, 0, depth).astype(np.int32)
        # A block is a run of rows with equal prefixes so far. Its ID is its start position in the interleave.
        active_rows = rows
        block_ids = _run_starts(np.arange(len(rows), dtype=np.int32), is_boundary)
        block_id_by_row = np.empty_like(rows)
        block_id_by_row[active_rows] = block_ids
        for prefix_length in range(1, depth):
            symbols = self.symbols.take(active_rows)
            order = np.argsort(symbols, kind="stable")[
                np.count_nonzero(symbols == END_MARKER) :
            ]
            active_rows = self.longer.take(active_rows.take(order))
            target_block_ids = block_id_by_row.take(active_rows)
            is_block_start = run_start_mask(target_block_ids)
            is_split_point = run_start_mask(block_ids.take(order)) & ~is_block_start
            if not is_split_point.any():
                break
            bounds = np.append(np.flatnonzero(is_block_start), len(active_rows))
            has_split = np.logical_or.reduceat(is_split_point, bounds[:-1])
            starts = bounds[:-1][has_split]
            sizes = np.diff(bounds)[has_split]
            selected = ranges(starts, sizes)
            positions = ranges(target_block_ids[starts], sizes)
            active_rows = active_rows.take(selected)
            is_split_point = is_split_point.take(selected)
            block_ids = _run_starts(
                positions.astype(np.int32),
                is_split_point | is_block_start.take(selected),
            )
            (
                rows[positions],
                block_id_by_row[active_rows],
                lcp[positions[is_split_point]],
            ) = (active_rows, block_ids, prefix_length)
        return rows, lcp

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's global string index and suffix length.

        Traverses all strings backwards at once using the LF mapping.
        """
        string_id_by_row = np.empty_like(self.longer)
        suffix_length_by_row = np.empty_like(self.longer)
        rows = np.flatnonzero(self.first_symbols == END_MARKER)
        string_ids = np.arange(len(rows))
        suffix_length = 0
        while len(rows):
            string_id_by_row[rows], suffix_length_by_row[rows] = (
                string_ids,
                suffix_length,
            )
            has_more = self.symbols[rows] != END_MARKER
            rows = self.longer[rows[has_more]]
            string_ids = string_ids[has_more]
            suffix_length = suffix_length + 1
        return string_id_by_row, suffix_length_by_row


def find_repeated_windows(
    shards: BwtShards, weights: np.ndarray, window_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find substrings of `window_length` that occur at least twice, counting string `i` `weights[i]` times.

    Returns the string index, start and end of each run of consecutive repeated windows. The occurrences of a
    window form an interval of the interleave in which adjacent rows have an LCP of at least `window_length`.
    """
    rows, lcp = shards.interleave(window_length)
    string_id_by_row, suffix_length_by_row = shards.locate()
    string_ids = string_id_by_row.take(rows)
    suffix_lengths = suffix_length_by_row.take(rows)
    full_windows = np.flatnonzero(suffix_lengths >= window_length)
    string_ids = string_ids[full_windows]
    suffix_lengths = suffix_lengths[full_windows]
    interval_ids = np.cumsum(lcp[full_windows] < window_length)
    is_repeated = np.bincount(interval_ids, weights[string_ids])[interval_ids] > 1

    bounds = counts_to_offsets(np.bincount(string_id_by_row) - 1)
    is_window_start = np.zeros(bounds[-1], bool)
    is_window_start[
        bounds[string_ids[is_repeated] + 1] - suffix_lengths[is_repeated]
    ] = True
    runs = Texts(is_window_start, bounds).runs(is_window_start)
    run_string_ids = runs.owners()
    return (
        run_string_ids,
        runs.starts - bounds[run_string_ids],
        runs.ends - bounds[run_string_ids] + window_length - 1,
    )


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on a short prefix, then resolving ties with prefix doubling."""
    positions = np.arange(len(symbols))
    ends = np.flatnonzero(symbols == END_MARKER)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - positions
    position_bits = len(symbols).bit_length()
    depth = (64 - position_bits) // 8
    prefixes = (
        eight_byte_windows(np.pad(symbols, (0, 7)))
        & LOW_BYTE_MASKS[np.minimum(suffix_lengths, depth)]
    )
    packed = np.sort(prefixes.byteswap() | positions.view(np.uint64))
    suffix_array = (packed & (1 << position_bits) - 1).view(np.int64)
    is_boundary = run_start_mask(packed >> position_bits) | (
        suffix_lengths[suffix_array] < depth
    )
    suffixes = suffix_array
    rank = np.empty_like(suffix_array)
    while len(positions):
        rank[suffixes] = _run_starts(positions, is_boundary)
        tied = np.flatnonzero(~(is_boundary & np.append(is_boundary[1:], True)))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = rank[suffixes] << position_bits | rank[suffixes + depth]
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        is_boundary = run_start_mask(keys[key_order])
        depth = 2 * depth
        suffix_array[positions] = suffixes
    return suffix_array


def _run_starts(positions: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Map each position to the start position of its run."""
    start_indices = np.flatnonzero(is_run_start)
    return np.repeat(
        positions[start_indices], np.diff(start_indices, append=len(positions))
    )
