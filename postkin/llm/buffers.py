"""NumPy views of Arrow text columns for vectorized byte processing without creating Python strings."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Bytes of text per kernel call. Intermediate arrays are tens of times larger and mostly fit in the CPU caches.
BATCH_BYTES = 1 << 20

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Bitmasks for the lowest 0 to 8 bytes of a uint64.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return counts_to_group_ids(self.counts())


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one contiguous UTF-8 buffer. Text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted, non-empty byte ranges by text."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        return self.spans(
            np.flatnonzero(mask > continues_run[:-1]),
            np.flatnonzero(mask > continues_run[1:]) + 1,
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def lines(self) -> Spans:
        """Return the spans of non-empty lines, excluding line feeds."""
        return self.runs(self.data != ord("\n"))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges of up to 16 bytes (most words) use a two-load fast path."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        windows = eight_byte_windows(padded)
        lengths = ends - starts
        head = windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
        tail = windows[starts + 8] & LOW_BYTE_MASKS.take(lengths - 8, mode="clip")
        hashes = mix64(mix64(head) + tail * GOLDEN_RATIO_64 + lengths.astype(np.uint64))
        long_indices = np.flatnonzero(lengths > 16)
        view = memoryview(padded)
        long_ranges = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
        hashes[long_indices] = np.array(
            [xxh3_64_intdigest(view[start:end]) for start, end in long_ranges],
            np.uint64,
        )
        return hashes


def in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the characters `first` and `last`, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_byte_range(data, "\t", "\r")


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the sliding eight-byte windows as little-endian uint64 values."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand contiguous group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def split_ranges(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_length`. Return each chunk's source range index, start and end."""
    n_chunks = -((starts - ends) // max_length)
    range_ids = counts_to_group_ids(n_chunks)
    chunk_starts = starts[range_ids] + ranges(0, n_chunks) * max_length
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, ends[range_ids]),
    )


def row_slices(column: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return row slices of roughly `max_bytes` of text each. A single large text can exceed this target."""
    starts = counts_to_offsets(pc.binary_length(column).to_numpy())[:-1]
    return [
        slice(start, end)
        for start, end in pairwise(find_run_offsets(starts // max_bytes).tolist())
    ]


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield sub-batches of roughly `BATCH_BYTES` of text, each with a view of its `text` column."""
    for batch in batches:
        for row_slice in row_slices(batch["text"]):
            yield batch[row_slice], Texts.of(batch["text"][row_slice])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric `keys` so no group spans batches. Yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        pending = [rows[offsets[-1] :]]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])
