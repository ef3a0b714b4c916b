"""Mixture-controlled sequence packing with deficit round-robin (Shreedhar and Varghese, SIGCOMM 1995).

Each source is a token queue holding its documents in shuffled order. In every round, each source is credited
its share of a window and emits as many whole packets as its credit covers. Unused credit (the deficit)
carries over to the next round. The emitted tokens form a single stream that is split into windows,
so every window matches the target proportions to within a few packets, errors do not accumulate, and only
the last window needs padding.

A queue stays non-empty until it is exhausted, so the scheduler state can be computed from the round number.
Tasks therefore run independently, each starting from exactly the deficits a sequential run would have reached.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import (
    Texts,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    row_slices,
    find_run_offsets,
)
from postkin.llm.corpus import KEY_TYPE, document_key, sum_by_source, clean_text
from postkin.llm.prefix_sums import with_exclusive_prefix_sum
from postkin.llm.staging import Scratch, stage_table
from postkin.llm.tokens import TextEncoder
from postkin.operators.groups import collect_ordered_list

WINDOW_TOKENS = 1024
PACKET_TOKENS = 16

# Credit is fixed-point, in units of 1/65,536 of a token, which is exact for up to 10**14 tokens.
_CREDIT_PER_TOKEN = 1 << 16

_PIECE_SCHEMA = (
    "doc_id bigint, copy bigint, source string, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


class RoundRobinScheduler:
    """Schedules queues whose token counts are given by `supply`. An exhausted queue's share goes to the others."""

    def __init__(
        self, supply: Sequence[int], weights: Sequence[float], window: int, packet: int
    ):
        self.supply = np.array(supply, np.int64)
        self.window = window
        self.packet = packet
        shares = np.array(weights, float) / sum(weights)
        self.quanta = np.maximum(
            np.rint(shares * window * _CREDIT_PER_TOKEN), 1
        ).astype(np.int64)
        self.last_rounds = self.round_of(
            np.arange(len(supply)), (self.supply - 1) // packet
        )

    def round_of(self, sources: np.ndarray, packet_indices: np.ndarray) -> np.ndarray:
        """Return the 1-based round in which each source's credit first covers the given packet."""
        return -(
            -(packet_indices + 1)
            * self.packet
            * _CREDIT_PER_TOKEN
            // self.quanta[sources]
        )

    def sent(self, source: int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a source has emitted after `rounds` rounds: its total credit minus its deficit."""
        credit = np.minimum(rounds, self.last_rounds[source]) * self.quanta[source]
        return np.minimum(
            credit // (self.packet * _CREDIT_PER_TOKEN) * self.packet,
            self.supply[source],
        )

    def sent_by_others(self, sources: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by all other sources before each source's turn in the given round."""
        total = np.zeros(len(sources), np.int64)
        for other_source in range(len(self.supply)):
            total += self.sent(other_source, rounds - (other_source > sources)) * (
                other_source != sources
            )
        return total

    def place(
        self, sources: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue ranges into pieces. Return each piece's range index, queue offset, stream offset and length."""
        range_indices, packet_starts, packet_ends = _split_at_multiples(
            starts, ends, self.packet
        )
        rounds = self.round_of(sources[range_indices], packet_starts // self.packet)
        turn_offsets = find_run_offsets(range_indices, rounds)
        shifts = self.sent_by_others(
            sources[range_indices[turn_offsets[:-1]]], rounds[turn_offsets[:-1]]
        )
        run_offsets = find_run_offsets(range_indices[turn_offsets[:-1]], shifts)
        first_packets = turn_offsets[run_offsets[:-1]]
        last_packets = turn_offsets[run_offsets[1:]] - 1
        shifts = shifts[run_offsets[:-1]]
        run_indices, stream_starts, stream_ends = _split_at_multiples(
            packet_starts[first_packets] + shifts,
            packet_ends[last_packets] + shifts,
            self.window,
        )
        return (
            range_indices[first_packets][run_indices],
            stream_starts - shifts[run_indices],
            stream_starts,
            stream_ends - stream_starts,
        )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    weights: Mapping[str | None, float] | None = None,
    window: int = WINDOW_TOKENS,
    packet: int = PACKET_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack all tokens of a corpus into sequences of `window` tokens. Return one row per document piece.

    A piece covers `length` tokens from `start` in its document, is placed at `offset` in `sequence_id`, and stores
    its `ids` as little-endian uint32 values. An empty text has a single id, the encoder's end-of-text token. Rows
    with a duplicate or null `doc_id` are all packed separately and are numbered from 0 in `copy`.

    `weights` must have a positive weight for every source, including null; it defaults to the source sizes.
    A larger `packet` gives longer pieces but lets individual windows deviate more from the target proportions.
    """
    if window < 1 or packet < 1:
        raise ValueError("windows and packets need at least one token")
    texts_df = docs.select(
        document_key(docs).alias("key"),
        F.col("source").cast("string"),
        clean_text().alias("text"),
    )
    encoded_df = texts_df.mapInArrow(
        encoder, f"key {KEY_TYPE}, source string, doc_tokens bigint, ids binary"
    )
    tokens_df = stage_table(
        encoded_df.withColumn("row_no", F.monotonically_increasing_id())
    )

    token_counts = sum_by_source(tokens_df, "doc_tokens")
    source_weights = [
        (token_counts if weights is None else weights).get(source, 0)
        for source in token_counts
    ]
    if any(weight <= 0 for weight in source_weights):
        raise ValueError(
            "every source needs a positive weight; filter the others out first"
        )
    schedule = RoundRobinScheduler(
        list(token_counts.values()), source_weights, window, packet
    )

    queued_df = tokens_df.join(_compute_queue_offsets(tokens_df, seed), "row_no")
    projected_df = queued_df.select(
        "key.doc_id", "copy", "source", "doc_tokens", "queue_start", "ids"
    )
    return projected_df.mapInArrow(
        partial(_split_into_pieces, schedule, list(token_counts), encoder.id_type),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per `sequence_id`, with padded `ids` and `piece_lengths` for attention masks."""
    agg_exprs = [
        collect_ordered_list("ids", "offset").alias("parts"),
        collect_ordered_list("length", "offset").alias("piece_lengths"),
    ]
    concatenated_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    padded_ids = F.rpad(
        concatenated_ids, F.lit(4 * window), F.lit(pad_id.to_bytes(4, "little"))
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(*agg_exprs)
        .select("sequence_id", padded_ids.alias("ids"), "piece_lengths")
    )


def _compute_queue_offsets(tokens_df: DataFrame, seed: int) -> DataFrame:
    """Compute each row's `copy` number and token offset in its source queue, without reading the token ids."""
    group_cols = [
        F.struct("key.doc_id").alias("same_id"),
        F.struct("source").alias("queue"),
    ]
    with Scratch(tokens_df.sparkSession) as scratch:
        metadata_df = tokens_df.select("row_no", "key", "doc_tokens", *group_cols)
        numbered_df = with_exclusive_prefix_sum(
            metadata_df,
            "same_id",
            ["key", "queue", "row_no"],
            F.lit(1),
            "copy",
            scratch,
        )
        sort_keys_df = scratch.table(
            numbered_df.withColumn("draw", F.xxhash64(F.lit(seed), "key", "copy"))
        )
        offsets_df = with_exclusive_prefix_sum(
            sort_keys_df,
            "queue",
            ["draw", "key", "copy"],
            F.col("doc_tokens"),
            "queue_start",
            scratch,
        )
        return stage_table(offsets_df.select("row_no", "copy", "queue_start"))


def _split_into_pieces(
    schedule: RoundRobinScheduler,
    sources: list[str | None],
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    source_to_index = {source: index for index, source in enumerate(sources)}
    for batch in (
        batch[row_slice] for batch in batches for row_slice in row_slices(batch["ids"])
    ):
        source_indices = np.array(
            [source_to_index[source] for source in batch["source"].to_pylist()]
        )
        doc_starts = batch["queue_start"].to_numpy()
        doc_indices, piece_starts, stream_starts, lengths = schedule.place(
            source_indices, doc_starts, doc_starts + batch["doc_tokens"].to_numpy()
        )
        ids = Texts.of(batch["ids"]).data.view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "copy", "source", "doc_tokens")
            }
            | {
                "start": piece_starts - doc_starts[doc_indices],
                "length": lengths,
                "sequence_id": stream_starts // schedule.window,
                "offset": stream_starts % schedule.window,
                "ids": Texts(
                    ids.view(np.uint8), 4 * counts_to_offsets(lengths)
                ).to_arrow(),
            }
        )


def _split_at_multiples(
    starts: np.ndarray, ends: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split non-empty ranges at every multiple of `step`. Return each part's range index, start and end."""
    n_parts = (ends - 1) // step - starts // step + 1
    range_indices = counts_to_group_ids(n_parts)
    aligned_starts = ranges(starts // step, n_parts) * step
    return (
        range_indices,
        np.maximum(aligned_starts, starts[range_indices]),
        np.minimum(aligned_starts + step, ends[range_indices]),
    )
