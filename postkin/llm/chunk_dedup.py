"""Substring deduplication by content-defined chunking with a gear hash (Xia et al., USENIX ATC 2016).

A chunk boundary depends only on the preceding few dozen bytes. A passage is therefore split into the same
chunks wherever it occurs, and an insertion affects only nearby chunks. Chunks are compared by a 64-bit
digest, and the first occurrence is kept. The chunks at either end of a passage include surrounding text
and do not match, so matches are extended into them byte by byte.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postkin.llm.buffers import (
    GOLDEN_RATIO_64,
    Spans,
    Texts,
    split_ranges,
    mix64,
    iter_text_batches,
)
from postkin.llm.corpus import KEY_TYPE, select_keyed_texts
from postkin.llm.spans import SpanRemover, read_spans
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.joins import lookup_join

# One pseudo-random number per byte value. The hash has 16 bits, so a byte is shifted out after 16 more bytes.
GEAR = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(np.uint16)
GEAR_WINDOW = 16

# Shorter matches are common phrases rather than copied passages. No single chunk is this long.
MIN_PASSAGE_BYTES = 128

# Number of bytes compared past a match boundary in the first pass, and the growth factor for each later pass.
_FIRST_REACH, _REACH_GROWTH = 128, 256


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash `hash = (hash << 1) + GEAR[byte]` at every byte, vectorized as four doubling steps."""
    hashes, width = GEAR.take(data), 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


@dataclass(frozen=True)
class ContentDefinedChunker:
    """Splits text where the top `mask_bits` of the hash are zero, unless that also occurred in the last `min_bytes`.

    The rule depends only on content, not on the previous boundary, so two copies resynchronize right after an
    edit. Spans without a boundary are split every `max_bytes`. The defaults give chunks of about 42 bytes,
    so a 50-word passage contains several complete chunks.
    """

    mask_bits: int = 4
    min_bytes: int = 16
    max_bytes: int = 120

    def __post_init__(self) -> None:
        if not (0 < self.mask_bits <= GEAR_WINDOW <= self.min_bytes <= self.max_bytes):
            raise ValueError(
                f"expected 0 < mask_bits <= {GEAR_WINDOW} <= min_bytes <= max_bytes"
            )

    def chunks(self, texts: Texts) -> Spans:
        """Return chunk spans covering every text. Empty texts produce no chunks."""
        candidates = (
            np.flatnonzero(gear_hashes(texts.data) < 1 << GEAR_WINDOW - self.mask_bits)
            + 1
        )
        candidates = candidates[
            candidates - texts.bounds[np.searchsorted(texts.bounds, candidates) - 1]
            >= self.min_bytes
        ]
        boundaries = np.union1d(
            candidates[np.diff(candidates, prepend=0) >= self.min_bytes], texts.bounds
        )
        return texts.spans(
            *split_ranges(boundaries[:-1], boundaries[1:], self.max_bytes)[1:]
        )

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each chunk's position and digest, and whether it occurs earlier in the same text."""
        for batch, texts in iter_text_batches(batches):
            chunks = self.chunks(texts)
            text_indices = chunks.owners()
            digests = texts.hashes(chunks.starts, chunks.ends)
            seen_in_text = np.ones(len(text_indices), bool)
            seen_in_text[
                np.unique(
                    digests ^ mix64(text_indices.astype(np.uint64)), return_index=True
                )[1]
            ] = False
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "start": chunks.starts - texts.bounds[text_indices],
                    "length": chunks.ends - chunks.starts,
                    "n_bytes": np.diff(texts.bounds)[text_indices],
                    "digest": digests.view(np.int64),
                    "had_before": seen_in_text,
                }
            )


def find_duplicate_passages(
    docs: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    min_bytes: int = MIN_PASSAGE_BYTES,
    with_edges: bool = False,
) -> DataFrame:
    """Return the `spans` to remove for each `key`: runs of duplicate chunks at least `min_bytes` long.

    A chunk is a duplicate if it also occurs earlier in the same text, or in a document with a smaller `doc_id`.
    Null IDs sort last. Rows with the same ID are not deduplicated against each other. `n_shared` counts the
    bytes in such runs, including first occurrences. Texts with no shared bytes, such as empty ones, are omitted.

    If `with_edges` is set, each run is first extended at both ends while it matches the text around the first
    occurrence of its outermost chunk, so `min_bytes` applies to the full passage and not just its complete chunks.
    """
    schema = f"key {KEY_TYPE}, start bigint, length bigint, n_bytes bigint, digest bigint, had_before boolean"
    with Scratch(docs.sparkSession) as scratch:
        chunks = scratch.table(select_keyed_texts(docs).mapInArrow(chunker, schema))
        digest_stats = chunks.groupBy("digest").agg(
            F.count("*").alias("n"), F.min("key.doc_id").alias("first_id")
        )
        repeated_chunks = lookup_join(
            chunks, scratch.table(digest_stats.filter("n > 1").drop("n")), ["digest"]
        )
        is_duplicate = F.expr("had_before OR key.doc_id IS DISTINCT FROM first_id")
        matched_spans = repeated_chunks.withColumns(
            {"end": F.expr("start + length"), "is_known": is_duplicate}
        )
        if with_edges:
            matched_spans = _extend_chunk_matches(
                select_keyed_texts(docs), scratch.table(matched_spans), scratch
            )
        span_aggs = [
            _merge_spans(F.col("is_known"), min_bytes).alias("spans"),
            _merge_spans(F.lit(True), min_bytes).alias("shared"),
        ]
        n_shared_expr = "aggregate(shared, 0L, (total, run) -> total + run.end - run.start) AS n_shared"
        return stage_table(
            matched_spans.groupBy("key")
            .agg(*span_aggs)
            .selectExpr("key", "spans", n_shared_expr)
            .filter("n_shared > 0")
        )


def remove_duplicate_passages(
    docs: DataFrame,
    chunker: ContentDefinedChunker = ContentDefinedChunker(),
    min_bytes: int = MIN_PASSAGE_BYTES,
) -> DataFrame:
    """Keep only the first occurrence of each passage found by `find_duplicate_passages`. No rows are dropped."""
    return SpanRemover().apply(
        docs, find_duplicate_passages(docs, chunker, min_bytes, with_edges=True)
    )


def _extend_chunk_matches(
    texts: DataFrame, chunks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `key`, `start`, `end` and `is_known` for repeated chunks and the matching bytes adjacent to them."""
    matched_spans = chunks.select("key", "start", "end", "is_known")
    boundaries = scratch.table(_edges(chunks))
    offset, window_bytes = 0, _FIRST_REACH
    while not boundaries.isEmpty():
        limit_expr = f"least(room, {offset + window_bytes}L)"
        span_by_side = {
            side: _span_from_boundary(side, offset, limit_expr)
            for side in ("own", "origin")
        }
        spans_to_read = boundaries.select(
            F.explode(F.array(*span_by_side.values())).alias("span")
        ).distinct()
        keyed_spans = scratch.table(
            spans_to_read.select("span.*", F.xxhash64("span").alias("name"))
        )
        span_texts = scratch.table(read_spans(texts, keyed_spans, scratch))
        paired = boundaries
        for side, span in span_by_side.items():
            side_texts = span_texts.withColumnRenamed("text", f"{side}_text")
            paired = lookup_join(
                paired.withColumn("name", F.xxhash64(span)), side_texts, ["name"]
            )
        match_length = F.arrow_udf(_common_affix_lengths, "bigint")(
            "own_text", "origin_text", "step"
        )
        extended = scratch.table(
            paired.select(*boundaries.columns, (match_length + offset).alias("n"))
        )
        for side in span_by_side:
            extensions = extended.filter(F.col("n") > offset).select(
                _span_from_boundary(side, offset, "n").alias("span")
            )
            matched_spans = matched_spans.union(
                extensions.select("span.*", F.lit(side == "own"))
            )
        offset, window_bytes = offset + window_bytes, window_bytes * _REACH_GROWTH
        boundaries = extended.filter(f"n = {offset} AND n < room").drop("n")
    return matched_spans


def _edges(chunks: DataFrame) -> DataFrame:
    """Locate both boundaries of each duplicate run, in its text (`own`) and the chunk's first occurrence (`origin`).

    `step` points away from the run. `room` is the number of bytes until the next run or the end of either text.
    """
    # When rows tie on doc_id, each uses the chunk's first occurrence in its own text.
    same_text_key = "xxhash64(digest, key.text_id)"
    first_occurrences = chunks.filter("NOT is_known").withColumn(
        "source", F.expr(f"explode(array(digest, {same_text_key}))")
    )
    origins = first_occurrences.groupBy("source").agg(
        F.min(F.struct("key", "start", "end", "n_bytes")).alias("old")
    )
    join_key_expr = f"if(key.doc_id <=> first_id, {same_text_key}, digest) AS source"
    duplicates = (
        chunks.filter("is_known")
        .selectExpr("key", "start", "end", "n_bytes", join_key_expr)
        .distinct()
    )
    text_window = Window.partitionBy("key").orderBy("start")
    gaps = {
        "before": F.col("start") - F.lag("end", 1, 0).over(text_window),
        "after": F.coalesce(F.lead("start").over(text_window), "n_bytes")
        - F.col("end"),
    }
    boundary_chunks = lookup_join(
        duplicates.withColumns(gaps).filter("before > 0 OR after > 0"),
        origins,
        ["source"],
    )

    def build_boundary(position_col: str, step: int, max_extension_expr: str) -> Column:
        position_fields = f"struct(key, {position_col} AS place) AS own, struct(old.key AS key, old.{position_col} AS place) AS origin"
        return F.expr(
            f"struct({position_fields}, {step} AS step, {max_extension_expr} AS room)"
        )

    boundaries = F.array(
        build_boundary("start", -1, "least(before, old.start)"),
        build_boundary("end", 1, "least(after, old.n_bytes - old.end)"),
    )
    return boundary_chunks.select(F.inline(boundaries)).filter("room > 0")


def _span_from_boundary(side: str, offset: int, limit_expr: str) -> Column:
    """Build the span from `offset` to `limit_expr` bytes past a boundary, on the `own` or `origin` side."""
    endpoints = f"{side}.place + step * {offset}L, {side}.place + step * {limit_expr}"
    return F.expr(
        f"struct({side}.key AS key, least({endpoints}) AS start, greatest({endpoints}) AS end)"
    )


def _common_affix_lengths(own: pa.Array, origin: pa.Array, steps: pa.Array) -> pa.Array:
    """For each pair of equal-length strings, return the length of the common prefix (positive step) or suffix."""
    own, origin = Texts.of(own), Texts.of(origin)
    starts, ends = own.bounds[:-1], own.bounds[1:]
    mismatches = np.concatenate(
        [[-1], np.flatnonzero(own.data != origin.data), [len(own.data)]]
    )
    prefix_lengths = mismatches[mismatches.searchsorted(starts)] - starts
    suffix_lengths = ends - 1 - mismatches[mismatches.searchsorted(ends) - 1]
    return pa.array(
        np.minimum(
            np.where(steps.to_numpy() > 0, prefix_lengths, suffix_lengths),
            ends - starts,
        )
    )


def _merge_spans(condition: Column, min_bytes: int) -> Column:
    """Aggregate a text's possibly overlapping spans that satisfy `condition` into runs of at least `min_bytes`.

    Starts and ends are sorted independently, so there is a gap wherever a start exceeds the previous end.
    """
    spans = F.collect_set(F.when(condition, F.struct("start", "end")))
    starts = F.sort_array(spans["start"])
    ends = F.array_prepend(F.sort_array(spans["end"]), F.lit(-1).cast("long"))
    candidate_gaps = F.zip_with(
        ends,
        starts,
        lambda end, start: F.struct(end.alias("end"), start.alias("start")),
    )
    gaps = F.filter(
        candidate_gaps, lambda gap: gap["start"].isNull() | (gap["start"] > gap["end"])
    )
    run_starts = gaps["start"]
    run_ends = F.filter(gaps["end"], lambda end: end >= 0)
    runs = F.zip_with(
        run_starts,
        run_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(runs, lambda run: run["end"] - run["start"] >= min_bytes)
