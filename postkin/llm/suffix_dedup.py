"""Exact substring deduplication by merging the Burrows-Wheeler transforms (BWTs) of corpus shards.

Merging the whole corpus at once would run as a single task, so the corpus is first split into independent
partitions such that identical windows always land in the same partition:

1. A window's anchor (minimizer) is the minimum hash of its substrings of a fixed shorter length (Schleimer
   et al., SIGMOD 2003). Identical windows have the same anchor. Consecutive windows that share an anchor
   form a passage.
2. Passages whose anchor occurs only once cannot contain a repeat and are filtered out. The rest are
   deduplicated by anchor and digest, keeping the occurrence count as a weight.
3. Passages are partitioned by anchor, and each partition is split into shards. One stage sorts each shard's
   suffixes to build its BWT. The next receives only the BWTs, merges them per partition, and finds the
   repeated windows from the common prefixes (`postkin.llm.bwt`).
4. Skewed anchors have too many distinct passages for one partition, e.g. a line shared by millions of
   documents. They are split by recursing on their passages with a longer anchor. The recursion ends at the
   latest when the anchor covers the whole window and so has a single passage. No matches are lost.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import (
    GOLDEN_RATIO_64,
    Texts,
    run_start_mask,
    split_ranges,
    eight_byte_windows,
    iter_text_batches,
)
from postkin.llm.bwt import BwtShards, burrows_wheeler, find_repeated_windows
from postkin.llm.corpus import select_keyed_texts
from postkin.llm.spans import SpanRemover, read_spans
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.joins import lookup_join

# Number of windows per anchor computation, sized so that their hashes fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class RepeatedSubstringFinder:
    """Finds every byte covered by a `length`-byte substring that occurs more than once in the corpus.

    All occurrences are reported, including the first, overlapping ones, and those within a single text or in
    duplicate rows. Matches never cross text boundaries, so texts shorter than `length` have none. The other
    settings only control task size and do not affect the result.
    """

    length: int = 200
    part_bytes: int = 1 << 19
    shards_per_part: int = 4

    def __post_init__(self) -> None:
        if min(self.length, self.part_bytes, self.shards_per_part) < 1:
            raise ValueError("all settings must be positive")

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each `key` that contains repeats, with an array of its possibly overlapping `spans`."""
        texts = select_keyed_texts(docs).withColumn("weight", F.lit(1).cast("long"))
        with Scratch(docs.sparkSession) as scratch:
            repeats = self._repeats(texts, self.length * 3 // 4, scratch)
            return stage_table(
                repeats.groupBy("key").agg(
                    F.collect_set(F.struct("start", "end")).alias("spans")
                )
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans from the corpus, respecting character boundaries."""
        return SpanRemover().apply(docs, self.spans(docs))

    def _repeats(self, texts: DataFrame, slack: int, scratch: Scratch) -> DataFrame:
        """Find repeated spans in weighted texts, using anchors `slack` bytes shorter than a window."""
        candidates = self._shared_passages(texts, slack, scratch)
        # Aggregating numeric fields separately allows hash aggregation; every first() reads the same row.
        first_key = F.struct(
            *(
                F.first(f"key.{field}").alias(field)
                for field in candidates.schema["key"].dataType.names
            )
        )
        location_aggs = [
            first_key.alias("key"),
            F.first("start").alias("start"),
            F.first("end").alias("end"),
        ]
        deduped = scratch.table(
            candidates.groupBy("anchor", "digest").agg(
                F.sum("weight").alias("weight"), *location_aggs
            )
        )
        passages = scratch.table(read_spans(texts, deduped, scratch))

        anchor_sizes = deduped.groupBy("anchor").agg(
            F.expr("sum(end - start) AS n_bytes")
        )
        skewed_anchors = scratch.table(
            anchor_sizes.filter((F.col("n_bytes") > self.part_bytes) & F.lit(slack > 0))
        )
        n_partitions = (
            deduped.agg(F.expr("sum(end - start)")).first()[0] or 0
        ) // self.part_bytes + 1
        if skewed_anchors.isEmpty():
            repeats = self._merge_shards(passages, n_partitions)
        else:
            skewed_passages = lookup_join(passages, skewed_anchors, ["anchor"], "semi")
            skewed_texts = scratch.table(
                skewed_passages.selectExpr(
                    "struct(anchor, digest) AS key", "text", "weight"
                )
            )
            repeats = self._merge_shards(
                lookup_join(passages, skewed_anchors, ["anchor"], "anti"), n_partitions
            ).union(
                self._repeats(skewed_texts, slack // 16, scratch).select(
                    "key.anchor", "key.digest", "start", "end"
                )
            )
        relative_spans = scratch.table(
            repeats.withColumnsRenamed({"start": "inner_start", "end": "inner_end"})
        )
        occurrences = lookup_join(candidates, relative_spans, ["anchor", "digest"])
        return occurrences.selectExpr(
            "key", "start + inner_start AS start", "start + inner_end AS end"
        )

    def _shared_passages(
        self, texts: DataFrame, slack: int, scratch: Scratch
    ) -> DataFrame:
        """Return the locations of passages that may contain a repeat."""
        numeric_fields = ", ".join(
            f"{name} bigint"
            for name in ("weight", "anchor", "digest", "start", "n_bytes")
        )
        schema = f"key {texts.schema['key'].dataType.simpleString()}, {numeric_fields}, recurs boolean"
        with Scratch(texts.sparkSession) as tmp:
            passages = tmp.table(
                texts.mapInArrow(
                    partial(_split_into_passages, self.length, slack), schema
                )
            )
            anchor_counts = passages.groupBy("anchor").agg(
                F.expr("sum(weight + int(recurs)) AS n")
            )
            candidates = lookup_join(
                passages,
                tmp.table(anchor_counts.filter("n > 1").select("anchor")),
                ["anchor"],
                "semi",
            )
            return scratch.table(
                candidates.withColumn("end", F.expr("start + n_bytes")).drop(
                    "n_bytes", "recurs"
                )
            )

    def _merge_shards(self, passages: DataFrame, n_partitions: int) -> DataFrame:
        """Build and merge the shard BWTs to find the repeated spans within each passage."""
        partitioned = passages.withColumns(
            {
                "part": F.pmod(F.xxhash64("anchor"), F.lit(n_partitions)),
                "shard": F.pmod("digest", self.shards_per_part),
            }
        )
        passages_type = "array<struct<anchor: bigint, digest: bigint, weight: bigint>>"
        shards = partitioned.groupBy("part", "shard").applyInArrow(
            _build_shard_bwt, f"part bigint, bwt binary, passages {passages_type}"
        )
        return shards.groupBy("part").applyInArrow(
            lambda table: _find_partition_repeats(table, self.length),
            "anchor bigint, digest bigint, start bigint, end bigint",
        )


def _build_shard_bwt(shard: pa.Table) -> pa.Table:
    bwt = burrows_wheeler(Texts.of(shard["text"].combine_chunks()))
    metadata = (
        shard.select(["anchor", "digest", "weight"]).to_struct_array().combine_chunks()
    )
    passages = pa.ListArray.from_arrays([0, len(metadata)], metadata)
    return pa.table(
        {"part": shard["part"][:1], "bwt": [bwt.tobytes()], "passages": passages}
    )


def _find_partition_repeats(partition: pa.Table, length: int) -> pa.Table:
    shards = BwtShards(
        [np.frombuffer(bwt, np.uint8) for bwt in partition["bwt"].to_pylist()]
    )
    anchors, digests, weights = (
        partition["passages"].combine_chunks().flatten().flatten()
    )
    passage_idx, starts, ends = find_repeated_windows(
        shards, weights.to_numpy(), length
    )
    return pa.table(
        {
            "anchor": anchors.take(passage_idx),
            "digest": digests.take(passage_idx),
            "start": starts,
            "end": ends,
        }
    )


def _split_into_passages(
    length: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages of at most `slack` + 1 windows. Each window belongs to exactly one passage."""
    for batch, texts in iter_text_batches(batches):
        if len(texts.data) < length:
            continue
        run_starts, anchors, recurrences = _find_anchor_runs(texts.data, length, slack)
        window_ends = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
        split_points = np.unique(
            np.concatenate([run_starts, texts.bounds, window_ends])
        )
        row_idx = np.searchsorted(texts.bounds, split_points[:-1], "right") - 1
        within_text = split_points[:-1] < window_ends[row_idx]
        run_idx, starts, stops = split_ranges(
            split_points[:-1][within_text], split_points[1:][within_text], slack + 1
        )
        row_idx = row_idx[within_text][run_idx]
        ends = stops + length - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "weight": batch["weight"].take(row_idx),
                "anchor": anchors[
                    np.searchsorted(run_starts, starts, "right") - 1
                ].view(np.int64),
                "digest": texts.hashes(starts, ends).view(np.int64),
                "start": starts - texts.bounds[row_idx],
                "n_bytes": ends - starts,
                "recurs": np.searchsorted(recurrences, stops)
                > np.searchsorted(recurrences, starts, "right"),
            }
        )


def _find_anchor_runs(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset of each anchor run, its anchor, and the offsets of windows that end in their anchor.

    If such a window comes after a passage's first window, the passage contains its anchor twice and may have
    an internal repeat.
    """
    starts, anchors, recurrences = [], [], []
    for offset in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        hashes = _substring_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + length - 1], length - slack
        )
        min_hashes = hashes
        for shift in _doubling_shifts(1, slack + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        starts.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
        recurrences.append(offset + np.flatnonzero(hashes[slack:] == min_hashes))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    return (
        starts[run_start_mask(anchors)],
        anchors[run_start_mask(anchors)],
        np.concatenate(recurrences),
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = (eight_byte_windows(data) if width == 8 else data) * GOLDEN_RATIO_64
    for shift in _doubling_shifts(width, length):
        hashes = (hashes[:-shift] ^ hashes[:-shift] >> 29) * GOLDEN_RATIO_64 + hashes[
            shift:
        ]
    return hashes


def _doubling_shifts(width: int, final_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from `width` to `final_width` by repeated doubling."""
    while width < final_width:
        yield min(width, final_width - width)
        width = min(2 * width, final_width)
