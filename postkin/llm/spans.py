"""Extraction and removal of byte ranges in texts. A span is the half-open interval [`start`, `end`).

Operators compute spans without shuffling any text. Texts are joined to their spans only once, on `key`.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import (
    BATCH_BYTES,
    Texts,
    counts_to_offsets,
    row_slices,
    find_run_offsets,
    iter_text_batches,
    in_byte_range,
)
from postkin.llm.corpus import (
    select_keyed_rows,
    select_keyed_texts,
    count_and_maybe_broadcast,
    clean_text,
)
from postkin.llm.staging import Scratch
from postkin.operators.joins import lookup_join

_REMOVAL_RESULT_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def read_spans(texts_df: DataFrame, spans_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace `key`, `start` and `end` in a staged span table with the span's bytes as `text`. Keep other columns."""
    spans_by_key_df = spans_df.groupBy("key").agg(
        F.collect_list(F.struct(*spans_df.drop("key").columns)).alias("spans")
    )
    span_keys_df = count_and_maybe_broadcast(
        scratch.table(spans_df.select("key").distinct())
    )
    matched_texts_df = (
        texts_df.select("key", "text")
        .join(span_keys_df, "key", "semi")
        .dropDuplicates(["key"])
    )
    schema = (
        spans_df.drop("key", "start", "end")
        .withColumn("text", F.lit(None).cast("binary"))
        .schema
    )
    return matched_texts_df.join(spans_by_key_df, "key").mapInArrow(
        _slice_texts, schema
    )


@dataclass(frozen=True)
class SpanRemover:
    """Removes spans from texts, given a table with one row per `key` and an array of its `spans`.

    Adjacent or overlapping spans are merged. With `whole_characters`, partially covered characters are
    preserved, so the output is valid UTF-8.
    """

    whole_characters: bool = True

    def report(self, docs: DataFrame, spans_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_bytes`, `n_removed`, removed `spans` and `kept` bytes.

        Any extra columns of `spans_df` are appended, and are null for texts with no matching row.
        """
        joined_df = lookup_join(select_keyed_texts(docs), spans_df, ["key"], "left")
        extra_cols = spans_df.drop("key", "spans").columns
        result_df = joined_df.select(
            "key.doc_id", self._erase(F.col("text")).alias("remains"), *extra_cols
        )
        return result_df.select("doc_id", "remains.*", *extra_cols)

    def apply(self, docs: DataFrame, spans_df: DataFrame) -> DataFrame:
        """Return the corpus with the spans removed from its texts. Rows without spans are unchanged."""
        joined_df = lookup_join(select_keyed_rows(docs), spans_df, ["key"], "left")
        remaining_text = self._erase(clean_text("row.text"))["kept"].cast("string")
        text_col = F.when(F.isnull("spans"), F.col("row.text")).otherwise(
            remaining_text
        )
        return joined_df.select(
            F.col("row").withField("text", text_col).alias("row")
        ).select("row.*")

    def _erase(self, text_col: Column) -> Column:
        def remove_spans(text_array: pa.Array, spans: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._remains(Texts.of(text_array[row_slice]), spans[row_slice])
                    for row_slice in row_slices(text_array)
                ]
            )

        return F.arrow_udf(remove_spans, _REMOVAL_RESULT_SCHEMA)(text_col, "spans")

    def _remains(self, texts: Texts, spans: pa.Array) -> pa.StructArray:
        text_offsets = np.repeat(
            texts.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        starts, ends = (
            column.to_numpy() + text_offsets for column in spans.flatten().flatten()
        )
        merged_spans = texts.runs(_coverage_mask(starts, ends, len(texts.data)))
        starts = merged_spans.starts
        ends = merged_spans.ends
        if self.whole_characters:
            is_continuation_byte = np.append(
                in_byte_range(texts.data, "\x80", "\xbf"), False
            )
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]
        removed_spans = texts.spans(starts[starts < ends], ends[starts < ends])
        cumulative_removed = counts_to_offsets(
            removed_spans.ends - removed_spans.starts
        )[removed_spans.bounds]
        remaining_bytes = texts.data[
            ~_coverage_mask(removed_spans.starts, removed_spans.ends, len(texts.data))
        ]
        text_offsets = texts.bounds[removed_spans.owners()]
        relative_spans = pa.record_batch(
            {
                "start": removed_spans.starts - text_offsets,
                "end": removed_spans.ends - text_offsets,
            }
        ).to_struct_array()
        result = {
            "n_bytes": np.diff(texts.bounds),
            "n_removed": np.diff(cumulative_removed),
            "spans": pa.ListArray.from_arrays(
                removed_spans.bounds.astype(np.int32), relative_spans
            ),
            "kept": Texts(
                remaining_bytes, texts.bounds - cumulative_removed
            ).to_arrow(),
        }
        return pa.record_batch(result).to_struct_array()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the ranges."""
    order = np.argsort(starts)
    boundaries = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def _slice_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        spans = pa.RecordBatch.from_struct_array(batch["spans"].flatten())
        text_offsets = np.repeat(
            texts.bounds[:-1], pc.list_value_length(batch["spans"]).to_numpy()
        )
        starts, ends = (
            spans["start"].to_numpy() + text_offsets,
            spans["end"].to_numpy() + text_offsets,
        )
        data, batch_offsets = (
            texts.data.tobytes(),
            find_run_offsets(np.cumsum(ends - starts) // BATCH_BYTES).tolist(),
        )
        for row_slice in map(slice, batch_offsets, batch_offsets[1:]):
            span_texts = [
                data[start:end]
                for start, end in zip(
                    starts[row_slice].tolist(), ends[row_slice].tolist()
                )
            ]
            yield spans[row_slice].drop_columns(["start", "end"]).append_column(
                "text", pa.array(span_texts, pa.binary())
            )
