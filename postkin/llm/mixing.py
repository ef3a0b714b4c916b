"""Source mixing to target weights with Efraimidis-Spirakis sampling (Information Processing Letters, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document
gets an exponential random sort key divided by its quality. Sorting by this key gives a quality-weighted sample
without replacement, and a prefix sum of document sizes in that order determines the cutoff.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import is_space, iter_text_batches, in_byte_range
from postkin.llm.corpus import (
    KEY_TYPE,
    document_key,
    select_keyed_rows,
    pick_representative_row,
    replicate_rows,
    count_and_maybe_broadcast,
    sum_by_source,
    clean_text,
)
from postkin.llm.prefix_sums import with_exclusive_prefix_sum
from postkin.llm.staging import Scratch, stage_table

Weights = Mapping[str | None, float]

MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class SourceMixture:
    """Resamples a corpus to target source weights. Sizes are measured in words, split on ASCII whitespace.

    `weights` maps each source to a weight, or is a function that builds this mapping from the sorted sources.
    Null is a regular source, and sources without a weight are excluded. The total target is `budget` times the
    corpus size. Each source is capped at `max_epochs` times its own size; any shortfall is redistributed by weight.

    `quality` is a column or column name; null, NaN and non-positive values are sampled last. It defaults to
    the ratio of letter bytes to non-whitespace bytes in the text.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    budget: float = 1.0
    max_epochs: int = 3
    quality: Column | str | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `key`, `source`, `size`, `source_size`, source `target` and number of `copies`.

        Documents are never split. A document is sampled if at least half of it fits, so each source ends up within
        half a document of its target. Duplicate rows are sampled consecutively; rows without words are never sampled.
        """
        with Scratch(docs.sparkSession) as scratch:
            # Duplicate rows get the same sort key. Adding `row_no` lets them spread across range partitions.
            metrics_df = scratch.table(
                self._measured(docs).withColumn(
                    "row_no", F.monotonically_increasing_id()
                )
            )
            keyed_df = metrics_df.join(
                self._source_plans(metrics_df), F.expr("source <=> planned_source")
            ).select("*", (-F.log(self._uniform()) / F.col("quality")).alias("draw"))
            cumulative_df = with_exclusive_prefix_sum(
                keyed_df,
                "source_no",
                ["draw", "key", "row_no"],
                F.col("size"),
                "before",
                scratch,
            )
            copies = F.expr(
                "if(size = 0, 0, epochs + int(before + size / 2 < remainder)) AS copies"
            )
            return stage_table(
                cumulative_df.select(
                    "key", "source", "size", "source_size", "target", copies
                )
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row replicated according to the plan and its `doc_id` unchanged."""
        agg_exprs = [F.sum("copies").alias("copies"), F.count("*").alias("n_rows")]
        plan_df = stage_table(
            self.plan(docs)
            .groupBy("key", F.xxhash64("source").alias("source_id"))
            .agg(*agg_exprs)
        )
        keyed_df = select_keyed_rows(docs).selectExpr(
            "*", "xxhash64(string(row.source)) AS source_id"
        )
        join_keys = ["key", "source_id"]
        unique_df = keyed_df.join(
            count_and_maybe_broadcast(plan_df.filter("copies > 0 AND n_rows = 1")),
            join_keys,
        )
        sampled_df = unique_df.select("row", F.explode(F.sequence(F.lit(1), "copies")))
        duplicate_plan_df = plan_df.filter("copies > 0 AND n_rows > 1")
        if not duplicate_plan_df.isEmpty():
            deduplicated_df = (
                keyed_df.join(count_and_maybe_broadcast(duplicate_plan_df), join_keys)
                .groupBy(*join_keys, "copies")
                .agg(pick_representative_row())
            )
            sampled_df = sampled_df.union(
                replicate_rows(deduplicated_df, "copies").select("row", "repeat")
            )
        return sampled_df.select("row.*")

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Compute each source's target size, allocating to sources in the order they would hit the epoch cap."""
        configured_weights = (
            self.weights(list(sizes)) if callable(self.weights) else self.weights
        )
        if min([self.budget, self.max_epochs, *configured_weights.values()]) < 0:
            raise ValueError("weights, budget and epochs cannot be negative")
        weights = {
            source: Fraction(configured_weights[source])
            for source in sizes
            if configured_weights.get(source)
        }
        remaining_budget = Fraction(self.budget) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sizes, Fraction(0))
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                remaining_budget * weights[source] / remaining_weight,
                Fraction(self.max_epochs * sizes[source]),
            )
            remaining_budget = remaining_budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets

    def _measured(self, docs: DataFrame) -> DataFrame:
        input_quality = (
            F.col(self.quality)
            if isinstance(self.quality, str)
            else F.lit(self.quality)
        )
        metadata_cols = [
            document_key(docs).alias("key"),
            F.col("source").cast("string"),
            input_quality.cast("double").alias("given"),
        ]
        schema = f"key {KEY_TYPE}, source string, given double, size bigint, letter_share double"
        metrics_df = docs.select(*metadata_cols, clean_text().alias("text")).mapInArrow(
            _measure_texts, schema
        )
        quality = F.nanvl(
            "letter_share" if self.quality is None else "given", F.lit(0.0)
        )
        return metrics_df.select(
            "key",
            "source",
            "size",
            F.greatest(quality, F.lit(MIN_QUALITY)).alias("quality"),
        )

    def _source_plans(self, metrics_df: DataFrame) -> DataFrame:
        """Broadcast each source's full `epochs` and `remainder` to sample. The source count is already validated."""
        sizes = sum_by_source(metrics_df, "size")
        plans = []
        for source_index, (source, target) in enumerate(self.targets(sizes).items()):
            epochs, remainder = divmod(target, max(sizes[source], 1))
            plans.append(
                (
                    source,
                    source_index,
                    sizes[source],
                    float(target),
                    epochs,
                    float(remainder),
                )
            )
        schema = "planned_source string, source_no int, source_size bigint, target double, epochs int, remainder double"
        return F.broadcast(metrics_df.sparkSession.createDataFrame(plans, schema))

    def _uniform(self) -> Column:
        """Return a uniform value in (0, 1] determined only by the seed and the row's key."""
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "key"), 11) + 1
        ) / float(2**53)


def _measure_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_text_batches(batches):
        data = texts.data
        space_mask = is_space(texts.data)
        n_non_space = np.diff(texts.bounds) - texts.count(space_mask)
        n_non_letter = texts.count(
            ~(
                space_mask
                | in_byte_range(data, "a", "z")
                | in_byte_range(data, "A", "Z")
                | (data > 127)
            )
        )
        metrics_batch = batch.drop_columns("text").append_column(
            "size", pa.array(texts.runs(~space_mask).counts())
        )
        yield metrics_batch.append_column(
            "letter_share",
            pa.array((n_non_space - n_non_letter) / np.maximum(n_non_space, 1)),
        )
