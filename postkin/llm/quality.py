"""Quality filtering: two fixed rules, then gradient-boosted trees over document statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.boosting import BoostingSettings, TreeEnsemble, fit_boosted_trees
from postkin.llm.buffers import Texts, row_slices
from postkin.llm.corpus import clean_text
from postkin.llm.staging import Scratch
from postkin.llm.statistics import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    compute_text_statistics,
)
from postkin.operators.joins import broadcast_up_to_limit

MAX_TRAINING_ROWS = 30_000

# Increasing any of these features must never raise the score, even if noisy labels suggest otherwise.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "punctuation_share": -1,
    "capital_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
}


@dataclass(frozen=True)
class QualityFilter:
    """Keeps documents that pass the base rules and have a model score of at least `min_score`.

    A document fails the base rules if it has fewer than `min_words` words (including null or empty text), or if
    more than `max_repeat_percent` of its words are in repeated trigrams. Each row is evaluated only on its own
    text, so ids may be null or duplicated.
    """

    forest: TreeEnsemble
    min_score: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, text counts, `base_failed`, `kept` and model `score`."""
        return docs.select(
            "doc_id", self.verdict(docs["text"]).alias("verdict")
        ).select("doc_id", "verdict.*")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, without a shuffle."""
        return docs.filter(self.verdict(docs["text"])["kept"])

    def verdict(self, text_col: Column) -> Column:
        """Evaluate a text column and return the result columns of `report` as a struct."""

        def evaluate_quality(text_array: pa.Array) -> pa.Array:
            statistics = _compute_statistics(text_array)
            n_words = statistics["n_words"]
            is_repetitive = (
                100 * statistics["n_repeat_words"] > self.max_repeat_percent * n_words
            )
            base_failed = (n_words < self.min_words) | is_repetitive
            score = self.forest.probability(
                np.column_stack([statistics[name] for name in FEATURE_COLUMNS])
            )
            decision = {
                "base_failed": base_failed,
                "kept": ~base_failed & (score >= self.min_score),
                "score": score,
            }
            return pa.record_batch(
                {name: statistics[name] for name in COUNT_COLUMNS} | decision
            ).to_struct_array()

        counts_schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
        return F.arrow_udf(
            evaluate_quality,
            f"{counts_schema}, base_failed boolean, kept boolean, score double",
        )(clean_text(text_col))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Train a classifier on `labels`, which assigns a `quality` (0 or 1) to a subset of `doc_id`s.

    The model is fitted on at most `max_training_rows` labelled documents, sampled by a hash of the id; only
    their statistics are collected to the driver. Null labels and labels with no matching document are ignored,
    and conflicting labels resolve to 0. If there are no labels, every document scores 0.5.
    """

    def extract_features(text_array: pa.Array) -> pa.Array:
        statistics = _compute_statistics(text_array)
        return pa.record_batch(
            {name: statistics[name].astype(float) for name in FEATURE_COLUMNS}
        ).to_struct_array()

    features_udf = F.arrow_udf(
        extract_features, ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    )
    valid_labels_df = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sampled_labels_df = (
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_up_to_limit(sampled_labels_df, max_training_rows), "doc_id"
    )
    with Scratch(docs.sparkSession) as scratch:
        features_df = scratch.table(
            labelled_df.select(
                "doc_id", "quality", features_udf(clean_text()).alias("features")
            )
        )
        training_df = (
            features_df.distinct()
            .orderBy(F.xxhash64("doc_id", "features"))
            .limit(max_training_rows)
        )
        training_table = training_df.select(
            F.col("quality").cast("double"), "features.*"
        ).toArrow()
    feature_matrix = np.column_stack(
        [training_table[name].to_numpy() for name in FEATURE_COLUMNS]
    )
    return fit_boosted_trees(
        feature_matrix,
        training_table["quality"].to_numpy(),
        [monotone_constraints.get(name, 0) for name in FEATURE_COLUMNS],
        settings,
    )


def _compute_statistics(text_array: pa.Array) -> dict[str, np.ndarray]:
    slice_stats = [
        compute_text_statistics(Texts.of(text_array[row_slice]))
        for row_slice in row_slices(text_array)
    ]
    return {
        name: np.concatenate([stats[name] for stats in slice_stats])
        for name in slice_stats[0]
    }
