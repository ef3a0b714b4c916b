"""Validation, normalization and aggregation of the vectors produced by an encoder."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.functions.matrices import (
    slice_batches,
    find_run_starts,
    to_matrix,
    to_vectors,
    unit_rows,
)
from postkin.functions.vectors import all_finite, is_zero, norm
from postkin.operators.joins import broadcast_if_small, lookup_join
from postkin.schemas import DIMENSION


def has_valid_embedding(dimension: int = DIMENSION) -> Column:
    """Return whether `embedding` contains exactly `dimension` values, all finite."""
    return (F.array_size("embedding") == dimension) & all_finite("embedding")


def vector_rejection_reason(dimension: int = DIMENSION) -> Column:
    """Return the first validation failure for a row, or null if the row is valid."""
    return (
        F.when(F.col("tweet_id").isNull(), "no_id")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col("embedding").isNull(), "no_vector")
        .when(F.array_size("embedding") != dimension, "wrong_length")
        .when(~all_finite("embedding"), "not_finite")
    )


def get_valid_vectors(raw_vectors: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Return the rows that pass validation, including duplicates."""
    return raw_vectors.filter(vector_rejection_reason(dimension).isNull())


def get_invalid_vectors(
    raw_vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return the rows that fail validation, with an added `reason` column."""
    return raw_vectors.withColumn("reason", vector_rejection_reason(dimension)).filter(
        "reason IS NOT NULL"
    )


def deduplicate_vectors(
    raw_vectors: DataFrame, dimension: int = DIMENSION
) -> DataFrame:
    """Return the first valid row for each post.

    Duplicates are detected using only the ids. If they are few enough to broadcast, no vectors are shuffled.
    """
    valid = get_valid_vectors(raw_vectors, dimension)
    id_counts = valid.groupBy("tweet_id").agg(
        F.min("row_id").alias("_first"), F.count("*").alias("_n")
    )
    joined = lookup_join(
        valid,
        broadcast_if_small(id_counts.filter("_n > 1").drop("_n")),
        ["tweet_id"],
        "left",
    )
    return joined.filter("_first IS NULL OR row_id = _first").drop("row_id", "_first")


def drop_zero_vectors(df: DataFrame) -> DataFrame:
    """Drop rows whose embedding is the zero vector, which has no direction."""
    return df.filter(~is_zero("embedding"))


def measure_vectors(raw_vectors: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Add `reason` and `norm` columns. Only invalid rows retain their embedding, to keep the result small."""
    validated = raw_vectors.withColumn("reason", vector_rejection_reason(dimension))
    is_valid = F.col("reason").isNull()
    return validated.withColumns(
        {
            "norm": F.when(is_valid, norm("embedding")),
            "embedding": F.when(~is_valid, F.col("embedding")),
        }
    )


def classify_vectors(measured: DataFrame) -> DataFrame:
    """Assign each measured row a status: its rejection reason if any, otherwise 'repeat', 'zero' or 'ok'."""
    first_rows = (
        measured.filter("reason IS NULL")
        .groupBy("tweet_id")
        .agg(F.min("row_id").alias("row_id"))
    )
    flagged = measured.join(
        first_rows.selectExpr("row_id", "true AS is_first"), "row_id", "left"
    )
    status = "coalesce(reason, CASE WHEN is_first IS NULL THEN 'repeat' WHEN norm = 0 THEN 'zero' ELSE 'ok' END)"
    return flagged.selectExpr("row_id", f"{status} AS status", "norm")


def l2_normalize(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    l2_norm = F.col("_length")
    scaled = F.when(
        l2_norm > 0, F.transform(column, lambda x: (x / l2_norm).cast("float"))
    ).otherwise(F.col(column))
    return (
        df.withColumn("_length", norm(column))
        .withColumn(column, scaled)
        .drop("_length")
    )


def sum_unit_vectors(df: DataFrame, key: str) -> DataFrame:
    """Return the count `n` and sum `total` of the L2-normalized embeddings for each non-null `key`.

    Rows are pre-aggregated within each partition, so a hot key shuffles only one row per partition.
    """
    return merge_sums(
        _sum_in_partitions(
            df.selectExpr(key, "1L AS n", "embedding AS total"), key, scale=True
        ),
        key,
    )


def merge_sums(partial_sums: DataFrame, key: str) -> DataFrame:
    """Merge partial aggregates by summing `n` and `total` for each `key`."""
    return _sum_in_partitions(partial_sums.repartition(key), key, scale=False)


def _sum_in_partitions(df: DataFrame, key: str, scale: bool) -> DataFrame:
    schema = (
        f"{key} {df.schema[key].dataType.simpleString()}, n bigint, total array<double>"
    )
    return df.sortWithinPartitions(key).mapInArrow(
        lambda batches: _sum_runs(batches, key, scale), schema
    )


def _sum_runs(
    batches: Iterable[pa.RecordBatch], key: str, scale: bool
) -> Iterator[pa.RecordBatch]:
    """Sum consecutive rows by key. Each batch's last group is carried over, as it may continue in the next batch."""
    carry = None
    for batch in slice_batches(batches):
        keys = batch[key]
        counts = batch["n"].to_numpy()
        vectors = to_matrix(batch["total"])
        if scale:
            vectors = unit_rows(vectors)
        if carry is not None:
            keys = pa.concat_arrays([carry[key], keys])
            counts = np.concatenate([carry["n"].to_numpy(), counts])
            vectors = np.concatenate([to_matrix(carry["total"]), vectors])
        starts = find_run_starts(keys)
        totals = to_vectors(np.add.reduceat(vectors, starts))
        sums = pa.record_batch(
            {
                key: keys.take(starts),
                "n": np.add.reduceat(counts, starts),
                "total": totals,
            }
        )
        carry = sums[-1:]
        if sums.num_rows > 1:
            yield sums[:-1]
    if carry is not None:
        yield carry
