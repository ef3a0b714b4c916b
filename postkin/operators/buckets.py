"""Assign posts to LSH buckets and measure the resulting comparison cost."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postkin.functions.hashing import bucket_code, hash_key, lsh_signature
from postkin.operators.groups import assign_ids, first_per_key
from postkin.operators.joins import lookup_join, semi_join
from postkin.operators.vectors import get_valid_vectors

_WORD_BITS = 60


def with_hash_key(posts: DataFrame, planes: np.ndarray) -> DataFrame:
    """Add the `hash_key` of each valid embedding."""
    return posts.withColumn("hash_key", hash_key(lsh_signature("embedding", planes)))


def hash_and_deduplicate_posts(
    encoded_posts: DataFrame, planes: np.ndarray
) -> DataFrame:
    """Deduplicate encoder output by post ID and add the LSH signature (`digits`) and `hash_key`.

    Hashing runs before deduplication so that jobs that need only the keys do not shuffle vectors.
    """
    hashed = get_valid_vectors(encoded_posts, planes.shape[1]).withColumn(
        "digits", lsh_signature("embedding", planes)
    )
    return first_per_key(hashed, ["tweet_id"], "row_id").withColumn(
        "hash_key", hash_key(F.col("digits"))
    )


def filter_history_to_batch_buckets(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the historical posts that share a bucket with a post in the batch."""
    return semi_join(history, batch, ["hash_key"]).select(history.columns)


def compute_bucket_load(hashed: DataFrame) -> DataFrame:
    """Count new posts, earlier posts and added pairs per batch and bucket."""
    batch_counts = hashed.groupBy("batch_id", "hash_key").agg(
        F.count("*").alias("n_new")
    )
    running_total = F.sum("n_new").over(
        Window.partitionBy("hash_key").orderBy("batch_id")
    )
    with_history = batch_counts.withColumn("n_earlier", running_total - F.col("n_new"))
    return with_history.withColumn(
        "n_pairs", F.expr("n_new * n_earlier + n_new * (n_new - 1) div 2")
    )


def summarize_buckets(hashed: DataFrame) -> DataFrame:
    """Return the post, author and batch counts and the post ID range for each bucket."""
    return hashed.groupBy("hash_key").agg(
        F.count("*").alias("n_posts"),
        F.count_distinct("user_id").alias("n_authors"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("tweet_id").alias("min_tweet_id"),
        F.max("tweet_id").alias("max_tweet_id"),
    )


def compare_hash_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each post's old and new hash keys.

    `n_mates` counts the other posts in its new bucket, and `n_kept` counts those that also shared its old bucket.
    """
    keys = before.selectExpr("tweet_id", "hash_key AS old_key").join(
        after.selectExpr("tweet_id", "hash_key AS new_key"), "tweet_id"
    )
    transitions = keys.groupBy("old_key", "new_key").agg(
        F.expr("count(*) - 1 AS n_kept")
    )
    neighbour_counts = after.groupBy(F.col("hash_key").alias("new_key")).agg(
        F.expr("count(*) - 1 AS n_mates")
    )
    counts = lookup_join(transitions, neighbour_counts, ["new_key"])
    return lookup_join(keys, counts, ["old_key", "new_key"]).select(
        *keys.columns, "n_mates", "n_kept"
    )


def compute_key_length_costs(
    hashed: DataFrame, key_lengths: Sequence[int]
) -> DataFrame:
    """Compute the bucket count, skew and pair count for each key length without generating the pairs.

    Posts are aggregated once by the longest prefix of `digits`; shorter keys are rolled up from those counts.
    """
    max_length = max(key_lengths)
    n_bits_col = F.explode(F.lit(list(key_lengths))).alias("n_bits")
    prefix_counts = hashed.groupBy(
        bucket_code("digits", 0, max_length).alias("code")
    ).count()
    bucket_sizes = (
        prefix_counts.select("code", "count", n_bits_col)
        .groupBy("n_bits", F.expr(f"shiftright(code, {max_length} - n_bits)"))
        .agg(F.sum("count").alias("size"))
        .select("n_bits", "size")
    )
    empty_buckets = hashed.sparkSession.range(1).select(
        n_bits_col, F.lit(0).cast("bigint").alias("size")
    )
    return (
        bucket_sizes.unionByName(empty_buckets)
        .groupBy("n_bits")
        .agg(
            F.expr("count_if(size > 0) AS n_buckets"),
            F.expr("max(size) AS largest_bucket"),
            F.expr("count_if(size = 1) AS n_alone"),
            F.expr("sum(size * (size - 1) div 2) AS n_pairs"),
        )
    )


def assign_adaptive_buckets(
    hashed: DataFrame, n_digits: int, capacity: int = 32, stretch_rows: int = 4096
) -> DataFrame:
    """Bucket each post by the shortest prefix of its `digits` shared by at most `capacity` posts.

    In signature order, a prefix exceeds capacity if and only if `capacity + 1` consecutive posts share it,
    which holds when the first and last of them do. One sort and two sliding windows therefore determine all
    key lengths at once. The windows run over chunks of `stretch_rows` sorted rows that overlap by `capacity`.
    """
    ordered, _ = assign_ids(
        hashed.select("tweet_id", "digits"), ["digits", "tweet_id"], "position"
    )
    chunk_ids_expr = f"sequence((position - {capacity}) div {stretch_rows}, (position + {capacity}) div {stretch_rows})"
    chunk_window = Window.partitionBy("stretch").orderBy("position")

    overflow_prefix_length = F.max("shared").over(
        chunk_window.rowsBetween(-capacity, 0)
    )
    bucketed = (
        ordered.withColumn("stretch", F.explode(F.expr(chunk_ids_expr)))
        .withColumn("ahead", F.lead("digits", capacity).over(chunk_window))
        .withColumn(
            "shared",
            F.when(F.col("ahead").isNull(), 0).otherwise(
                _common_prefix_length("digits", "ahead", n_digits)
            ),
        )
        .withColumn("n_bits", F.least(overflow_prefix_length + 1, F.lit(n_digits)))
        .filter(f"stretch = position div {stretch_rows}")
        .select(
            "tweet_id",
            hash_key(F.expr("left(digits, n_bits)")).alias("hash_key"),
            "n_bits",
        )
    )
    bucket_sizes = bucketed.groupBy("hash_key").agg(F.count("*").alias("bucket_size"))
    return lookup_join(bucketed, bucket_sizes, ["hash_key"]).select(
        "tweet_id", "hash_key", "n_bits", "bucket_size"
    )


def _common_prefix_length(left_col: str, right_col: str, n_digits: int) -> Column:
    """Return the length of the longest common prefix of two signatures."""
    mismatch_positions = []
    for start in range(0, n_digits, _WORD_BITS):
        width = min(_WORD_BITS, n_digits - start)
        diff_bits = bucket_code(left_col, start, width).bitwiseXOR(
            bucket_code(right_col, start, width)
        )
        mismatch_positions.append(
            start + width - F.length(F.bin(F.nullif(diff_bits, F.lit(0))))
        )
    return F.coalesce(*mismatch_positions, F.lit(n_digits))
