"""Evaluate LSH recall and candidate counts against an exact nearest-neighbour search."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.hashing import lsh_signature, table_codes
from postkin.operators.joins import broadcast_if_small
from postkin.operators.search import exact_knn
from postkin.schemas import KEY_BITS
from postkin.workspace import checkpoint_frame


def compute_lsh_recall(
    posts: DataFrame,
    queries: DataFrame,
    planes: np.ndarray,
    key_lengths: Sequence[int] = (4, 6, 8, 10),
    table_counts: Sequence[int] = (1, 2, 4, 8),
    k: int = 5,
) -> DataFrame:
    """Compute the candidate count and recall@k for each combination of key length and table count.

    Each table has ten hyperplanes, and shorter keys use a prefix of them. The candidates for any setting are
    therefore a subset of those for the shortest key and the most tables, so one join covers all settings.
    """
    n_tables = max(table_counts)
    min_bits = min(key_lengths)
    hashed_posts = _with_hash_codes(posts, "tweet_id", planes, n_tables)
    hashed_queries = _with_hash_codes(queries, "query_id", planes, n_tables)
    query_buckets = broadcast_if_small(
        _explode_by_table(hashed_queries, "left", min_bits)
    )
    collisions = _explode_by_table(hashed_posts, "right", min_bits).join(
        query_buckets, ["table", "code"]
    )
    true_neighbours = exact_knn(hashed_queries, hashed_posts, k)

    # Count each candidate only in the first table where it collides with the query.
    kind = F.expr(f"if(table = first_{min_bits}, 'candidate', 'repeat')")
    candidates = _with_first_matching_tables(
        collisions, key_lengths, n_tables
    ).withColumn("kind", kind)
    ground_truth = _with_first_matching_tables(
        true_neighbours, key_lengths, n_tables
    ).withColumn("kind", F.lit("true"))
    group_cols = ["kind", *(f"first_{n_bits}" for n_bits in key_lengths)]
    counts = (
        candidates.select(group_cols)
        .union(ground_truth.select(group_cols))
        .groupBy(group_cols)
        .count()
    )
    return _sum_by_setting(counts, list(product(key_lengths, table_counts)))


def _with_hash_codes(
    df: DataFrame, id_col: str, planes: np.ndarray, n_tables: int
) -> DataFrame:
    with_signatures = df.withColumn("digits", lsh_signature("embedding", planes))
    codes = table_codes("digits", n_tables, KEY_BITS)
    return checkpoint_frame(
        with_signatures.select(
            F.col(id_col).alias("id"), "embedding", codes.alias("codes")
        )
    )


def _explode_by_table(df: DataFrame, side: str, n_bits: int) -> DataFrame:
    exploded = df.selectExpr(
        f"struct(codes) AS {side}", "posexplode(codes) AS (table, code)"
    )
    return exploded.withColumn("code", F.shiftright("code", KEY_BITS - n_bits))


def _with_first_matching_tables(
    pairs: DataFrame, key_lengths: Sequence[int], n_tables: int
) -> DataFrame:
    """Add `first_<n>` per key length: the first table in which both sides share an `n`-bit prefix, or null."""
    tables = range(n_tables)
    xor_cols = {
        f"off_{table}": F.expr(f"get(left.codes, {table}) ^ get(right.codes, {table})")
        for table in tables
    }

    def build_first_match_expr(n_bits: int) -> str:
        cases = " ".join(
            f"WHEN off_{table} < {1 << (KEY_BITS - n_bits)} THEN {table}"
            for table in tables
        )
        return f"CASE {cases} END AS first_{n_bits}"

    return pairs.withColumns(xor_cols).selectExpr(
        "*", *map(build_first_match_expr, key_lengths)
    )


def _sum_by_setting(
    counts: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Sum the counts per setting. A zero-count row ensures every setting appears even if the input is empty."""
    zero_row = counts.sparkSession.range(1).selectExpr("0L AS count")
    stack_args = ", ".join(
        f"{n_bits}, {n_tables}, first_{n_bits} < {n_tables}"
        for n_bits, n_tables in settings
    )
    return (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .selectExpr(
            "kind",
            "count",
            f"stack({len(settings)}, {stack_args}) AS (n_bits, n_tables, is_met)",
        )
        .groupBy("n_bits", "n_tables")
        .agg(
            F.expr("sum(if(is_met AND kind = 'candidate', count, 0)) AS n_candidates"),
            F.expr("sum(if(is_met AND kind = 'true', count, 0)) AS n_found"),
            F.expr("sum(if(kind = 'true', count, 0)) AS n_true"),
        )
        .selectExpr(
            "n_bits",
            "n_tables",
            "n_candidates",
            "n_found",
            "try_divide(n_found, n_true) AS recall",
        )
    )
