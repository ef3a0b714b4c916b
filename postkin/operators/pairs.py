"""Generate and score candidate post pairs for the similarity table.

Input posts need `tweet_id`, `user_id`, a valid `embedding` and, unless hyperplanes are passed, a `hash_key`.
Each pair is stored once, with the lower id in `tweet_id_1`.
"""

from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.hashing import lsh_signature, table_codes
from postkin.functions.vectors import cosine
from postkin.operators.buckets import filter_history_to_batch_buckets
from postkin.operators.edges import FINITE_SCORE_FILTER
from postkin.operators.grids import grid_schema, unpack_grids
from postkin.operators.joins import lookup_join
from postkin.operators.tiles import (
    BLOCK_ROWS,
    GRID_BLOCK_ROWS,
    ScoredPairs,
    Tile,
    threshold_selector,
    select_all_pairs,
    score_between,
    score_exhaustively,
    score_in_grids,
    score_within,
)
from postkin.schemas import KEY_BITS
from postkin.workspace import checkpoint_frame

Scope = Literal["bucket", "touched"]

PAIR_GRID_SCHEMA = grid_schema(
    "struct<tweet_id bigint, user_id string, batch_id bigint, is_new boolean>"
)

_LATER_BATCH_ID_EXPR = "greatest(left.batch_id, right.batch_id) AS batch_id"


def to_pair_rows(scored: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert scored `left` and `right` posts to pair rows. `extra_exprs` are SQL expressions over both sides."""
    return scored.selectExpr(
        "least(left.tweet_id, right.tweet_id) AS tweet_id_1",
        "if(left.tweet_id < right.tweet_id, left.user_id, right.user_id) AS user_id_1",
        "greatest(left.tweet_id, right.tweet_id) AS tweet_id_2",
        "if(left.tweet_id < right.tweet_id, right.user_id, left.user_id) AS user_id_2",
        "score AS similarity",
        *extra_exprs,
    )


def unpack_pairs(grids: DataFrame, *keep_cols: str) -> DataFrame:
    """Expand packed `score_incremental_pairs` output into pair rows, retaining `keep_cols` from each grid."""
    return to_pair_rows(
        unpack_grids(grids, *keep_cols),
        _LATER_BATCH_ID_EXPR,
        "if(right.is_new, 'batch', 'history') AS origin",
        *keep_cols,
    )


def score_batch_pairs(
    posts: DataFrame, min_similarity: float | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Score all pairs of posts that share a bucket. Setting `min_similarity` reduces storage, not computation."""
    selector = (
        select_all_pairs
        if min_similarity is None
        else threshold_selector(min_similarity)
    )
    return to_pair_rows(
        score_within(_select_bucketed_posts(posts), selector, block_rows=block_rows)
    )


def score_history_pairs(
    history: DataFrame, batch: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Score each new post against the historical posts in the same bucket."""
    return to_pair_rows(
        score_between(
            _select_bucketed_posts(batch),
            _select_bucketed_posts(history),
            select_all_pairs,
            block_rows=block_rows,
        )
    )


def score_touched_history_pairs(
    history: DataFrame, batch: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Score each new post against the historical posts in every bucket present in the batch.

    This finds more neighbours than `score_history_pairs`, but the output is the Cartesian product of the two
    sides and depends on batch boundaries.
    """
    scored = _score_across_buckets(history, batch, "hash_key", block_rows)
    return to_pair_rows(scored, "left.hash_key = right.hash_key AS same_bucket")


def score_incremental_pairs(
    history: DataFrame,
    batch: DataFrame,
    scope: Scope = "bucket",
    block_rows: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Score the pairs added by a batch, tagging each with the later `batch_id` of its two posts.

    `origin` is 'batch' if both posts are new, otherwise 'history'. With scope 'bucket', the union over all batches
    equals `score_batch_pairs` on all posts, regardless of batch boundaries. Scope 'touched' pairs posts as
    `score_touched_history_pairs` does.

    With scope 'bucket', `packed` returns the pairs as grids, which a `SimilarityTable` writes much faster than rows.
    """
    new_posts = _select_bucketed_posts(batch, "batch_id", "true AS is_new")
    old_posts = _select_bucketed_posts(history, "batch_id", "false AS is_new")
    if scope == "bucket":
        grids = score_in_grids(
            new_posts, also_with=old_posts, block_rows=block_rows or GRID_BLOCK_ROWS
        )
        return grids if packed else unpack_pairs(grids)
    if scope == "touched":
        batch_pairs = unpack_pairs(
            score_in_grids(new_posts, block_rows=block_rows or BLOCK_ROWS)
        )
        history_scores = _score_across_buckets(
            history, batch, "batch_id", block_rows or BLOCK_ROWS
        )
        return batch_pairs.unionByName(
            to_pair_rows(history_scores, _LATER_BATCH_ID_EXPR, "'history' AS origin")
        )
    raise ValueError(f"scope must be 'bucket' or 'touched', not {scope!r}")


def score_multi_table_pairs(
    posts: DataFrame,
    planes: np.ndarray,
    min_similarity: float,
    n_bits: int = KEY_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Score pairs of posts that share a bucket in any of several LSH tables, each using `n_bits` hyperplanes.

    Every tile includes its posts' hash codes for all tables. A pair is emitted only for the first table in
    which it collides, so no shuffle is needed to deduplicate pairs or to compute `n_tables`.
    """
    select_by_threshold = threshold_selector(min_similarity)

    def select_first_collisions(tile: Tile) -> ScoredPairs:
        row_indices, col_indices, scores = select_by_threshold(tile)
        (left_codes, right_codes), (table_ids, _) = tile.sides("codes"), tile.sides(
            "table"
        )
        is_first = (left_codes[row_indices] == right_codes[col_indices]).argmax(
            axis=1
        ) == table_ids[0]
        return row_indices[is_first], col_indices[is_first], scores[is_first]

    with_signatures = posts.withColumn("digits", lsh_signature("embedding", planes))
    codes = table_codes("digits", len(planes) // n_bits, n_bits)
    hashed = checkpoint_frame(
        with_signatures.select("tweet_id", "user_id", "embedding", codes.alias("codes"))
    )
    per_table = hashed.selectExpr("*", "posexplode(codes) AS (table, code)")
    bucketed = per_table.withColumn(
        "bucket", F.expr(f"shiftleft(bigint(table), {n_bits}) + code")
    ).drop("code")
    n_tables_expr = " + ".join(
        f"int(left.codes[{table}] = right.codes[{table}])"
        for table in range(len(planes) // n_bits)
    )
    return to_pair_rows(
        score_within(bucketed, select_first_collisions, block_rows=block_rows),
        f"{n_tables_expr} AS n_tables",
    )


def rescore_pairs(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Recompute the similarity of each stored pair of known posts and return it with the highest stored score."""
    stored_pairs = (
        pairs.filter("tweet_id_1 != tweet_id_2")
        .groupBy(
            F.least("tweet_id_1", "tweet_id_2").alias("tweet_id_1"),
            F.greatest("tweet_id_1", "tweet_id_2").alias("tweet_id_2"),
        )
        .agg(
            F.expr(
                f"max(similarity) FILTER (WHERE {FINITE_SCORE_FILTER}) AS stored_similarity"
            )
        )
    )
    vectors_1, vectors_2 = (
        posts.selectExpr(f"tweet_id AS tweet_id_{side}", f"embedding AS vector_{side}")
        for side in (1, 2)
    )
    # Drop pairs whose second post is unknown before joining in the first post's vector.
    matched_pairs = lookup_join(
        stored_pairs, vectors_2.select("tweet_id_2"), ["tweet_id_2"], "left_semi"
    )
    with_vectors = lookup_join(
        lookup_join(matched_pairs, vectors_1, ["tweet_id_1"]), vectors_2, ["tweet_id_2"]
    )
    return with_vectors.select(
        "tweet_id_1",
        "tweet_id_2",
        "stored_similarity",
        cosine("vector_1", "vector_2").alias("similarity"),
    )


def _select_bucketed_posts(posts: DataFrame, *extra_exprs: str) -> DataFrame:
    return posts.selectExpr(
        "hash_key AS bucket", "tweet_id", "user_id", "embedding", *extra_exprs
    )


def _score_across_buckets(
    history: DataFrame, batch: DataFrame, extra_col: str, block_rows: int
) -> DataFrame:
    columns = ["tweet_id", "user_id", "embedding", extra_col]
    touched_history = filter_history_to_batch_buckets(history, batch)
    return score_exhaustively(
        batch.select(columns),
        touched_history.select(columns),
        select_all_pairs,
        block_rows=block_rows,
    )
