"""Exact nearest neighbours, among all vectors or within hash buckets.

Queries and corpus have a unique `id` and a usable `embedding`. The general searches return the query as
`left`, the neighbour as `right`, their `score` and the neighbour's `rank`; ties go to the lower id.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.hashing import bucket_code, lsh_signature
from postkin.functions.matrices import SCORE_DECIMALS, squared_norms
from postkin.functions.vectors import fingerprint
from postkin.operators.groups import top_per_group
from postkin.operators.joins import pruned_semi_join
from postkin.operators.tiles import (
    BLOCK_ROWS,
    Metric,
    ScoredPairs,
    Selector,
    Tile,
    cosine_metric,
    score_between,
    score_exhaustively,
)
from postkin.workspace import checkpoint_frame


def top_k_selector(k: int, label: str = "id", skip_self: bool = False) -> Selector:
    """Select each left row's best score for its `k` best values of the right side's `label`."""

    def select(tile: Tile) -> ScoredPairs:
        if skip_self:
            left_ids, right_ids = tile.sides("id")
            tile.scores[left_ids[:, None] == right_ids] = -np.inf
        _, labels = tile.sides(label)
        columns = np.argsort(labels)
        scores = tile.scores.take(columns, axis=1)
        _, starts = np.unique(labels[columns], return_index=True)
        if len(starts) < len(columns):
            columns = columns[starts]
            scores = np.maximum.reduceat(scores, starts, axis=1)

        # A penalty smaller than one step of the rounded scores settles ties in the order of the labels.
        costs = np.linspace(0, 0.5 * 10**-SCORE_DECIMALS, len(columns)) - scores
        chosen = np.argpartition(costs, min(k, len(columns)) - 1, axis=1)[:, :k]
        picked = np.take_along_axis(scores, chosen, axis=1)
        is_pair = picked > -np.inf
        return np.nonzero(is_pair)[0], columns[chosen[is_pair]], picked[is_pair]

    return select


def rank_neighbours(scored: DataFrame, k: int, label: str = "id") -> DataFrame:
    """Merge the picks of all tiles into each query's best `k`."""
    return top_per_group(scored, ["left.id"], [F.desc("score"), f"right.{label}"], k)


def prune_duplicate_vectors(
    corpus: DataFrame, keep: int, label: str = "id", harmless: int = BLOCK_ROWS
) -> DataFrame:
    """Of the rows with one and the same vector, keep enough to stand for their `keep` lowest labels.

    Copies score alike and ties go by label, so the others can never be among anyone's best. Without them
    a post copied a million times costs a top-k search no more than any other. A corpus with no more than
    `harmless` copies of any vector is not worth the shuffle and stays as it is.
    """
    marked = corpus.withColumn("_vector", fingerprint("embedding"))
    if marked.groupBy("_vector").count().filter(F.col("count") > harmless).isEmpty():
        return corpus
    if label != "id":
        # Two rows per label, as one of them may be the query itself.
        marked = top_per_group(marked, ["_vector", label], ["id"], 2)
        keep = 2 * keep
    return checkpoint_frame(
        top_per_group(marked, ["_vector"], [label, "id"], keep).select(corpus.columns)
    )


def exact_knn(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_self: bool = False,
    measure: Metric = cosine_metric,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Each query's best `k` of the whole corpus."""
    scored = score_exhaustively(
        queries,
        corpus,
        top_k_selector(k, skip_self=skip_self),
        measure=measure,
        block_rows=block_rows,
    )
    return rank_neighbours(scored, k)


def bucketed_knn(
    queries: DataFrame, corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's best `k` other rows in its `bucket`. A query that comes once per bucket searches several."""
    thinned = prune_duplicate_vectors(corpus, k + 1, harmless=block_rows)
    return rank_neighbours(
        score_between(
            queries, thinned, top_k_selector(k, skip_self=True), block_rows=block_rows
        ),
        k,
    )


def closeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The squared Euclidean distances between the rows of two matrices, negated so that higher is better."""
    return 2 * (left @ right.T) - squared_norms(left)[:, None] - squared_norms(right)


def knn_search(
    posts: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The `k` nearest posts to each `query_id`, by squared Euclidean distance between unit vectors."""
    corpus = posts.selectExpr("tweet_id AS id", "user_id", "embedding")
    wanted = queries.selectExpr("query_id AS id", "embedding")
    return exact_knn(
        wanted, corpus, k, measure=Metric(closeness), block_rows=block_rows
    ).selectExpr(
        "left.id AS query_id",
        "rank",
        "right.id AS tweet_id",
        "right.user_id",
        "abs(score) AS distance",
    )


def multiprobe_search(
    posts: DataFrame,
    seeds: DataFrame,
    planes: np.ndarray,
    k: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Each `seed_tweet_id`'s best posts in its own bucket and those one bit away (Lv et al., VLDB 2007)."""
    hashed = _with_buckets(
        posts.selectExpr("tweet_id AS id", "user_id", "embedding"), planes
    )
    corpus = hashed.withColumn("home", F.col("bucket"))
    flips = [0, *(1 << bit for bit in range(len(planes)))]
    probes = F.explode(F.array(*[F.expr(f"home ^ {flip}") for flip in flips]))
    found = bucketed_knn(
        _filter_to_seeds(corpus, seeds).withColumn("bucket", probes),
        corpus,
        k,
        block_rows,
    )
    return found.selectExpr(
        "left.id AS seed_tweet_id",
        "rank",
        "right.id AS tweet_id",
        "right.user_id",
        "bit_count(left.home ^ right.home) AS bits_off",
        "score AS similarity",
    )


def find_similar_users(
    authors: DataFrame, planes: np.ndarray, k: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each author direction, the `k` most similar others in the same hash bucket."""
    hashed = _with_buckets(authors, planes)
    found = bucketed_knn(hashed, hashed, k, block_rows)
    return found.selectExpr(
        "left.id AS user_id", "right.id AS similar_user", "score AS similarity", "rank"
    )


def build_bucket_edges(
    posts: DataFrame,
    seeds: DataFrame,
    planes: np.ndarray,
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Enough edges from each seed into its bucket to recommend `k` authors to anyone.

    Only seeds are scored, and a tile gives off only its best authors, so no bucket's pairs are formed.
    """
    corpus = _with_buckets(
        posts.selectExpr("tweet_id AS id", "user_id", "embedding"), planes
    )
    thinned = prune_duplicate_vectors(corpus, k + 2, "user_id", harmless=block_rows)
    select = top_k_selector(k + 1, "user_id", skip_self=True)
    scored = score_between(
        _filter_to_seeds(corpus, seeds), thinned, select, block_rows=block_rows
    )
    return scored.selectExpr(
        "left.id AS seed_tweet_id",
        "left.user_id AS post_owner",
        "right.user_id AS recommended_user",
        "score AS similarity",
    )


def _with_buckets(rows: DataFrame, planes: np.ndarray) -> DataFrame:
    return checkpoint_frame(
        rows.withColumn(
            "bucket", bucket_code(lsh_signature("embedding", planes), 0, len(planes))
        )
    )


def _filter_to_seeds(corpus: DataFrame, seeds: DataFrame) -> DataFrame:
    return pruned_semi_join(corpus, seeds.selectExpr("seed_tweet_id AS id"), ["id"])
