"""Graph operations on the stored similarity table, with posts as nodes and pairs as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.groups import add_group_row_number
from postkin.operators.joins import WantedKeys
from postkin.schemas import PAIR_COLUMNS

# Spark orders NaN above infinity, so this one comparison rejects both.
FINITE_SCORE_FILTER = "abs(similarity) < double('infinity')"
NON_NULL_FILTER = " AND ".join(f"{name} IS NOT NULL" for name in PAIR_COLUMNS)

# Minimum similarity for two posts to be treated as the same story.
STRONG_SIMILARITY = 0.8


def filter_valid_pairs(
    pairs: DataFrame, min_similarity: float | None = None
) -> DataFrame:
    """Return the pairs with no nulls and a finite score, optionally filtered by `min_similarity`."""
    valid_pairs = pairs.select(*PAIR_COLUMNS).filter(
        f"{NON_NULL_FILTER} AND {FINITE_SCORE_FILTER}"
    )
    return (
        valid_pairs
        if min_similarity is None
        else valid_pairs.filter(F.col("similarity") >= min_similarity)
    )


def get_pairs_for_post(pairs: DataFrame, tweet_id: int) -> DataFrame:
    """Return the pairs with the given post on either side. The filter is pushed down to the scan."""
    return pairs.filter(
        (F.col("tweet_id_1") == tweet_id) | (F.col("tweet_id_2") == tweet_id)
    )


def to_directed_edges(
    pairs: DataFrame, min_similarity: float | None = None
) -> DataFrame:
    """Expand each valid pair into an edge in each direction in a single scan. A self-pair yields one edge.

    The source is `seed_tweet_id` by `post_owner`; the destination is `other_tweet_id` by `recommended_user`.
    """
    directed_edges = filter_valid_pairs(pairs, min_similarity).selectExpr(
        """stack(
            2,
            true, tweet_id_1, user_id_1, tweet_id_2, user_id_2,
            tweet_id_1 != tweet_id_2, tweet_id_2, user_id_2, tweet_id_1, user_id_1
        ) AS (is_edge, seed_tweet_id, post_owner, other_tweet_id, recommended_user)""",
        "similarity",
    )
    return directed_edges.filter("is_edge").drop("is_edge")


def get_seed_edges(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the outgoing edges of each `seed_tweet_id` in `seeds`. The seed ID range is pushed down to the scan."""
    seed_keys = WantedKeys.of(seeds, ["seed_tweet_id"])
    in_range = seed_keys.in_range("seed_tweet_id", "tweet_id_1") | seed_keys.in_range(
        "seed_tweet_id", "tweet_id_2"
    )
    return seed_keys.pick(to_directed_edges(pairs.filter(in_range)))


def rank_seed_edges(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rank all edges of each seed by descending similarity."""
    sort_cols = [
        F.desc("similarity"),
        "other_tweet_id",
        "recommended_user",
        "post_owner",
    ]
    # Add a tiebreaker for duplicate rows; otherwise the sort would put them all in one range partition.
    edges = get_seed_edges(pairs, seeds).withColumn("_copy", F.spark_partition_id())
    return add_group_row_number(
        edges, ["seed_tweet_id"], [*sort_cols, "_copy"], "rank"
    ).selectExpr(
        "seed_tweet_id",
        "int(rank) AS rank",
        "post_owner",
        "other_tweet_id",
        "recommended_user",
        "similarity",
    )


def compact_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate valid pairs, keeping the highest-scoring row and putting the lower post ID first.

    Self-pairs are dropped. `n_rows` is the number of input rows that each output row replaces.
    """
    canonical_pairs = (
        filter_valid_pairs(pairs)
        .filter("tweet_id_1 != tweet_id_2")
        .selectExpr(
            "least(tweet_id_1, tweet_id_2) AS tweet_id_1",
            "greatest(tweet_id_1, tweet_id_2) AS tweet_id_2",
            "if(tweet_id_1 < tweet_id_2, user_id_1, user_id_2) AS user_id_1",
            "if(tweet_id_1 < tweet_id_2, user_id_2, user_id_1) AS user_id_2",
            "similarity",
        )
    )
    deduped = canonical_pairs.groupBy("tweet_id_1", "tweet_id_2").agg(
        F.expr("min(struct(-similarity, user_id_1, user_id_2, similarity)) AS best"),
        F.count("*").alias("n_rows"),
    )
    return deduped.select(
        "tweet_id_1",
        "best.user_id_1",
        "tweet_id_2",
        "best.user_id_2",
        "best.similarity",
        "n_rows",
    )


def get_discarded_pairs(pairs: DataFrame) -> DataFrame:
    """Return the rows that compaction rejects, each with a `reason`."""
    reason_expr = f"""
        CASE WHEN NOT ({NON_NULL_FILTER}) THEN 'incomplete'
             WHEN NOT ({FINITE_SCORE_FILTER}) THEN 'bad_score'
             WHEN tweet_id_1 = tweet_id_2 THEN 'self_pair'
        END AS reason"""
    return pairs.selectExpr(*PAIR_COLUMNS, reason_expr).filter("reason IS NOT NULL")


def build_author_graph(pairs: DataFrame) -> DataFrame:
    """Return the maximum similarity and the number of distinct post pairs for each pair of authors."""
    return (
        filter_valid_pairs(pairs)
        .filter("tweet_id_1 != tweet_id_2 AND user_id_1 != user_id_2")
        .groupBy(
            F.least("user_id_1", "user_id_2").alias("user_id_1"),
            F.greatest("user_id_1", "user_id_2").alias("user_id_2"),
        )
        .agg(
            F.max("similarity").alias("score"),
            F.expr(
                "count(DISTINCT least(tweet_id_1, tweet_id_2), greatest(tweet_id_1, tweet_id_2)) AS n_post_pairs"
            ),
        )
    )


def compute_post_degrees(pairs: DataFrame) -> DataFrame:
    """Return the pair count and maximum similarity for each post."""
    edges = to_directed_edges(pairs).groupBy(F.col("seed_tweet_id").alias("tweet_id"))
    return edges.agg(
        F.count("*").alias("n_pairs"), F.max("similarity").alias("best_similarity")
    )
