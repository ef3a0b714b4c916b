"""Recommender evaluation metrics: request outcomes, author exposure and hit rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import get_seed_edges
from postkin.operators.joins import lookup_join
from postkin.operators.likes import with_like_ordinal
from postkin.operators.recommend import (
    DEFAULT_TOP_K,
    validate_requests,
    get_candidate_authors,
    with_recommendations,
)
from postkin.workspace import checkpoint_frame, checkpoint_with_metric


def compute_request_outcomes(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the eligible authors for each request and classify why its result is full, short or empty.

    The count is the seed's candidate authors minus those excluded for the user, which avoids joining requests
    to individual edges.
    """
    validated_requests = validate_requests(requests)
    candidates = checkpoint_frame(
        get_candidate_authors(get_seed_edges(pairs, validated_requests))
    )
    candidate_counts = candidates.groupBy("seed_tweet_id").agg(
        F.count("*").alias("n_offered")
    )
    excluded_counts = (
        candidates.withColumn(
            "user_id",
            F.expr("explode(array_distinct(array(recommended_user, sole_owner)))"),
        )
        .groupBy("seed_tweet_id", "user_id")
        .agg(
            F.count("*").alias("n_closed"),
            F.expr("count_if(user_id = sole_owner) AS n_owned"),
        )
    )
    with_counts = lookup_join(
        validated_requests, candidate_counts, ["seed_tweet_id"], "left"
    )
    with_counts = lookup_join(
        with_counts, excluded_counts, ["seed_tweet_id", "user_id"], "left"
    )
    n_authors_expr = (
        "if(reason IS NULL, coalesce(n_offered, 0) - coalesce(n_closed, 0), 0)"
    )
    outcome_expr = """
        CASE WHEN reason IS NOT NULL THEN 'invalid'
             WHEN n_offered IS NULL THEN 'no_edges'
             WHEN n_owned = n_offered THEN 'own_post'
             WHEN n_authors = 0 THEN 'none_left'
             WHEN n_authors < top_k THEN 'short'
             ELSE 'full'
        END AS outcome"""
    return with_counts.withColumn("n_authors", F.expr(n_authors_expr)).selectExpr(
        "request_id", "n_authors", outcome_expr
    )


def compute_author_exposure(recommendations: DataFrame) -> DataFrame:
    """Return each recommended author's request, distinct user and rank-1 counts and share of all recommendations."""
    per_author = recommendations.groupBy("recommended_user").agg(
        F.count("*").alias("n_requests"),
        F.count_distinct("user_id").alias("n_users"),
        F.expr("count_if(rank = 1) AS n_first"),
    )
    exposure, n_recommendations = checkpoint_with_metric(
        per_author, F.sum("n_requests")
    )
    return exposure.withColumn(
        "share", F.col("n_requests") / F.lit(n_recommendations or 1)
    )


def backtest_recommendations(
    accepted_likes: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute daily hit counts and mean reciprocal rank (MRR) from consecutive likes.

    A trial is a hit if the author of the user's next liked post is in the top `k` for their previous like.
    """
    likes = with_like_ordinal(accepted_likes)
    next_likes = likes.selectExpr(
        "user_id", "ordinal - 1 AS ordinal", "author AS next_author"
    )
    trials = likes.join(next_likes, ["user_id", "ordinal"]).selectExpr(
        "user_id", "tweet_id AS seed_tweet_id", "date(ts) AS like_date", "next_author"
    )
    outcomes = with_recommendations(checkpoint_frame(trials), pairs, k).selectExpr(
        "like_date",
        "size(answer) > 0 AS answered",
        "array_position(answer.recommended_user, next_author) AS place",
    )
    return outcomes.groupBy("like_date").agg(
        F.count("*").alias("n_trials"),
        F.expr("count_if(answered) AS n_answered"),
        F.expr("count_if(place > 0) AS n_hits"),
        F.expr("avg(if(place > 0, 1 / place, 0)) AS mrr"),
    )
