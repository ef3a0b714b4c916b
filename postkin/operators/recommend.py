"""Who-to-follow recommendations: the authors whose posts are most similar to a seed post.

Each edge from the seed yields the other post's author as a candidate, unless the requesting user is on either
side. An author's score is their maximum similarity, even if negative. Ties are broken by ascending name.

A viral post has many requests and may have many edges, so requests are never joined directly to edges.
Each seed's edges are first reduced to a shortlist that contains the exact result for any user.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import (
    get_seed_edges,
    to_directed_edges,
    get_pairs_for_post,
)
from postkin.operators.groups import (
    MAP_SIDE_RANK_LIMIT,
    collect_ordered_list,
    top_per_group,
)
from postkin.operators.joins import broadcast_if_small, join_list_prefixes, lookup_join
from postkin.operators.posts import deduplicate_log
from postkin.operators.search import build_bucket_edges
from postkin.workspace import checkpoint_frame

DEFAULT_TOP_K = 5

# Above this `top_k`, a shortlist is too long to be pruned map-side before the shuffle.
DEEP_TOP_K = (MAP_SIDE_RANK_LIMIT - 2) // 3
_TOP_K_TIERS = (64, DEEP_TOP_K)

# A seed with more edges than this is a hot key and is spread across multiple tasks.
_HOT_SEED_EDGE_THRESHOLD = 10_000


def shortlist_candidates(
    edges: DataFrame, k: int, *, own_k: str | None = None, with_via: bool = False
) -> DataFrame:
    """Return, per seed, the candidates needed to compute the top `k` authors for any user.

    A post id can have several owners, and a candidate is excluded for a user who is its owner or author.
    It is therefore enough to keep `k + 1` authors per owner and two owners per author. At most `k + 3` of those
    are excluded for any user, and any `2k - 1` others cover `k` distinct authors, giving `3k + 2` in total.

    Each candidate has a shortlist `position` and an `owner_rank`; `with_via` adds the post that produced its score.
    `own_k` names a column with a per-seed limit, which may be lower than `k`.
    """
    via_aggs = (
        [
            F.expr(
                "min(struct(-similarity, other_tweet_id)).other_tweet_id AS via_tweet_id"
            )
        ]
        if with_via
        else []
    )
    order_by = [
        F.desc("score"),
        "recommended_user",
        *(["via_tweet_id"] if with_via else []),
        "post_owner",
    ]
    grouped_edges = edges.groupBy(
        "seed_tweet_id", "post_owner", "recommended_user", *([own_k] if own_k else [])
    )
    candidates = grouped_edges.agg(F.max("similarity").alias("score"), *via_aggs)
    k_expr = own_k or k

    candidates = top_per_group(
        candidates, ["seed_tweet_id", "post_owner"], order_by, k + 1, "owner_rank"
    )
    candidates = candidates.filter(f"owner_rank <= {k_expr} + 1L")
    candidates = top_per_group(
        candidates, ["seed_tweet_id", "recommended_user"], order_by, 2
    ).drop("rank")
    candidates = top_per_group(
        candidates, ["seed_tweet_id"], order_by, 3 * k + 2, "position"
    )
    return candidates.filter(f"position <= 3L * {k_expr} + 2")


def build_serving_table(
    edges: DataFrame, k: int = DEFAULT_TOP_K, with_via: bool = False
) -> DataFrame:
    """Collect each seed's shortlist into an `offers` array, so a request for up to `k` authors is a lookup."""
    candidates = shortlist_candidates(edges, k, with_via=with_via)
    candidate_struct = F.struct(
        *candidates.drop("seed_tweet_id", "position", "owner_rank").columns
    )
    return candidates.groupBy("seed_tweet_id").agg(
        collect_ordered_list(candidate_struct, "position").alias("offers")
    )


def merge_edges(
    serving_table: DataFrame,
    edges: DataFrame,
    k: int,
    crowded_edges: int = _HOT_SEED_EDGE_THRESHOLD,
) -> DataFrame:
    """Merge new edges into a table from `build_serving_table`. `edges` is read several times.

    Hot seeds (more than `crowded_edges` edges) are first pruned across many tasks. Every seed then has few edges,
    so a single shuffle by seed covers all shortlisting steps.
    """
    existing_edges = serving_table.selectExpr(
        "seed_tweet_id", "inline(offers)"
    ).withColumnRenamed("score", "similarity")
    edges = edges.select(existing_edges.columns)
    seed_key = ["seed_tweet_id"]
    hot_seeds = broadcast_if_small(
        edges.groupBy(seed_key)
        .count()
        .filter(F.col("count") > crowded_edges)
        .select(seed_key)
    )
    merged_edges = lookup_join(edges, hot_seeds, seed_key, "left_anti").unionByName(
        existing_edges
    )
    if not hot_seeds.isEmpty():
        pruned_edges = shortlist_candidates(
            lookup_join(edges, hot_seeds, seed_key, "left_semi"), k
        ).withColumnRenamed("score", "similarity")
        merged_edges = merged_edges.unionByName(
            pruned_edges.select(existing_edges.columns)
        )
    return build_serving_table(merged_edges.repartition(*seed_key), k)


def look_up_recommendations(
    requests: DataFrame, serving_table: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add an `answer` array per `user_id` and `seed_tweet_id`: the best candidate for each of up to `k` authors, ranked."""
    if k < 0:
        raise ValueError("k must not be negative")
    allowed_expr = "filter(coalesce(offers, array()), o -> o.post_owner != user_id AND o.recommended_user != user_id)"
    answer_expr = f"transform(slice(array_distinct(names), 1, {k}), name -> allowed[array_position(names, name) - 1])"
    return (
        lookup_join(requests, serving_table, ["seed_tweet_id"], "left")
        .selectExpr(*requests.columns, f"{allowed_expr} AS allowed")
        .selectExpr("*", "allowed.recommended_user AS names")
        .selectExpr(*requests.columns, f"{answer_expr} AS answer")
    )


def with_recommendations(
    requests: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Add an `answer` column computed from the similarity table. `requests` is read twice."""
    return look_up_recommendations(
        requests, build_serving_table(get_seed_edges(pairs, requests), k), k
    )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode each `answer` into one row per author, with `score` and `rank`."""
    passthrough_cols = recommendations.drop("answer").columns
    # posexplode_outer keeps the optimizer from evaluating `answer` again to check whether it is empty.
    exploded = recommendations.selectExpr(
        *passthrough_cols, "posexplode_outer(answer) AS (place, offer)"
    ).filter("place IS NOT NULL")
    return exploded.selectExpr(
        *passthrough_cols, "offer.recommended_user", "offer.score", "place + 1 AS rank"
    )


def recommend_for_seeds(
    requests: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` authors for each `user_id` and `seed_tweet_id`."""
    return explode_recommendations(with_recommendations(requests, pairs, k))


def recommend_for_post(
    pairs: DataFrame, tweet_id: int, user_id: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` authors for a single request, reading only the seed post's pairs."""
    request = pairs.sparkSession.range(1).select(
        F.lit(user_id).alias("user_id"),
        F.lit(tweet_id).cast("bigint").alias("seed_tweet_id"),
    )
    return recommend_for_seeds(request, get_pairs_for_post(pairs, tweet_id), k)


def recommend_from_posts(
    requests: DataFrame, posts: DataFrame, planes: np.ndarray, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute `recommend_for_seeds` over the same-bucket pairs of embedded posts, without materializing the pairs."""
    return explode_recommendations(
        look_up_recommendations(
            requests,
            build_serving_table(build_bucket_edges(posts, requests, planes, k), k),
            k,
        )
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Rename `tweet_id` to `seed_tweet_id`, apply the default `top_k`, and set a `reason` on invalid requests."""
    return requests.selectExpr(
        "request_id",
        "user_id",
        "tweet_id AS seed_tweet_id",
        f"bigint(coalesce(top_k, {DEFAULT_TOP_K})) AS top_k",
        """CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN tweet_id IS NULL THEN 'no_post'
                WHEN top_k < 0 THEN 'negative_top_k'
           END AS reason""",
    )


def get_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the `reason`."""
    return validate_requests(requests).filter("reason IS NOT NULL")


def get_servable_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with a positive `top_k`."""
    return (
        validate_requests(requests)
        .filter("reason IS NULL AND top_k > 0")
        .drop("reason")
    )


def recommend_by_top_k_tier(
    requests: DataFrame, recommend_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call `recommend_fn` with each `top_k` tier's requests and maximum `top_k`, and union the results.

    This keeps a few requests with a large `top_k` from changing how all the others are processed.
    """
    tier_col = sum((F.col("top_k") > limit).cast("int") for limit in _TOP_K_TIERS)
    max_k_per_tier = requests.groupBy(tier_col).agg(F.max("top_k")).collect() or [
        (0, 1)
    ]
    return reduce(
        DataFrame.unionByName,
        (
            recommend_fn(requests.filter(tier_col == tier), k)
            for tier, k in max_k_per_tier
        ),
    )


def rank_candidates(edges: DataFrame, k: int, own_k: str | None = None) -> DataFrame:
    """Build shortlists for up to `k` authors, where `position` is the smallest `top_k` that may need a candidate.

    That bound counts better candidates with the same owner and those with the same `owner_rank`. The latter all
    have different owners, so at most three are excluded for any user, and every two that remain cover an author.
    """
    shortlist = shortlist_candidates(edges, k, own_k=own_k)
    candidates = top_per_group(
        shortlist, ["seed_tweet_id", "owner_rank"], ["position"], 2 * k + 2, "turn"
    )
    min_k_expr = "bigint(greatest(1, owner_rank - 1, (turn - 1) div 2)) AS position"
    return candidates.selectExpr(
        "seed_tweet_id", "post_owner", "recommended_user", "score", min_k_expr
    )


def recommend_from_candidates(
    requests: DataFrame, candidates: DataFrame, max_k: int
) -> DataFrame:
    """Rank authors per request, joining each candidate only to requests whose `top_k` is large enough to need it."""
    joined = join_list_prefixes(requests, candidates, "seed_tweet_id", F.col("top_k"))
    eligible = joined.filter("post_owner != user_id AND recommended_user != user_id")
    if max_k <= DEEP_TOP_K:
        # These requests have few candidates, so the aggregation and the ranking can share one shuffle.
        eligible = eligible.repartition("request_id")
    scores = eligible.groupBy(*requests.columns, "recommended_user").agg(
        F.max("score").alias("score")
    )
    return top_k_per_request(scores, max_k).drop("top_k")


def recommend_for_requests(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the top authors for a table of requests, each with its own `top_k`.

    Because `top_k` is unbounded, shortlists are kept as rows instead of being collected into arrays. Each
    shortlist is sized for the maximum `top_k` requested for its seed.
    """

    def recommend_for_tier(tier_requests: DataFrame, max_k: int) -> DataFrame:
        max_k_per_seed = tier_requests.groupBy("seed_tweet_id").agg(
            F.max("top_k").alias("seed_k")
        )
        edges = lookup_join(
            to_directed_edges(pairs),
            broadcast_if_small(max_k_per_seed),
            ["seed_tweet_id"],
        )
        return recommend_from_candidates(
            tier_requests, rank_candidates(edges, max_k, "seed_k"), max_k
        )

    return recommend_by_top_k_tier(get_servable_requests(requests), recommend_for_tier)


def top_k_per_request(scores: DataFrame, max_k: int) -> DataFrame:
    """Rank authors within each request and keep its `top_k`."""
    ranked = top_per_group(
        scores, ["request_id"], [F.desc("score"), "recommended_user"], max_k
    )
    return ranked.filter("rank <= top_k")


def explain_requests(
    requests: DataFrame, pairs: DataFrame, post_log: DataFrame
) -> DataFrame:
    """Return each request's top author and their best-matching post, with the text of that post and the seed."""
    seed_requests = validate_requests(requests).select(
        "request_id", "user_id", "seed_tweet_id"
    )
    serving_table = build_serving_table(
        get_seed_edges(pairs, seed_requests), 1, with_via=True
    )
    top_candidates = look_up_recommendations(
        seed_requests, serving_table, 1
    ).selectExpr("request_id", "seed_tweet_id", "inline_outer(answer)")
    explanations = top_candidates.filter("score IS NOT NULL")
    posts = deduplicate_log(post_log)
    for role in ("seed", "via"):
        text_lookup = posts.selectExpr(
            f"tweet_id AS {role}_tweet_id", f"text AS {role}_text"
        )
        explanations = lookup_join(
            explanations, text_lookup, [f"{role}_tweet_id"], "left"
        )
    return explanations.select(
        "request_id",
        "recommended_user",
        "score",
        "via_tweet_id",
        "seed_text",
        "via_text",
    )


def get_candidate_authors(edges: DataFrame) -> DataFrame:
    """Return one row per seed and candidate author. `sole_owner` is set only if all their edges share one owner."""
    grouped_edges = edges.groupBy("seed_tweet_id", "recommended_user")
    return grouped_edges.agg(
        F.expr(
            "if(min(post_owner) = max(post_owner), min(post_owner), NULL) AS sole_owner"
        )
    )


def recommend_from_all_likes(
    accepted_likes: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` authors across all their likes, with the number of liked posts that yield each.

    An author in the overall top `k` is also in the top `k` of the seed that scores them highest, so `k`
    authors per like are enough. Only the top authors are then joined to all candidates to count their seeds.
    """
    requests = checkpoint_frame(
        accepted_likes.selectExpr("user_id", "tweet_id AS seed_tweet_id")
    )
    grouped_edges = get_seed_edges(pairs, requests).groupBy(
        "seed_tweet_id", "post_owner", "recommended_user"
    )
    edges = checkpoint_frame(grouped_edges.agg(F.max("similarity").alias("similarity")))
    per_like_scores = explode_recommendations(
        look_up_recommendations(requests, build_serving_table(edges, k), k)
    )
    author_scores = per_like_scores.groupBy("user_id", "recommended_user").agg(
        F.max("score").alias("score")
    )
    top_authors = top_per_group(
        author_scores, ["user_id"], [F.desc("score"), "recommended_user"], k
    )
    candidates = get_candidate_authors(edges)
    return (
        lookup_join(
            lookup_join(requests, top_authors, ["user_id"]),
            candidates,
            ["seed_tweet_id", "recommended_user"],
        )
        .filter("sole_owner IS DISTINCT FROM user_id")
        .groupBy("user_id", "recommended_user", "score", "rank")
        .agg(F.count("*").alias("n_seeds"))
        .select("user_id", "recommended_user", "score", "n_seeds", "rank")
    )


def get_most_liked_authors(accepted_likes: DataFrame, n: int) -> list[str]:
    """Return the names of the `n` authors with the most accepted likes."""
    top_authors = (
        accepted_likes.groupBy("author")
        .count()
        .orderBy(F.desc("count"), "author")
        .take(n)
    )
    return [row.author for row in top_authors]


def fill_with_popular(
    recommendations: DataFrame, accepted_likes: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Pad each user's `answer` up to `k` authors with the most liked authors not already in it."""
    popular_authors = F.lit(get_most_liked_authors(accepted_likes, k + 1)).cast(
        "array<string>"
    )
    author_names = F.array_union(
        F.col("answer.recommended_user"),
        F.array_remove(popular_authors, F.col("user_id")),
    )
    return (
        recommendations.withColumn("names", F.slice(author_names, 1, k))
        .selectExpr(
            "user_id",
            "answer.score",
            "posexplode_outer(names) AS (place, recommended_user)",
        )
        .filter("place IS NOT NULL")
        .selectExpr(
            "user_id",
            "recommended_user",
            "get(score, place) AS score",
            "if(place < size(score), 'similar', 'popular') AS origin",
            "place + 1 AS rank",
        )
    )
