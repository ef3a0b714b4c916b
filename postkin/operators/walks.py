"""Multi-hop recommendations from walks of up to three high-similarity edges.

A walk is a row of `post` (start post), `end` (end post), `author` (author of the end post) and `value`
(product of the edge similarities). Walks are built backwards from their last edge, pruning at each post
those that cannot reach the top k. Each neighbour of a hub therefore joins to a short list, whereas forward
expansion would pair every seed that reaches the hub with everything reachable from it. Requests with a very
large top k allow little pruning, so they are expanded forwards separately, at a cost proportional to the
edges they reach.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postkin.functions.matrices import SCORE_DECIMALS
from postkin.operators.edges import STRONG_SIMILARITY, to_directed_edges
from postkin.operators.groups import top_per_group
from postkin.operators.joins import join_list_prefixes, lookup_join, semi_join
from postkin.operators.recommend import (
    DEEP_TOP_K,
    recommend_by_top_k_tier,
    get_servable_requests,
    top_k_per_request,
)
from postkin.workspace import checkpoint_frame, checkpoint_with_count


def multi_hop_recommendations(
    requests: DataFrame, pairs: DataFrame, min_similarity: float = STRONG_SIMILARITY
) -> DataFrame:
    """Return each request's top authors by best walk from its seed, with their shortest walk length as `hops`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and at most at 1")
    edges = to_directed_edges(pairs, min_similarity).selectExpr(
        "seed_tweet_id AS post",
        "other_tweet_id AS end",
        "recommended_user AS author",
        "similarity AS value",
    )
    # Values that differ by more than this margin remain distinct after two more hops and the final rounding.
    margin = 2 * 10**-SCORE_DECIMALS / min_similarity**2
    servable = get_servable_requests(requests).withColumnRenamed(
        "seed_tweet_id", "post"
    )
    return recommend_by_top_k_tier(
        servable,
        partial(
            _recommend_from_walks, checkpoint_frame(_best_per_route(edges)), margin
        ),
    )


def _recommend_from_walks(
    steps: DataFrame, margin: float, asks: DataFrame, k: int
) -> DataFrame:
    hop1 = checkpoint_frame(semi_join(steps, asks, ["post"]))
    hop2 = checkpoint_frame(semi_join(steps, hop1.selectExpr("end AS post"), ["post"]))
    if k > DEEP_TOP_K:
        walks = _prepend_steps(
            checkpoint_frame(_best_per_route(_prepend_steps(hop1, hop2))), steps
        )
    else:
        hop3 = _prune_walks(
            semi_join(steps, hop2.selectExpr("end AS post"), ["post"]), k, margin
        )
        walks = _prepend_steps(
            hop1, _prune_walks(_best_per_route(_prepend_steps(hop2, hop3)), k, margin)
        )
    grouped = walks.filter("end != post").groupBy("post", "author")
    scores = grouped.agg(F.round(F.max("value"), SCORE_DECIMALS).alias("score"))
    top_authors = checkpoint_frame(
        top_per_group(scores, ["post"], [F.desc("score"), "author"], k + 1, "position")
    )

    candidates = _with_hops(top_authors, hop1, hop2, k).withColumnRenamed(
        "author", "recommended_user"
    )
    eligible = join_list_prefixes(asks, candidates, "post", F.col("top_k") + 1).filter(
        "recommended_user != user_id"
    )
    return top_k_per_request(eligible, k).select(
        "request_id", "recommended_user", "score", "hops", "rank"
    )


def _best_per_route(walks: DataFrame) -> DataFrame:
    return walks.groupBy("post", "end", "author").agg(F.max("value").alias("value"))


def _prepend_steps(steps: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the edges in `steps`, plus each edge extended by every walk that starts at its end post."""
    prefixes = steps.selectExpr("post AS start", "end AS post", "value AS factor")
    extended = lookup_join(prefixes, walks, ["post"]).selectExpr(
        "start AS post", "end", "author", "factor * value AS value"
    )
    return steps.unionByName(extended)


def _prune_walks(walks: DataFrame, k: int, margin: float) -> DataFrame:
    """Drop walks that cannot place their author in the top `k` for any seed or user.

    Select each post's top `k + 2` walks with distinct authors and distinct end posts. Excluding the user and
    the seed removes at most one each, so at least `k` remain. A walk is pruned if every selected walk is
    guaranteed to outrank it: by more than `margin`, or with an equal or higher value and an author that
    sorts earlier.
    """
    walks = checkpoint_frame(walks)
    n_top_walks = k + 2
    hubs, n_hubs = checkpoint_with_count(
        walks.groupBy("post").count().filter(F.col("count") > 2 * n_top_walks)
    )
    if n_hubs == 0:
        return walks

    sort_order = [F.desc("value"), "author", "end"]
    top_walks = semi_join(walks, hubs, ["post"])
    for dedup_key in ("author", "end"):
        top_walks = top_per_group(top_walks, ["post", dedup_key], sort_order, 1).drop(
            "rank"
        )
    thresholds = (
        top_per_group(top_walks, ["post"], sort_order, n_top_walks)
        .withColumn("bar", F.min("value").over(Window.partitionBy("post")))
        .groupBy("post", "bar")
        .agg(
            F.expr(f"max(author) FILTER (WHERE value <= bar + {margin}) AS last_name"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") == n_top_walks)
    )
    keep_condition = f"bar IS NULL OR value > bar OR (value >= bar - {margin} AND author <= last_name)"
    return (
        lookup_join(walks, thresholds, ["post"], "left")
        .filter(keep_condition)
        .select(walks.columns)
    )


def _with_hops(
    top_authors: DataFrame, hop1: DataFrame, hop2: DataFrame, k: int
) -> DataFrame:
    """Add `hops`, the length of the shortest walk to each author, which may not be the highest-scoring walk."""
    one_hop = hop1.filter("end != post").selectExpr("post", "author", "1 AS hops")
    hop2_ends = hop2.groupBy(F.col("post").alias("middle"), "author").agg(
        F.expr("array(min(end), max(end)) AS ends")
    )
    prefixes = hop1.selectExpr("post", "end AS middle")
    if k > DEEP_TOP_K:
        reachable = lookup_join(prefixes, hop2_ends, ["middle"])
    else:
        candidates = lookup_join(
            prefixes, top_authors.select("post", "author"), ["post"]
        )
        reachable = lookup_join(candidates, hop2_ends, ["middle", "author"])
    two_hop = reachable.filter("ends != array(post, post)")
    hop_counts = one_hop.unionByName(two_hop.selectExpr("post", "author", "2 AS hops"))
    min_hops = hop_counts.groupBy("post", "author").agg(F.min("hops").alias("hops"))
    return top_authors.join(min_hops, ["post", "author"], "left").fillna({"hops": 3})
