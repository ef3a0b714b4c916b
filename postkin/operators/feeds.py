"""Generate feeds of random posts that the viewer has neither written nor liked.

`posts` has `tweet_id` and `author` columns. Each `excluded` row holds a `viewer_id` and a `tweet_id` that must
not be shown to that viewer, such as a post they already liked.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postkin.operators.groups import assign_ids, add_group_row_number, top_per_group
from postkin.operators.joins import broadcast_if_small, lookup_join, semi_join
from postkin.workspace import checkpoint_frame, checkpoint_with_metric

FEED_SIZE = 5
# Caps the array of sampling attempts per viewer. Larger requests fall back to the full candidate list.
_MAX_TRIES = 10_000


@dataclass(frozen=True)
class Catalogue:
    """Posts indexed by `position` from 0 to `size - 1` for random sampling."""

    posts: DataFrame
    size: int

    @classmethod
    def of(cls, posts: DataFrame) -> "Catalogue":
        return cls(*assign_ids(posts, ["tweet_id"], "position"))

    def at(self, positions: DataFrame) -> DataFrame:
        """Return a superset of the posts at the requested `position` values."""
        return self.posts


def get_liked_posts(events: DataFrame) -> DataFrame:
    """Convert like events to feed exclusions."""
    return events.selectExpr("user_id AS viewer_id", "tweet_id")


def get_feed_candidates(
    posts: DataFrame, viewers: DataFrame, excluded: DataFrame, max_shards: int = 2**16
) -> DataFrame:
    """Return all eligible posts for each viewer. `viewers` must be distinct.

    The result is nearly a full cross join, so it suits only a few viewers; use `sample_feed_posts` at scale.
    Posts are sharded and viewers are replicated to every shard, so neither side has to fit in one task.
    """
    n_shards = min(max_shards, 4 * posts.sparkSession.sparkContext.defaultParallelism)
    sharded_posts = posts.withColumn(
        "_shard", F.pmod(F.xxhash64("tweet_id"), F.lit(n_shards))
    )
    replicated_viewers = viewers.withColumn(
        "_shard", F.expr(f"explode(sequence(0L, {n_shards - 1}))")
    )
    candidates = sharded_posts.join(replicated_viewers, "_shard").drop("_shard")
    return _filter_eligible_posts(
        candidates, semi_join(excluded, viewers, ["viewer_id"])
    )


def sample_feed_posts(
    catalogue: Catalogue, requests: DataFrame, excluded: DataFrame, seed: int
) -> DataFrame:
    """Sample `n_wanted` distinct eligible posts per `viewer_id`, or all if there are fewer, numbered by `slot`.

    Uses rejection sampling: generate a few random positions per viewer and keep the first eligible ones. The
    sample is uniform and its cost does not grow with the catalogue. In practice, a feed is underfilled only
    when much of the catalogue is ineligible for the viewer. Those viewers are resampled from their full
    candidate list, which is then not much larger than their own posts and likes.
    """
    columns = ["viewer_id", "slot", *catalogue.posts.drop("position").columns]
    position_expr = (
        f"pmod(xxhash64({seed}L, viewer_id, attempt), {max(catalogue.size, 1)})"
    )
    positions_expr = f"transform(sequence(1, least(2 * n_wanted + 2, {_MAX_TRIES})), attempt -> {position_expr})"
    attempts = requests.selectExpr(
        "viewer_id",
        "n_wanted",
        f"posexplode(array_distinct({positions_expr})) AS (turn, position)",
    )
    eligible = _filter_eligible_posts(
        attempts.join(catalogue.at(attempts), "position"), excluded
    )

    # Add a sentinel row with a null `turn` after each viewer's posts. If it gets a slot, the feed is underfilled.
    with_sentinels = eligible.unionByName(
        requests.select("viewer_id", "n_wanted"), allowMissingColumns=True
    )
    slot = F.row_number().over(
        Window.partitionBy("viewer_id").orderBy(F.asc_nulls_last("turn"))
    )
    ranked = with_sentinels.withColumn("slot", slot).filter("slot <= n_wanted")
    sampled, max_resample_size = checkpoint_with_metric(
        ranked, F.expr("max(if(turn IS NULL, n_wanted, NULL))")
    )
    if max_resample_size is None:
        return sampled.select(columns)

    underfilled = sampled.filter("turn IS NULL").select("viewer_id", "n_wanted")
    candidates = get_feed_candidates(
        catalogue.posts, underfilled, excluded, max_shards=catalogue.size // 100 + 1
    )
    random_order = [F.xxhash64(F.lit(seed), "viewer_id", "tweet_id"), "tweet_id"]
    resampled = top_per_group(
        candidates, ["viewer_id"], random_order, max_resample_size, "slot"
    ).filter("slot <= n_wanted")
    return (
        sampled.join(underfilled, "viewer_id", "left_anti")
        .select(columns)
        .unionByName(resampled.select(columns))
    )


def generate_feeds(
    posts: DataFrame,
    viewers: DataFrame,
    events: DataFrame,
    seed: int = 0,
    size: int = FEED_SIZE,
) -> DataFrame:
    """Generate a new feed for each viewer, deterministically for a given seed. `viewers` must be distinct."""
    return sample_feed_posts(
        Catalogue.of(posts),
        viewers.withColumn("n_wanted", F.lit(size)),
        get_liked_posts(events),
        seed,
    )


def get_latest_feeds(views: DataFrame) -> DataFrame:
    """Return the distinct posts in each signed-in viewer's latest feed, each with its minimum `slot`."""
    signed_in = views.filter("viewer_id IS NOT NULL")
    latest_feed_ids = signed_in.groupBy("viewer_id").agg(
        F.max("feed_id").alias("feed_id")
    )
    latest_views = lookup_join(
        signed_in,
        broadcast_if_small(latest_feed_ids),
        ["viewer_id", "feed_id"],
        "left_semi",
    )
    return latest_views.groupBy("viewer_id", "tweet_id").agg(
        F.min("slot").alias("slot")
    )


def refill_feeds(
    feeds: DataFrame, posts: DataFrame, events: DataFrame, seed: int = 0
) -> DataFrame:
    """Remove liked posts from each feed, renumber the remaining slots, and append one random post per removal."""
    feeds = checkpoint_frame(feeds)
    catalogue = Catalogue.of(posts)
    liked = get_liked_posts(events)
    liked_in_feed = semi_join(feeds, liked, ["viewer_id", "tweet_id"])
    to_remove = lookup_join(
        liked_in_feed, catalogue.posts.select("tweet_id"), ["tweet_id"], "left_semi"
    )
    removal_flags = to_remove.selectExpr("viewer_id", "tweet_id", "true AS leaves")
    flagged = checkpoint_frame(
        feeds.join(removal_flags, ["viewer_id", "tweet_id"], "left")
    )

    retained = add_group_row_number(
        flagged.filter("leaves IS NULL"), ["viewer_id"], ["slot", "tweet_id"], "place"
    )
    requests = (
        flagged.groupBy("viewer_id")
        .agg(
            F.count("leaves").alias("n_wanted"),
            F.expr("count_if(leaves IS NULL) AS n_kept"),
        )
        .filter("n_wanted > 0")
    )
    sampled = sample_feed_posts(
        catalogue,
        requests,
        liked.unionByName(flagged.select("viewer_id", "tweet_id")),
        seed,
    )
    replacements = sampled.join(requests, "viewer_id")
    return retained.selectExpr(
        "viewer_id", "int(place) AS slot", "tweet_id AS kept_tweet_id"
    ).unionByName(
        replacements.selectExpr(
            "viewer_id", "int(n_kept + slot) AS slot", "tweet_id AS new_tweet_id"
        ),
        allowMissingColumns=True,
    )


def _filter_eligible_posts(candidates: DataFrame, excluded: DataFrame) -> DataFrame:
    by_other_authors = candidates.filter("author != viewer_id")
    return by_other_authors.join(
        excluded.distinct(), ["viewer_id", "tweet_id"], "left_anti"
    )
