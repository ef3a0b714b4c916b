"""Build the app's home page for all users in one batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.feeds import generate_feeds
from postkin.operators.groups import collect_ordered_list
from postkin.operators.likes import get_accepted_likes, get_latest_likes
from postkin.operators.posts import get_post_authors
from postkin.operators.recommend import with_recommendations
from postkin.workspace import checkpoint_frame


def build_home_pages(
    log: DataFrame, events: DataFrame, pairs: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the timeline size, latest like, recommended authors and feed for each author in the log."""
    log_lines = checkpoint_frame(log.select("line_id", "tweet_id", "user_id"))
    timeline_sizes = log_lines.groupBy("user_id").agg(F.count("*").alias("n_lines"))
    latest_likes = get_latest_likes(get_accepted_likes(events, log_lines)).select(
        "user_id", "seed_tweet_id"
    )
    users = checkpoint_frame(timeline_sizes.join(latest_likes, "user_id", "left"))

    feed_items = generate_feeds(
        get_post_authors(log_lines),
        users.selectExpr("user_id AS viewer_id"),
        events,
        seed,
    )
    feeds = feed_items.groupBy(F.col("viewer_id").alias("user_id")).agg(
        collect_ordered_list("tweet_id", "slot").alias("feed")
    )
    return (
        with_recommendations(users, pairs)
        .join(feeds, "user_id", "left")
        .selectExpr(
            "user_id",
            "n_lines",
            "seed_tweet_id",
            "answer.recommended_user AS recommended",
            "coalesce(feed, array()) AS feed",
        )
    )
