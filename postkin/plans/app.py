"""Jobs that build the app's user-facing data: users, timelines, likes and feeds."""

from pyspark.sql import DataFrame, SparkSession

from postkin.operators import feeds, likes, pages, posts
from postkin.operators.joins import lookup_join
from postkin.sources.datasets import Dataset
from postkin.sources.folders import output_folder
from postkin.sources.post_log import PostLog


def home_pages(
    spark: SparkSession, data_dir: str, log: str | None = None, seed: int = 0
) -> DataFrame:
    """Build each author's home page from the JSONL log: timeline size, latest like, recommended authors and feed.

    `log` is the folder of a live log. If omitted, the dataset's `post_log` table is first written to a new log.
    """
    data = Dataset(spark, data_dir)
    post_log = PostLog(output_folder(spark, log, "log"))
    if log is None:
        post_log.append(data["post_log"].orderBy("line_id"))
    return pages.build_home_pages(
        post_log.read(), data["like_events"], data.pairs(), seed
    )


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all authors, numbered in sorted order."""
    return posts.build_user_directory(Dataset(spark, data_dir)["post_log"])


def posts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of every user who has viewed a feed."""
    data = Dataset(spark, data_dir)
    return posts.get_posts_by_user(
        data["post_log"], data["feed_views"].selectExpr("viewer_id AS user_id")
    )


def post_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the post referenced by each request, if it exists in the log."""
    data = Dataset(spark, data_dir)
    return posts.look_up_posts(
        data["post_log"], data["rec_requests"].select("request_id", "tweet_id")
    )


def record_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked posts in order, with their authors."""
    data = Dataset(spark, data_dir)
    return likes.with_like_ordinal(
        likes.get_accepted_likes(data["like_events"], data["post_log"])
    )


def latest_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most recently liked post, which seeds their recommendations."""
    data = Dataset(spark, data_dir)
    return likes.get_latest_likes(
        likes.get_accepted_likes(data["like_events"], data["post_log"])
    )


def feed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewer with an open session, return all posts they have neither authored nor liked."""
    data = Dataset(spark, data_dir)
    viewers = data["open_sessions"].select("viewer_id").dropna().distinct()
    return feeds.get_feed_candidates(
        posts.get_post_authors(data["post_log"]),
        viewers,
        feeds.get_liked_posts(data["like_events"]),
    )


def feed_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample a random feed for every author. Use a different `seed` to refresh the feeds."""
    data = Dataset(spark, data_dir)
    log = data["post_log"]
    viewers = log.selectExpr("user_id AS viewer_id").distinct()
    sampled = feeds.generate_feeds(
        posts.get_post_authors(log), viewers, data["like_events"], seed
    )
    texts = posts.deduplicate_log(log).select("tweet_id", "text")
    return lookup_join(sampled, texts, ["tweet_id"]).select(*sampled.columns, "text")


def feed_refill(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each viewer's latest feed, with every liked post replaced by a random new one."""
    data = Dataset(spark, data_dir)
    latest_feeds = feeds.get_latest_feeds(data["feed_views"])
    return feeds.refill_feeds(
        latest_feeds,
        posts.get_post_authors(data["post_log"]),
        data["like_events"],
        seed,
    )


def feed_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of impressions liked within an hour, by day and feed slot."""
    data = Dataset(spark, data_dir)
    return likes.compute_feed_engagement(
        likes.label_views(data["feed_views"], data["like_events"])
    )
