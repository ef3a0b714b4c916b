"""Derive accepted likes, recommendation seeds and engagement metrics from like events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.functions.times import MICROS_PER_HOUR, epoch_micros
from postkin.operators.groups import add_group_row_number
from postkin.operators.joins import lookup_join
from postkin.operators.posts import get_post_authors
from postkin.workspace import checkpoint_frame


def deduplicate_likes(events: DataFrame) -> DataFrame:
    """Keep the first like per user and post, ordered by client timestamp and then by arrival."""
    valid_events = events.filter("user_id IS NOT NULL AND tweet_id IS NOT NULL")
    first_likes = valid_events.groupBy("user_id", "tweet_id").agg(
        F.expr("min(struct(ts, like_id)) AS first")
    )
    return first_likes.select("user_id", "tweet_id", "first.like_id", "first.ts")


def get_accepted_likes(events: DataFrame, log: DataFrame) -> DataFrame:
    """Return the deduplicated likes of posts in the log, with each post's `author`."""
    accepted_likes = lookup_join(
        deduplicate_likes(events), get_post_authors(log), ["tweet_id"]
    )
    return accepted_likes.select("user_id", "tweet_id", "author", "like_id", "ts")


def with_like_ordinal(accepted_likes: DataFrame) -> DataFrame:
    """Add an `ordinal` column that numbers each user's likes chronologically."""
    return add_group_row_number(
        accepted_likes, ["user_id"], ["ts", "like_id"], "ordinal"
    )


def get_latest_likes(accepted_likes: DataFrame) -> DataFrame:
    """Return each user's most recently liked post, which is their recommendation seed."""
    latest = accepted_likes.groupBy("user_id").agg(
        F.expr("max(struct(ts, like_id, tweet_id)) AS last"),
        F.count("*").alias("n_likes"),
    )
    return latest.selectExpr(
        "user_id", "last.tweet_id AS seed_tweet_id", "last.ts", "n_likes"
    )


def get_current_seeds(events: DataFrame, log: DataFrame) -> DataFrame:
    """Compute and checkpoint the `seed_tweet_id` used to generate recommendations for each `user_id`."""
    return checkpoint_frame(
        get_latest_likes(get_accepted_likes(events, log)).select(
            "user_id", "seed_tweet_id"
        )
    )


def label_views(
    views: DataFrame, events: DataFrame, window_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Label each signed-in view with whether the viewer `liked` the post within the attribution window (inclusive).

    Timestamps are bucketed into periods of the window's length. A view counts as liked if the last like in
    its period is at or after the view, or the first like in the next period falls within the window. Both
    timestamps are aggregated into one row, which avoids a many-to-many join between views and likes.
    """

    def get_period_start(micros_col: str) -> Column:
        return F.expr(f"{micros_col} - pmod({micros_col}, {window_micros})")

    likes = events.select(
        F.col("user_id").alias("viewer_id"),
        "tweet_id",
        epoch_micros(F.col("ts")).alias("micros"),
    )
    like_bounds = (
        likes.withColumn("own_period", get_period_start("micros"))
        .selectExpr(
            "*",
            f"posexplode(array(own_period, own_period - {window_micros})) AS (ahead, _period)",
        )
        .groupBy("viewer_id", "tweet_id", "_period")
        .agg(
            F.expr("max(micros) FILTER (WHERE ahead = 0) AS last_own"),
            F.expr("min(micros) FILTER (WHERE ahead = 1) AS first_next"),
        )
    )
    signed_in_views = views.filter("viewer_id IS NOT NULL").withColumn(
        "_shown", epoch_micros(F.col("shown_at"))
    )
    signed_in_views = signed_in_views.withColumn("_period", get_period_start("_shown"))
    liked_expr = f"(last_own >= _shown OR first_next <= _shown + {window_micros}) IS TRUE AS liked"
    return lookup_join(
        signed_in_views, like_bounds, ["viewer_id", "tweet_id", "_period"], "left"
    ).selectExpr(*views.columns, liked_expr)


def compute_feed_engagement(labelled_views: DataFrame) -> DataFrame:
    """Aggregate views, distinct viewers, liked views and like rate per day and feed slot."""
    counts = labelled_views.groupBy(
        F.col("shown_at").cast("date").alias("view_date"), "slot"
    ).agg(
        F.count("*").alias("n_views"),
        F.count_distinct("viewer_id").alias("n_viewers"),
        F.count_if("liked").alias("n_liked"),
    )
    return counts.withColumn("like_rate", F.expr("n_liked / n_views"))
