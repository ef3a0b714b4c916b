"""Streaming jobs that consume both the post log and like events."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.feeds import (
    FEED_SIZE,
    Catalogue,
    sample_feed_posts,
    get_liked_posts,
)
from postkin.operators.groups import assign_ids, collect_ordered_list
from postkin.operators.joins import lookup_join
from postkin.operators.likes import deduplicate_likes
from postkin.operators.posts import deduplicate_log
from postkin.schemas import LIKE
from postkin.sources.folders import Folder
from postkin.sources.tables import KeyedTable, LoadTable
from postkin.streaming.job import MicroBatchJob
from postkin.workspace import checkpoint_frame


def union_activity(log: DataFrame, *other_streams: DataFrame) -> DataFrame:
    """Union log lines, like events and optionally pairs into one stream so they share a single checkpoint."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        other_streams,
        log.drop("text"),
    )


def _extract_posts(batch: DataFrame) -> DataFrame:
    return deduplicate_log(batch.filter("line_id IS NOT NULL")).selectExpr(
        "tweet_id", "user_id AS author", "logged_at"
    )


def extract_like_events(batch: DataFrame) -> DataFrame:
    """Return the like events from a `union_activity` micro-batch."""
    return batch.filter("like_id IS NOT NULL").select(
        "like_id", "user_id", "tweet_id", "ts"
    )


class LikeRecorder(MicroBatchJob):
    """Records each user's first like of a post, buffering it without a timeout until the post arrives.

    A stream-stream join would keep every like in state indefinitely and skew a viral post's likes onto one task.
    This job buffers only the likes that arrive before their post.
    """

    def __init__(self, folder: Folder):
        accepted_schema = "user_id string, tweet_id bigint, author string, like_id bigint, ts timestamp_ntz, early boolean"
        self.accepted = KeyedTable(
            folder / "accepted", accepted_schema, ["user_id", "tweet_id"]
        )
        self.held = LoadTable(folder / "held", LIKE, hashed_by=["tweet_id"])
        post_schema = "tweet_id bigint, author string, logged_at timestamp_ntz"
        self.posts = LoadTable(folder / "posts", post_schema, hashed_by=["tweet_id"])
        super().__init__(folder, self.accepted, self.held, self.posts)

    def process(self, batch: DataFrame, load_id: int) -> None:
        existing_posts = checkpoint_frame(
            self.posts.matching(batch, ["tweet_id"]).drop("load")
        )
        new_posts = checkpoint_frame(
            _extract_posts(batch).join(existing_posts, "tweet_id", "left_anti")
        )
        events = extract_like_events(batch)
        posts = new_posts.unionByName(existing_posts)
        buffered_likes = self.held.matching(new_posts, ["tweet_id"]).drop("load")
        likes = checkpoint_frame(
            lookup_join(
                deduplicate_likes(events.unionByName(buffered_likes)),
                posts,
                ["tweet_id"],
                "left",
            )
        )

        matched_likes = likes.filter("author IS NOT NULL")
        existing_likes = self.accepted.lookup(matched_likes).selectExpr(
            "user_id", "tweet_id", "struct(ts, like_id) AS stored"
        )
        is_earliest = "stored IS NULL OR struct(ts, like_id) < stored"
        earliest_likes = matched_likes.join(
            existing_likes, self.accepted.keys, "left"
        ).filter(is_earliest)
        self.accepted.upsert(
            earliest_likes.selectExpr(
                *events.columns, "author", "ts < logged_at AS early"
            ),
            load_id,
        )
        self.held.append(likes.filter("author IS NULL").select(events.columns), load_id)
        self.posts.append(new_posts, load_id)

    def result(self) -> DataFrame:
        return self.accepted.current()


@dataclass(frozen=True)
class _StoredCatalogue(Catalogue):
    table: LoadTable

    def at(self, positions: DataFrame) -> DataFrame:
        return self.table.matching(positions, ["position"]).drop("load")


class LiveFeeds(MicroBatchJob):
    """Maintains a full feed for every user who has posted or liked, replacing liked posts in the same micro-batch."""

    def __init__(self, folder: Folder, seed: int = 0, size: int = FEED_SIZE):
        feed_schema = (
            "viewer_id string, feed array<struct<tweet_id bigint, author string>>"
        )
        self.feeds = KeyedTable(folder / "feeds", feed_schema, ["viewer_id"])
        self.liked = LoadTable(
            folder / "liked",
            "viewer_id string, tweet_id bigint",
            hashed_by=["viewer_id"],
        )
        # The latest load lists the viewers whose feeds are still incomplete because too few posts were available.
        self.short = LoadTable(folder / "short", "viewer_id string")
        self.posts = LoadTable(
            folder / "posts",
            "tweet_id bigint, author string, position bigint",
            ["position"],
        )
        self.post_ids = LoadTable(
            folder / "post_ids", "tweet_id bigint", hashed_by=["tweet_id"]
        )
        self._seed, self._size = seed, size
        super().__init__(
            folder, self.feeds, self.short, self.liked, self.posts, self.post_ids
        )

    def process(self, batch: DataFrame, load_id: int) -> None:
        n_existing = self.post_ids.read().count()
        unseen_posts = self.post_ids.unseen(_extract_posts(batch).drop("logged_at"))
        new_posts, n_new = assign_ids(
            unseen_posts, ["tweet_id"], "position", n_existing
        )
        self.posts.append(new_posts, load_id)
        catalogue = _StoredCatalogue(
            self.posts.read().drop("load"), n_existing + n_new, self.posts
        )

        likes = get_liked_posts(extract_like_events(batch)).dropna().distinct()
        incomplete_feeds = checkpoint_frame(self._feeds_with_gaps(batch, likes))
        retained_posts = incomplete_feeds.selectExpr(
            "viewer_id", "explode(kept.tweet_id) AS tweet_id"
        )
        excluded_posts = likes.unionByName(retained_posts).unionByName(
            self.liked.matching(incomplete_feeds, ["viewer_id"]).drop("load")
        )
        sampled_posts = sample_feed_posts(
            catalogue,
            incomplete_feeds,
            excluded_posts,
            seed=(self._seed << 32) + load_id,
        )
        additions = sampled_posts.groupBy("viewer_id").agg(
            collect_ordered_list(F.struct("tweet_id", "author"), "slot").alias("added")
        )
        feed_expr = "concat(kept, coalesce(added, array())) AS feed"
        updated_feeds = checkpoint_frame(
            incomplete_feeds.join(additions, "viewer_id", "left").selectExpr(
                "viewer_id", feed_expr
            )
        )

        self.feeds.upsert(updated_feeds, load_id)
        self.short.append(
            updated_feeds.filter(F.size("feed") < self._size).select("viewer_id"),
            load_id,
        )
        self.liked.append(likes, load_id)
        self.post_ids.append(new_posts.select("tweet_id"), load_id)

    def result(self) -> DataFrame:
        slots = self.feeds.current().selectExpr(
            "viewer_id", "posexplode(feed) AS (place, post)"
        )
        return slots.selectExpr("viewer_id", "place + 1 AS slot", "post.*")

    def _feeds_with_gaps(self, batch: DataFrame, likes: DataFrame) -> DataFrame:
        """Return the feeds that are new, contain a liked post or are incomplete, with retained posts in `kept`."""
        active_viewers = batch.filter("user_id IS NOT NULL").selectExpr(
            "user_id AS viewer_id"
        )
        pending_viewers = (
            self.short.read()
            .filter(F.col("load") == self.short.last_load())
            .select("viewer_id")
        )
        viewers = active_viewers.unionByName(pending_viewers).distinct()
        current_feeds = checkpoint_frame(
            viewers.join(self.feeds.lookup(viewers), "viewer_id", "left")
        )
        feed_posts = current_feeds.selectExpr(
            "viewer_id", "explode(feed) AS post"
        ).withColumn("tweet_id", F.col("post.tweet_id"))
        liked_posts = (
            feed_posts.join(likes, likes.columns)
            .groupBy("viewer_id")
            .agg(F.collect_list("post").alias("gone"))
        )
        retained_expr = (
            "array_except(coalesce(feed, array()), coalesce(gone, array())) AS kept"
        )
        feeds = current_feeds.join(liked_posts, "viewer_id", "left").selectExpr(
            "viewer_id", retained_expr
        )
        return feeds.withColumn("n_wanted", self._size - F.size("kept")).filter(
            "n_wanted > 0"
        )
