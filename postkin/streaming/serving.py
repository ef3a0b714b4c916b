"""Serving tables of precomputed recommendations, updated incrementally as likes or pairs arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import to_directed_edges
from postkin.operators.groups import last_per_key, collect_ordered_list, top_per_group
from postkin.operators.joins import lookup_join, semi_join
from postkin.operators.likes import deduplicate_likes
from postkin.operators.recommend import (
    DEFAULT_TOP_K,
    explode_recommendations,
    look_up_recommendations,
    merge_edges,
    build_serving_table,
)
from postkin.schemas import LIKE
from postkin.sources.folders import Folder, output_folder
from postkin.sources.tables import KeyedTable, LoadTable
from postkin.streaming.activity import extract_like_events
from postkin.streaming.job import MicroBatchJob
from postkin.workspace import checkpoint_frame

_CANDIDATES_TYPE = (
    "array<struct<post_owner string, recommended_user string, score double>>"
)
_SHORTLIST_SCHEMA = f"seed_tweet_id bigint, offers {_CANDIDATES_TYPE}"


def _get_changed_seeds(
    incoming_likes: DataFrame, recommendations_table: KeyedTable, likes_table: LoadTable
) -> DataFrame:
    """Return the new seed (latest like) for each user whose seed is changed by the deduplicated incoming likes.

    A like is new unless it is already in `likes_table`. An older like can only become the seed again when a late
    event moves the current seed's timestamp back, so a user's full like history is read only in that case.
    """
    current_seeds = checkpoint_frame(
        recommendations_table.lookup(incoming_likes).select(incoming_likes.columns)
    )
    seed_times = current_seeds.selectExpr(
        "user_id", "tweet_id", "struct(ts, like_id) AS stored"
    )
    backdated_seeds = incoming_likes.join(seed_times, ["user_id", "tweet_id"]).filter(
        "struct(ts, like_id) < stored"
    )
    like_history = likes_table.matching(
        incoming_likes, ["user_id", "tweet_id"]
    ).unionByName(likes_table.matching(backdated_seeds, ["user_id"]))
    candidates = deduplicate_likes(
        incoming_likes.unionByName(current_seeds).unionByName(like_history.drop("load"))
    )
    latest_likes = last_per_key(candidates, ["user_id"], F.struct("ts", "like_id"))
    return checkpoint_frame(
        latest_likes.join(current_seeds, ["user_id", "like_id"], "left_anti")
    )


class LiveRecommendations(MicroBatchJob):
    """Updates each user's recommended authors from like events, using a startup snapshot of the log and pairs."""

    def __init__(
        self, folder: Folder, log: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
    ):
        self.lists = KeyedTable(
            folder / "lists", f"{LIKE}, recommended array<string>", ["user_id"]
        )
        self.likes = LoadTable(folder / "likes", LIKE, hashed_by=["user_id"])
        snapshot_dir = output_folder(folder.spark, None, "snapshot")
        self._logged = LoadTable(
            snapshot_dir / "posts", "tweet_id bigint", hashed_by=["tweet_id"]
        )
        self._logged.append(log.select("tweet_id"))
        self._shortlists = LoadTable(
            snapshot_dir / "shortlists", _SHORTLIST_SCHEMA, hashed_by=["seed_tweet_id"]
        )
        self._shortlists.append(build_serving_table(to_directed_edges(pairs), k))
        self._k = k
        super().__init__(folder, self.lists, self.likes)

    def process(self, batch: DataFrame, load_id: int) -> None:
        matched_likes = checkpoint_frame(
            semi_join(
                deduplicate_likes(batch),
                self._logged.matching(batch, ["tweet_id"]),
                ["tweet_id"],
            )
        )
        changed_seeds = _get_changed_seeds(
            matched_likes, self.lists, self.likes
        ).withColumn("seed_tweet_id", F.col("tweet_id"))
        recommendations = look_up_recommendations(
            changed_seeds,
            self._shortlists.matching(changed_seeds, ["seed_tweet_id"]),
            self._k,
        )
        self.lists.upsert(
            recommendations.selectExpr(
                *matched_likes.columns, "answer.recommended_user AS recommended"
            ),
            load_id,
        )
        self.likes.append(matched_likes, load_id)

    def result(self) -> DataFrame:
        return self.lists.current().selectExpr(
            "user_id", "tweet_id AS seed_tweet_id", "recommended"
        )


class LiveRecommender(MicroBatchJob):
    """Updates each user's recommended authors from a `union_activity` stream of posts, likes and pairs.

    Likes are buffered until their post arrives. New pairs are merged into their posts' shortlists. Scores only
    increase, so a candidate evicted from a shortlist is never needed again. Users affected by a shortlist change
    are found through `readers`, a reverse index from each post to every user who has ever had it as their seed.
    """

    def __init__(self, folder: Folder, k: int = DEFAULT_TOP_K):
        self.readers = LoadTable(
            folder / "readers",
            "user_id string, tweet_id bigint",
            hashed_by=["tweet_id"],
        )
        self.lists = KeyedTable(
            folder / "lists", f"{LIKE}, answer {_CANDIDATES_TYPE}", ["user_id"]
        )
        self.shortlists = KeyedTable(
            folder / "shortlists", _SHORTLIST_SCHEMA, ["seed_tweet_id"]
        )
        self.likes = LoadTable(folder / "likes", LIKE, hashed_by=["user_id"])
        self.held = LoadTable(folder / "held", LIKE, hashed_by=["tweet_id"])
        self.posts = LoadTable(
            folder / "posts", "tweet_id bigint", hashed_by=["tweet_id"]
        )
        self._k = k
        super().__init__(
            folder,
            self.readers,
            self.lists,
            self.shortlists,
            self.likes,
            self.held,
            self.posts,
        )

    def process(self, batch: DataFrame, load_id: int) -> None:
        existing_posts = checkpoint_frame(
            self.posts.matching(batch, ["tweet_id"]).drop("load")
        )
        new_posts = checkpoint_frame(
            batch.filter("line_id IS NOT NULL")
            .select("tweet_id")
            .subtract(existing_posts)
        )
        events = extract_like_events(batch).unionByName(
            self.held.matching(new_posts, ["tweet_id"]).drop("load")
        )
        posts = new_posts.union(existing_posts).withColumn("has_post", F.lit(True))
        likes = checkpoint_frame(
            lookup_join(deduplicate_likes(events), posts, ["tweet_id"], "left")
        )
        matched_likes = likes.filter("has_post").drop("has_post")
        changed_seeds = _get_changed_seeds(matched_likes, self.lists, self.likes)
        changed_shortlists = self._changed_shortlists(batch)

        self.readers.append(changed_seeds.select("user_id", "tweet_id"), load_id)
        self.lists.upsert(self._answers(changed_seeds, changed_shortlists), load_id)
        self.shortlists.upsert(changed_shortlists, load_id)
        self.likes.append(matched_likes, load_id)
        self.held.append(likes.filter("has_post IS NULL").drop("has_post"), load_id)
        self.posts.append(new_posts, load_id)

    def result(self) -> DataFrame:
        return explode_recommendations(
            self.lists.current().selectExpr(
                "user_id", "tweet_id AS seed_tweet_id", "answer"
            )
        )

    def _changed_shortlists(self, batch: DataFrame) -> DataFrame:
        edges = to_directed_edges(batch).drop("other_tweet_id")
        existing_shortlists = checkpoint_frame(self.shortlists.lookup(edges))
        previous_candidates = existing_shortlists.withColumnRenamed("offers", "before")
        merged_shortlists = merge_edges(existing_shortlists, edges, self._k).join(
            previous_candidates, "seed_tweet_id", "left"
        )
        return checkpoint_frame(
            merged_shortlists.filter("offers IS DISTINCT FROM before").drop("before")
        )

    def _answers(
        self, changed_seeds: DataFrame, changed_shortlists: DataFrame
    ) -> DataFrame:
        """Recompute recommendations for users whose seed changed or whose seed's shortlist changed."""
        seed_users = self.readers.matching(
            changed_shortlists.selectExpr("seed_tweet_id AS tweet_id"), ["tweet_id"]
        )
        unchanged_seed_users = checkpoint_frame(
            seed_users.join(changed_seeds, "user_id", "left_anti")
        )
        affected_seeds = semi_join(
            self.lists.lookup(unchanged_seed_users),
            unchanged_seed_users,
            ["user_id", "tweet_id"],
        ).drop("answer")
        requests = checkpoint_frame(
            changed_seeds.unionByName(affected_seeds).withColumn(
                "seed_tweet_id", F.col("tweet_id")
            )
        )
        unchanged_shortlists = self.shortlists.lookup(requests).join(
            changed_shortlists, "seed_tweet_id", "left_anti"
        )
        return look_up_recommendations(
            requests, changed_shortlists.unionByName(unchanged_shortlists), self._k
        ).drop("seed_tweet_id")


class TopAuthors(MicroBatchJob):
    """Maintains each post's top `k + 1` authors from a stream of pairs, so the requesting user can be excluded.

    An author's score never decreases, so evicted authors need no state: only a higher-scoring pair can restore them.
    """

    def __init__(self, folder: Folder, k: int = DEFAULT_TOP_K):
        schema = "tweet_id bigint, authors array<struct<recommended_user string, score double>>"
        self.lists = KeyedTable(folder / "top_authors", schema, ["tweet_id"])
        self._length = k + 1
        super().__init__(folder, self.lists)

    def process(self, batch: DataFrame, load_id: int) -> None:
        candidates = to_directed_edges(batch).selectExpr(
            "seed_tweet_id AS tweet_id", "recommended_user", "similarity AS score"
        )
        existing_authors = self.lists.lookup(candidates).selectExpr(
            "tweet_id", "inline(authors)"
        )
        scores = (
            candidates.unionByName(existing_authors)
            .groupBy("tweet_id", "recommended_user")
            .agg(F.max("score").alias("score"))
        )
        ranked = top_per_group(
            scores, ["tweet_id"], [F.desc("score"), "recommended_user"], self._length
        )
        authors = collect_ordered_list(F.struct("recommended_user", "score"), "rank")
        self.lists.upsert(
            ranked.groupBy("tweet_id").agg(authors.alias("authors")), load_id
        )

    def result(self) -> DataFrame:
        candidates = self.lists.current().selectExpr(
            "tweet_id", "posexplode(authors) AS (place, offer)"
        )
        return candidates.selectExpr("tweet_id", "offer.*", "place + 1 AS rank")
