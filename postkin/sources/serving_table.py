"""The serving table: precomputed author rankings for each post, so that a request only needs a lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.edges import to_directed_edges
from postkin.operators.groups import collect_ordered_list
from postkin.operators.recommend import (
    DEFAULT_TOP_K,
    recommend_by_top_k_tier,
    recommend_from_candidates,
    get_servable_requests,
    rank_candidates,
)
from postkin.sources.folders import Folder
from postkin.sources.tables import LoadTable
from postkin.workspace import checkpoint_frame

_CANDIDATE_SCHEMA = "seed_tweet_id bigint, post_owner string, recommended_user string, score double, position bigint"
_UNBOUNDED_TOP_K = 2**31 - 1


class ServingTable(LoadTable):
    """Ranked candidates stored as rows rather than arrays, so candidates per seed and `top_k` are unbounded."""

    def __init__(self, folder: Folder):
        super().__init__(folder, _CANDIDATE_SCHEMA, hashed_by=["seed_tweet_id"])

    def build(self, pairs: DataFrame) -> None:
        """Write ranked candidates for all posts as a new version. The old one serves requests until the commit."""
        self.rewrite(
            checkpoint_frame(
                rank_candidates(to_directed_edges(pairs), _UNBOUNDED_TOP_K)
            )
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each `request_id` with its list of `recommended` authors, which is empty for invalid requests."""
        ranked_df = recommend_by_top_k_tier(
            get_servable_requests(requests), self._look_up
        )
        authors_df = ranked_df.groupBy("request_id").agg(
            collect_ordered_list("recommended_user", "rank").alias("names")
        )
        responses = requests.join(authors_df, "request_id", "left")
        return responses.selectExpr(
            "request_id", "coalesce(names, array()) AS recommended"
        )

    def answer_one(
        self, tweet_id: int, user_id: str, top_k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return the `recommended_user`, `score` and `rank` rows for a single request."""
        values = {
            "request_id": 0,
            "user_id": user_id,
            "tweet_id": tweet_id,
            "top_k": top_k,
        }
        request = self.folder.spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )
        return self._look_up(get_servable_requests(request), top_k).select(
            "recommended_user", "score", "rank"
        )

    def _look_up(self, requests: DataFrame, max_top_k: int) -> DataFrame:
        candidates = self.matching(requests, ["seed_tweet_id"]).filter(
            F.col("position") <= max_top_k
        )
        return recommend_from_candidates(requests, candidates, max_top_k)
