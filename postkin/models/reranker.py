"""Second-stage ranking: rerank the recommender's top authors by the probability of a future like.

In addition to similarity, the model uses the author's overall popularity and the user's affinity for them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.models.logistic import Logistic
from postkin.operators.groups import top_per_group
from postkin.operators.joins import lookup_join
from postkin.operators.likes import get_latest_likes
from postkin.operators.recommend import DEFAULT_TOP_K, recommend_for_seeds
from postkin.sources.folders import Folder
from postkin.workspace import checkpoint_frame

N_CANDIDATES = 20
_FEATURES = ["score", "popularity", "affinity", "activity"]


@dataclass(frozen=True)
class Reranker:
    """A persisted reranking model."""

    folder: Folder

    @classmethod
    def train(
        cls, accepted_likes: DataFrame, pairs: DataFrame, cutoff: Column, folder: Folder
    ) -> "Reranker":
        """Train on candidates as of `cutoff`, labelled by whether they were liked afterwards, and save the model."""
        positives = accepted_likes.filter(F.col("ts") >= cutoff).selectExpr(
            "user_id", "author AS recommended_user", "true AS hit"
        )
        examples = _build_candidates(
            accepted_likes.filter(F.col("ts") < cutoff), pairs
        ).join(positives.distinct(), ["user_id", "recommended_user"], "left")
        Logistic.fit(examples.fillna({"hit": False}), _FEATURES, "hit").save(folder)
        return cls(folder)

    def recommend(
        self, accepted_likes: DataFrame, pairs: DataFrame, k: int = DEFAULT_TOP_K
    ) -> DataFrame:
        """Return each user's top `k` candidates by predicted probability, with their similarity-only `base_rank`."""
        scored = _build_candidates(accepted_likes, pairs).withColumn(
            "chance", Logistic.load(self.folder).probability()
        )
        ranked = top_per_group(scored, ["user_id"], [F.desc("chance"), "base_rank"], k)
        return ranked.select("user_id", "rank", "recommended_user", "base_rank")


def _build_candidates(accepted_likes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate candidate authors from each user's latest like and add their features."""
    seeds = checkpoint_frame(
        get_latest_likes(accepted_likes).selectExpr(
            "user_id", "seed_tweet_id", "ln(n_likes) AS activity"
        )
    )
    likes = accepted_likes.selectExpr("user_id", "author AS recommended_user")
    popularity = likes.groupBy("recommended_user").agg(
        F.expr("log1p(count(*)) AS popularity")
    )
    affinity = likes.groupBy("user_id", "recommended_user").agg(
        F.expr("log1p(count(*)) AS affinity")
    )
    candidates = recommend_for_seeds(seeds, pairs, N_CANDIDATES).withColumnRenamed(
        "rank", "base_rank"
    )
    features_df = lookup_join(
        candidates, popularity, ["recommended_user"], "left"
    ).join(affinity, likes.columns, "left")
    return features_df.fillna({"popularity": 0.0, "affinity": 0.0})
