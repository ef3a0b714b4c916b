"""Predicts the probability that a viewer likes a post in their feed.

The features are the feed position and the lift of the viewer's, author's and post's historical like rates
over the global rate. Unseen viewers, authors and posts default to the global rate.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.models.logistic import Logistic
from postkin.operators.joins import lookup_join
from postkin.sources.folders import Folder
from postkin.workspace import checkpoint_with_metric

_AGGREGATION_KEYS = {"viewer_id": "string", "author": "string", "tweet_id": "bigint"}
_FEATURES = ["depth", *(f"{key}_lift" for key in _AGGREGATION_KEYS)]
# Pseudo-count of views used to smooth each like rate toward the global rate.
_PRIOR_VIEWS = 10


@dataclass(frozen=True)
class LikeModel:
    """A persisted model: historical view and like counts, the global like rate, and the regression weights."""

    folder: Folder

    @classmethod
    def train(
        cls, labelled_views: DataFrame, authors: DataFrame, folder: Folder
    ) -> "LikeModel":
        """Train on views labelled with `liked` and save the model to a new folder."""
        views = lookup_join(labelled_views, authors, ["tweet_id"], "left").select(
            "slot", "liked", *_AGGREGATION_KEYS
        )
        views, global_rate = checkpoint_with_metric(
            views, F.expr("(count_if(liked) + 1) / (count(*) + 2)")
        )
        (folder / "general").write_record({"rate": global_rate})
        for key in _AGGREGATION_KEYS:
            counts = views.groupBy(key).agg(
                F.count("*").alias("n_views"), F.count_if("liked").alias("n_liked")
            )
            counts.write.parquet((folder / key).path)
        model = cls(folder)
        Logistic.fit(
            model._with_features(views, in_tallies=True), _FEATURES, "liked"
        ).save(folder / "weights")
        return model

    def score(self, views: DataFrame, authors: DataFrame) -> DataFrame:
        """Add the predicted like `probability` to each view."""
        features_df = self._with_features(
            lookup_join(views, authors, ["tweet_id"], "left"), in_tallies=False
        )
        probability = Logistic.load(self.folder / "weights").probability()
        return features_df.select(*views.columns, probability.alias("probability"))

    def _with_features(self, views: DataFrame, in_tallies: bool) -> DataFrame:
        """Add the feature columns.

        If the stored counts include these views (`in_tallies`), use leave-one-out counts to avoid target leakage.
        """
        global_rate = (self.folder / "general").read_record("rate double").rate
        own_positive, own_negative = (
            ("int(liked)", "int(NOT liked)") if in_tallies else ("0", "0")
        )
        positive_expr = (
            f"1 + (n_liked - {own_positive}) / {_PRIOR_VIEWS * global_rate!r}D"
        )
        negative_expr = f"1 + (n_views - n_liked - {own_negative}) / {_PRIOR_VIEWS * (1 - global_rate)!r}D"
        for key, key_type in _AGGREGATION_KEYS.items():
            counts = (self.folder / key).read_parquet(
                f"{key} {key_type}, n_views bigint, n_liked bigint"
            )
            lift_expr = (
                f"coalesce(ln({positive_expr}) - ln({negative_expr}), 0) AS {key}_lift"
            )
            views = lookup_join(views, counts, [key], "left").selectExpr(
                *views.columns, lift_expr
            )
        return views.withColumn("depth", F.expr("ln(greatest(slot, 1))"))
