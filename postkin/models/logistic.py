"""Logistic regression fitted with MLlib and stored as plain weights, so that scoring is a column expression."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.sources.folders import Folder
from postkin.workspace import checkpoint_with_metric

_SCHEMA = "intercept double, features array<string>, weights array<double>"


@dataclass(frozen=True)
class Logistic:
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "Logistic":
        """Fit a model for the boolean `label_col`. Returns a constant model unless both classes are present."""
        vector = array_to_vector(F.array(*feature_cols))
        label = F.col(label_col).cast("double")
        train_df = examples.select(vector.alias("features"), label.alias("label"))
        train_df, positive_rate = checkpoint_with_metric(train_df, F.avg("label"))
        if positive_rate in (None, 0, 1):
            return cls(
                {None: 0.0, 0: -10.0, 1: 10.0}[positive_rate],
                dict.fromkeys(feature_cols, 0.0),
            )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        return cls(
            model.intercept,
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        )

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        log_odds = sum(
            (F.col(feature) * weight for feature, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, folder: Folder) -> None:
        record = {
            "intercept": self.intercept,
            "features": list(self.weights),
            "weights": list(self.weights.values()),
        }
        folder.write_record(record)

    @classmethod
    def load(cls, folder: Folder) -> "Logistic":
        record = folder.read_record(_SCHEMA)
        return cls(record.intercept, dict(zip(record.features, record.weights)))
