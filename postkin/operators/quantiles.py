"""Approximate percentiles using a mergeable sketch, which avoids sorting each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 10_000


def percentile_sketch(column: str, percentiles: Sequence[int]) -> Column:
    """Aggregate `column` into an array of approximate percentiles, keeping the column name."""
    return F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], ACCURACY
    ).alias(column)


def explode_percentiles(
    summary: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Explode the array from `percentile_sketch` into one row per `percentile`."""
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), column)
    return summary.select(
        *summary.drop(column).columns,
        F.explode(percentile_map).alias("percentile", column),
    )
