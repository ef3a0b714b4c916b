"""Column expressions for vectors and vector pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postkin.functions.matrices import round_scores, to_matrix, unit_rows


def all_finite(vector: Column | str) -> Column:
    """Return whether no element is null, NaN or infinite, or null for a null vector.

    This runs on every vector scan, so it avoids higher-order functions, which Spark's codegen does not support.
    It relies on NaN sorting above infinity, and on `array_contains` returning null instead of false when
    there is no match and the array contains nulls.
    """
    infinity = F.lit(float("inf")).cast("float")
    is_finite = F.array_contains(vector, -infinity).eqNullSafe(False) & (
        F.array_max(vector) < infinity
    )
    return (F.array_size(vector) == 0) | is_finite


def is_zero(vector: Column | str) -> Column:
    """Return whether every element is zero."""
    return F.forall(vector, lambda x: x == 0)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def fingerprint(vector: Column | str) -> Column:
    """Compute a 128-bit hash to use as the grouping key for duplicate vectors."""
    return F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )


def cosine(left_vector: Column | str, right_vector: Column | str) -> Column:
    """Compute the cosine similarity of two valid vectors, rounded to the stored precision; 0 if either is zero."""

    @F.arrow_udf(DoubleType())
    def compute_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            round_scores(
                np.einsum(
                    "ij,ij->i", unit_rows(to_matrix(left)), unit_rows(to_matrix(right))
                )
            )
        )

    return compute_cosines(left_vector, right_vector)
