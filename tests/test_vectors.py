import math
from itertools import product

import pytest

from postkin.functions.vectors import all_finite
from postkin.operators.vectors import get_valid_vectors
from postkin.sources.datasets import Dataset
from tests.support import assert_rows, final_plan

EDGE_CASE_COORDINATES = [None, math.nan, math.inf, -math.inf, 0.0, -3e38, 3e38]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_all_finite_checks_every_coordinate(spark, kind):
    vectors = [
        list(vector)
        for length in range(4)
        for vector in product(EDGE_CASE_COORDINATES, repeat=length)
    ]
    expected = [
        all(x is not None and math.isfinite(x) for x in vector) for vector in vectors
    ]
    df = spark.createDataFrame(
        list(enumerate([*vectors, None])), f"id int, vector array<{kind}>"
    )
    assert_rows(df.select("id", all_finite("vector")), enumerate([*expected, None]))


def test_vector_validation_uses_whole_stage_codegen(spark, awkward):
    plan = final_plan(get_valid_vectors(Dataset(spark, awkward)["post_vectors"]))
    assert "*(1) Filter" in plan
