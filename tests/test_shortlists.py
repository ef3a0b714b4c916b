import pytest

from postkin.operators.recommend import (
    explode_recommendations,
    look_up_recommendations,
    merge_edges,
    build_serving_table,
)
from postkin.workspace import checkpoint_frame
from tests.support import assert_rows, collect_sorted, shuffled_rows


@pytest.fixture(scope="module")
def edges(spark):
    """Return skewed edges where 10% start at a single seed with three owners."""
    return spark.range(2000).selectExpr(
        "if(id < 200, 0, id div 5) AS seed_tweet_id",
        "concat('user', id % 3) AS post_owner",
        "concat('user', id % 17) AS recommended_user",
        "pmod(hash(id), 100) / 100 AS similarity",
    )


def test_new_edges_are_shuffled_once(spark, edges):
    empty_table = checkpoint_frame(build_serving_table(edges.limit(0)))
    assert (
        shuffled_rows(spark, lambda: merge_edges(empty_table, edges, 5).collect())
        < 1.5 * 2000
    )


def test_pruning_hot_seed_before_merge_preserves_recommendations(edges):
    stored = checkpoint_frame(
        build_serving_table(edges.filter("hash(similarity) % 2 = 0"), 2)
    )
    merged = merge_edges(
        stored, edges.filter("hash(similarity) % 2 != 0"), 2, crowded_edges=10
    )
    requests = edges.selectExpr(
        "recommended_user AS user_id", "seed_tweet_id"
    ).distinct()
    expected = explode_recommendations(
        look_up_recommendations(requests, build_serving_table(edges, 2), 2)
    )
    assert_rows(
        explode_recommendations(look_up_recommendations(requests, merged, 2)),
        collect_sorted(expected),
    )
