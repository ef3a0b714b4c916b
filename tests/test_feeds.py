from collections import Counter

import pytest
from pyspark.sql import functions as F

from postkin.operators.feeds import (
    Catalogue,
    sample_feed_posts,
    refill_feeds,
    generate_feeds,
    get_liked_posts,
)
from tests.properties import group_by_first_column
from tests.support import SMALL_BATCH_SETTINGS, assert_rows, collect_sorted, settings


def likes(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tweet_id bigint")


def posts(spark, n_posts):
    return spark.range(n_posts).selectExpr("id AS tweet_id", "'writer' AS author")


def make_viewers(spark, n_viewers):
    return spark.range(n_viewers).selectExpr("concat('viewer', id) AS viewer_id")


@pytest.mark.parametrize("n_open", [100, 10])
def test_samples_eligible_posts_uniformly(spark, n_open):
    likes_df = likes(
        spark,
        [(f"viewer{n}", post_id) for n in range(400) for post_id in range(n_open, 100)],
    )
    feeds_df = generate_feeds(posts(spark, 100), make_viewers(spark, 400), likes_df)
    post_counts = Counter(
        post_id for (post_id,) in collect_sorted(feeds_df, "tweet_id")
    )
    prob = 5 / n_open
    assert post_counts.keys() == set(range(n_open)) and post_counts.total() == 5 * 400
    assert all(
        abs(count - 400 * prob) < 4.5 * (400 * prob * (1 - prob)) ** 0.5
        for count in post_counts.values()
    )


def test_feeds_depend_on_seed_but_not_partitioning(spark):
    def collect_feeds(seed, n_partitions):
        posts_df = posts(spark, 500).repartition(n_partitions)
        return collect_sorted(
            generate_feeds(posts_df, make_viewers(spark, 30), likes(spark, []), seed)
        )

    baseline = collect_feeds(seed=1, n_partitions=1)
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert collect_feeds(seed=1, n_partitions=5) == baseline
    assert len(set(collect_feeds(seed=2, n_partitions=1)) & set(baseline)) < 5


def test_feed_contains_all_candidates_when_fewer_than_five(spark):
    viewers_df = spark.createDataFrame([("ann",), ("writer",)], "viewer_id string")
    feeds_df = generate_feeds(
        posts(spark, 300),
        viewers_df,
        likes(spark, [("ann", post_id) for post_id in range(3, 300)]),
    )
    assert group_by_first_column(collect_sorted(feeds_df, "viewer_id", "tweet_id")) == {
        "ann": [0, 1, 2]
    }


def test_refill_compacts_slots_and_appends_until_candidates_are_exhausted(spark):
    feed_rows = [("ann", 0, 1), ("ann", 1, 2), ("ann", 2, 4)]
    feed_df = spark.createDataFrame(
        feed_rows, "viewer_id string, tweet_id bigint, slot int"
    )
    refilled_df = refill_feeds(
        feed_df, posts(spark, 4), likes(spark, [("ann", 0), ("ann", 1)])
    )
    assert_rows(refilled_df, [("ann", 1, 2, None), ("ann", 2, None, 3)])


def test_sampling_fills_requests_larger_than_attempt_limit(spark):
    requests_df = spark.createDataFrame(
        [("ann", 12_000), ("bob", 2)], "viewer_id string, n_wanted int"
    )
    sampled_df = sample_feed_posts(
        Catalogue.of(posts(spark, 15_000)),
        requests_df,
        get_liked_posts(likes(spark, [])),
        seed=0,
    )
    sizes_df = sampled_df.groupBy("viewer_id").agg(
        F.count_distinct("tweet_id"), F.max("slot")
    )
    assert_rows(sizes_df, [("ann", 12_000, 12_000), ("bob", 2, 2)])
