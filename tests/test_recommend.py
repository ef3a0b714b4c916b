"""Verify that skew optimizations for hot seeds and hub nodes do not change recommendations."""

import random
from datetime import datetime

import numpy as np
import pytest

from postkin.operators.edges import to_directed_edges
from postkin.operators.recommend import recommend_for_post, shortlist_candidates
from postkin.plans import recommendations
from postkin.sources.datasets import Dataset
from postkin.sources.serving_table import ServingTable
from postkin.sources.similarities import read_similarities
from tests.awkward_data import HOT_POST, write_data_folder
from tests.support import (
    assert_rows,
    check_against_sql,
    final_plan,
    collect_sorted,
    rows_scanned,
    settings,
    shuffled_rows,
)

NOON = datetime(2025, 3, 3, 12)


def make_requests(users, posts, top_ks):
    requests = [
        (user, post, top_k) for user in users for post in posts for top_k in top_ks
    ]
    return [(request_id, *request, NOON) for request_id, request in enumerate(requests)]


@pytest.mark.parametrize("top_ks", [[1], [3], [1, 2, 3, 10], [1, 2**31 - 1]])
def test_shortlists_serve_all_users_when_seed_has_multiple_owners(
    spark, tmp_path, top_ks
):
    rng = random.Random(0)
    users = [f"user{n}" for n in range(12)]

    def make_pair(seed):
        owner, author = rng.choices(range(12), weights=range(12, 0, -1), k=2)
        return (
            seed,
            users[owner],
            1000,
            users[author],
            round(rng.random(), 1) + (owner == 0) + (author == seed % 3),
        )

    pairs = [make_pair(n % 40) for n in range(3000)]
    tables = {
        "stored_pairs": pairs,
        "rec_requests": make_requests(users, range(40), top_ks),
    }
    data_dir = write_data_folder(tmp_path, tables)
    check_against_sql(
        recommendations.recommend_for_posts(spark, data_dir),
        data_dir,
        "recommend_for_posts",
    )
    if len(top_ks) > 2:
        check_against_sql(
            recommendations.serve_requests(spark, data_dir), data_dir, "serve_requests"
        )


def test_shortlist_size_is_bounded_for_hot_seed(spark, awkward):
    edges = to_directed_edges(Dataset(spark, awkward).pairs()).filter(
        f"seed_tweet_id = {HOT_POST}"
    )
    assert shortlist_candidates(edges, k=5).count() == 17 < edges.count() / 10


@pytest.mark.parametrize("seed", range(2))
def test_multi_hop_paths_through_hubs_keep_authors_tied_after_rounding(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    users = [f"user{n:02}" for n in range(60)]
    ulp = float(np.spacing(np.float32(0.9)))

    def make_pair():
        hub = rng.randrange(rng.choice([2, 5, 150]))
        neighbour = rng.randrange(150)
        return (
            hub,
            users[-1],
            neighbour,
            rng.choice(users),
            rng.choice([0.85, 0.95]) + rng.randrange(20) * ulp,
        )

    pairs = [make_pair() for _ in range(300)]
    tables = {
        "stored_pairs": pairs,
        "rec_requests": make_requests(users[::12], range(150), [1, 3]),
    }
    data_dir = write_data_folder(tmp_path, tables)
    check_against_sql(
        recommendations.multi_hop_recommendations(spark, data_dir),
        data_dir,
        "multi_hop_recommendations",
    )


@pytest.mark.parametrize(
    "job",
    [recommendations.multi_hop_recommendations, recommendations.recommend_for_posts],
)
def test_large_top_k_at_hub_does_not_inflate_shuffle_for_other_requests(
    spark, tmp_path_factory, job
):
    pairs = [
        (0, "hub", post, f"user{post}", 0.8 + post / 4_000) for post in range(1, 401)
    ]
    baseline = make_requests(["ann"], range(401), [5])
    shuffle_counts = []
    for requests in (
        baseline,
        [*baseline, (-1, "bob", 1, 10**6, NOON), (-2, "bob", 404_404, 10**6, NOON)],
    ):
        tables = {"stored_pairs": pairs, "rec_requests": requests}
        data_dir = write_data_folder(tmp_path_factory.mktemp("hub"), tables)
        shuffle_counts.append(
            shuffled_rows(
                spark,
                lambda: check_against_sql(job(spark, data_dir), data_dir, job.__name__),
            )
        )
    assert shuffle_counts[1] - shuffle_counts[0] < 50 * len(pairs)


@pytest.mark.exhaustive
def test_single_request_scans_small_fraction_of_serving_table(spark, folder):
    pair_exprs = [
        "id div 5 AS tweet_id_1",
        "'ann' AS user_id_1",
        "-id AS tweet_id_2",
        "md5(string(id)) AS user_id_2",
    ]
    pairs = spark.range(200_000).selectExpr(*pair_exprs, "sin(id) AS similarity")
    table = ServingTable(folder)
    table.build(pairs)
    expected = collect_sorted(
        recommend_for_post(pairs, 777, "bob", 3), "recommended_user", "score", "rank"
    )
    assert_rows(table.answer_one(777, "bob", 3), expected)
    assert (
        len(expected) == 3
        and 0 < rows_scanned(table.answer_one(777, "bob", 3)) < 400_000 / 10
    )


@pytest.mark.parametrize(
    "job", [recommendations.recommend_from_all_likes, recommendations.request_outcomes]
)
def test_similarity_table_is_not_rescanned_after_reduction(spark, awkward, job):
    assert not [
        file for file in job(spark, awkward).inputFiles() if "stored_pairs" in file
    ]


def test_missing_similarity_table_returns_no_rows(folder):
    assert recommend_for_post(read_similarities(folder / "missing"), 1, "ann").isEmpty()


def test_zero_k_returns_no_rows_and_negative_k_raises(spark, awkward):
    pairs = Dataset(spark, awkward).pairs()
    assert recommend_for_post(pairs, HOT_POST, "ann", k=0).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        recommend_for_post(pairs, HOT_POST, "ann", k=-1)


def test_single_request_uses_predicate_pushdown(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(
            recommend_for_post(Dataset(spark, awkward).pairs(), HOT_POST, "ann")
        )
    assert f"Or(EqualTo(tweet_id_1,{HOT_POST}),EqualTo(tweet_id_2,{HOT_POST}))" in plan


def test_recommender_runs_in_jvm_and_applies_group_limits_before_shuffles(
    spark, awkward
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = final_plan(recommendations.recommend_from_likes(spark, awkward))
    assert not [
        node
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]
    assert "GreaterThanOrEqual(tweet_id_1" in plan
    assert (
        sum(
            "WindowGroupLimit" in line and "Partial" in line
            for line in plan.splitlines()
        )
        == 3
    )
