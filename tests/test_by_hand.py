"""Jobs against results worked out by hand. All users, posts and likes are made up for the tests."""

from datetime import datetime

import numpy as np

from postkin.models.collaborative import fit_factors
from postkin.models.planes import fit_hyperplanes
from postkin.plans import app, learning, recommendations
from tests.awkward_data import make_edge_case_tables, write_data_folder
from tests.support import assert_rows, collect_sorted, vector_frame


def at(hour: int) -> datetime:
    return datetime(2025, 3, 3, hour)


def test_latest_like_ignores_duplicate_likes_and_unknown_posts(spark, tmp_path):
    posts = [(1, 1, "bob", "one", at(0)), (2, 2, "cat", "two", at(0))]
    likes = [
        (hour, "ann", post_id, at(hour))
        for hour, post_id in enumerate([1, 2, 1, 404], 1)
    ]
    latest_df = app.latest_like(
        spark, write_data_folder(tmp_path, {"post_log": posts, "like_events": likes})
    )
    assert_rows(latest_df, [("ann", 2, at(2), 2)])


def test_classifies_and_serves_requests_for_every_outcome(spark, tmp_path):
    pairs = [
        (1, "bob", 2, "cat", 0.5),
        (3, "dan", 1, "bob", -0.5),
        (5, "eve", 6, "ann", 0.5),
    ]
    outcomes = {
        (None, 1, 5): (0, "invalid"),
        ("ann", 1, -1): (0, "invalid"),
        ("ann", 404, 5): (0, "no_edges"),
        ("bob", 1, 5): (0, "own_post"),
        ("ann", 5, 5): (0, "none_left"),
        ("cat", 1, None): (1, "short"),
        ("ann", 1, 2): (2, "full"),
    }
    requests = [
        (request_id, *params, at(1)) for request_id, params in enumerate(outcomes)
    ]
    data_dir = write_data_folder(
        tmp_path, {"stored_pairs": pairs, "rec_requests": requests}
    )
    expected_outcomes = [
        (request_id, *outcome) for request_id, outcome in enumerate(outcomes.values())
    ]
    assert_rows(recommendations.request_outcomes(spark, data_dir), expected_outcomes)
    expected_recommendations = [[], [], [], [], [], ["dan"], ["cat", "dan"]]
    assert_rows(
        recommendations.serve_requests(spark, data_dir),
        enumerate(expected_recommendations),
    )


def test_future_likes_do_not_leak_into_predictions(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    tables["like_events"] = [
        like for like in tables["like_events"] if like[-1] < datetime(2025, 3, 24)
    ]
    full_df, cutoff_df = (
        learning.like_model(spark, path)
        for path in (awkward, write_data_folder(tmp_path, tables))
    )
    assert not full_df.filter("liked").isEmpty() and cutoff_df.filter("liked").isEmpty()
    assert_rows(cutoff_df.drop("liked"), collect_sorted(full_df.drop("liked")))


def test_fit_factors_weights_likes_equally_in_long_history(spark):
    history_df = spark.range(5_000).selectExpr(
        "0 AS user", "id AS item", "1.0 AS rating"
    )
    others_df = spark.range(1, 200).selectExpr(
        "id AS user", "5000 + id % 7 AS item", "1.0 AS rating"
    )
    user_factors, item_factors = (
        np.array([row[1] for row in collect_sorted(df)])
        for df in fit_factors(history_df.union(others_df), 4)
    )
    scores = item_factors @ user_factors[0]
    assert (
        np.ptp(scores[:5_000]) < 1e-3
        and scores[:5_000].min() > scores[5_000:].max() + 0.3
    )


def test_fit_hyperplanes_logs_and_keeps_current_planes_when_no_improvement(
    spark, caplog
):
    current_planes = np.eye(24)[:2]
    assert (
        fit_hyperplanes(vector_frame(spark, np.ones((1, 24))), current_planes)
        is current_planes
    )
    assert "no fitted planes beat the current ones" in caplog.text
