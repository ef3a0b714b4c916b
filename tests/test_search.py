import numpy as np
import pytest

from postkin.models import collaborative
from postkin.models.subjects import assign_subjects, fit_subjects
from postkin.operators import search
from postkin.operators.buckets import with_hash_key
from postkin.operators.pairs import score_batch_pairs
from postkin.operators.recommend import (
    explode_recommendations,
    look_up_recommendations,
    recommend_for_seeds,
    build_serving_table,
)
from postkin.operators.vectors import sum_unit_vectors
from tests.support import (
    SMALL_BATCH_SETTINGS,
    assert_rows,
    clustered_vectors,
    cosine_matrix,
    collect_sorted,
    settings,
    shuffled_rows,
    vector_frame,
)


def vectors_with_duplicates(n_rows: int, n_clusters: int) -> np.ndarray:
    """Return clustered vectors where a third are identical and two are zero vectors."""
    vectors = clustered_vectors(n_rows, n_clusters, spread=0.3)
    vectors[::3], vectors[[1, 2]] = vectors[0], 0
    return vectors


def vectors_with_near_duplicates(n_rows: int) -> np.ndarray:
    """Return clustered vectors where a third are near-duplicates, with slight noise in all 384 dimensions."""
    vectors = clustered_vectors(n_rows, 20, dimension=384)
    vectors[::3] = vectors[0] + 0.2 * np.random.default_rng(1).standard_normal(
        vectors[::3].shape
    )
    return vectors


def flatten_neighbours(neighbours):
    return neighbours.selectExpr(
        "left.id AS query", "rank", "right.id AS neighbour", "score"
    )


@pytest.mark.parametrize("block_rows", [5, 1000])
def test_exact_searches_break_ties_by_id_across_tiles(spark, block_rows):
    vectors = vectors_with_duplicates(60, 3)
    scores = cosine_matrix(vectors, vectors)
    df = vector_frame(spark, vectors, bucket=[0] * 60)
    expected = [
        (query, rank, neighbour, scores[query, neighbour])
        for query in range(60)
        for rank, neighbour in enumerate(
            sorted(set(range(60)) - {query}, key=lambda i: (-scores[query, i], i))[:4],
            1,
        )
    ]
    assert_rows(
        flatten_neighbours(search.bucketed_knn(df, df, 4, block_rows)), expected
    )
    unbucketed = df.drop("bucket")
    assert_rows(
        flatten_neighbours(
            search.exact_knn(
                unbucketed, unbucketed, 4, skip_self=True, block_rows=block_rows
            )
        ),
        expected,
    )


def test_pruning_duplicate_vectors_keeps_lowest_ids(spark):
    pruned = search.prune_duplicate_vectors(
        vector_frame(spark, vectors_with_duplicates(30, 3)), keep=2, harmless=5
    )
    assert [row_id for (row_id,) in collect_sorted(pruned, "id")] == [
        n for n in range(30) if n % 3 or n <= 3
    ]


def test_seed_only_scoring_matches_all_pairs_recommendations(spark):
    planes = np.random.default_rng(1).standard_normal((2, 24))
    df = vector_frame(
        spark,
        vectors_with_duplicates(120, 2),
        user_id=[f"user{n // 9}" for n in range(120)],
    )
    posts = df.withColumnRenamed("id", "tweet_id")
    requests = spark.range(120).selectExpr(
        "explode(array('user0', 'user1', 'guest')) AS user_id", "id AS seed_tweet_id"
    )
    edges = search.build_bucket_edges(posts, requests, planes, k=3, block_rows=10)
    assert_rows(
        explode_recommendations(
            look_up_recommendations(requests, build_serving_table(edges, 3), 3)
        ),
        collect_sorted(
            recommend_for_seeds(
                requests, score_batch_pairs(with_hash_key(posts, planes)), 3
            )
        ),
    )


def test_index_finds_top_eligible_authors_beyond_nearest_leaves(spark):
    rng = np.random.default_rng(0)
    user_factors = rng.standard_normal((200, 16))
    item_factors = rng.standard_normal((2000, 16))
    top_items = np.argsort(-user_factors @ item_factors.T)[:, :7].tolist()
    excluded = {
        (user, item) for user, items in enumerate(top_items) for item in items[:2]
    }
    expected = {
        (user, item) for user, items in enumerate(top_items) for item in items[2:]
    }
    liked = spark.createDataFrame(list(excluded), "user bigint, item bigint")
    candidates = collaborative._get_index_candidates(
        vector_frame(spark, user_factors),
        vector_frame(spark, item_factors),
        liked,
        k=5,
        width=2,
    )
    actual = set(collect_sorted(candidates, "user", "item"))
    assert len(actual & expected) >= 0.95 * len(expected) and not actual & excluded


def test_saved_centroids_reproduce_cluster_assignments(spark, folder):
    posts = vector_frame(spark, clustered_vectors(400, 8)).withColumnRenamed(
        "id", "tweet_id"
    )
    assignments = collect_sorted(fit_subjects(posts, folder / "centres", n_cells=8))
    assert (
        len(
            set(assignments)
            & set(collect_sorted(assign_subjects(posts, folder / "centres")))
        )
        >= 0.97 * 400
    )


def test_vector_sums_accumulate_across_batches(spark):
    vectors = vectors_with_duplicates(90, 3).astype(float)
    keys = np.array([0] * 60 + list(range(30)))
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms == 0, 1, norms)
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_rows(
            sum_unit_vectors(vector_frame(spark, vectors, key=keys), "key"),
            [
                (
                    key,
                    (keys == key).sum(),
                    unit_vectors[keys == key].sum(axis=0).tolist(),
                )
                for key in range(30)
            ],
        )


def test_scores_of_excluded_authors_are_not_shuffled(spark):
    rng = np.random.default_rng(0)
    user_factors, item_factors = (
        vector_frame(spark, rng.standard_normal((n_rows, 16))) for n_rows in (100, 600)
    )
    excluded = spark.range(100 * 500).selectExpr(
        "id div 500 AS user", "id % 500 AS item"
    )

    def check_candidates():
        items = collect_sorted(
            collaborative._get_index_candidates(
                user_factors, item_factors, excluded, k=5, width=2
            ),
            "item",
        )
        assert len(items) == 100 * 5 and min(items) >= (500,)

    assert shuffled_rows(spark, check_candidates) < 100 * 500 / 2
