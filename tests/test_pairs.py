from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from postkin.operators import pairs
from postkin.operators.blocks import Blocks
from postkin.operators.buckets import assign_adaptive_buckets, with_hash_key
from postkin.operators.recommend import recommend_for_post
from postkin.operators.tiles import (
    select_all_pairs,
    score_between,
    score_blocks,
    score_exhaustively,
    score_within,
)
from postkin.sources.similarities import SimilarityTable
from postkin.sources.similarity_store import SimilarityStore
from postkin.workspace import checkpoint_frame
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

# Eight posts in two batches, hashed using the two coordinate axes as hyperplanes.
POSTS = [
    (0, 1, "ann", [3.0, 4.0]),
    (0, 2, "bob", [4.0, 3.0]),
    (0, 3, "cat", [-3.0, 4.0]),
    (0, 4, "dan", [3.0, -4.0]),
    (1, 5, "bob", [6.0, 8.0]),
    (1, 6, "eve", [-4.0, 3.0]),
    (1, 7, "ann", [5.0, 12.0]),
    (1, 8, "fay", [0.0, 0.0]),
]
SAME_BUCKET = [
    (1, 2, 0.96),
    (1, 5, 1.0),
    (1, 7, 0.969231),
    (2, 5, 0.96),
    (2, 7, 0.861538),
    (3, 6, 0.96),
    (5, 7, 0.969231),
]
ACROSS_BUCKETS = [
    (1, 6, 0.0),
    (1, 8, 0.0),
    (2, 6, -0.28),
    (2, 8, 0.0),
    (3, 5, 0.28),
    (3, 7, 0.507692),
    (3, 8, 0.0),
]


@pytest.fixture(scope="module")
def posts(spark):
    df = spark.createDataFrame(
        POSTS,
        "batch_id bigint, tweet_id bigint, user_id string, embedding array<float>",
    )
    return checkpoint_frame(with_hash_key(df, np.eye(2)))


@pytest.fixture(scope="module")
def tables(posts):
    first = posts.filter("batch_id = 0")
    second = posts.filter("batch_id = 1")
    return {
        scope: checkpoint_frame(
            pairs.score_incremental_pairs(posts.limit(0), first, scope).union(
                pairs.score_incremental_pairs(first, second, scope)
            )
        )
        for scope in ("bucket", "touched")
    }


def test_hash_keys_are_scale_invariant_and_map_zero_dot_product_to_zero_bit(posts):
    keys = [key for _, key in collect_sorted(posts, "tweet_id", "hash_key")]
    assert keys == ["1_1", "1_1", "0_1", "1_0", "1_1", "0_1", "1_1", "0_0"]


@pytest.mark.parametrize("vector", [None, [1.0], [1.0, None], [1.0, float("nan")]])
def test_hashing_rejects_invalid_vector(spark, vector):
    df = spark.createDataFrame(
        [([1.0, 1.0],), (vector,)], "embedding array<float>"
    ).coalesce(1)
    with pytest.raises(PythonException, match="unusable vectors"):
        with_hash_key(df, np.eye(2)).collect()


def test_bucket_and_touched_scopes_return_expected_pairs(posts, tables):
    columns = ["tweet_id_1", "tweet_id_2", "similarity"]
    assert_rows(pairs.score_batch_pairs(posts).select(columns), SAME_BUCKET)
    assert_rows(tables["bucket"].select(columns), SAME_BUCKET)
    assert_rows(tables["touched"].select(columns), SAME_BUCKET + ACROSS_BUCKETS)


def test_history_pairs_match_same_bucket_subset_of_touched_pairs(posts):
    history = posts.filter("batch_id = 0")
    batch = posts.filter("batch_id = 1")
    touched_pairs = pairs.score_touched_history_pairs(history, batch)
    assert_rows(
        pairs.score_history_pairs(history, batch),
        collect_sorted(touched_pairs.filter("same_bucket").drop("same_bucket")),
    )


def test_rejects_unknown_scope(posts):
    with pytest.raises(ValueError, match="scope"):
        pairs.score_incremental_pairs(posts, posts, "all")


@pytest.mark.parametrize(
    ("scope", "seed", "user", "authors"),
    [
        ("bucket", 1, "cat", ["bob", "ann"]),
        ("bucket", 1, "bob", ["ann"]),
        ("touched", 1, "ann", []),
        ("touched", 2, "cat", ["ann", "bob", "fay", "eve"]),
        ("touched", 4, "ann", []),
    ],
)
def test_recommend_for_post_ranks_expected_authors(tables, scope, seed, user, authors):
    result = recommend_for_post(tables[scope], seed, user)
    assert_rows(result.select("rank", "recommended_user"), enumerate(authors, 1))


@pytest.mark.parametrize("block_rows", [1, 4, 1000])
def test_tiles_score_each_pair_once_regardless_of_block_size(spark, block_rows):
    vectors = clustered_vectors(70, 3)
    bucket = [0] * 40 + [n // 3 for n in range(29)] + [99]
    scores = cosine_matrix(vectors, vectors)
    df = vector_frame(spark, vectors, bucket=bucket)
    left = df.filter("id % 2 = 0")
    right = df.filter("id % 2 = 1")
    same_bucket_pairs = [
        (a, b, scores[a, b])
        for a, b in combinations(range(70), 2)
        if bucket[a] == bucket[b]
    ]

    def normalize_pairs(scored):
        return scored.selectExpr(
            "least(left.id, right.id)", "greatest(left.id, right.id)", "score"
        )

    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_rows(
            normalize_pairs(score_within(df, select_all_pairs, block_rows=block_rows)),
            same_bucket_pairs,
        )
        assert_rows(
            normalize_pairs(
                score_within(
                    left, select_all_pairs, also_with=right, block_rows=block_rows
                )
            ),
            [
                (a, b, score)
                for a, b, score in same_bucket_pairs
                if a % 2 == 0 or b % 2 == 0
            ],
        )
        assert_rows(
            normalize_pairs(
                score_between(left, right, select_all_pairs, block_rows=block_rows)
            ),
            [(a, b, score) for a, b, score in same_bucket_pairs if a % 2 != b % 2],
        )
        assert_rows(
            normalize_pairs(
                score_exhaustively(
                    left.drop("bucket"),
                    right.drop("bucket"),
                    select_all_pairs,
                    block_rows=block_rows,
                )
            ),
            [
                (min(a, b), max(a, b), scores[a, b])
                for a, b in product(range(0, 70, 2), range(1, 70, 2))
            ],
        )


def test_skewed_bucket_is_balanced_across_tasks(spark):
    df = vector_frame(spark, clustered_vectors(3000, 1), bucket=[0] * 3000)
    partition_counts = (
        score_within(df, select_all_pairs, block_rows=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [count for _, count in collect_sorted(partition_counts)]
    assert sum(counts) == 3000 * 2999 // 2
    assert len(counts) >= min(8, spark.sparkContext.defaultParallelism) and max(
        counts
    ) < 1.2 * min(counts)


def test_pairs_are_deduplicated_across_hash_tables(spark):
    vectors = clustered_vectors(60, 2)
    planes = np.random.default_rng(1).standard_normal((9, 24))
    scores = cosine_matrix(vectors, vectors)
    keys = (vectors @ planes.T > 0).reshape(60, 3, 3)
    collisions = (keys[:, None] == keys).all(axis=3).sum(axis=2)
    posts = vector_frame(spark, vectors).selectExpr(
        "id AS tweet_id", "'ann' AS user_id", "embedding"
    )
    assert_rows(
        pairs.score_multi_table_pairs(posts, planes, 0.8, n_bits=3, block_rows=8).drop(
            "user_id_1", "user_id_2"
        ),
        [
            (a, b, scores[a, b], collisions[a, b])
            for a, b in np.argwhere(np.triu((collisions > 0) & (scores >= 0.8), 1))
        ],
    )


@pytest.mark.parametrize("stretch_rows", [2, 7, 4096])
def test_adaptive_keys_are_independent_of_range_boundaries(spark, stretch_rows):
    rng = np.random.default_rng(2)
    signatures = [
        "".join(rng.choice(["0", "1"], 70, p=[0.97, 0.03])) for _ in range(200)
    ]

    def get_key_length(signature):
        return next(
            (
                n
                for n in range(1, 70)
                if sum(other.startswith(signature[:n]) for other in signatures) <= 4
            ),
            70,
        )

    hashed = spark.createDataFrame(
        list(enumerate(signatures)), "tweet_id bigint, digits string"
    )
    bucketed = assign_adaptive_buckets(
        hashed, 70, capacity=4, stretch_rows=stretch_rows
    )
    assert_rows(
        bucketed.select("tweet_id", "n_bits"),
        enumerate(map(get_key_length, signatures)),
    )


def test_exhaustive_scoring_shuffles_each_row_once(spark):
    df = vector_frame(spark, clustered_vectors(5000, 3))
    left = df.filter("id < 200")
    right = df.filter("id >= 200")

    def run_scoring():
        totals = score_exhaustively(
            left, right, select_all_pairs, block_rows=20
        ).selectExpr("count(*)", "sum(right.id)")
        assert collect_sorted(totals) == [(200 * 4800, 200 * sum(range(200, 5000)))]

    assert shuffled_rows(spark, run_scoring) < 1.1 * 5000


def test_keeps_exactly_the_scores_at_or_above_threshold(spark):
    vectors = clustered_vectors(200, 2, dimension=384, spread=0.01)
    scores = cosine_matrix(vectors, vectors)
    thresholds = np.sort(scores).diagonal()
    left = vector_frame(spark, vectors, floor=[None, *thresholds[1:]])
    result = score_blocks(
        Blocks.of(left, ["id"]), Blocks.of(left.drop("floor"), ["id"]), select_all_pairs
    )
    expected = [
        (a, b, scores[a, b]) for a, b in np.argwhere(scores >= thresholds[:, None])
    ]
    assert_rows(result.select("left.id", "right.id", "score"), expected)


def test_stored_scores_average_under_four_bytes(spark, folder, tmp_path):
    scores = spark.range(0, 1_200_000, 1, 1).selectExpr(
        "pmod(xxhash64(id), 200000) / 1e6 AS similarity"
    )
    table = SimilarityTable(folder)
    table.append(scores)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 4 * 1_200_000
    )
    assert (
        table.read().agg(F.sum(F.hash("similarity"))).first()
        == scores.agg(F.sum(F.hash("similarity"))).first()
    )


def test_pairs_within_block_are_ordered_by_id(spark):
    df = vector_frame(spark, clustered_vectors(60, 1))
    posts = df.selectExpr(
        "id AS tweet_id",
        "'ann' AS user_id",
        "embedding",
        "'1' AS hash_key",
        "0L AS batch_id",
    )
    ids = (
        pairs.score_incremental_pairs(posts.limit(0), posts)
        .select("tweet_id_1", "tweet_id_2")
        .collect()
    )
    assert list(map(tuple, ids)) == list(combinations(range(60), 2))


def make_posts(spark, vectors, **columns):
    df = vector_frame(spark, vectors, **columns)
    return df.selectExpr(
        "id AS tweet_id",
        "if(id = 3, NULL, 'user' || id % 7) AS user_id",
        "embedding",
        *columns,
    )


def stored_row_groups(tmp_path):
    """Return the number of values in each Parquet row group of a store's similarity table."""
    footers = map(pq.read_metadata, (tmp_path / "similarities").rglob("*.parquet"))
    row_groups = [
        group for footer in footers for group in footer.to_dict()["row_groups"]
    ]
    return [
        sum(column["num_values"] for column in group["columns"]) for group in row_groups
    ]


@pytest.mark.parametrize("block_rows", [5, 140, None])
def test_incremental_scoring_returns_each_pair_once_regardless_of_block_size(
    spark, block_rows
):
    vectors = clustered_vectors(430, 3)
    keys = ["1"] * 400 + [f"0{n // 3}" for n in range(29)] + ["alone"]
    vectors[7] = 0
    scores = cosine_matrix(vectors, vectors)
    batch_ids = [n % 3 for n in range(430)]
    users = [None if n == 3 else f"user{n % 7}" for n in range(430)]
    posts = make_posts(spark, vectors, hash_key=keys, batch_id=batch_ids)

    def make_pair(a, b):
        earlier_batch, later_batch = sorted([batch_ids[a], batch_ids[b]])
        return (
            a,
            users[a],
            b,
            users[b],
            scores[a, b],
            later_batch,
            "batch" if earlier_batch else "history",
        )

    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_rows(
            pairs.score_incremental_pairs(
                posts.filter("batch_id = 0"),
                posts.filter("batch_id > 0"),
                block_rows=block_rows,
            ),
            [
                make_pair(a, b)
                for a, b in combinations(range(430), 2)
                if keys[a] == keys[b] and batch_ids[a] + batch_ids[b]
            ],
        )


def test_store_writes_close_to_one_value_per_pair(spark, folder, tmp_path):
    posts = make_posts(
        spark, np.abs(clustered_vectors(1000, 3)), batch_id=np.arange(1000) % 2
    )
    store = SimilarityStore(folder, np.ones((1, 24)))
    for load in range(2):
        store.add(posts.filter(f"batch_id = {load}"), load)
    expected = pairs.score_batch_pairs(store.buckets.read())
    stored = store.pairs.read().select(expected.columns)
    assert stored.count() == 499_500 and expected.exceptAll(stored).isEmpty()
    assert sum(stored_row_groups(tmp_path)) < 1.5 * 499_500


def test_row_group_size_is_bounded_for_identical_vectors(spark, folder, tmp_path):
    posts = make_posts(
        spark, np.ones((3000, 2)), hash_key=["1"] * 3000, batch_id=[0] * 3000
    )
    table = SimilarityTable(folder / "similarities")
    table.append(
        pairs.score_incremental_pairs(posts.limit(0), posts, packed=True).coalesce(1)
    )
    assert_rows(table.read().groupBy("similarity").count(), [(1.0, 3000 * 2999 // 2)])
    assert max(stored_row_groups(tmp_path)) < 2_500_000


def test_table_supports_mixed_packed_and_unpacked_loads(posts, tables, folder):
    first = posts.filter("batch_id = 0")
    second = posts.filter("batch_id = 1")
    table = SimilarityTable(folder)
    table.append(pairs.score_incremental_pairs(posts.limit(0), first))
    table.append(pairs.score_incremental_pairs(first, second, packed=True))
    expected = tables["bucket"].selectExpr("*", "NULL AS n_rows", "batch_id AS load")
    assert table.read().columns == expected.columns
    assert_rows(table.read(), collect_sorted(expected))
    assert_rows(table.read(before=1), collect_sorted(expected.filter("load = 0")))
    table.compact()
    assert_rows(
        table.read().select("tweet_id_1", "tweet_id_2", "similarity"), SAME_BUCKET
    )
