from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from postkin import workspace
from postkin.operators.pairs import score_batch_pairs
from postkin.operators.search import knn_search
from postkin.plans import ingest, vectors
from postkin.schemas import PAIR, POST
from postkin.sources.bucket_table import BucketTable, key_prefixes
from postkin.sources.folders import no_rows
from postkin.sources.planes import PlaneMismatchError
from postkin.sources.post_store import PostStore
from postkin.sources.similarities import append_to_sql_table
from postkin.sources.tables import KeyedTable, LoadTable
from postkin.sources.vector_indexes import FlatIndex
from postkin.workspace import get_shared_folder
from tests.support import (
    assert_rows,
    clustered_vectors,
    collect_sorted,
    rows_scanned,
    sql_rows,
    vector_frame,
)

PLANES = np.random.default_rng(0).standard_normal((3, 24))


def failing_rows(spark):
    return spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('stopped midway')) AS id"
    )


@pytest.fixture
def posts(spark):
    df = vector_frame(spark, clustered_vectors(60, 4))
    return df.selectExpr(
        "id AS tweet_id", "'ann' AS user_id", "id % 4 AS batch_id", "embedding"
    )


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_is_idempotent_and_atomic(spark, folder):
    table = LoadTable(folder, "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), load=0)
    table.append(spark.range(2), load=0)
    with pytest.raises(Exception, match="stopped midway"):
        table.append(failing_rows(spark), load=1)
    table.append(spark.range(5, 6), load=1)
    assert_rows(table.read(), [(0, 0), (1, 0), (5, 1)])
    assert_rows(table.read(before=1), [(0, 0), (1, 0)])


def test_rewrite_preserves_previous_snapshot_and_committed_load_ids(spark, folder):
    table = LoadTable(folder, "id bigint")
    table.append(spark.range(1), load=4)
    previous_snapshot = table.read()
    with pytest.raises(Exception, match="stopped midway"):
        table.rewrite(failing_rows(spark))
    assert_rows(table.read(), [(0, 4)])
    table.rewrite(spark.range(7, 8))
    table.append(spark.range(1), load=4)
    assert_rows(table.read(), [(7, 4)])
    assert_rows(previous_snapshot, [(0, 4)])


def test_merging_unchanged_posts_writes_no_rows(spark, folder):
    store = PostStore(folder)
    updates = spark.createDataFrame(
        [(1, "ann", "old", 1), (1, "ann", None, 2), (2, "bob", "hi", 3)],
        f"{POST}, n int",
    )
    for _ in range(2):
        store.merge(updates, "n")
    assert store.read().count() == 2
    store.merge(spark.createDataFrame([(2, "Bob", "hi", 1)], f"{POST}, n int"), "n")
    store.compact()
    assert_rows(store.read().drop("load"), [(1, "ann", None), (2, "Bob", "hi")])


def test_planes_are_generated_once_and_mismatches_rejected(folder):
    planes = BucketTable(folder).planes
    assert planes.shape == (10, 384)
    assert np.array_equal(BucketTable(folder).planes, planes)
    with pytest.raises(PlaneMismatchError):
        BucketTable(folder, -planes)


def test_compaction_preserves_posts_and_reduces_file_count(folder, posts):
    table = BucketTable(folder, PLANES)
    table.append_each(table.hashed(posts), "batch_id")
    before = table.read()
    table.compact()
    after = BucketTable(folder, PLANES).read()
    assert_rows(after.drop("load"), collect_sorted(before.drop("load")))
    assert len(after.inputFiles()) < len(before.inputFiles())


def test_rehash_updates_keys_and_planes_together(folder, posts):
    table = BucketTable(folder, PLANES)
    table.append(table.hashed(posts))
    keys = collect_sorted(table.read(), "tweet_id", "hash_key")
    flipped_keys = [
        (post, key.translate(str.maketrans("01", "10"))) for post, key in keys
    ]
    table.rehash(-PLANES)
    assert_rows(
        BucketTable(folder, -PLANES).read().select("tweet_id", "hash_key"), flipped_keys
    )
    with pytest.raises(PlaneMismatchError):
        BucketTable(folder, PLANES)


def test_stale_writer_is_rejected_after_rehash(folder, posts):
    writer = BucketTable(folder, PLANES)
    BucketTable(folder).rehash(-PLANES)
    with pytest.raises(PlaneMismatchError):
        writer.append(writer.hashed(posts))


def test_bucket_table_build_is_idempotent(spark, awkward, tmp_path):
    first_result = collect_sorted(
        vectors.bucket_table_build(spark, awkward, str(tmp_path))
    )
    assert_rows(vectors.bucket_table_build(spark, awkward, str(tmp_path)), first_result)


def test_stored_flat_index_matches_direct_knn_search(spark, folder, posts):
    input_df = posts.withColumn("row_id", posts.tweet_id)
    index = FlatIndex(folder, dimension=24)
    queries = posts.selectExpr("tweet_id AS query_id", "embedding")
    index.add(input_df)
    columns = ["query_id", "rank", "tweet_id", "user_id"]
    assert_rows(
        index.with_posts(index.search(queries)).select(columns),
        collect_sorted(knn_search(posts, queries), *columns),
    )
    index.add(input_df)
    assert index.size() == 120
    assert_rows(
        index.with_posts(spark.range(59, 200, 60).toDF("vector_id")),
        [(59, 59, "ann"), (119, 59, "ann")],
    )


def test_small_batch_lookup_scans_small_fraction_of_state(spark, folder):
    table = KeyedTable(folder, "user_id string, total array<double>", ["user_id"])
    for load in range(2):
        total_expr = f"transform(sequence(1, 40), n -> {load} + rand(1)) AS total"
        table.upsert(
            spark.range(0, 120_000, numPartitions=2).selectExpr(
                "concat('user', id) AS user_id", total_expr
            )
        )
    batch = spark.createDataFrame(
        [("user7",), ("user99999",), ("stranger",)], "user_id string"
    )
    for n_stored in (240_000, 120_000):
        assert_rows(
            table.lookup(batch).selectExpr("user_id", "int(total[0])"),
            [("user7", 1), ("user99999", 1)],
        )
        assert 0 < rows_scanned(table.lookup(batch)) < n_stored / 6
        table.compact()
    larger_batch = spark.range(12).selectExpr("concat('user', id) AS user_id")
    assert rows_scanned(table.lookup(larger_batch)) < 120_000 / 2


def test_history_scan_is_pruned_for_large_batch_in_few_buckets(spark, folder):
    table = BucketTable(folder, np.random.default_rng(0).standard_normal((20, 4)))
    df = vector_frame(spark, clustered_vectors(200_000, 1, dimension=4, spread=100))
    table.append(
        table.hashed(
            df.selectExpr(
                "id AS tweet_id", "'ann' AS user_id", "0L AS batch_id", "embedding"
            )
        )
    )
    table.compact()
    largest_buckets = (
        table.read().groupBy("hash_key").count().orderBy(F.desc("count")).limit(3)
    )
    n_rows, prefixes = (
        table.read()
        .join(largest_buckets, "hash_key")
        .agg(F.count("*"), key_prefixes())
        .first()
    )
    history = table.history_for(prefixes, load=1)
    assert history.join(largest_buckets, "hash_key").count() == n_rows > 2_000
    assert rows_scanned(history.select("tweet_id")) < 200_000 / 2


def test_missing_observation_is_recomputed_from_checkpoint(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_arrives", lambda observation: False)
    assert workspace.checkpoint_with_count(spark.range(7))[1] == 7


def test_empty_load_does_not_create_sql_table(spark, folder, posts):
    spark.sql(
        "CREATE SCHEMA recommender LOCATION :folder", {"folder": (folder / "sql").path}
    )
    append_to_sql_table(no_rows(spark, PAIR), "recommender.similarities")
    assert not spark.catalog.tableExists("recommender.similarities")
    pairs = score_batch_pairs(
        BucketTable(folder / "buckets", PLANES).hashed(posts), min_similarity=0.9
    )
    for _ in range(2):
        append_to_sql_table(pairs, "recommender.similarities")
    assert_rows(spark.table("recommender.similarities"), 2 * collect_sorted(pairs))


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            ingest.decode_posts,
            ["message_id", "value", "reason"],
            "SELECT message_id, value, status FROM decoded_messages WHERE status <> 'ok'",
        ),
        (
            vectors.validate_vectors,
            ["row_id"],
            """SELECT row_id FROM post_vectors
               EXCEPT SELECT row_id FROM finite_vectors WHERE tweet_id IS NOT NULL AND user_id IS NOT NULL""",
        ),
        (
            vectors.embed_posts,
            ["tweet_id"],
            "SELECT tweet_id FROM first_lines WHERE text IS NULL",
        ),
    ],
)
def test_invalid_rows_are_quarantined(
    spark, awkward, tmp_path: Path, job, columns, expected
):
    for _ in range(2):
        job(spark, awkward, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path)).select(columns), sql_rows(awkward, expected)
    )
