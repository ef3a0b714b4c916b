"""Stops, retries and late rows. All posts and likes are made up for the tests."""

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postkin.operators.messages import decode_messages, encode_posts
from postkin.operators.posts import embed_posts
from postkin.schemas import LIKE, PAIR, POST, TABLES, VECTOR
from postkin.sources.csv_export import stream_exports
from postkin.sources.planes import PlaneMismatchError
from postkin.sources.post_log import PostLog
from postkin.sources.similarity_store import SimilarityStore
from postkin.sources.topic import FolderTopic
from postkin.streaming.activity import LikeRecorder, LiveFeeds, union_activity
from postkin.streaming.drill import run_recovery_drill
from postkin.streaming.ingest import Enricher, LogFollower
from postkin.streaming.job import run_available_now
from postkin.streaming.monitoring import IngestMetrics
from postkin.streaming.profiles import ProfileUpdater
from postkin.streaming.publishing import ExportPublisher
from postkin.streaming.replay import Replay, run_replays
from postkin.streaming.serving import LiveRecommendations, LiveRecommender
from postkin.streaming.similarity import TextSimilarity, VectorSimilarity
from tests.properties import group_by_first_column
from tests.support import assert_rows, collect_sorted


def at(hour: int) -> datetime:
    return datetime(2025, 3, 3, hour)


def make_replay(spark, schema: str, *batches: list[tuple]) -> Replay:
    indexed_rows = [
        (*row, batch_index)
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    df = spark.createDataFrame(indexed_rows, f"{schema}, turn int")
    return Replay(df, F.col("turn"))


def send(topic: FolderTopic, *posts: tuple) -> None:
    topic.publish(
        encode_posts(topic.folder.spark.createDataFrame(posts, POST).coalesce(1))
    )


def fail_once(monkeypatch, table, after_writing: bool) -> None:
    """Patch the table's next append to raise an error, failing the micro-batch."""
    original_append = table.append

    def failing_append(rows, load):
        monkeypatch.undo()
        if after_writing:
            original_append(rows, load)
        raise OSError("storage went away")

    monkeypatch.setattr(table, "append", failing_append)


def crash_and_resume(writer) -> None:
    with pytest.raises(StreamingQueryException, match="storage went away"):
        run_available_now(writer)
    run_available_now(writer)


def test_publisher_sends_same_posts_after_crash_between_log_and_topic_writes(
    folder, tmp_path, monkeypatch
):
    topic = FolderTopic(folder / "topic")
    log = PostLog(folder / "log")
    job = ExportPublisher(folder, topic, log)
    writer = job.writer(stream_exports(folder / "exports"))
    for name, records in [
        ("first", "ann,one\n,no author\nbob,two"),
        ("second", "cat,three"),
    ]:
        (tmp_path / "exports" / f"{name}.csv").write_text(
            f"Username,Text,Reposts,Likes,Posted\n{records}\n"
        )
        fail_once(monkeypatch, log, after_writing=True)
        crash_and_resume(writer)
        job.compact()
    logged_posts = collect_sorted(log.read().drop("line_id"))
    assert [text for _, _, text in logged_posts] == ["one", "two", "three"]
    assert_rows(
        decode_messages(topic.read()).select("tweet_id", "user_id", "text"),
        logged_posts,
    )
    assert_rows(
        job.rejects.read().select("text", "status"), [("no author", "no_author")]
    )


def test_log_follower_waits_for_log_and_deduplicates_across_restarts(spark, folder):
    log = PostLog(folder / "log")
    spark.createDataFrame(
        [(3, "zed", "from an append that never finished")], POST
    ).write.json(log.folder.draft().path)
    run_available_now(LogFollower(folder).writer(log.stream()))
    for records in (
        [(1, "ann", "a"), (2, "bob", None), (2, "cat", "c")],
        [(2, "dan", "d"), (3, "eve", "e")],
    ):
        log.append(spark.createDataFrame(records, POST))
        run_available_now(LogFollower(folder).writer(log.stream()))
    assert_rows(
        LogFollower(folder).posts.read(),
        [(1, "ann", "a", 0), (2, "bob", None, 0), (3, "eve", "e", 1)],
    )


def test_text_similarity_handles_crash_compaction_and_duplicate_batch(
    folder, monkeypatch
):
    topic = FolderTopic(folder / "topic")
    store = SimilarityStore(folder / "store")
    writer = TextSimilarity(store).writer(topic.stream())
    send(topic, (1, "ann", "same words"), (2, "bob", "Same words"))
    run_available_now(writer)

    send(topic, (3, "cat", "words same"), (1, "dan", "other words under a used id"))
    fail_once(monkeypatch, store.buckets, after_writing=False)
    with pytest.raises(StreamingQueryException):
        run_available_now(writer)
    store.buckets.compact()
    store.pairs.compact()
    send(topic, (3, "cat", "words same"))
    run_available_now(writer)

    posts = store.buckets.read()
    pairs = store.pairs.read()
    assert_rows(
        posts.select("tweet_id", "user_id", "batch_id"),
        [(1, "ann", 0), (2, "bob", 0), (3, "cat", 1)],
    )
    assert_rows(
        pairs.select("tweet_id_1", "tweet_id_2", "similarity"),
        [(1, 2, 1.0), (1, 3, 1.0), (2, 3, 1.0)],
    )


def test_store_supports_interleaved_streaming_and_bulk_loads(spark, folder):
    topic = FolderTopic(folder / "topic")
    store = SimilarityStore(folder / "store")
    job = TextSimilarity(store)
    for bulk_id, streamed_id in [(1, 2), (3, 4)]:
        bulk_posts = spark.createDataFrame(
            [(bulk_id, "ann", "hi", 0)], f"{POST}, batch_id bigint"
        )
        store.add(embed_posts(bulk_posts), store.buckets.next_load())
        send(topic, (streamed_id, "bob", "hi"))
        run_available_now(job.writer(topic.stream()))
    assert_rows(
        store.pairs.read().select("tweet_id_1", "tweet_id_2"),
        combinations([1, 2, 3, 4], 2),
    )


def test_stream_supports_touched_scope(spark, folder):
    first_batch = [(1, 0, 1, "ann", [1.0, 0.0]), (2, 0, 2, "bob", [-1.0, -1.0])]
    vectors = make_replay(
        spark,
        VECTOR,
        first_batch,
        [(3, 1, 3, "cat", [2.0, 0.0]), (4, 1, 4, "dan", [0.0, 1.0])],
    )
    store = SimilarityStore(folder, np.eye(2), scope="touched")
    run_replays(VectorSimilarity(store).writer(vectors.stream()), vectors)
    assert_rows(
        store.pairs.read().select("tweet_id_1", "tweet_id_2", "similarity"),
        [(1, 3, 1.0), (1, 4, 0.0)],
    )


@pytest.mark.parametrize("owner", [Enricher, SimilarityStore])
def test_restart_rejects_mismatched_planes(folder, owner):
    for _ in range(2):
        owner(folder, np.eye(2))
    with pytest.raises(PlaneMismatchError):
        owner(folder, -np.eye(2))


@pytest.mark.parametrize(("n_batches", "n_stops"), [(1, 2), (3, 4)])
def test_recovery_drill_injects_both_failures_without_data_loss(
    spark, folder, n_batches, n_stops
):
    batches = [[(n, n, n, "ann", [1.0, 0.0])] for n in range(n_batches)]
    assert (
        run_recovery_drill(make_replay(spark, VECTOR, *batches), folder, np.eye(2))
        == n_stops
    )
    assert_rows(
        SimilarityStore(folder).batch_totals(),
        [(n, 1, n, float(n)) for n in range(n_batches)],
    )


def test_retried_micro_batch_is_not_counted_twice(spark, folder, monkeypatch):
    messages = make_replay(
        spark,
        TABLES["post_messages"],
        [(1, 0, at(1), at(1), b"xy")],
        [(2, 0, at(1), at(9), None)],
    )
    job = IngestMetrics(folder)
    writer = job.writer(messages.stream())
    messages.deliver_next()
    fail_once(monkeypatch, job.metrics, after_writing=True)
    crash_and_resume(writer)
    run_replays(writer, messages)
    assert_rows(job.result(), [(at(1), 2, 2, 2, 1.0, 1, 8 * 3600 * 10**6)])


def test_profile_counts_post_once_after_crash_between_table_writes(
    spark, folder, monkeypatch
):
    first = (1, 0, 1, "ann", [2.0, 0.0])
    duplicate = (2, 1, 1, "ann", [2.0, 0.0])
    second = (3, 1, 2, "ann", [0.0, 5.0])
    vectors = make_replay(spark, VECTOR, [first], [duplicate, second])
    job = ProfileUpdater(folder, dimension=2)
    while vectors.deliver_next():
        fail_once(monkeypatch, job.counted, after_writing=False)
        crash_and_resume(job.writer(vectors.stream()))
    assert_rows(job.result(), [("ann", 2, [0.5, 0.5])])


def test_like_is_buffered_until_post_arrives_and_replaced_by_earlier_like(
    spark, folder, monkeypatch
):
    log = make_replay(spark, TABLES["post_log"], [(1, 7, "bob", "hi", at(4))])
    events = make_replay(
        spark,
        LIKE,
        [(1, "ann", 7, at(5)), (2, "ann", 8, at(5))],
        [(3, "ann", 7, at(3))],
    )
    job = LikeRecorder(folder)
    writer = job.writer(union_activity(log.stream(), events.stream()))
    events.deliver_next()
    run_available_now(writer)
    assert job.result().isEmpty()

    log.deliver_next()
    fail_once(monkeypatch, job.posts, after_writing=False)
    crash_and_resume(writer)
    assert_rows(job.result(), [("ann", 7, "bob", 1, at(5), False)])
    run_replays(writer, events)
    assert_rows(job.result(), [("ann", 7, "bob", 3, at(3), True)])


def test_late_arriving_like_can_restore_previous_seed(spark, folder):
    log = spark.createDataFrame([(1,), (2,)], "tweet_id bigint")
    job = LiveRecommendations(
        folder, log, spark.createDataFrame([(1, "bob", 9, "cat", 0.5)], PAIR)
    )
    events = make_replay(
        spark,
        LIKE,
        [(1, "ann", 1, at(5)), (2, "ann", 2, at(6))],
        [(3, "ann", 2, at(4))],
    )
    for expected in [("ann", 2, []), ("ann", 1, ["cat"])]:
        events.deliver_next()
        run_available_now(job.writer(events.stream()))
        assert_rows(job.result(), [expected])


def test_late_arriving_pairs_and_posts_update_recommendations_across_crashes(
    spark, folder, monkeypatch
):
    log = make_replay(spark, TABLES["post_log"], [(1, 7, "bob", "hi", at(4))])
    events = make_replay(spark, LIKE, [(1, "ann", 7, at(5))])
    pairs = make_replay(
        spark,
        PAIR,
        [(7, "bob", 8, "cat", 0.5)],
        [(9, "dan", 7, "bob", 0.75), (7, "bob", 6, "ann", 1.0)],
    )
    job = LiveRecommender(folder)
    writer = job.writer(union_activity(log.stream(), events.stream(), pairs.stream()))
    events.deliver_next()
    pairs.deliver_next()
    run_available_now(writer)
    assert job.result().isEmpty()

    log.deliver_next()
    fail_once(monkeypatch, job.lists, after_writing=True)
    crash_and_resume(writer)
    assert_rows(job.result(), [("ann", 7, "cat", 0.5, 1)])

    pairs.deliver_next()
    fail_once(monkeypatch, job.shortlists, after_writing=True)
    crash_and_resume(writer)
    assert_rows(job.result(), [("ann", 7, "dan", 0.75, 1), ("ann", 7, "cat", 0.5, 2)])


def test_live_feed_refills_and_preserves_order_when_post_is_liked(spark, folder):
    records = [(n, n, "bob", "hi", at(1)) for n in range(6)]
    log = make_replay(spark, TABLES["post_log"], records[:3], records[3:])
    events = make_replay(
        spark,
        LIKE,
        [(1, "ann", 99, at(2)), (2, "cat", 99, at(2))],
        [(3, "ann", 1, at(3))],
    )
    job = LiveFeeds(folder)

    def advance_feeds():
        log.deliver_next()
        events.deliver_next()
        run_available_now(job.writer(union_activity(log.stream(), events.stream())))
        return group_by_first_column(
            (viewer, post) for viewer, _, post, _ in collect_sorted(job.result())
        )

    before, after = advance_feeds(), advance_feeds()
    assert sorted(before["ann"]) == sorted(before["cat"]) == [0, 1, 2]
    assert after["ann"][:2] == [post for post in before["ann"] if post != 1] and sorted(
        after["ann"][2:]
    ) == [3, 4, 5]
    assert after["cat"][:3] == before["cat"] and len(after["cat"]) == 5
    assert "bob" not in after
    assert_rows(job.short.read().filter("load = 1"), [("bob", 1)])
