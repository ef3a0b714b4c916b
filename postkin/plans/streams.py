"""Backfills that replay the stored tables through each streaming job and return its final output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.operators.edges import compute_post_degrees
from postkin.operators.groups import split_by_range
from postkin.operators.messages import decode_messages
from postkin.operators.pairs import Scope
from postkin.schemas import POST_COLUMNS
from postkin.sources.csv_export import (
    NUMBERED_COLUMNS,
    stream_exports,
    write_numbered_export,
)
from postkin.sources.datasets import Dataset
from postkin.sources.folders import output_folder
from postkin.sources.post_log import PostLog
from postkin.sources.similarities import read_similarities
from postkin.sources.similarity_store import SimilarityStore
from postkin.sources.topic import FolderTopic
from postkin.streaming.activity import LikeRecorder, LiveFeeds, union_activity
from postkin.streaming.drill import run_recovery_drill
from postkin.streaming.ingest import Enricher, LogFollower, RawArchive
from postkin.streaming.job import MicroBatchJob, run_available_now
from postkin.streaming.monitoring import DelayPercentiles, IngestMetrics
from postkin.streaming.profiles import ProfileUpdater, TextProfileUpdater
from postkin.streaming.publishing import ExportPublisher
from postkin.streaming.replay import DEFAULT_STEPS, Replay, run_replays
from postkin.streaming.serving import LiveRecommendations, LiveRecommender, TopAuthors
from postkin.streaming.similarity import SuppliedVectorSimilarity, TextSimilarity


def stream_text_similarity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed, hash and pair the topic's posts, and return the bucket table with per-post pair statistics."""
    data = Dataset(spark, data_dir)
    store = SimilarityStore(output_folder(spark, out, "store"), data.planes())
    _replay_topic(data, TextSimilarity(store, encoder))
    posts = store.buckets.read().select(*POST_COLUMNS, "embedding", "hash_key")
    return posts.join(
        compute_post_degrees(store.pairs.read()), "tweet_id", "left"
    ).fillna({"n_pairs": 0})


def stream_similarity(
    spark: SparkSession, data_dir: str, out: str | None = None, scope: Scope = "bucket"
) -> DataFrame:
    """Pair the topic's posts using their precomputed vectors, and return the similarity table."""
    data = Dataset(spark, data_dir)
    store = SimilarityStore(output_folder(spark, out, "store"), data.planes(), scope)
    _replay_topic(data, SuppliedVectorSimilarity(store, data["post_vectors"]))
    return read_similarities(store.pairs.folder)


def stream_similarity_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill with one micro-batch per input batch, and return both tables' per-batch totals."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, None, "drill")
    run_recovery_drill(
        Replay(data["post_vectors"], F.col("batch_id")), folder, data.planes()
    )
    return SimilarityStore(folder).batch_totals()


def stream_publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV export files as they arrive, and return the posts written to the topic."""
    folder = output_folder(spark, None, "publisher")
    exports = folder / "exports"
    topic = FolderTopic(folder / "topic")
    writer = ExportPublisher(folder, topic, PostLog(folder / "log")).writer(
        stream_exports(exports, NUMBERED_COLUMNS)
    )
    for index, batch in enumerate(
        split_by_range(
            Dataset(spark, data_dir)["csv_records"], "record_id", DEFAULT_STEPS
        )
    ):
        write_numbered_export(batch, exports / f"export-{index}")
        run_available_now(writer)
    return decode_messages(topic.read()).select(*POST_COLUMNS)


def follow_post_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Tail a growing JSONL log and emit deduplicated posts."""
    folder = output_folder(spark, out, "follower")
    log = PostLog(folder / "log")
    job = LogFollower(folder)
    writer = job.writer(log.stream())
    for batch in split_by_range(
        Dataset(spark, data_dir)["post_log"], "line_id", DEFAULT_STEPS
    ):
        log.append(batch.orderBy("line_id"))
        run_available_now(writer)
    return job.result()


def stream_raw_archive(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive all topic messages, including invalid ones, by arrival date."""
    job = RawArchive(output_folder(spark, out, "archive"))
    _replay_topic(Dataset(spark, data_dir), job)
    return job.result()


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Decode, embed and hash every valid message, without generating pairs."""
    data = Dataset(spark, data_dir)
    job = Enricher(output_folder(spark, out, "enriched"), data.planes(), encoder)
    _replay_topic(data, job)
    return job.result()


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute hourly throughput, error rate and late-message metrics for the topic."""
    job = IngestMetrics(output_folder(spark, out, "ingest_metrics"))
    _replay_topic(Dataset(spark, data_dir), job)
    return job.result()


def stream_latency_quantiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute daily percentiles of the topic's delivery latency."""
    job = DelayPercentiles(output_folder(spark, out, "delays"))
    _replay_topic(Dataset(spark, data_dir), job)
    return job.result()


def stream_user_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update author profiles as vectors arrive."""
    vectors = Replay.in_order(Dataset(spark, data_dir)["post_vectors"], "row_id")
    job = ProfileUpdater(output_folder(spark, out, "profiles"))
    run_replays(job.writer(vectors.stream()), vectors)
    return job.result()


def stream_text_profiles(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed the topic's posts and incrementally update author profiles."""
    job = TextProfileUpdater(output_folder(spark, out, "profiles"), encoder)
    _replay_topic(Dataset(spark, data_dir), job)
    return job.result()


def stream_record_likes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join the like and post streams, so that likes arriving before their post are still recorded."""
    job = LikeRecorder(output_folder(spark, out, "likes"))
    _replay_activity(Dataset(spark, data_dir), job)
    return job.result()


def stream_live_feeds(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Refill each viewer's feed, replacing liked posts with a random sample of the posts published so far."""
    job = LiveFeeds(output_folder(spark, out, "feeds"), seed)
    _replay_activity(Dataset(spark, data_dir), job)
    return job.result()


def stream_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh a user's author recommendations whenever a like changes their seed post."""
    data = Dataset(spark, data_dir)
    events = Replay.in_order(data["like_events"], "like_id")
    job = LiveRecommendations(
        output_folder(spark, out, "recommendations"), data["post_log"], data.pairs()
    )
    run_replays(job.writer(events.stream()), events)
    return job.result()


def stream_live_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each user's author recommendations from the post, like and pair streams."""
    data = Dataset(spark, data_dir)
    job = LiveRecommender(output_folder(spark, out, "recommender"))
    _replay_activity(data, job, Replay.in_any_order(data.pairs()))
    return job.result()


def stream_top_authors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each post's top authors as pairs arrive."""
    pairs = Replay.in_any_order(Dataset(spark, data_dir).pairs())
    job = TopAuthors(output_folder(spark, out, "top_authors"))
    run_replays(job.writer(pairs.stream()), pairs)
    return job.result()


def _replay_topic(data: Dataset, job: MicroBatchJob | RawArchive) -> None:
    topic = Replay.in_order(data["post_messages"], "message_id")
    run_replays(job.writer(topic.stream()), topic)


def _replay_activity(data: Dataset, job: MicroBatchJob, *extra_replays: Replay) -> None:
    log = Replay.in_order(data["post_log"].drop("text"), "line_id")
    replays = [log, Replay.in_order(data["like_events"], "like_id"), *extra_replays]
    run_replays(
        job.writer(union_activity(*(replay.stream() for replay in replays))), *replays
    )
