"""Jobs that generate and evaluate author recommendations."""

from pyspark.sql import DataFrame, SparkSession

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.operators import edges, evaluation, recommend, walks
from postkin.operators.likes import (
    get_accepted_likes,
    get_current_seeds,
    get_latest_likes,
)
from postkin.operators.messages import decode_messages, deduplicate_posts
from postkin.operators.posts import embed_posts
from postkin.operators.recommend import DEFAULT_TOP_K
from postkin.operators.vectors import get_invalid_vectors, deduplicate_vectors
from postkin.sources.datasets import Dataset
from postkin.sources.folders import output_folder
from postkin.sources.serving_table import ServingTable
from postkin.sources.tables import quarantine_rows
from postkin.workspace import checkpoint_frame


def recommend_for_posts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recommend the authors whose posts are most similar to each request's post, and quarantine invalid requests."""
    data = Dataset(spark, data_dir)
    requests = data["rec_requests"]
    quarantine_rows(
        recommend.get_invalid_requests(requests),
        output_folder(spark, out, "invalid_requests"),
    )
    return recommend.recommend_for_requests(requests, data.pairs())


def serve_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Serve each request from the serving table, first building the table for all posts if it does not exist."""
    data = Dataset(spark, data_dir)
    table = ServingTable(output_folder(spark, out, "serving"))
    if not table.exists():
        table.build(data.pairs())
    return table.answer(data["rec_requests"])


def recommend_from_likes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend authors to all users in one batch, using each user's latest like and the stored similarities."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_for_seeds(_get_current_seeds(data), data.pairs(), k)


def recommend_from_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend authors from each user's latest like and the post vectors, without using stored similarities."""
    data = Dataset(spark, data_dir)
    quarantine_rows(
        get_invalid_vectors(data["post_vectors"]),
        output_folder(spark, out, "faulty_vectors"),
    )
    return recommend.recommend_from_posts(
        _get_current_seeds(data),
        deduplicate_vectors(data["post_vectors"]),
        data.planes(),
        k,
    )


def recommend_from_text(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_TOP_K,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Run the end-to-end pipeline, from raw messages and likes to author recommendations."""
    data = Dataset(spark, data_dir)
    posts = embed_posts(
        deduplicate_posts(decode_messages(data["post_messages"])), encoder
    )
    return recommend.recommend_from_posts(
        _get_current_seeds(data), posts, data.planes(), k
    )


def recommend_from_all_likes(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend authors from each user's full like history."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_from_all_likes(
        _get_accepted_likes(data), data.pairs(), k
    )


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Generate recommendations for every author in the log, padding short lists with the most liked authors."""
    data = Dataset(spark, data_dir)
    likes = checkpoint_frame(_get_accepted_likes(data))
    users = data["post_log"].select("user_id").distinct()
    seeds = checkpoint_frame(
        users.join(get_latest_likes(likes), "user_id", "left").select(
            "user_id", "seed_tweet_id"
        )
    )
    return recommend.fill_with_popular(
        recommend.with_recommendations(seeds, data.pairs(), k), likes, k
    )


def multi_hop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend authors for each request by traversing high-similarity edges for up to three hops."""
    data = Dataset(spark, data_dir)
    return walks.multi_hop_recommendations(data["rec_requests"], data.pairs())


def seed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested post's stored pairs as outgoing edges, ranked by descending similarity."""
    data = Dataset(spark, data_dir)
    return edges.rank_seed_edges(
        data.pairs(), data["rec_requests"].selectExpr("tweet_id AS seed_tweet_id")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top author and their best-matching post, alongside the requested post."""
    data = Dataset(spark, data_dir)
    return recommend.explain_requests(
        data["rec_requests"], data.pairs(), data["post_log"]
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each request gets a full, partial or empty recommendation list."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_request_outcomes(data["rec_requests"], data.pairs())


def author_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each author is recommended, to detect bias towards prolific authors."""
    data = Dataset(spark, data_dir)
    return evaluation.compute_author_exposure(
        recommend.recommend_for_requests(data["rec_requests"], data.pairs())
    )


def recommendation_replay(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Backtest the daily hit rate: how often a user's next liked post is by an author just recommended to them."""
    data = Dataset(spark, data_dir)
    return evaluation.backtest_recommendations(
        _get_accepted_likes(data), data.pairs(), k
    )


def _get_accepted_likes(data: Dataset) -> DataFrame:
    return get_accepted_likes(data["like_events"], data["post_log"])


def _get_current_seeds(data: Dataset) -> DataFrame:
    return get_current_seeds(data["like_events"], data["post_log"])
