"""Model training and inference jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postkin.functions.encoders import embed
from postkin.functions.times import timestamp_literal
from postkin.models import collaborative
from postkin.models.like_model import LikeModel
from postkin.models.planes import fit_hyperplanes
from postkin.models.reranker import Reranker
from postkin.models.subjects import fit_subjects
from postkin.models.text_encoder import LearnedEncoder, assign_dataset_splits
from postkin.operators.likes import get_accepted_likes, label_views
from postkin.operators.posts import get_post_authors
from postkin.operators.vectors import deduplicate_vectors
from postkin.schemas import PLANE
from postkin.sources.datasets import Dataset
from postkin.sources.folders import output_folder
from postkin.sources.planes import write_planes
from postkin.workspace import checkpoint_frame

# Models are trained on events before this time; later events are held out for evaluation.
DEFAULT_CUTOFF = "2025-03-24"


def vector_cells(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster the vectors, save the centroids, and assign each post to a cluster, which also serves as its subject."""
    return fit_subjects(
        deduplicate_vectors(Dataset(spark, data_dir)["post_vectors"]),
        output_folder(spark, out, "centres"),
    )


def learned_planes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit LSH hyperplanes to the post vectors and save them in the format the hashing jobs read."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, out, "planes")
    write_planes(
        fit_hyperplanes(deduplicate_vectors(data["post_vectors"]), data.planes()),
        folder,
    )
    return folder.read_parquet(PLANE)


def train_text_encoder(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save an encoder that approximates the precomputed vectors, then embed every logged text with it."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, out, "encoder")
    posts = assign_dataset_splits(data["post_log"], data["post_vectors"])
    LearnedEncoder.train(posts.filter("role = 'train'")).write(folder)
    return posts.select(
        "tweet_id",
        "role",
        embed("text", LearnedEncoder.read(folder)).alias("embedding"),
    )


def like_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a like model on feed views before the cutoff, and return labels and probabilities for held-out views."""
    data = Dataset(spark, data_dir)
    cutoff_ts = timestamp_literal(cutoff)
    views = data["feed_views"]
    events = data["like_events"]
    authors = checkpoint_frame(get_post_authors(data["post_log"]))
    train_views = label_views(
        views.filter(F.col("shown_at") < cutoff_ts),
        events.filter(F.col("ts") < cutoff_ts),
    )
    model = LikeModel.train(
        train_views, authors, output_folder(spark, out, "like_model")
    )
    holdout_views = label_views(
        views.filter(F.col("shown_at") >= cutoff_ts),
        events.filter(F.col("ts") >= cutoff_ts),
    )
    return model.score(holdout_views, authors).select("view_id", "liked", "probability")


def rerank_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    label_days: int = 7,
) -> DataFrame:
    """Rerank each user's most similar authors, training on labels from the last `label_days` before the cutoff."""
    data = Dataset(spark, data_dir)
    train_likes = checkpoint_frame(_get_likes_before(data, cutoff))
    label_start = timestamp_literal(cutoff) - F.make_dt_interval(F.lit(label_days))
    model = Reranker.train(
        train_likes, data.pairs(), label_start, output_folder(spark, out, "reranker")
    )
    return model.recommend(train_likes, data.pairs())


def collaborative_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend new authors to each user by collaborative filtering, using only likes before the cutoff."""
    return collaborative.collaborative_recommendations(
        _get_likes_before(Dataset(spark, data_dir), cutoff)
    )


def _get_likes_before(data: Dataset, cutoff: str) -> DataFrame:
    return get_accepted_likes(
        data["like_events"].filter(F.col("ts") < timestamp_literal(cutoff)),
        data["post_log"],
    )
