"""Subjects: k-means clusters of post embeddings, persisted so that new posts can be assigned to them."""

from pyspark.sql import DataFrame

from postkin.operators.clustering import (
    Clustering,
    centre_distance,
    k_means,
    nearest_centre,
)
from postkin.operators.vectors import drop_zero_vectors
from postkin.sources.folders import Folder
from postkin.sources.matrices import frame_to_matrix, matrix_to_frame
from postkin.workspace import checkpoint_with_count

N_SUBJECTS = 64


def fit_subjects(
    posts: DataFrame, folder: Folder, n_cells: int = N_SUBJECTS, seed: int = 0
) -> DataFrame:
    """Cluster the posts, save the centroids to a new folder, and return each post's `cell_id` and `distance`."""
    nonzero_posts = drop_zero_vectors(posts).selectExpr(
        "tweet_id", "tweet_id AS id", "embedding"
    )
    embeddings, n_rows = checkpoint_with_count(nonzero_posts)
    if n_rows == 0:
        return embeddings.selectExpr("tweet_id", "0 AS cell_id", "0D AS distance")
    clustering = k_means(embeddings, n_rows, n_cells, seed=seed)
    matrix_to_frame(
        folder.spark, clustering.centres, "cell_id", "centre"
    ).write.parquet(folder.path)
    return _assign_nearest_centroid(embeddings, clustering)


def assign_subjects(posts: DataFrame, folder: Folder) -> DataFrame:
    """Assign new posts to the nearest saved centroid."""
    centroids = frame_to_matrix(
        folder.spark.read.schema("cell_id bigint, centre array<double>").parquet(
            folder.path
        )
    )
    return _assign_nearest_centroid(
        drop_zero_vectors(posts), Clustering(anchors=centroids, centres=centroids)
    )


def _assign_nearest_centroid(posts: DataFrame, clustering: Clustering) -> DataFrame:
    assigned = posts.withColumn(
        "cell_id", nearest_centre("embedding", clustering.anchors)
    )
    distance = centre_distance("embedding", "cell_id", clustering.centres)
    return assigned.select("tweet_id", "cell_id", distance.alias("distance"))
