"""Jobs that build validated vectors, profiles and the LSH bucket table from post text and encoder output."""

from pyspark.sql import DataFrame, SparkSession

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.functions.hashing import key_bits
from postkin.operators import buckets, posts, profiles
from postkin.operators.groups import split_by_range
from postkin.operators.vectors import (
    get_invalid_vectors,
    measure_vectors,
    deduplicate_vectors,
    classify_vectors,
)
from postkin.schemas import KEY_BITS
from postkin.sources.bucket_table import BucketTable
from postkin.sources.datasets import Dataset
from postkin.sources.folders import Folder, output_folder
from postkin.sources.tables import quarantine_rows
from postkin.sources.vector_indexes import FlatIndex
from postkin.workspace import checkpoint_frame


def embed_posts(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed the logged posts and quarantine those with null text."""
    logged_posts = checkpoint_frame(
        posts.deduplicate_log(Dataset(spark, data_dir)["post_log"])
    )
    quarantine_rows(
        logged_posts.filter("text IS NULL"),
        output_folder(spark, out, "posts_without_text"),
    )
    return posts.embed_posts(logged_posts, encoder).select(
        "tweet_id", "user_id", "embedding"
    )


def validate_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each input vector a validation status and quarantine the invalid ones."""
    measured = checkpoint_frame(
        measure_vectors(Dataset(spark, data_dir)["post_vectors"])
    )
    quarantine_rows(
        measured.filter("reason IS NOT NULL").drop("norm"),
        output_folder(spark, out, "faulty_vectors"),
    )
    return classify_vectors(measured)


def vector_index_append(
    spark: SparkSession, data_dir: str, out: str | None = None, n_appends: int = 3
) -> DataFrame:
    """Append the input batches to a flat index of unit vectors, in chunks ordered by `batch_id`."""
    folder = output_folder(spark, out, "flat_index")
    raw_vectors = Dataset(spark, data_dir)["post_vectors"]
    quarantine_rows(get_invalid_vectors(raw_vectors), folder / "faulty_vectors")
    index = FlatIndex(folder / "index")
    for chunk in split_by_range(raw_vectors, "batch_id", n_appends):
        index.add(chunk)
    return index.read().drop("load")


def text_index_build(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    encoder: Encoder = DEFAULT_ENCODER,
) -> DataFrame:
    """Embed the logged posts missing from the flat index and append them in log order."""
    index = FlatIndex(
        output_folder(spark, out, "flat_index") / "index", encoder.dimension
    )
    unindexed = index.unseen(
        posts.deduplicate_log(Dataset(spark, data_dir)["post_log"])
    )
    index.add_texts(unindexed.withColumnRenamed("line_id", "row_id"), encoder)
    return index.read().drop("load")


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's profile vector as the mean of their L2-normalized post vectors."""
    return profiles.user_profiles(
        deduplicate_vectors(Dataset(spark, data_dir)["post_vectors"])
    )


def bucket_table_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Hash the posts into the bucket table. Reruns append only new posts and fail if the hyperplanes differ."""
    data = Dataset(spark, data_dir)
    folder = output_folder(spark, out, "store")
    table = _populate_bucket_table(data, folder / "buckets")
    quarantine_rows(
        get_invalid_vectors(data["post_vectors"]), folder / "faulty_vectors"
    )
    return table.read().select(
        "tweet_id",
        "user_id",
        "batch_id",
        key_bits("hash_key").alias("bits"),
        "hash_key",
    )


def compact_bucket_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the bucket table with one load per batch, compact it, and summarize each bucket."""
    data = Dataset(spark, data_dir)
    table = BucketTable(output_folder(spark, out, "store") / "buckets", data.planes())
    table.append_each(
        table.hashed(table.unseen(deduplicate_vectors(data["post_vectors"]))),
        "batch_id",
    )
    table.compact()
    return buckets.summarize_buckets(table.read())


def rehash_buckets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Rehash the bucket table with the next ten saved hyperplanes, and report how each post's bucket changed."""
    data = Dataset(spark, data_dir)
    table = _populate_bucket_table(data, output_folder(spark, out, "store") / "buckets")
    before = table.read()
    table.rehash(data.planes(first=KEY_BITS))
    return buckets.compare_hash_keys(before, table.read())


def distinct_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets affected by each batch, with the number of pairs the batch adds to each."""
    data = Dataset(spark, data_dir)
    return buckets.compute_bucket_load(
        buckets.hash_and_deduplicate_posts(data["post_vectors"], data.planes())
    )


def adaptive_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post the shortest hash key that keeps its bucket small."""
    data = Dataset(spark, data_dir)
    planes = data.planes(count=None)
    return buckets.assign_adaptive_buckets(
        buckets.hash_and_deduplicate_posts(data["post_vectors"], planes), len(planes)
    )


def lsh_bits_cost(
    spark: SparkSession, data_dir: str, shortest: int = 4, longest: int = 24
) -> DataFrame:
    """Estimate the cost of the pairing job by computing bucket skew and pair count for each key length."""
    data = Dataset(spark, data_dir)
    hashed = buckets.hash_and_deduplicate_posts(
        data["post_vectors"], data.planes(longest)
    )
    return buckets.compute_key_length_costs(hashed, range(shortest, longest + 1))


def _populate_bucket_table(data: Dataset, folder: Folder) -> BucketTable:
    table = BucketTable(folder, data.planes())
    table.append(table.hashed(table.unseen(deduplicate_vectors(data["post_vectors"]))))
    return table
