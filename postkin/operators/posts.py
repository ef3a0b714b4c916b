"""Convert export records to posts and query the post log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder, embed
from postkin.functions.text import strip
from postkin.operators.groups import assign_ids, first_per_key, add_group_row_number
from postkin.operators.joins import lookup_join, semi_join
from postkin.schemas import POST_COLUMNS


def classify_records(records: DataFrame) -> DataFrame:
    """Add a validation `status` to each export record: 'no_text', 'blank_text', 'no_author' or 'ok'."""
    status = (
        F.when(F.col("text").isNull(), "no_text")
        .when(strip("text") == "", "blank_text")
        .when(F.col("user_id").isNull(), "no_author")
        .otherwise("ok")
    )
    return records.withColumn("status", status)


def get_incomplete_records(classified: DataFrame) -> DataFrame:
    """Return the records with a missing author or text. Blank text produces no post but is not an error."""
    return classified.filter("status IN ('no_text', 'no_author')")


def clean_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Trim leading and trailing whitespace and drop rows where the result is empty or null."""
    return df.withColumn(column, strip(column)).filter(F.col(column) != "")


def posts_from_records(classified: DataFrame, first_id: int) -> DataFrame:
    """Convert valid records to posts, assigning consecutive ids from `first_id` in export order."""
    cleaned = clean_text(classified.filter("status = 'ok'")).select(
        "record_id", "user_id", "text"
    )
    posts, _ = assign_ids(cleaned, ["record_id"], "tweet_id", first_id)
    return posts.select("record_id", *POST_COLUMNS)


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate the log by `tweet_id`, keeping the author and text from the earliest line."""
    return first_per_key(log, ["tweet_id"], "line_id")


def get_post_authors(log: DataFrame) -> DataFrame:
    """Return the `author` of each `tweet_id` in the log."""
    return deduplicate_log(log).selectExpr("tweet_id", "user_id AS author")


def look_up_posts(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up each row's `tweet_id` in the log, adding `found`, `author` and `text` columns."""
    posts = deduplicate_log(log).selectExpr(
        "tweet_id", "true AS found", "user_id AS author", "text"
    )
    return lookup_join(ids, posts, ["tweet_id"], "left").selectExpr(
        *ids.columns, "found IS NOT NULL AS found", "author", "text"
    )


def get_posts_by_user(log: DataFrame, users: DataFrame) -> DataFrame:
    """Return the timelines of the given users: all their log lines, numbered per user in write order."""
    user_lines = semi_join(log.select("line_id", *POST_COLUMNS), users, ["user_id"])
    numbered = add_group_row_number(user_lines, ["user_id"], ["line_id"], "ordinal")
    return numbered.select("line_id", "user_id", "ordinal", "tweet_id", "text")


def build_user_directory(log: DataFrame) -> DataFrame:
    """Return the distinct authors with a 1-based `ordinal`, assigned in code point order."""
    directory, _ = assign_ids(
        log.select("user_id").distinct(), ["user_id"], "ordinal", start=1
    )
    return directory


def embed_posts(posts: DataFrame, encoder: Encoder = DEFAULT_ENCODER) -> DataFrame:
    """Add an `embedding` column, dropping posts with null text."""
    return posts.filter("text IS NOT NULL").withColumn(
        "embedding", embed("text", encoder)
    )


def find_unpublished_posts(log: DataFrame, published: DataFrame) -> DataFrame:
    """Return the logged posts with non-null text whose id is not in `published`."""
    posts = deduplicate_log(log).filter("text IS NOT NULL").select(*POST_COLUMNS)
    return posts.join(published.select("tweet_id").distinct(), "tweet_id", "left_anti")


def compare_posts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add an `outcome` to each post in `after`: 'inserted', 'updated' or 'unchanged'. Both inputs must have unique ids."""
    old_posts = before.selectExpr("tweet_id", "struct(user_id, text) AS old")
    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.expr("old.user_id <=> user_id AND old.text <=> text"), "unchanged")
        .otherwise("updated")
    )
    return after.join(old_posts, "tweet_id", "left").select(
        *POST_COLUMNS, outcome.alias("outcome")
    )
