"""Post ingestion jobs for CSV exports, the topic, the log and the post tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postkin.operators import audits, messages, posts
from postkin.operators.groups import split_by_range
from postkin.schemas import POST, POST_COLUMNS
from postkin.sources.csv_export import (
    NUMBERED_COLUMNS,
    read_export,
    write_numbered_export,
)
from postkin.sources.datasets import Dataset
from postkin.sources.folders import output_folder
from postkin.sources.post_log import PostLog
from postkin.sources.post_store import PostStore
from postkin.sources.publisher import publish
from postkin.sources.tables import LoadTable, quarantine_rows
from postkin.sources.topic import FolderTopic
from postkin.workspace import checkpoint_frame


def publish_posts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the CSV export and return each logged post with its source `record_id`."""
    folder = output_folder(spark, out, "publish")
    log = PostLog(folder / "log")
    records = _read_export_records(spark, data_dir)
    published = publish(
        records, FolderTopic(folder / "topic"), log, folder / "rejected_records"
    )
    lineage = published.select("record_id", "tweet_id")
    return log.read().join(lineage, "tweet_id").select("record_id", *POST_COLUMNS)


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export and classify each record by whether it can be published as a post."""
    return posts.classify_records(_read_export_records(spark, data_dir))


def jsonl_scan(
    spark: SparkSession, data_dir: str, out: str | None = None, n_appends: int = 3
) -> DataFrame:
    """Append the logged posts to a JSONL log in batches, then read all lines back."""
    log = PostLog(output_folder(spark, out, "log"))
    for batch in split_by_range(
        Dataset(spark, data_dir)["post_log"], "line_id", n_appends
    ):
        log.append(batch.orderBy("line_id"))
    return log.read().select(*POST_COLUMNS)


def decode_posts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode all topic messages and quarantine invalid ones with their raw payload and rejection reason."""
    raw = Dataset(spark, data_dir)["post_messages"].select("message_id", "value")
    decoded = checkpoint_frame(messages.decode_messages(raw))
    quarantine_rows(
        messages.get_rejected_messages(decoded), output_folder(spark, out, "quarantine")
    )
    return decoded.select("message_id", "status", *POST_COLUMNS)


def republish_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish logged posts that are missing from the topic, then read back and return the messages."""
    data = Dataset(spark, data_dir)
    topic = FolderTopic(output_folder(spark, out, "topic"))
    topic.publish(
        messages.encode_posts(
            posts.find_unpublished_posts(data["post_log"], _get_published_posts(data))
        )
    )
    return messages.decode_messages(topic.read()).select(
        *POST_COLUMNS, F.col("value").cast("string")
    )


def upsert_posts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load the log into the keyed post store, upsert the topic's posts, and report how each post changed."""
    data = Dataset(spark, data_dir)
    store = PostStore(output_folder(spark, out, "post_store"))
    store.merge(data["post_log"], "line_id")
    initial_snapshot = store.current()
    store.merge(_get_published_posts(data), "message_id")
    return posts.compare_posts(initial_snapshot, store.current())


def evolve_post_table(
    spark: SparkSession, data_dir: str, out: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Load valid messages into a table, evolving its schema as clients start sending optional fields."""
    decoded = messages.decode_messages(
        Dataset(spark, data_dir)["post_messages"]
    ).filter("status = 'ok'")
    valid = checkpoint_frame(
        decoded.select("message_id", *POST_COLUMNS, *messages.OPTIONAL_FIELDS, "value")
    )
    table = LoadTable(output_folder(spark, out, "posts"), f"message_id bigint, {POST}")
    for batch in split_by_range(valid, "message_id", n_loads):
        table.append(
            batch.select(
                "message_id", *POST_COLUMNS, *messages.detect_optional_fields(batch)
            )
        )
    schema_template = valid.drop("value").limit(0)
    return schema_template.unionByName(
        table.read_evolved().drop("load"), allowMissingColumns=True
    )


def reconcile_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the log, reporting mismatched posts and id collisions."""
    data = Dataset(spark, data_dir)
    return audits.reconcile(data["post_log"], _get_published_posts(data))


def _read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    export_folder = output_folder(spark, None, "export")
    write_numbered_export(Dataset(spark, data_dir)["csv_records"], export_folder)
    return read_export(export_folder, NUMBERED_COLUMNS)


def _get_published_posts(data: Dataset) -> DataFrame:
    return messages.get_valid_posts(messages.decode_messages(data["post_messages"]))
