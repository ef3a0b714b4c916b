"""Publish new posts to the topic and mirror them in the post log."""

import time

from pyspark.sql import DataFrame

from postkin.operators.messages import encode_posts
from postkin.operators.posts import (
    classify_records,
    get_incomplete_records,
    posts_from_records,
)
from postkin.sources.folders import Folder
from postkin.sources.post_log import PostLog
from postkin.sources.tables import quarantine_rows
from postkin.sources.topic import Topic
from postkin.workspace import checkpoint_frame


def next_post_id(latest_id: int | None) -> int:
    """Return the greater of `latest_id + 1` and the current epoch time in milliseconds."""
    return max((latest_id or 0) + 1, time.time_ns() // 1_000_000)


def publish(
    records: DataFrame, topic: Topic, log: PostLog, quarantine_dir: Folder
) -> DataFrame:
    """Convert export records to posts, write them to the topic and the log, and return them.

    The log is written first, so it can be replayed to recover from a failure between the two writes.
    """
    classified_df = checkpoint_frame(classify_records(records))
    quarantine_rows(get_incomplete_records(classified_df), quarantine_dir)
    posts = posts_from_records(classified_df, next_post_id(log.latest_id()))
    log.append(posts)
    topic.publish(encode_posts(posts))
    return posts
