"""Streaming producer that publishes posts from CSV exports as they land in a folder."""

from pyspark.sql import DataFrame

from postkin.operators.messages import encode_posts
from postkin.operators.posts import (
    classify_records,
    get_incomplete_records,
    posts_from_records,
)
from postkin.schemas import POST, POST_COLUMNS
from postkin.sources.csv_export import with_record_ids
from postkin.sources.folders import Folder
from postkin.sources.post_log import PostLog
from postkin.sources.publisher import next_post_id
from postkin.sources.tables import LoadTable
from postkin.sources.topic import Topic
from postkin.streaming.job import MicroBatchJob


class ExportPublisher(MicroBatchJob):
    """Publishes posts from `stream_exports`. While running, it must be the only writer to its log and any topic folder.

    Posts are assigned IDs and staged in an outbox table before publishing, so a retry sends the same posts.
    """

    def __init__(self, folder: Folder, topic: Topic, log: PostLog):
        self.outbox = LoadTable(folder / "outbox", f"{POST}, delivery bigint")
        rejected_schema = (
            "record_id bigint, file string, user_id string, text string, status string"
        )
        self.rejects = LoadTable(folder / "rejected_records", rejected_schema)
        self._topic, self._log = topic, log
        super().__init__(folder, self.outbox, self.rejects)

    def next_free_load(self) -> int:
        return max(
            super().next_free_load(), self._log.next_number(), self._topic.next_number()
        )

    def process(self, batch: DataFrame, load_id: int) -> None:
        self.rejects.append_if_any(
            get_incomplete_records(classify_records(batch.drop("place"))), load_id
        )
        if not self.outbox.has_load(load_id):
            posts_with_ids = posts_from_records(
                classify_records(with_record_ids(batch)),
                next_post_id(self._log.latest_id()),
            )
            self.outbox.append(
                posts_with_ids.selectExpr(*POST_COLUMNS, f"{load_id}L AS delivery"),
                load_id,
            )
        posts = self.outbox.read().filter(f"delivery = {load_id}").orderBy("tweet_id")
        self._log.append(posts, load_id)
        self._topic.publish(encode_posts(posts), load_id)
