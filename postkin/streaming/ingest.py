"""Streaming jobs that ingest posts into raw, enriched or deduplicated tables."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postkin.functions.encoders import DEFAULT_ENCODER, Encoder
from postkin.operators.buckets import with_hash_key
from postkin.operators.messages import (
    decode_messages,
    get_rejected_messages,
    get_valid_posts,
)
from postkin.operators.posts import embed_posts, deduplicate_log
from postkin.schemas import MESSAGE, POST, POST_COLUMNS, REJECTED_MESSAGE
from postkin.sources.folders import Folder
from postkin.sources.planes import pin_planes
from postkin.sources.post_log import with_line_ids
from postkin.sources.tables import LoadTable
from postkin.streaming.job import MicroBatchJob


class RawArchive:
    """Archives all raw messages, partitioned by arrival date. Spark's file sink guarantees exactly-once writes."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        messages_with_date = messages.withColumn(
            "arrival_date", F.col("arrived_at").cast("date")
        )
        writer = messages_with_date.writeStream.format("parquet").partitionBy(
            "arrival_date"
        )
        table_dir = self.folder / "messages"
        checkpoint_dir = self.folder / "checkpoint"
        return writer.options(
            path=table_dir.path, checkpointLocation=checkpoint_dir.path
        )

    def result(self) -> DataFrame:
        archived = (self.folder / "messages").read_parquet(
            f"{MESSAGE}, arrival_date date"
        )
        return archived.select(
            "message_id", "shard", "sent_at", "arrived_at", "arrival_date", "value"
        )


class Enricher(MicroBatchJob):
    """Decodes, embeds and hashes each message independently. Redelivered messages are not deduplicated."""

    def __init__(
        self, folder: Folder, planes: np.ndarray, encoder: Encoder = DEFAULT_ENCODER
    ):
        schema = f"message_id bigint, {POST}, embedding array<float>, hash_key string"
        self.enriched = LoadTable(folder / "enriched", schema)
        self.quarantine = LoadTable(folder / "quarantine", REJECTED_MESSAGE)
        self._planes, self._encoder = planes, encoder
        pin_planes(planes, folder)
        super().__init__(folder, self.enriched, self.quarantine)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def process(self, batch: DataFrame, load_id: int) -> None:
        self.quarantine.append_if_any(get_rejected_messages(batch), load_id)
        self.enriched.append(
            with_hash_key(
                embed_posts(get_valid_posts(batch), self._encoder), self._planes
            ),
            load_id,
        )

    def result(self) -> DataFrame:
        return self.enriched.read().drop("load")


class LogFollower(MicroBatchJob):
    """Consumes `PostLog.stream` and keeps the first line per post. The output table doubles as deduplication state."""

    def __init__(self, folder: Folder):
        self.posts = LoadTable(folder / "posts", POST)
        super().__init__(folder, self.posts)

    def process(self, batch: DataFrame, load_id: int) -> None:
        posts = deduplicate_log(with_line_ids(batch)).select(*POST_COLUMNS)
        self.posts.append(self.posts.unseen(posts), load_id)

    def result(self) -> DataFrame:
        return self.posts.read().drop("load")
