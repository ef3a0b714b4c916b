"""The post topic: keyless messages backed by Kafka or by a file-based substitute."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postkin.operators.groups import first_available_max
from postkin.schemas import MESSAGE
from postkin.sources.folders import Folder

_MAX_KAFKA_PARTITIONS = 1 << 16


class Topic(Protocol):
    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Publish each row's binary `value`. Where supported, an already published `batch_id` is skipped."""

    def next_number(self) -> int:
        """Return the lowest batch ID at or above which `publish` skips no batches."""

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of messages with the `postkin.schemas.MESSAGE` schema."""


@dataclass(frozen=True)
class FolderTopic:
    """File-based topic that stores each published batch as a numbered subfolder of Parquet files."""

    folder: Folder

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        published_batches = (
            entry.read_parquet(MESSAGE)
            for entry in self.folder.newest_first("delivery-")
        )
        last_id = first_available_max(published_batches, "message_id")
        messages_with_metadata = messages.selectExpr(
            f"monotonically_increasing_id() + {0 if last_id is None else last_id + 1} AS message_id",
            "spark_partition_id() AS shard",
            "CAST(NULL AS timestamp_ntz) AS sent_at",
            f"{_to_utc_sql('now()')} AS arrived_at",
            "value",
        )
        self.folder.add_entry(
            "delivery-", messages_with_metadata.write.parquet, batch_id
        )

    def next_number(self) -> int:
        return self.folder.next_number("delivery-")

    def read(self) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return self._scan(self.folder.spark.read)

    def stream(self) -> DataFrame:
        return self._scan(self.folder.spark.readStream)

    def _scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return (
            reader.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.create().path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    Delivery is at-least-once; all consumers tolerate duplicates.
    """

    spark: SparkSession
    servers: str
    name: str = "posts"
    starting_offsets: str = "latest"

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        writer = messages.select("value").write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def next_number(self) -> int:
        return 0

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return kafka_messages(
            reader.options(
                subscribe=self.name, startingOffsets=self.starting_offsets
            ).load()
        )


def kafka_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    IDs are unique and increase within a partition, the only ordering Kafka guarantees. A record has either a
    producer timestamp or a broker timestamp. Without a broker timestamp, `arrived_at` is the processing time.
    """
    has_broker_time = "timestampType = 1"
    return records.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS message_id",
        "partition AS shard",
        f"{_to_utc_sql(f'if({has_broker_time}, NULL, timestamp)')} AS sent_at",
        f"{_to_utc_sql(f'if({has_broker_time}, timestamp, current_timestamp())')} AS arrived_at",
        "value",
    )


def _to_utc_sql(timestamp_expr: str) -> str:
    return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_expr}) * INTERVAL '0.000001' SECOND"
