"""Topic health metrics.

Both jobs are streaming aggregations without a watermark. Their state is one small row per hour or day, so
it can be retained indefinitely, and late messages are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.functions.times import MICROS_PER_SECOND, epoch_micros, hour_start
from postkin.operators.messages import decode_messages
from postkin.operators.quantiles import explode_percentiles, percentile_sketch
from postkin.sources.folders import Folder
from postkin.sources.tables import KeyedTable
from postkin.streaming.job import MicroBatchJob

LATE_AFTER_SECONDS = 60
DELAY_PERCENTILES = (50, 95, 99)


class _Monitor(MicroBatchJob):
    """Upserts the aggregate rows updated by each micro-batch."""

    output_mode = "update"

    def __init__(self, folder: Folder, schema: str, key: str):
        self.metrics = KeyedTable(folder / "metrics", schema, [key])
        super().__init__(folder, self.metrics)

    def process(self, batch: DataFrame, load_id: int) -> None:
        self.metrics.upsert(batch, load_id)


class IngestMetrics(_Monitor):
    """Tracks throughput and counts of invalid and late messages, grouped by the hour they were sent."""

    def __init__(self, folder: Folder):
        metrics_schema = """n_messages bigint, n_bytes bigint, n_invalid bigint, error_rate double,
                    n_late bigint, max_delay_us bigint"""
        super().__init__(
            folder, f"hour_start timestamp_ntz, {metrics_schema}", "hour_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_time = F.coalesce("sent_at", "arrived_at")
        delay_us = epoch_micros(F.col("arrived_at")) - epoch_micros(event_time)
        hourly = decode_messages(stream).groupBy(
            hour_start(event_time).alias("hour_start")
        )
        return hourly.agg(
            F.count("*").alias("n_messages"),
            F.expr("sum(coalesce(length(value), 0)) AS n_bytes"),
            F.expr("count_if(status != 'ok') AS n_invalid"),
            F.count_if(delay_us > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias(
                "n_late"
            ),
            F.max(delay_us).alias("max_delay_us"),
        ).withColumn("error_rate", F.expr("n_invalid / n_messages"))

    def result(self) -> DataFrame:
        return self.metrics.current()


class DelayPercentiles(_Monitor):
    """Tracks approximate percentiles of send-to-arrival latency per arrival date."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            "arrival_date date, n_messages bigint, delay_us array<bigint>",
            "arrival_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay_us = epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("sent_at"))
        messages_with_delay = stream.filter("sent_at IS NOT NULL").withColumn(
            "delay_us", delay_us
        )
        daily = messages_with_delay.groupBy(
            F.col("arrived_at").cast("date").alias("arrival_date")
        )
        return daily.agg(
            F.count("*").alias("n_messages"),
            percentile_sketch("delay_us", DELAY_PERCENTILES),
        )

    def result(self) -> DataFrame:
        percentiles = explode_percentiles(
            self.metrics.current(), "delay_us", DELAY_PERCENTILES
        )
        return percentiles.select(
            "arrival_date", "percentile", "n_messages", "delay_us"
        )
