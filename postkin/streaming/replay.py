"""Replay stored tables as streams so backfills use the same code path as live data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postkin.operators.groups import build_range_filters
from postkin.sources.folders import Folder
from postkin.streaming.job import run_available_now
from postkin.workspace import make_unique_path

DEFAULT_STEPS = 3


class Replay:
    """Replays a DataFrame as a stream, one step at a time, in ascending order of an integer step expression."""

    def __init__(self, df: DataFrame, step_expr: Column):
        folder = Folder(df.sparkSession, make_unique_path(df.sparkSession, "replay"))
        self._schema = df.schema
        self._waiting = folder / "waiting"
        self._delivered = (folder / "delivered").create()
        df.withColumn("step", step_expr).write.partitionBy("step").parquet(
            self._waiting.path
        )

    @classmethod
    def in_order(
        cls, df: DataFrame, order_by: str, n_steps: int = DEFAULT_STEPS
    ) -> "Replay":
        conditions = build_range_filters(df, order_by, n_steps)
        return cls(
            df,
            F.coalesce(
                *[F.when(condition, step) for step, condition in enumerate(conditions)]
            ),
        )

    @classmethod
    def in_any_order(cls, df: DataFrame, n_steps: int = DEFAULT_STEPS) -> "Replay":
        return cls(df, F.pmod(F.xxhash64(*df.columns), F.lit(n_steps)))

    def stream(self) -> DataFrame:
        reader = self._delivered.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._delivered.path)

    def deliver_next(self) -> bool:
        """Move all of the next step's files to the stream's source folder at once. Return False if no steps remain."""
        step = min(self._waiting.numbers("step="), default=None)
        if step is not None:
            (self._waiting / f"step={step}").move_to(self._delivered / f"step-{step}")
        return step is not None


def run_replays(writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a job over replays with one micro-batch per step, stopping and resuming it between steps."""
    while sum(replay.deliver_next() for replay in replays):
        run_available_now(writer)
