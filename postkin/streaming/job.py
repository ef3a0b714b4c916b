"""Base class and runner for micro-batch jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from postkin.sources.folders import Folder
from postkin.sources.tables import LoadTable
from postkin.workspace import checkpoint_with_metric


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


class MicroBatchJob(ABC):
    """Base class for jobs that write each micro-batch to their tables under a single load ID.

    Writes are idempotent: Spark retries the last micro-batch after a failure, and tables skip loads they already
    contain, so each row is stored exactly once. Non-expiring state lives in these tables rather than in Spark's
    state store. `process` must write a table only after the tables derived from it.
    """

    output_mode = "append"
    # SQL aggregates evaluated while a micro-batch is checkpointed. Their values are passed to `process`.
    measures: tuple[str, ...] = ()

    def __init__(self, folder: Folder, *tables: LoadTable):
        self.folder = folder
        self._tables = list(tables)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, load_id: int, *metrics: object) -> None:
        """Write one micro-batch. The batch is non-empty and can safely be read multiple times."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        checkpoint_dir = self.folder / "checkpoint"
        base_load_id = self._first_load(checkpoint_dir)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            checkpointed_batch, (n_rows, *metrics) = checkpoint_with_metric(
                batch, F.struct(F.count("*"), *map(F.expr, self.measures))
            )
            if n_rows:
                self.process(checkpointed_batch, base_load_id + batch_id, *metrics)

        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return writer.option(
            "checkpointLocation", (checkpoint_dir / "progress").path
        ).foreachBatch(process_batch)

    def compact(self) -> None:
        """Compact the loads of every table. Run periodically, while the job is stopped."""
        for table in self._tables:
            table.compact()

    def next_free_load(self) -> int:
        return max(table.next_load() for table in self._tables)

    def _first_load(self, checkpoint_dir: Folder) -> int:
        """Return the offset added to a micro-batch ID to get its load ID.

        The offset is stored with the checkpoint and increased if the tables contain loads this stream did not
        write. Otherwise, micro-batches with colliding load IDs would be skipped as retries.
        """
        base_load_id = max(checkpoint_dir.numbers("first_load="), default=0)
        n_started, n_committed = (
            (checkpoint_dir / "progress" / log_name).next_number("")
            for log_name in ("offsets", "commits")
        )
        if self.next_free_load() > base_load_id + n_started:
            base_load_id = self.next_free_load() - n_committed
            (checkpoint_dir / f"first_load={base_load_id}").create()
        return base_load_id
