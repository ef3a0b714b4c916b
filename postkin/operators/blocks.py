"""Pack vectors into checkpointed blocks for joins with high fan-out.

A shuffle would write each row once for every block it joins with. Packed blocks are written once and then
cross-joined, with each task reading one checkpointed partition from each side.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postkin.functions.matrices import find_run_starts
from postkin.workspace import checkpoint_frame

# 6 MB of 384-dimensional vectors.
PACKED_ROWS = 4096
# Each task holds one partition from each side of the join.
_MIN_PARTITION_ROWS = 256
_MAX_PARTITION_ROWS = 8 * PACKED_ROWS


@dataclass(frozen=True)
class Blocks:
    """Rows serialized into Arrow blocks.

    `table` has one row per block, with its serialized `data` and distinct key values. `payload` is the schema
    of the columns passed through to the scored output.
    """

    table: DataFrame
    payload: StructType

    @classmethod
    def of(
        cls,
        df: DataFrame,
        payload_cols: Sequence[str],
        key_cols: Sequence[str] = (),
        group_col: str | None = None,
        transform_block: Callable[
            [pa.RecordBatch], pa.RecordBatch
        ] = lambda block: block,
    ) -> "Blocks":
        """Pack rows into blocks, preserving their order. Key columns must be integers or integer arrays.

        If the input is sorted by `group_col`, rows with the same value stay together as long as they fit in a block.
        `transform_block` may add columns to each block; a UDF would need a second Python worker per task.
        """

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in map(transform_block, _split_into_blocks(batches, group_col)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, block.schema) as writer:
                    writer.write_batch(block)
                data = pa.array([sink.getvalue().to_pybytes()])
                yield pa.record_batch(
                    {
                        "data": data,
                        **{key: _distinct_keys(block[key]) for key in key_cols},
                    }
                )
            pa.default_memory_pool().release_unused()

        schema = ", ".join(
            ["data binary", *(f"{key} array<bigint>" for key in key_cols)]
        )
        return cls(
            checkpoint_frame(df.mapInArrow(serialize_blocks, schema)),
            df.select(*payload_cols).schema,
        )

    def meet(self, other: "Blocks", join_key: str | None = None) -> DataFrame:
        """Cross-join with `other`, returning the data of each block pair as `left` and `right`.

        If `join_key` is given, keep only pairs where the left block's `buckets` overlap that column of the right.
        """
        pairs = (
            self.table.alias("own")
            .hint("shuffle_replicate_nl")
            .crossJoin(other.table.alias("other"))
        )
        if join_key is not None:
            pairs = pairs.filter(F.arrays_overlap("own.buckets", f"other.{join_key}"))
        return pairs.selectExpr("own.data AS left", "other.data AS right")


def partition_and_sort(
    df: DataFrame, sort_cols: Sequence[str], to_all_cores: bool = False
) -> DataFrame:
    """Range-partition and sort rows, sizing partitions to fit in task memory.

    Set `to_all_cores` on one side of a join to spread the work across all cores.
    """
    n_rows = df.count()
    n_cores = df.sparkSession.sparkContext.defaultParallelism if to_all_cores else 1
    n_partitions = math.ceil(
        max(1, min(n_cores, n_rows / _MIN_PARTITION_ROWS), n_rows / _MAX_PARTITION_ROWS)
    )
    return df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def unpack_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    """Deserialize the left and right blocks of each joined pair."""
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            yield [
                pa.ipc.open_stream(data.as_buffer()).read_next_batch() for data in pair
            ]


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], group_col: str | None
) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch]) if remainder else batch
        while rows.num_rows > PACKED_ROWS:
            last_group_start = (
                find_run_starts(rows[group_col][: PACKED_ROWS + 1])[-1]
                if group_col
                else 0
            )
            end = last_group_start or PACKED_ROWS
            yield rows[:end]
            rows = rows[end:]
        remainder = [rows]
    yield from remainder


def _distinct_keys(keys: pa.Array) -> pa.ListArray:
    values = (
        (keys.flatten() if pa.types.is_list(keys.type) else keys)
        .unique()
        .cast(pa.int64())
    )
    return pa.ListArray.from_arrays([0, len(values)], values)
