"""Skew-resistant deduplication, ranking and row numbering within groups."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postkin.functions.matrices import find_run_starts
from postkin.workspace import checkpoint_frame

SortOrder = Sequence[Column | str]

# Up to this rank, Spark applies the per-group limit before the shuffle (`windowGroupLimitThreshold`).
MAP_SIDE_RANK_LIMIT = 1000

# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the lowest `order_by` per key. Partial aggregation removes duplicates before the shuffle."""
    agg_exprs = [
        F.min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Keep the row with the highest `order_by` per key."""
    agg_exprs = [
        F.max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the top `limit` rows of each group, with their 1-based rank in `rank_col`."""
    if limit <= MAP_SIDE_RANK_LIMIT:
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(F.col(rank_col) <= limit)
    return (
        add_group_row_number(df, keys, order_by, rank_col)
        .filter(F.col(rank_col) <= limit)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def collect_ordered_list(value: Column | str, position: Column | str) -> Column:
    """Collect a group's values into an array sorted by `position`. The group size must be bounded."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(position, value.alias("element"))))[
        "element"
    ]


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Keys must be scalars (nulls allowed) or structs of scalars.

    A window function would sort an entire group in one task. Instead, a single global sort, the only
    shuffle of the rows, spreads large groups across range partitions. Each partition numbers its groups
    locally, and only its first group can continue from earlier partitions. One summary row per partition
    is collected to the driver to compute that group's offset.
    """
    sorted_df = _sort_into_ranges(
        df, [*keys, *order_by], _place=_row_number_in_run(F.struct(*keys))
    )
    boundary_exprs = [
        F.min(F.struct(*keys)),
        F.max(F.struct(F.struct(*keys), "_place")),
    ]
    offsets, prev_group, prev_count = {}, None, 0
    for partition_id, first_group, (last_group, last_count) in sorted(
        sorted_df.groupBy("_range").agg(*boundary_exprs).collect()
    ):
        offsets[partition_id] = prev_count if first_group == prev_group else 0
        prev_group, prev_count = last_group, last_count + (
            prev_count if last_group == prev_group else 0
        )
    row_number = F.col("_place") + F.when(
        F.expr("_place = _offset + 1"), _lookup_by_range(offsets)
    ).otherwise(0)
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def assign_ids(
    df: DataFrame, order_by: SortOrder, id_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive ids from `start` in sort order, and return the result with its row count.

    Only one count per range partition is collected to the driver.
    """
    sorted_df = _sort_into_ranges(df, order_by)
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    first_ids = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=start))
    )
    return sorted_df.select(
        *df.columns, (F.col("_offset") + _lookup_by_range(first_ids)).alias(id_col)
    ), sum(partition_sizes.values())


def first_available_max(dfs: Iterable[DataFrame], column: str) -> object:
    """Return the first non-null maximum of `column` among `dfs`, or None. Later DataFrames are not evaluated."""
    maxima = (df.agg(F.max(column)).first()[0] for df in dfs)
    return next((maximum for maximum in maxima if maximum is not None), None)


def build_range_filters(df: DataFrame, order_by: str, n_slices: int) -> list[Column]:
    """Build filters that split `df` into consecutive ranges of similar size. Equal `order_by` values stay together."""
    value = F.col(order_by)
    bounds = df.agg(
        F.percentile_approx(value, [i / n_slices for i in range(1, n_slices + 1)], 1000)
    ).first()[0]
    if bounds is None or n_slices == 1:
        return [F.lit(True)]
    middle_filters = [
        (value > low) & (value <= high) for low, high in pairwise(bounds[:-1])
    ]
    return [value.isNull() | (value <= bounds[0]), *middle_filters, value > bounds[-2]]


def split_by_range(df: DataFrame, order_by: str, n_slices: int) -> list[DataFrame]:
    """Split `df` into consecutive slices of similar size, each of which scans only its own range."""
    return [
        df.filter(condition)
        for condition in build_range_filters(df, order_by, n_slices)
    ]


def sample_by_hash(
    df: DataFrame, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about `fraction` of the rows by hashing `key`, so the result is independent of partitioning."""
    return (
        df
        if fraction >= 1
        else df.filter(F.xxhash64(F.lit(seed), key) < int(fraction * 2**64) - 2**63)
    )


def _sort_into_ranges(
    df: DataFrame, order_by: SortOrder, **extra_cols: Column
) -> DataFrame:
    """Sort globally and add the partition id (`_range`), the 0-based `_offset` in it, and order-dependent `extra_cols`.

    The result is checkpointed so that a retried task cannot number its rows differently.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_offset": F.monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    return checkpoint_frame(
        df.orderBy(*order_by).withColumns(position_cols | extra_cols)
    )


def _lookup_by_range(values: Mapping[int, int]) -> Column:
    """Look up each row's `_range` partition id in `values`. Empty partitions need no entry."""
    literals = ", ".join(
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.expr(f"array({literals})[_range]")


def _row_number_in_run(key: Column) -> Column:
    """Number rows from 1 within each run of equal keys in a partition. Only the key is serialized to Python."""

    def compute_row_numbers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prev_key, prev_count = None, 0
        for keys in batches:
            run_starts = find_run_starts(*_encode_key_fields(keys))
            run_lengths = np.diff(run_starts, append=len(keys))
            run_starts[0] -= prev_count if keys[0] == prev_key else 0
            row_numbers = np.arange(1, len(keys) + 1) - np.repeat(
                run_starts, run_lengths
            )
            prev_key, prev_count = keys[-1], row_numbers[-1]
            yield pa.array(row_numbers)

    return F.arrow_udf(compute_row_numbers, "bigint").asNondeterministic()(key)


def _encode_key_fields(values: pa.Array) -> list[pa.Array]:
    """Encode keys as non-null arrays, such that two rows match in every array if and only if their keys are equal."""
    if not pa.types.is_struct(values.type):
        return [values.dictionary_encode(null_encoding="encode").indices]
    return [
        values.is_null(),
        *(codes for field in values.flatten() for codes in _encode_key_fields(field)),
    ]
