"""Shuffle stage of the similarity join: split buckets into blocks and distribute their tiles across tasks.

Rows have a `bucket`, an `embedding`, payload columns and `_is_left`. Left rows are paired with the right
rows in their bucket and, if `left_with_left` is set, with each other (a self-join).
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.operators.joins import broadcast_up_to_limit
from postkin.workspace import checkpoint_with_metric

LEFT_SIDE, RIGHT_SIDE, BOTH_SIDES = 0, 1, 2

# Work is measured in computed scores; shuffling one row costs about as much as this many scores.
_ROW_COST = 256
_MIN_TASK_WORK, _MAX_TASK_WORK = 2**19, 2**25
_MAX_TASKS = 200_000
# Maximum replication factor for replicating a row in a single step.
_MAX_REPLICATION = 32


@dataclass(frozen=True)
class _Workload:
    """Left and right block counts of each bucket that yields a pair, the maximum blocks per bucket, and the task count."""

    blocks: DataFrame
    most_blocks: int
    n_tasks: int


def shuffle_to_tiles(
    df: DataFrame, payload_cols: list[str], block_rows: int, left_with_left: bool
) -> DataFrame:
    """Replicate each row to every tile that needs it, sorted within partitions by `bucket`, `_tile` and `_side`.

    A bucket's left blocks are numbered first, then its right blocks. Its tiles are numbered consecutively and
    assigned round-robin, which balances tasks better than hash partitioning. Each block is sorted by its first
    payload column, so pairs with the lower id first form long runs that compress well.
    """
    workload = _estimate_workload(df, block_rows, left_with_left)
    row_hash_expr = f"xxhash64({', '.join(payload_cols)})"
    block_assignments = df.join(workload.blocks, "bucket").selectExpr(
        "*",
        f"if(_is_left, pmod({row_hash_expr}, _lefts), _lefts + pmod({row_hash_expr}, _rights)) AS _block",
        "0L AS _first" if left_with_left else "if(_is_left, _lefts, 0L) AS _first",
        "_lefts + if(_is_left, _rights, 0) - 1 AS _last",
    )
    side_expr = f"CASE WHEN _block < _partner THEN {LEFT_SIDE} WHEN _block > _partner THEN {RIGHT_SIDE} END"
    tiled_df = (
        _replicate_per_partner(block_assignments, workload)
        .selectExpr(
            "*", "greatest(_block, _partner) AS _high", "least(_high, _lefts) AS _width"
        )
        .selectExpr(
            "bucket",
            "_width * (_width + 1) div 2 + (_high - _width) * _lefts + least(_block, _partner) AS _tile",
            f"coalesce({side_expr}, {BOTH_SIDES}) AS _side",
            "embedding",
            *payload_cols,
        )
    )
    partition_id = F.expr(f"int(pmod(hash(bucket) + _tile, {workload.n_tasks}))")
    return tiled_df.repartitionById(
        workload.n_tasks, partition_id
    ).sortWithinPartitions("bucket", "_tile", "_side", payload_cols[0])


def _estimate_workload(
    df: DataFrame, block_rows: int, left_with_left: bool
) -> _Workload:
    """Estimate block and task counts. Spark would size tasks by their input, but cost grows with the number of scores."""
    n_scores_expr = (
        "n_left * (n_right + (n_left - 1) / 2)"
        if left_with_left
        else "n_left * double(n_right)"
    )
    bucket_stats = (
        df.groupBy("bucket")
        .agg(
            F.expr("count_if(_is_left) AS n_left"),
            F.expr("count_if(NOT _is_left) AS n_right"),
        )
        .filter(f"{n_scores_expr} > 0")
        .selectExpr(
            "bucket",
            f"ceil(n_left / {block_rows}) AS _lefts",
            f"ceil(n_right / {block_rows}) AS _rights",
            f"{n_scores_expr} + {_ROW_COST} * (n_left + n_right) AS work",
        )
    )
    totals = F.expr(
        "struct(count(*), coalesce(max(_lefts + _rights), 0), coalesce(sum(work), 0))"
    )
    bucket_stats, (n_buckets, max_blocks, total_work) = checkpoint_with_metric(
        bucket_stats, totals
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        1,
        min(n_cores, total_work / _MIN_TASK_WORK),
        min(_MAX_TASKS, total_work / _MAX_TASK_WORK),
    )
    return _Workload(
        broadcast_up_to_limit(bucket_stats.drop("work"), n_buckets),
        max_blocks,
        math.ceil(n_tasks),
    )


def _replicate_per_partner(df: DataFrame, workload: _Workload) -> DataFrame:
    """Replicate each row for every `_partner` block from `_first` to `_last`.

    A small batch joined to hot buckets in the historical data would do all its replication in a few tasks.
    Large fan-outs are therefore exploded in two steps, with a shuffle in between.
    """
    if workload.most_blocks > _MAX_REPLICATION:
        stride = max(_MAX_REPLICATION, math.isqrt(workload.most_blocks))
        df = (
            df.withColumn(
                "_first", F.expr(f"explode(sequence(_first, _last, {stride}L))")
            )
            .withColumn("_last", F.expr(f"least(_last, _first + {stride - 1})"))
            .repartition(workload.n_tasks, "bucket", "_block", "_first")
        )
    return df.withColumn("_partner", F.expr("explode(sequence(_first, _last))"))
