"""Distributed prefix sums within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postkin.llm.staging import Scratch


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: Column,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the sum of `value_col` over preceding rows in each group, by `order_cols`. `group_col` must be non-null.

    A window over a whole group would run in a single task. Instead, the rows are range-partitioned and each
    partition is offset by the totals of the preceding ones. Materializing the partitions fixes their boundaries.
    """
    partitioned_df = scratch.table(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(group_col, "range_no").agg(
        F.sum(value_col).alias("total")
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy(group_col).orderBy("range_no")
    ) - F.col("total")
    partition_window = (
        Window.partitionBy(group_col, "range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = partitioned_df.join(
        totals_df.select(group_col, "range_no", partition_offset.alias("carried")),
        [group_col, "range_no"],
    )
    return joined_df.select(
        *df.columns,
        (F.col("carried") + F.sum(value_col).over(partition_window) - value_col).alias(
            output_col
        )
    )
