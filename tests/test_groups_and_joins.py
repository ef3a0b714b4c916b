from collections import Counter

import pytest
from pyspark.sql import functions as F

from postkin.operators.groups import (
    assign_ids,
    first_per_key,
    last_per_key,
    add_group_row_number,
    split_by_range,
    top_per_group,
)
from postkin.operators.joins import (
    broadcast_if_small,
    join_list_prefixes,
    lookup_join,
    pruned_semi_join,
)
from tests.support import (
    SMALL_BATCH_SETTINGS,
    assert_rows,
    final_plan,
    collect_sorted,
    settings,
    shuffled_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 6000 rows, about two thirds of which have key 0."""
    return spark.range(0, 6000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, id % 50, 0) AS key"
    )


def test_first_and_last_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, "b"), (1, 3, "c")], "key int, n int, text string"
    )
    assert_rows(first_per_key(df, ["key"], "n"), [(1, 1, None)])
    assert_rows(last_per_key(df, ["key"], "n"), [(1, 3, "c")])


def test_row_number_splits_skewed_group_across_partitions(spark, skewed):
    key_counts, expected = Counter(), []
    for row_id, key in reversed(collect_sorted(skewed)):
        key_counts[key] += 1
        expected.append((row_id, key, key_counts[key]))
    with settings(spark, SMALL_BATCH_SETTINGS):
        numbered_df = add_group_row_number(skewed, ["key"], [F.desc("id")], "n")
        assert_rows(numbered_df, expected)
        assert (
            numbered_df.filter("key = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 4
        )


def test_row_number_shuffles_rows_once(spark):
    df = spark.range(0, 6000, numPartitions=6).selectExpr("id", "id div 3 AS key")
    with settings(spark, SMALL_BATCH_SETTINGS | NO_BROADCAST):
        assert (
            shuffled_rows(
                spark, lambda: add_group_row_number(df, ["key"], ["id"], "n").collect()
            )
            < 6100
        )


@pytest.mark.parametrize(
    "sizes", [[], [1], [7, 7, 14], [1, 200, 1, 1, 90, 3], [25] * 8]
)
def test_row_number_resets_when_any_key_column_changes(spark, sizes):
    keys = [(name, part) for name in (None, "A", "a", "😀") for part in (None, 2)]
    expected = [
        (*key, row_number, row_number)
        for key, size in zip(keys, sizes)
        for row_number in range(1, size + 1)
    ]
    flat_df = spark.createDataFrame(expected, "name string, part int, place int, n int")
    nested_df = flat_df.select("name", F.struct("part").alias("nested"), "place")
    with settings(spark, SMALL_BATCH_SETTINGS):
        numbered_df = add_group_row_number(
            nested_df, ["name", "nested"], ["place"], "n"
        )
        assert_rows(numbered_df.select("name", "nested.part", "place", "n"), expected)


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_assigned_ids_are_consecutive_and_ordered(spark, n_rows):
    with settings(spark, SMALL_BATCH_SETTINGS):
        numbered_df, row_count = assign_ids(
            spark.range(n_rows).repartition(5), [F.desc("id")], "n", start=2**40
        )
        assert row_count == n_rows
        assert_rows(
            numbered_df,
            [(row_id, 2**40 + n_rows - 1 - row_id) for row_id in range(n_rows)],
        )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_handles_small_and_large_limits(skewed, limit):
    expected_ids = [row_id for row_id, key in collect_sorted(skewed) if key == 0][
        :limit
    ]
    top_df = top_per_group(skewed, ["key"], ["id"], limit)
    assert_rows(
        top_df.filter("key = 0"),
        [(row_id, 0, rank) for rank, row_id in enumerate(expected_ids, 1)],
    )


@pytest.mark.parametrize("limit", [30, 1500])
def test_top_per_group_handles_nested_and_null_keys(spark, limit):
    df = spark.range(40).selectExpr(
        "id", "named_struct('id', nullif(id % 2, 0)) AS left"
    )
    top_df = top_per_group(df, ["left.id"], ["id"], limit)
    assert_rows(
        top_df.select("id", "rank"), [(row_id, row_id // 2 + 1) for row_id in range(40)]
    )


@pytest.mark.parametrize("n_slices", [1, 2, 4])
def test_split_by_range_returns_each_row_once_in_order(spark, n_slices):
    values = [None, -(2**63), *[5] * 6, 2**63 - 2, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    assert [
        value
        for slice_df in split_by_range(df, "value", n_slices)
        for (value,) in collect_sorted(slice_df)
    ] == values


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(spark, skewed):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, NO_BROADCAST | skew_settings):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(
            joined_df.groupBy("key").agg(F.max("id"), F.max("count"))
        )


def test_broadcast_if_small_respects_row_threshold(spark, skewed):
    with settings(spark, NO_BROADCAST):
        counts_df = skewed.groupBy("key").count()
        assert "BroadcastHashJoin" in final_plan(
            lookup_join(skewed, broadcast_if_small(counts_df, 50), ["key"])
        )
        assert "Broadcast" not in final_plan(
            lookup_join(skewed, broadcast_if_small(counts_df, 49), ["key"])
        )


def test_pruned_semi_join_pushes_down_key_range_and_avoids_table_shuffle(
    spark, folder, skewed
):
    skewed.write.parquet((folder / "table").path)
    with settings(spark, NO_BROADCAST):
        matched_df = pruned_semi_join(
            spark.read.parquet((folder / "table").path), spark.range(30, 40, 3), ["id"]
        )
        plan = final_plan(matched_df)
    assert_rows(matched_df, [(30, 30), (33, 33), (36, 36), (39, 39)])
    assert (
        "GreaterThanOrEqual(id,30), LessThanOrEqual(id,39)" in plan
        and "hashpartitioning" not in plan
    )


def test_join_list_prefixes_matches_rows_up_to_requested_depth(spark):
    depths = [1, 31, 32, 33, 95, 96, 299, 2**33]
    requests_df = spark.createDataFrame(
        [("a", depth) for depth in depths], "key string, depth bigint"
    )
    lists_df = spark.range(1, 301).selectExpr("'a' AS key", "id AS position")
    match_counts_df = (
        join_list_prefixes(requests_df, lists_df, "key", F.col("depth"))
        .groupBy("depth")
        .count()
    )
    assert_rows(match_counts_df, [(depth, min(depth, 300)) for depth in depths])
