"""Data skew tests for corpora dominated by duplicates of a single row (same ID and text)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.corpus import REPEATS_PER_BLOCK, replicate_rows
from postkin.llm.mixing import SourceMixture
from postkin.llm.queries import exact_copies, near_copies
from tests.llm.corpora import make_corpus
from tests.support import assert_rows, settings


def largest_share(df: DataFrame, partition_expr: str) -> float:
    counts = [
        count
        for _, count in df.select(F.expr(partition_expr).alias("place"))
        .groupBy("place")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def test_replicas_are_numbered_consecutively_and_spread_across_partitions(spark):
    counts = [1, REPEATS_PER_BLOCK, REPEATS_PER_BLOCK + 1, 20 * REPEATS_PER_BLOCK - 1]
    replicated_df = replicate_rows(
        spark.createDataFrame(list(enumerate(counts)), "key int, n bigint"), "n"
    )
    stats_df = replicated_df.groupBy("n").agg(
        F.min("repeat"), F.max("repeat"), F.count("*"), F.count_distinct("repeat")
    )
    assert_rows(stats_df, [(count, 1, count, count, count) for count in counts])
    assert (
        largest_share(replicated_df, "spark_partition_id()") < 0.75
        or spark.sparkContext.defaultParallelism == 1
    )


def test_mixture_samples_duplicate_rows_across_multiple_tasks(spark):
    docs_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "bigint(NULL) doc_id", "'two words' text", "'web' source"
    )
    mixture = SourceMixture({"web": 1}, budget=1.5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        plan_df = mixture.plan(docs_df)
    assert_rows(plan_df.groupBy("copies").count(), [(1, 2000), (2, 2000)])
    assert largest_share(plan_df, "input_file_name()") < 0.6
    assert_rows(
        mixture.apply(docs_df).groupBy(docs_df.columns).count(),
        [(None, "two words", "web", 6000)],
    )


def test_dedup_reports_list_all_duplicates_and_keep_one(spark, tmp_path):
    docs = [(None, None, None)] * 5 + [(1, "same", "web")] * 3 + [(2, "other", "web")]
    make_corpus(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (None, True, 1),
        (None, False, 4),
        (1, True, 1),
        (1, False, 2),
        (2, True, 1),
    ]
    for report in (exact_copies, near_copies):
        assert_rows(
            report(spark, str(tmp_path)).groupBy("doc_id", "kept").count(), expected
        )
