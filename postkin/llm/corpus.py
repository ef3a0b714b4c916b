"""Helpers for keying, filtering and aggregating corpus rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.operators.joins import broadcast_up_to_limit

# Mixture planning collects one total per source to the driver, so source cardinality must be bounded.
MAX_SOURCES = 100_000

KEY_TYPE = "struct<doc_id: bigint, text_id: bigint>"

REPEATS_PER_BLOCK = 1 << 16


def clean_text(column: Column | str = "text") -> Column:
    """Normalize a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null row key from `doc_id` and the text hash. Only duplicate rows share a key."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(clean_text(docs["text"])).alias("text_id"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `key` and cleaned `text` of each row."""
    return docs.select(document_key(docs).alias("key"), clean_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `key` and the full `row`, nested in a struct to avoid name collisions with operator columns."""
    return docs.select(document_key(docs).alias("key"), F.struct("*").alias("row"))


def pick_representative_row() -> Column:
    """Return an aggregate that deterministically picks one `row` from a group of duplicates."""
    return F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")


def count_and_maybe_broadcast(table: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the corpus texts in a join; above the limit they are shuffled.
    """
    return broadcast_up_to_limit(table, table.count())


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` by a materialized table of `key`, `n_rows` and `kept`, and deduplicate the result by key."""
    affected_keys = count_and_maybe_broadcast(
        decisions.filter("NOT kept OR n_rows > 1").select("key")
    )
    unique_docs = docs.join(
        affected_keys, document_key(docs) == affected_keys["key"], "left_anti"
    )
    duplicate_keys = decisions.filter("kept AND n_rows > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    representatives = (
        select_keyed_rows(docs)
        .join(count_and_maybe_broadcast(duplicate_keys), "key", "semi")
        .groupBy("key")
        .agg(pick_representative_row())
    )
    return unique_docs.union(representatives.select("row.*"))


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its positive `count_col`, numbering copies from 1 in `repeat`. Requires a `key` column.

    One row may expand to a large share of the corpus, so copies are generated in blocks spread across all cores to avoid skew.
    """
    blocks = df.withColumn(
        "repeat", F.expr(f"explode(sequence(1L, {count_col}, {REPEATS_PER_BLOCK}L))")
    )
    repartitioned = blocks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "key", "repeat"
    )
    block_end = F.least(F.col("repeat") + REPEATS_PER_BLOCK - 1, count_col)
    return repartitioned.withColumn(
        "repeat", F.explode(F.sequence("repeat", block_end))
    )


def sum_by_source(df: DataFrame, value_col: str) -> dict[str | None, int]:
    """Sum `value_col` per `source`, with sources sorted in code point order and null last."""
    totals = df.groupBy("source").agg(F.sum(value_col)).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mixture can have at most {MAX_SOURCES} sources; group them into coarser ones"
        )
    return dict(sorted(map(tuple, totals), key=lambda item: (item[0] is None, item[0])))
