"""Build packed training sequences from raw documents: quality filtering, deduplication, mixing and packing.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder, and processes all of `docs`. Every
stage but the last preserves the input columns. The first stage drops null and empty texts, and the second drops
duplicate rows; a stage run on its own handles them as described in `postkin.llm`. Null ids and sources pass
through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postkin.llm.exact_dedup import drop_exact_duplicates
from postkin.llm.jaccard_join import ChosenPathJoin
from postkin.llm.mixing import SourceMixture
from postkin.llm.quality import QualityFilter, fit_quality_model
from postkin.llm.queries import cycling_weights, build_packing_manifest, read_table
from postkin.llm.staging import stage_table
from postkin.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and a quality classifier trained on the `labels` table."""
    return QualityFilter(
        fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    ).apply(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return ChosenPathJoin().apply(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cycling weights 1, 2, 3, preserving total size. A document appears up to three times."""
    return SourceMixture(cycling_weights).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1,024-token sequences and return the manifest. `copy` distinguishes repeated documents."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("result", help="new Parquet table for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.result
    )
