"""Reports that run the operators with their production settings on the tables in a data directory.

Each report takes `(spark, data_dir)`. The directory contains `documents.parquet`, `labels.parquet` and
`pages.parquet`.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postkin.llm.chunk_dedup import find_duplicate_passages
from postkin.llm.corpus import select_keyed_texts, replicate_rows
from postkin.llm.exact_dedup import find_exact_duplicates
from postkin.llm.extraction import fit_extractor
from postkin.llm.jaccard_join import ChosenPathJoin
from postkin.llm.line_templates import TemplateTree
from postkin.llm.mixing import SourceMixture, Weights
from postkin.llm.packing import pack_documents
from postkin.llm.quality import QualityFilter, fit_quality_model
from postkin.llm.spans import SpanRemover
from postkin.llm.suffix_dedup import RepeatedSubstringFinder
from postkin.llm.tokens import TextEncoder
from postkin.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULES_SCHEMA,
    classify_urls,
    extract_page_links,
)
from postkin.operators.joins import lookup_join

TOKENIZER_FILE = "byte_bpe_50k.json"

# Crawl policy rules: (host, path prefix, action).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack a corpus and return its pieces, with a checksum in place of the token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    encoder = TextEncoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack_documents(docs, encoder).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in 1,024-token sequences that each preserve the source proportions."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the base rules and the model trained on `labels`."""
    docs = read_table(spark, data_dir, "documents")
    return QualityFilter(
        fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    ).report(docs)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical copy, exact-duplicate group size and text hash."""
    docs = read_table(spark, data_dir, "documents")
    digests_df = (
        select_keyed_texts(docs)
        .select("key", F.sha2("text", 256).alias("text_sha256"))
        .distinct()
    )
    joined_df = lookup_join(
        _expand_verdicts_to_rows(find_exact_duplicates(docs)), digests_df, ["key"]
    )
    return joined_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, across all copies, for a corpus-sized mixture."""
    plan_df = SourceMixture(cycling_weights).plan(
        read_table(spark, data_dir, "documents")
    )
    return plan_df.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing passages that already occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents")
    derived_exprs = [
        "bigint(size(spans)) AS n_spans",
        "coalesce(n_shared, 0) AS n_shared",
        "string(kept) AS text",
    ]
    passages_df = find_duplicate_passages(docs, with_edges=True)
    return (
        SpanRemover()
        .report(docs, passages_df)
        .selectExpr("doc_id", "n_bytes", "n_removed", *derived_exprs)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page, dropping the boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = pages.select(
        "page_id", "url", fit_extractor(pages).main_text("html").alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the crawl policy allows each page, based on its own URL with a fallback to its alias URLs."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, spark.createDataFrame(URL_RULES, RULES_SCHEMA), extract_page_links(pages)
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, and a hash of the remainder."""
    docs = read_table(spark, data_dir, "documents")
    report_df = SpanRemover(whole_characters=False).report(
        docs, RepeatedSubstringFinder().spans(docs)
    )
    derived_exprs = ["bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"]
    return report_df.selectExpr("doc_id", "n_bytes", "n_removed", *derived_exprs)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents directly similar to it."""
    clusters_df = ChosenPathJoin().classes(read_table(spark, data_dir, "documents"))
    return _expand_verdicts_to_rows(clusters_df).select(
        "doc_id", "class_id", "n_links", "n_linked_texts", "class_size", "kept"
    )


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing lines whose template occurs in at least ten documents."""
    docs = read_table(spark, data_dir, "documents")
    return TemplateTree().parse(docs).report(docs)


REPORTS = (
    url_verdicts,
    main_texts,
    quality_verdicts,
    exact_copies,
    near_copies,
    template_lines,
    chunk_dedup,
    repeated_substrings,
    source_mix,
    packed_pieces,
)


def _expand_verdicts_to_rows(verdicts_df: DataFrame) -> DataFrame:
    """Expand a staged table from one row per `key` to one per corpus row. At most one row per key is marked `kept`."""
    duplicates_df = replicate_rows(
        verdicts_df.filter("n_rows > 1"), "n_rows"
    ).withColumn("kept", F.expr("kept AND repeat = 1"))
    return (
        verdicts_df.filter("n_rows = 1")
        .unionByName(duplicates_df.drop("repeat"))
        .select("key.doc_id", "*")
    )
