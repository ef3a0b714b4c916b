from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postkin.llm import queries
from postkin.llm.__main__ import main
from postkin.llm.sql import load_report_sql
from postkin.llm.staging import Scratch, stage_table
from tests.llm.corpora import make_corpus, collect_docs, edge_case_docs
from tests.support import assert_rows, collect_sorted, sample_data_dir

TABLES = ("documents", "labels", "pages")


def run_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(load_report_sql(name))


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{sample_data_dir('sf0.001')}/{table}.parquet")[:0],
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def test_exact_copies_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.1")
    assert_rows(
        queries.exact_copies(spark, data_dir),
        run_sql("exact_copies", data_dir).fetchall(),
    )


def test_source_mix_is_within_half_a_document_of_targets(spark):
    mix_pdf = queries.source_mix(spark, sample_data_dir("sf0.01")).toPandas()
    source_stats = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    weights = [1 + i % 3 for i in range(len(source_stats))]
    assert list(
        source_stats["target"] / mix_pdf["size"].sum() * sum(weights)
    ) == pytest.approx(weights)
    assert (
        (source_stats["taken"] - source_stats["target"]).abs()
        <= source_stats["size"] / 2
    ).all()


def test_cli_writes_report(spark, tmp_path):
    main(["main_texts", sample_data_dir("sf0.001"), str(tmp_path / "texts")], spark)
    assert pq.read_table(tmp_path / "texts").column_names == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


@pytest.mark.parametrize("query", [*queries.REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_each_stage_consumes_previous_stage_output(spark, no_rows):
    docs_df, stage_id_counts = make_corpus(spark, edge_case_docs()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_table(stage(spark, docs_df, no_rows))
        stage_id_counts.append(Counter(doc[0] for doc in collect_docs(docs_df)))
    assert stage_id_counts[0] == Counter([-(2**63), 5, 6, None, 7, 8, 8, 9, 9, None])
    assert stage_id_counts[1] == Counter([-(2**63), 6, 7, 8, 9, 9, None])
    assert stage_id_counts[2] == Counter([-(2**63), 6, 8, 9, 9, None])
    assert stage_id_counts[3] >= Counter({6: 3, 9: 6, None: 3})
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, no_rows)
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(pieces_df.where("start = 0"), "doc_id")
        )
        == stage_id_counts[3]
    )


def test_scratch_cleanup_removes_only_scratch_tables(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        staged_df = stage_table(scratch_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scratch_df.inputFiles()
    )
    assert collect_sorted(staged_df) == [(0,), (1,), (2,)]
