from collections import Counter

import pytest
from pyspark.sql import functions as F

from postkin.llm.mixing import SourceMixture
from postkin.llm.queries import cycling_weights
from tests.llm.corpora import make_corpus, collect_docs, edge_case_docs, words_of
from tests.support import SMALL_BATCH_SETTINGS, collect_sorted, settings


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap():
    mixture = SourceMixture({"a": 1, "b": 2, "c": 3, "d": 1})
    targets = mixture.targets({"a": 700, "b": 110, "c": 10, "d": 180, "unweighted": 0})
    assert targets == {"a": 320, "b": 330, "c": 30, "d": 320, "unweighted": 0}
    assert SourceMixture({"a": 1}, budget=10).targets({"a": 5, "b": 5}) == {
        "a": 15,
        "b": 0,
    }
    with pytest.raises(ValueError):
        SourceMixture({"a": -1}).targets({"a": 5})


def test_plan_allocates_full_epochs_first_and_is_independent_of_partitioning(spark):
    docs = [(i, "w " * (1 + i % 20), "big" if i % 5 else "small") for i in range(600)]
    mixture = SourceMixture({"big": 1, "small": 1})
    plan = collect_sorted(
        mixture.plan(make_corpus(spark, docs)),
        "key.doc_id",
        "source",
        "size",
        "target",
        "copies",
    )
    for source, expected_copies in (("big", {0, 1}), ("small", {3})):
        source_rows = [row for row in plan if row[1] == source]
        assert {row[4] for row in source_rows} == expected_copies
        assert (
            abs(sum(row[2] * row[4] for row in source_rows) - source_rows[0][3]) <= 10
        )
    with settings(spark, SMALL_BATCH_SETTINGS):
        repartitioned_plan_df = mixture.plan(make_corpus(spark, reversed(docs), 7))
        assert (
            collect_sorted(
                repartitioned_plan_df,
                "key.doc_id",
                "source",
                "size",
                "target",
                "copies",
            )
            == plan
        )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = make_corpus(spark, [(i, "one two", "web") for i in range(20_000)])
    quality = F.array(*map(F.lit, (1.0, 4.0, None, float("nan"), -1.0)))[
        (F.col("doc_id") % 5).cast("int")
    ]
    plan_df = SourceMixture({"web": 1}, budget=0.05, quality=quality).plan(docs_df)
    sample_counts = Counter(
        doc_id % 5
        for (doc_id,) in collect_sorted(plan_df.filter("copies > 0"), "key.doc_id")
    )
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 1_000
    assert 3.1 < sample_counts[1] / sample_counts[0] < 4.4


def test_handles_edge_case_rows(spark):
    mixture = SourceMixture(cycling_weights)
    docs_df = make_corpus(spark, edge_case_docs())
    plan = mixture.plan(docs_df).collect()
    expected = Counter(
        (doc_id, source, len(words_of(text)))
        for doc_id, text, source in edge_case_docs()
    )
    assert Counter((row.key.doc_id, row.source, row.size) for row in plan) == expected
    assert all(
        row.copies == (3 if row.size else 0) for row in plan if row.source != "books"
    )
    output_counts = Counter(
        (doc_id, source, len(words_of(text)))
        for doc_id, text, source in collect_docs(mixture.apply(docs_df))
    )
    assert output_counts == Counter(
        (row.key.doc_id, row.source, row.size)
        for row in plan
        for _ in range(row.copies)
    )
