import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postkin.llm.bwt import BwtShards, burrows_wheeler
from postkin.llm.queries import repeated_substrings
from postkin.llm.spans import SpanRemover
from postkin.llm.suffix_dedup import RepeatedSubstringFinder
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    edge_case_docs,
    random_text,
    sample_docs,
    make_texts,
)
from tests.support import (
    SMALL_BATCH_SETTINGS,
    in_order,
    collect_sorted,
    sample_data_dir,
    settings,
)


def reference_dedup(docs: list[Doc], length: int) -> list[tuple]:
    """Deduplicate substrings by brute force, returning (ID, size, bytes removed, spans removed, kept bytes) per row."""
    texts = [(text or "").encode() for _, text, _ in docs]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, *_), text in zip(docs, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(text),
                len(text) - len(kept_bytes),
                len(re.findall(b"x+", duplicate_mask)),
                kept_bytes,
            )
        )
    return in_order(rows)


def actual_dedup(
    spark, docs: list[Doc], finder: RepeatedSubstringFinder
) -> list[tuple]:
    docs_df = make_corpus(spark, docs)
    report_df = SpanRemover(whole_characters=False).report(
        docs_df, finder.spans(docs_df)
    )
    return collect_sorted(
        report_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@given(
    st.lists(
        st.lists(st.text("ab\x00", max_size=30), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    )
)
def test_bwt_merge_matches_full_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[i:], string_id)
        for string_id, string in enumerate(strings)
        for i in range(len(string) + 1)
    )
    merged = BwtShards([burrows_wheeler(make_texts(*shard)) for shard in shards])
    rows, lcp = merged.interleave(32)
    string_ids, suffix_lengths = merged.locate()
    assert list(zip(suffix_lengths[rows], string_ids[rows])) == [
        (len(suffix), string_id) for suffix, string_id in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert (
        merged.symbols[rows].tolist() == burrows_wheeler(make_texts(*strings)).tolist()
    )
    assert merged.interleave(3)[1].tolist() == np.minimum(lcp, 3).tolist()


def test_duplicate_span_requires_min_length_within_one_document(spark):
    block = "".join(random.Random(0).choices("abcdefgh", k=800))
    texts = [
        f"1{block[:200]}1",
        f"2{block[:200]}2",
        f"3{block[200:399]}3",
        f"4{block[200:399]}4",
    ]
    texts += [
        block[400:500],
        block[500:600],
        block[400:600],
        "z" * 200,
        "y" * 201,
        block[600:607] * 30,
    ]
    docs = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    actual = actual_dedup(spark, docs, RepeatedSubstringFinder())
    assert [row[2] for row in actual] == [200, 200, 0, 0, 0, 0, 0, 0, 201, 210]
    assert actual == reference_dedup(docs, 200)


@pytest.mark.parametrize("length", [1, 12, 40])
def test_skewed_anchors_are_split_without_missing_duplicates(spark, length):
    rng = random.Random(length)

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randrange(60)))

    docs = [
        (doc_id, f"{make_noise()}a line that most texts share{make_noise()}", None)
        for doc_id in range(150)
    ]
    docs += [
        (doc_id, make_noise()[:5] * rng.randrange(12), None)
        for doc_id in range(150, 200)
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        actual = actual_dedup(
            spark,
            docs,
            RepeatedSubstringFinder(length, part_bytes=1_000, shards_per_part=3),
        )
    assert actual == reference_dedup(docs, length)


def test_edge_cases_match_reference(spark):
    assert actual_dedup(
        spark, edge_case_docs(), RepeatedSubstringFinder()
    ) == reference_dedup(edge_case_docs(), 200)


def test_span_removal_preserves_utf8_character_boundaries(spark):
    passage = random_text(60, 0)
    docs = [(1, f"aä{passage}éa", "web"), (2, f"bŤ{passage}èb", None), (3, None, None)]
    cleaned = collect_docs(RepeatedSubstringFinder().apply(make_corpus(spark, docs)))
    assert sorted(cleaned) == [(1, "aäéa", "web"), (2, "bŤèb", None), docs[2]]


@pytest.mark.exhaustive
def test_report_matches_reference_on_sample_data(spark):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in reference_dedup(sample_docs(), 200)
    ]
    assert (
        collect_sorted(repeated_substrings(spark, sample_data_dir("sf0.01")))
        == expected
    )
