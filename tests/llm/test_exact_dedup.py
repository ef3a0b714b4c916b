import random
from collections import Counter, defaultdict

import pytest

from postkin.llm.corpus import select_keyed_texts
from postkin.llm.exact_dedup import (
    Fingerprinter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    edge_case_docs,
    random_text,
)
from tests.support import in_order, collect_sorted


def reference_groups(docs: list[Doc]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in docs:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    row_counts = Counter((doc_id, text or "") for doc_id, text, _ in docs)
    return in_order(
        (doc_id, n, keep_ids[text], len(ids_by_text[text]), doc_id == keep_ids[text])
        for (doc_id, text), n in row_counts.items()
    )


def actual_groups(*args, **kwargs) -> list[tuple]:
    return collect_sorted(
        find_exact_duplicates(*args, **kwargs),
        "key.doc_id",
        "n_rows",
        "keep_id",
        "group_size",
        "kept",
    )


@pytest.mark.parametrize("chunk_bytes", [7, 64, 4_096])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    texts = ["", "x" * 64, random_text(100, 1)]
    hasher = Fingerprinter(chunk_bytes=chunk_bytes)
    actual_df = hasher.fingerprints(
        select_keyed_texts(
            make_corpus(spark, [(i, text, None) for i, text in enumerate(texts)])
        )
    )

    def hash_full_text(data: bytes) -> list[int]:
        terms_per_base = [
            [
                byte * pow(base, offset, hasher.modulus)
                for offset, byte in enumerate(data)
            ]
            for base in hasher.bases()
        ]
        return [len(data), *(sum(terms) % hasher.modulus for terms in terms_per_base)]

    assert collect_sorted(actual_df, "key.doc_id", "fingerprint") == [
        (i, hash_full_text(text.encode())) for i, text in enumerate(texts)
    ]


def test_resolves_fingerprint_collisions(spark):
    docs = [
        (i, f"same start {random.Random(i % 1_500).random():.12f}", None)
        for i in range(1_700)
    ]
    weak_fingerprints_df = Fingerprinter(chunk_bytes=4, modulus=257).fingerprints(
        select_keyed_texts(make_corpus(spark, docs))
    )
    assert weak_fingerprints_df.select("fingerprint").distinct().count() < 1_500
    assert actual_groups(
        make_corpus(spark, docs), chunk_bytes=4, modulus=257
    ) == reference_groups(docs)


def test_handles_edge_case_rows(spark):
    long_text = random_text(30_000, "long")
    docs = [*edge_case_docs(), (20, long_text, None), (21, long_text[:-1] + "!", None)]
    assert actual_groups(make_corpus(spark, docs)) == reference_groups(docs)
    deduplicated = collect_docs(drop_exact_duplicates(make_corpus(spark, docs)))
    assert Counter(text or "" for _, text, _ in deduplicated) == Counter(
        {text or "" for _, text, _ in docs}
    )
    assert Counter(doc[0] for doc in deduplicated) == Counter(
        row[0] for row in reference_groups(docs) if row[-1]
    )
