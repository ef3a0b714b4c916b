import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postkin.llm.jaccard_join import ChosenPathJoin
from postkin.llm.queries import near_copies
from postkin.llm.shingles import build_shingle_sets
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    edge_case_docs,
    random_text,
    sample_docs,
    make_texts,
    words_of,
)
from tests.support import (
    SMALL_BATCH_SETTINGS,
    in_order,
    collect_sorted,
    sample_data_dir,
    settings,
    shuffled_rows,
)


def reference_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_clusters(docs: list[Doc]) -> list[tuple]:
    """Return each row's document id, cluster id, cluster size and link count by comparing all pairs."""
    shingle_sets = [reference_shingles(text) for _, text, _ in docs]
    clusters = [{row} for row in range(len(docs))]
    n_links = Counter()
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        is_similar = overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )
        if is_similar or (docs[left][1] or "") == (docs[right][1] or ""):
            n_links.update((left, right))
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                for row in merged:
                    clusters[row] = merged
    cluster_ids = [
        min((docs[row][0] for row in cluster if docs[row][0] is not None), default=None)
        for cluster in clusters
    ]
    return in_order(
        (doc[0], cluster_ids[row], len(clusters[row]), n_links[row])
        for row, doc in enumerate(docs)
    )


def actual_clusters(spark, docs: list[Doc], join: ChosenPathJoin) -> list[tuple]:
    rows = collect_sorted(
        join.classes(make_corpus(spark, docs)),
        "key.doc_id",
        "class_id",
        "class_size",
        "n_links",
        "n_rows",
    )
    return [row[:4] for row in rows for _ in range(row[4])]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = words_of(text), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@given(st.lists(st.text("ab \n", max_size=40), min_size=2, max_size=6))
def test_overlaps_match_set_intersection_sizes(texts):
    shingle_sets = build_shingle_sets(make_texts(*texts), 5)
    expected = np.array(
        [
            [
                len(reference_shingles(left) & reference_shingles(right))
                for right in texts
            ]
            for left in texts
        ]
    )
    assert (shingle_sets.overlaps(shingle_sets) == expected).all()
    assert (
        shingle_sets[0:1].overlaps(shingle_sets[1 : len(texts)]) == expected[:1, 1:]
    ).all()


def test_pairs_at_threshold_meet_target_recall_at_max_depth():
    join = ChosenPathJoin(target_recall=0.9)
    n_pairs = 600
    texts = [
        text
        for pair in range(n_pairs)
        for text in (
            random_text(84, pair),
            f"{random_text(84, pair)} {random_text(20, -pair - 1)}",
        )
    ]
    shingle_sets = build_shingle_sets(make_texts(*texts), 5)
    roots = np.random.default_rng(0).integers(
        1 << 64, size=join.n_runs(), dtype=np.uint64
    )
    text_indices = np.repeat(np.arange(len(texts)), len(roots))
    paths = np.tile(roots, len(texts))
    for _ in range(join.max_depth):
        parents, paths = shingle_sets.sample(text_indices, paths, 1 / join.threshold)
        text_indices = text_indices[parents]
    path_counts = Counter(zip((text_indices // 2).tolist(), paths.tolist()))
    assert (
        0.86
        < len({pair for (pair, _), n in path_counts.items() if n == 2}) / n_pairs
        < 0.96
    )


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark):
    docs = [
        (i, apply_random_edits(random_text(150, "group"), 1 + i % 3, i), None)
        for i in range(120)
    ]
    docs += [
        (200 + i, f"{random_text(25, 'common')} {random_text(40, i)}", None)
        for i in range(120)
    ]
    docs += [
        (400 + i, " ".join(words_of(random_text(400, "chain"))[8 * i :][:100]), None)
        for i in range(30)
    ]
    docs += [(500 + i, docs[i % 2][1], None) for i in range(90)]
    docs += [
        (600, "a b c d e f g h", None),
        (601, "a b c d e f g h i", None),
        (602, "a b c d e f g", None),
    ]
    with settings(spark, SMALL_BATCH_SETTINGS):
        actual = actual_clusters(
            spark,
            docs,
            ChosenPathJoin(target_recall=0.99999, small_bucket=16, block_texts=50),
        )
    assert actual == reference_clusters(docs)


@pytest.mark.exhaustive
def test_shuffle_volume_scales_linearly_with_near_duplicate_cluster_size(spark):
    def measure_shuffle(n_docs: int) -> int:
        text = random_text(150, "crowd")
        join = ChosenPathJoin(small_bucket=32, block_texts=50)
        actual = []
        docs = [(i, apply_random_edits(text, 1, i), None) for i in range(n_docs)]
        n_shuffled = shuffled_rows(
            spark, lambda: actual.extend(actual_clusters(spark, docs, join))
        )
        assert actual == [(i, 0, n_docs, n_docs - 1) for i in range(n_docs)]
        return n_shuffled

    assert measure_shuffle(4_000) < 5 * measure_shuffle(1_000)


def test_handles_edge_case_rows(spark):
    expected = reference_clusters(edge_case_docs())
    assert actual_clusters(spark, edge_case_docs(), ChosenPathJoin()) == expected
    deduplicated = collect_docs(
        ChosenPathJoin().apply(make_corpus(spark, edge_case_docs()))
    )
    assert Counter(doc[0] for doc in deduplicated) == Counter(
        [-(2**63), 1, 3, 4, 5, 8, 9, 9, None, 2**63 - 1]
    )


@pytest.mark.exhaustive
def test_sample_data_report_matches_brute_force(spark):
    actual = collect_sorted(
        near_copies(spark, sample_data_dir("sf0.01")),
        "doc_id",
        "class_id",
        "class_size",
        "n_links",
    )
    assert actual == reference_clusters(sample_docs())
