from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postkin.llm.boosting import BoostingSettings, fit_boosted_trees
from postkin.llm.quality import QualityFilter, fit_quality_model
from postkin.llm.queries import read_table
from postkin.llm.statistics import COUNT_COLUMNS, compute_text_statistics
from tests.llm.corpora import (
    make_corpus,
    collect_docs,
    edge_case_docs,
    make_texts,
    words_of,
)
from tests.support import in_order, collect_sorted, sample_data_dir


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_base_rules(text: str | None) -> bool:
    n_words, *_, n_repeat_words = reference_counts(text)
    return n_words >= 50 and 2 * n_repeat_words <= n_words


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "b ", "a b a\n", "\n", "\r", "\x0b", "é", "#|", " ", "\x00", "x" * 17]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=5)
)
def test_text_statistics_match_reference(texts):
    statistics = compute_text_statistics(make_texts(*texts))
    assert list(zip(*(statistics[name].tolist() for name in COUNT_COLUMNS))) == [
        reference_counts(text) for text in texts
    ]


def noisy_sample() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    features = rng.uniform(-1, 1, (2_000, 3))
    signal = (
        features[:, 0]
        + 0.6 * np.sin(9 * features[:, 0])
        - features[:, 1]
        + np.abs(features[:, 2])
        - 0.5
    )
    return features, (signal + rng.normal(0, 0.2, len(features)) > 0).astype(float)


@pytest.mark.parametrize("constrained", [True, False])
def test_score_is_monotonic_only_with_constraints(constrained):
    features, labels = noisy_sample()
    model = fit_boosted_trees(
        features,
        labels,
        [1, -1, 0] if constrained else [0, 0, 0],
        BoostingSettings(depth=4),
    )
    for feature, direction in ((0, 1), (1, -1)):
        grid = np.repeat(features[:50], 101, axis=0)
        grid[:, feature] = np.tile(np.linspace(-1, 1, 101), 50)
        deltas = np.diff(model.log_odds(grid).reshape(50, 101), axis=1)
        assert (direction * deltas >= -1e-12).all() == constrained
    assert ((model.probability(features) > 0.5) == labels).mean() > 0.85


def test_vectorised_scores_match_tree_traversal():
    features, labels = noisy_sample()
    model = fit_boosted_trees(features, labels, [1, 0, 0])

    def predict_tree(node: int, row: np.ndarray) -> float:
        while model.left[node] != node:
            node = (
                model.right[node]
                if row[model.feature[node]] > model.threshold[node]
                else model.left[node]
            )
        return model.value[node]

    expected = [
        model.bias + sum(predict_tree(root, row) for root in model.roots)
        for row in features[:100]
    ]
    assert model.log_odds(features[:100]) == pytest.approx(expected)


def test_holdout_predictions_match_labels(spark):
    docs_df, labels_df = (
        read_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_training_rows=1_000
    )
    holdout_df = (
        QualityFilter(model)
        .report(docs_df)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter(
        collect_sorted(holdout_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 50 * confusion_matrix[0, True]


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (5, 1), (6, None), (None, 0), (404, 0)]]
)
def test_edge_cases_fall_back_to_base_rules_without_negative_examples(spark, labels):
    docs_df = make_corpus(spark, edge_case_docs())
    quality_filter = QualityFilter(
        fit_quality_model(
            docs_df, spark.createDataFrame(labels, "doc_id bigint, quality int")
        )
    )
    expected = [
        (doc_id, *reference_counts(text), passes_base_rules(text))
        for doc_id, text, _ in edge_case_docs()
    ]
    assert collect_sorted(
        quality_filter.report(docs_df), "doc_id", *COUNT_COLUMNS, "kept"
    ) == in_order(expected)
    assert Counter(collect_docs(quality_filter.apply(docs_df))) == Counter(
        doc for doc in edge_case_docs() if passes_base_rules(doc[1])
    )
