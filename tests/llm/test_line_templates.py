import math
import random
import re
from collections import Counter, defaultdict

import pytest

from postkin.llm.line_templates import TemplateTree
from postkin.llm.queries import template_lines
from tests.llm.corpora import (
    Doc,
    make_corpus,
    collect_docs,
    edge_case_docs,
    random_text,
    sample_docs,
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


def reference_report(docs: list[Doc], min_docs: int) -> list[tuple]:
    doc_lines = [(text or "").split("\n") for _, text, _ in docs]

    def parse_fields(line: str) -> list[tuple]:
        tokens = [
            "<*>" if re.search("[0-9]", word) else word for word in words_of(line)
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    support = Counter(
        field for lines in doc_lines for line in lines for field in parse_fields(line)
    )

    def get_template(line: str) -> tuple:
        sorted_supports = sorted(
            (support[field] for field in parse_fields(line)), reverse=True
        )
        top_supports = sorted_supports[: max(4, math.ceil(0.6 * len(sorted_supports)))]
        return tuple(
            field[-1] if 2 * support[field] > top_supports[-1] else "<*>"
            for field in parse_fields(line)
        )

    docs_by_template = defaultdict(set)
    for doc, lines in zip(docs, doc_lines):
        for line in filter(words_of, lines):
            docs_by_template[get_template(line)].add(doc[:2])
    retained_lines = [
        [line for line in lines if len(docs_by_template[get_template(line)]) < min_docs]
        for lines in doc_lines
    ]
    return in_order(
        (doc[0], len(old), len(old) - len(new), "\n".join(new))
        for doc, old, new in zip(docs, doc_lines, retained_lines)
    )


def test_masks_variable_fields_and_preserves_prose(spark):
    def make_page(doc_id: int) -> str:
        name, city = words_of(random_text(2, f"who {doc_id}"))
        return f"{doc_id} views so far\n{random_text(60, doc_id)}\n\nPosted by {name} from {city} on day {doc_id} of the year"

    docs = [(i, make_page(i), None) for i in range(40)]
    docs += [(100, "the same line again and again\n" * 50, None)]
    with settings(spark, SMALL_BATCH_SETTINGS):
        parsed = TemplateTree().parse(make_corpus(spark, docs))
        cleaned = collect_docs(parsed.apply(make_corpus(spark, docs)))
    assert collect_sorted(parsed.templates, "template", "n_docs") == [
        ("<*> views so far", 40),
        ("Posted by <*> from <*> on day <*> of the year", 40),
    ]
    assert sorted(cleaned) == [
        *((i, f"{random_text(60, i)}\n", None) for i in range(40)),
        docs[-1],
    ]


def test_detects_short_byline_templates_and_preserves_short_sentences(spark):
    # The names and bylines are synthetic.
    docs, expected = [], []
    for i in range(30):
        first_name, last_name, word = words_of(random_text(3, f"who {i}"))
        body = f"{random_text(60, i)}\nIt was {word}.\n{i} {i} {word}"
        text = f"Posted by {first_name}\n{body}\nPhoto by A{first_name} B{last_name}.\nSent by {first_name} from {last_name}"
        docs.append((i, text, None))
        expected.append((i, body, None))
    parsed = TemplateTree().parse(make_corpus(spark, docs))
    assert collect_sorted(parsed.templates, "template", "n_docs") == [
        ("Photo by <*> <*>", 30),
        ("Posted by <*>", 30),
        ("Sent by <*> from <*>", 30),
    ]
    assert sorted(collect_docs(parsed.apply(make_corpus(spark, docs)))) == expected


def test_prose_in_hot_leaves_is_shuffled_per_line_not_per_token(spark):
    lines = [
        " ".join(["In", "the", *words_of(random_text(100, i))]) for i in range(200)
    ]
    docs_df = make_corpus(spark, [(i, line, None) for i, line in enumerate(lines)])
    assert shuffled_rows(spark, lambda: TemplateTree().parse(docs_df)) < 10 * len(lines)


def test_templates_are_independent_of_leaf_splitting(spark):
    # The synthetic lines use a small vocabulary so that many support counts are close to the thresholds.
    rng = random.Random(0)
    tokens = ["a", "<*>", "7", "é", "b", "c"]
    lines = [
        " ".join(rng.choices(tokens, [12, 3, 3, 2, 1, 1], k=rng.randint(1, 9)))
        for _ in range(1500)
    ]
    docs_df = make_corpus(
        spark, [(i, "\n".join(lines[i::500]), None) for i in range(500)]
    )
    with settings(spark, SMALL_BATCH_SETTINGS):
        fully_split, partly_split = (
            TemplateTree(min_docs=3, min_values=4, leaf_bytes=size).parse(docs_df)
            for size in (0, 600)
        )
    assert (
        collect_sorted(fully_split.templates)
        == collect_sorted(partly_split.templates)
        != []
    )
    assert collect_sorted(fully_split.report(docs_df)) == collect_sorted(
        partly_split.report(docs_df)
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_corpus(spark, edge_case_docs())
    parsed = TemplateTree(min_docs=2).parse(docs_df)
    assert collect_sorted(parsed.report(docs_df)) == reference_report(
        edge_case_docs(), 2
    )
    assert {
        (1, None, "web"),
        (8, random_text(90, "repeated"), "books"),
        (5, "", "books"),
    } < set(collect_docs(parsed.apply(docs_df)))


@pytest.mark.exhaustive
def test_sample_data_report_matches_reference(spark):
    assert collect_sorted(
        template_lines(spark, sample_data_dir("sf0.01"))
    ) == reference_report(sample_docs(), 10)
