"""All pages and reader comments written out here are made up for the tests."""

import html
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from postkin.llm.extraction import MainTextExtractor, fit_extractor
from postkin.llm.min_cut import find_min_cut_source_side
from postkin.llm.queries import main_texts, read_table
from tests.support import collect_sorted, sample_data_dir

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the outer wall and its old lighthouse."
SECOND_PARAGRAPH = "Fishing crews said that the first catch was small, but that they were glad to be out on the water again."
ARTICLE = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"Harbour reopens {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
USER_COMMENT = "<p>I have lived here for forty years and have never seen anything like it, truly I have not.</p>"

LAYOUTS = {
    "landmarks": f"<header><h1>Daily</h1></header><nav>{MENU}</nav><main>{ARTICLE}</main><footer>{USER_COMMENT}</footer>",
    "class names": f'<div id="topNav">{MENU}</div><div>{ARTICLE}</div><div class="user-comments">{USER_COMMENT * 30}</div>',
    "no hints": f"<div>{MENU}</div><div>{ARTICLE}</div><div><div>{USER_COMMENT}</div></div><div>We use cookies.</div>",
    "long comments without hints": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{USER_COMMENT * 30}</div>",
    "teasers": f"<main><article>{ARTICLE}</article><div><article>{USER_COMMENT}</article></div><div>{USER_COMMENT}</div></main>",
    "state names": f'<div class="post has-sidebar">{ARTICLE.replace("h1", "h2")}</div><div id=sidebar>{USER_COMMENT}</div>',
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Printed on the coast.</table>",
    "line breaks": f"<div>{MENU}</div><div><h1>Harbour reopens</h1>{FIRST_PARAGRAPH}<br>Yes.<br/>{SECOND_PARAGRAPH}</div>",
    "furniture in the article": (
        f'<article><header><h1>Harbour reopens</h1><p>By Ann</p></header><p>{FIRST_PARAGRAPH}</p><div class="ad">{USER_COMMENT}</div>'
        f'<p>Yes.</p><aside>{USER_COMMENT}</aside><p>{SECOND_PARAGRAPH}</p>{MENU}<section id="comments"><article>{USER_COMMENT}</article>'
    ),
    "misleading wrappers": f'<form><div class="sidebar-left"><div>{ARTICLE}</div><aside>{USER_COMMENT}</aside></div></form>',
    "hidden": f'<article>{ARTICLE}<p hidden>a</p><p style="display: none">b</p><button>c</button><svg>d</svg>',
    "scripts": f'<script>x = "<p>{USER_COMMENT}"</script><!-- {USER_COMMENT} --><style>p{{}}</style><div title="a>b">{ARTICLE}',
}


@pytest.fixture(scope="module")
def fitted(spark) -> MainTextExtractor:
    return fit_extractor(read_table(spark, sample_data_dir("sf0.01"), "pages"))


@given(st.data())
def test_min_cut_cost_matches_brute_force(data):
    preferences = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=8))
    node_ids = st.integers(0, len(preferences) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_ids, node_ids, st.integers(0, 6)).filter(
                lambda edge: edge[0] != edge[1]
            )
        )
    )

    def compute_cost(labels) -> int:
        unary_cost = sum(
            abs(preference)
            for preference, label in zip(preferences, labels)
            if (preference > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert compute_cost(find_min_cut_source_side(preferences, edges)) == min(
        map(compute_cost, product((False, True), repeat=len(preferences)))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(fitted, layout):
    assert fitted != MainTextExtractor()
    assert (
        fitted.extract(LAYOUTS[layout])
        == MainTextExtractor().extract(LAYOUTS[layout])
        == EXPECTED
    )


def test_adjacent_blocks_determine_label_of_ambiguous_block():
    page = f'<div><p>{FIRST_PARAGRAPH}</p><p>Read all about <a href="/wall">the old wall</a></p><p>{SECOND_PARAGRAPH}</p></div>'
    assert (
        MainTextExtractor(adjacency_cost=0, sibling_cost=0).extract(page)
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert (
        MainTextExtractor().extract(page)
        == f"{FIRST_PARAGRAPH} Read all about the old wall {SECOND_PARAGRAPH}"
    )


def test_html_entities_are_decoded_once_and_inline_tags_add_no_whitespace():
    page = "<article><p> caf&eacute;\n\t&amp;lt; 1 < 2&nbsp;&#x1F600; un<b>bro</b>ken<br>next </p></article>"
    assert MainTextExtractor().extract(page) == "café &lt; 1 < 2 😀 unbroken next"


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &#;a", *"<p </p> <li> <h1> <header> <!-- <a <script>".split()]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = MainTextExtractor().extract("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    nested_html = "<article>" + "<div>word " * 30_000 + f"&#{'9' * 5_000};"
    pages = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["landmarks"]),
        (3, f"<nav>{MENU}</nav>"),
        (4, nested_html),
        (4, nested_html),
    ]
    pages_df = spark.createDataFrame(pages, "page bigint, html string")
    actual = collect_sorted(
        pages_df.select("page", fit_extractor(pages_df).main_text("html"))
    )
    assert Counter(actual) == {
        (1, ""): 1,
        (2, ""): 1,
        (None, EXPECTED): 1,
        (3, ""): 1,
        (4, "word " * 30_000 + "�"): 2,
    }


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = []
    for page in pq.read_table(f"{sample_data_dir('sf0.1')}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(main_texts(spark, sample_data_dir("sf0.1"))) == sorted(
        expected
    )
