"""Main-text extraction from HTML by minimum-cut labelling.

Each text block of a page is a node. A classifier's log-odds that the block is content become its capacity
from the source, or to the sink if they are negative. Consecutive blocks and DOM siblings are connected by
edges that penalize labelling them differently. The minimum cut is the globally optimal labelling of the
page: a short line inside the article is kept, while a sentence surrounded by menus is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.boosting import sigmoid
from postkin.llm.corpus import clean_text
from postkin.llm.html_blocks import FURNITURE, LANDMARK, Block, Element, Page
from postkin.llm.min_cut import find_min_cut_source_side
from postkin.operators.joins import broadcast_up_to_limit

MAX_TRAINING_PAGES = 2_000
MAX_TRAINING_BLOCKS = 100_000

# Prior weights for a block's shape features before training, in log-odds per unit of each feature.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_words": 0.4,
    "link_share": -8.0,
    "ends_sentence": 0.5,
    "is_headline": 2.0,
    "in_densest": 4.5,
}

# Log-odds contributed by the page's markup. The shape score is clipped to +/- `_SHAPE_SCORE_LIMIT` before they are added.
_IN_FURNITURE = -12.0
_IN_LANDMARK = 4.0
_OUTSIDE_LANDMARK = -4.0
_SHAPE_SCORE_LIMIT = 6.0

_PRIOR_STRENGTH = 0.05
_CAPACITY_PER_LOG_ODD = 100
_MIN_ARTICLE_CHARS = 200
_PARAGRAPH_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text from HTML. Classifier `weights` follow the order of `PRIOR_WEIGHTS`; costs are in log-odds.

    Labelling consecutive blocks differently costs `adjacency_cost` for siblings, and less as their tree distance
    grows. Labelling a block differently from a non-adjacent previous sibling costs `sibling_cost`.
    """

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    adjacency_cost: float = 1.5
    sibling_cost: float = 0.75

    def main_text(self, html: Column | str) -> Column:
        """Extract the main text of each page. Null, empty and boilerplate-only pages produce an empty string."""

        def extract(pages: pa.Array) -> pa.Array:
            return pa.array([self.extract(page.as_py()) for page in pages], pa.string())

        return F.arrow_udf(extract, "string")(clean_text(html))

    def extract(self, html: str) -> str:
        """Return the text of one page's content blocks in document order, with single spaces between words."""
        page = Page(html)
        features, markup_scores = extract_block_features(page)
        log_odds = (
            np.clip(features @ self.weights, -_SHAPE_SCORE_LIMIT, _SHAPE_SCORE_LIMIT)
            + markup_scores
        )
        terminal_capacities = (
            np.rint(log_odds * _CAPACITY_PER_LOG_ODD).astype(int).tolist()
        )
        edges = (
            (u, v, round(cost * _CAPACITY_PER_LOG_ODD))
            for u, v, cost in self._edges(page.blocks)
        )
        return " ".join(
            block.text
            for block, is_content in zip(
                page.blocks, find_min_cut_source_side(terminal_capacities, edges)
            )
            if is_content
        )

    def _edges(self, blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
        last_index_by_parent: dict[Element | None, int] = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, self.adjacency_cost / max(block.distance - 1, 1)
            sibling_index = last_index_by_parent.get(block.element.parent, index)
            if sibling_index < index - 1:
                yield sibling_index, index, self.sibling_cost
            last_index_by_parent[block.element.parent] = index


def fit_extractor(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> MainTextExtractor:
    """Train the block classifier on pages with semantic markup, for use on pages without it.

    On a page with an `article` or `main` element, only the blocks inside it are labelled as content. A logistic
    regression is fitted on at most `max_blocks` distinct labelled blocks from at most `max_pages` distinct pages,
    both sampled by hash. It is regularized toward the prior weights, which are kept if there are no blocks.
    """
    hashed_pages = pages.select(clean_text("html").alias("html")).withColumn(
        "page", F.xxhash64("html")
    )
    sampled_hashes = broadcast_up_to_limit(
        hashed_pages.select("page").distinct().orderBy("page").limit(max_pages),
        max_pages,
    )
    sampled_pages = hashed_pages.join(sampled_hashes, "page", "semi").dropDuplicates(
        ["page"]
    )
    blocks = sampled_pages.mapInArrow(
        _extract_labelled_blocks,
        "page bigint, number bigint, shape array<double>, is_content boolean",
    )
    training_data = (
        blocks.orderBy(F.xxhash64("page", "number")).limit(max_blocks).toArrow()
    )

    features = (
        training_data["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    labels = training_data["is_content"].to_numpy()
    n_blocks = max(len(training_data), 1)
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    for _ in range(200):
        gradient = features.T @ (
            sigmoid(features @ weights) - labels
        ) / n_blocks + _PRIOR_STRENGTH * (weights - prior)
        hessian_bound = features.T @ features / (
            4 * n_blocks
        ) + _PRIOR_STRENGTH * np.eye(len(prior))
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return MainTextExtractor(tuple(weights.tolist()))


def extract_block_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's shape features and the log-odds contributed by its enclosing markup."""
    regions = _classify_regions(page)
    densest_subtree = _find_densest_subtree(page, regions)
    features = [
        (
            1.0,
            math.log(block.text.count(" ") + 1),
            block.link_share,
            block.text.endswith((".", "!", "?", "。")),
            block.element.name == "h1",
            block.element in densest_subtree,
        )
        for block in page.blocks
    ]
    labels = [regions[block.element] for block in page.blocks]
    log_odds_by_label = {
        FURNITURE: _IN_FURNITURE,
        LANDMARK: _IN_LANDMARK,
        None: _OUTSIDE_LANDMARK * (LANDMARK in labels),
    }
    return np.array(features, float).reshape(-1, len(PRIOR_WEIGHTS)), np.array(
        [log_odds_by_label[label] for label in labels]
    )


def _classify_regions(page: Page) -> dict[Element, str | None]:
    """Classify each element as inside boilerplate, inside a main-content landmark, or neither.

    An article's headline belongs to the article even when nested in its `header`. If a landmark has a headline,
    landmarks without one are treated as teasers or wrappers and ignored.
    """
    labels = _resolve_element_labels(page)
    in_boilerplate: dict[Element | None, bool] = {None: False}
    landmarks: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        ancestor = element.parent
        if element.name == "h1" and ancestor.name == "header" and landmarks[ancestor]:
            ancestor = ancestor.parent
        in_boilerplate[element] = (
            in_boilerplate[ancestor] or labels[element] == FURNITURE
        )
        landmarks[element] = (
            element if labels[element] == LANDMARK else landmarks[ancestor]
        )

    headline_landmarks = {
        landmarks[element]
        for element in page.elements
        if element.name == "h1" and not in_boilerplate[element]
    }
    content_landmarks = headline_landmarks - {None} or set(landmarks.values())
    regions: dict[Element | None, str | None] = {None: None}
    for element in page.elements:
        inherited_label = (
            LANDMARK
            if landmarks[element] and landmarks[element] in content_landmarks
            else regions[element.parent]
        )
        regions[element] = FURNITURE if in_boilerplate[element] else inherited_label
    return regions


def _resolve_element_labels(page: Page) -> dict[Element, str | None]:
    """Resolve labels, overriding boilerplate on elements that contain the headline or `main` and most non-link text."""
    text_lengths: Counter[Element | None] = Counter()
    for block in page.blocks:
        text_lengths[block.element] += _non_link_text_length(block)
    content_containers = {
        element for element in page.elements if element.name in ("h1", "main")
    }
    for element in reversed(page.elements):
        text_lengths[element.parent] += text_lengths[element]
        if element in content_containers:
            content_containers.add(element.parent)

    labels = {element: element.mark for element in page.elements}
    for element in content_containers - {None}:
        if element.name in ("article", "main"):
            labels[element] = LANDMARK
        elif (
            element.mark == FURNITURE
            and element.name != "header"
            and 2 * text_lengths[element] > text_lengths[None]
        ):
            labels[element] = None
    return labels


def _find_densest_subtree(
    page: Page, regions: dict[Element, str | None]
) -> set[Element]:
    """Return the subtree whose root has the most non-link text in its own paragraphs. Grandchildren get half weight.

    Boilerplate is ignored, as is anything outside the landmarks if the page has any. A container with a headline
    and article-length text takes precedence over any longer text, which is most likely reader comments.
    """
    target_region = (
        LANDMARK
        if any(regions[block.element] == LANDMARK for block in page.blocks)
        else None
    )
    scores: Counter[Element] = Counter()
    headline_containers = set()
    for block in page.blocks:
        if regions[block.element] == target_region:
            container = (
                block.element.parent
                if block.element.name in _PARAGRAPH_TAGS
                else block.element
            )
            scores[container] += _non_link_text_length(block)
            scores[container.parent or container] += _non_link_text_length(block) / 2
            if block.element.name == "h1":
                headline_containers.add(container)
    if not scores:
        return set()
    articles = [
        element
        for element in scores
        if element in headline_containers and scores[element] >= _MIN_ARTICLE_CHARS
    ]
    subtree = {max(articles or scores, key=scores.get)}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _extract_labelled_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_hash, html in zip(batch["page"].to_pylist(), batch["html"]):
            features, markup_scores = extract_block_features(Page(html.as_py()))
            if (markup_scores > 0).any():
                key_columns = {
                    "page": np.full(len(features), page_hash),
                    "number": np.arange(len(features)),
                }
                yield pa.record_batch(
                    key_columns
                    | {"shape": features.tolist(), "is_content": markup_scores > 0}
                )
