"""Parse an HTML page into text blocks, each linked to its position in the tree of block-level elements."""

import re
from collections import Counter
from dataclasses import dataclass

from postkin.llm.markup import CLOSE, OPEN, parse_attributes, tokenize_html

FURNITURE = "furniture"
LANDMARK = "landmark"
HIDDEN = "hidden"

# Void elements have no content; inline elements do not break a line of text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr "
    "picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
# Elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Rules for labelling an element by its tag name, its ARIA role, and the words in its class or id.
_LABEL_BY_TAG = (
    dict.fromkeys("aside dialog footer form header menu nav".split(), FURNITURE)
    | dict.fromkeys("article main".split(), LANDMARK)
    | dict.fromkeys(
        "audio button canvas iframe noscript object script select style svg".split(),
        HIDDEN,
    )
    | dict.fromkeys("template textarea title video".split(), HIDDEN)
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr header legal "
    "login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Names like `has-sidebar` or `tag-legal` describe an element's state or category rather than its role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    name: str
    parent: "Element | None"
    depth: int
    mark: str | None


@dataclass
class Block:
    """A run of text between block-level tags. `distance` is the number of tree edges from the previous block."""

    text: str
    link_share: float
    element: Element
    distance: int


class Page:
    """A parsed page with its visible `blocks` and block-level `elements`, both in document order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("", None, 0, None)]
        self._element = self.elements[0]
        self._open: list[tuple[str, bool, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_hidden = self._link_chars = self._lowest_depth = 0
        for token_type, tag, content in tokenize_html(html):
            if token_type == OPEN:
                self._start(tag, content)
            elif token_type == CLOSE:
                self._end(tag)
            elif not self._n_hidden:
                self._parts.append(content)
                self._link_chars += len(content.strip()) if self._n_open["a"] else 0
        self._end_block()

    def _start(self, tag: str, raw_attrs: str) -> None:
        label = _classify_tag(tag, raw_attrs)
        is_self_closing = tag in _VOID_TAGS or raw_attrs.endswith("/")
        in_code = self._n_open["pre"] or self._n_open["code"]
        breaks_line = tag not in _INLINE_TAGS and _LABEL_BY_TAG.get(tag) != HIDDEN
        is_block = breaks_line or (
            label == FURNITURE and not in_code and not is_self_closing
        )
        if is_block:
            self._end_block()
        while breaks_line and (
            self._element.name == "p"
            or self._element.name in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(self._element.name)
        if tag == "br":
            self._parts.append(" ")
        if is_self_closing:
            return
        self._open.append((tag, is_block, label == HIDDEN))
        self._n_open[tag] += 1
        self._n_hidden += label == HIDDEN
        if is_block:
            self._element = Element(tag, self._element, self._element.depth + 1, label)
            self.elements.append(self._element)

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        target_open_count = self._n_open[tag] - 1
        if target_open_count < 0 and tag in ("p", "br"):
            self._parts.append(" ")
        while self._n_open[tag] > target_open_count >= 0:
            closed_tag, is_block, is_hidden = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_hidden -= is_hidden
            if is_block:
                self._end_block()
                self._element = self._element.parent
                self._lowest_depth = min(self._lowest_depth, self._element.depth)

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            previous_depth = self.blocks[-1].element.depth if self.blocks else 0
            distance = previous_depth + self._element.depth - 2 * self._lowest_depth
            self.blocks.append(
                Block(
                    text,
                    min(self._link_chars / len(text), 1.0),
                    self._element,
                    distance,
                )
            )
            self._lowest_depth = self._element.depth
        self._parts, self._link_chars = [], 0


def _classify_tag(tag: str, raw_attrs: str) -> str | None:
    """Classify an element as hidden, boilerplate or main content from its tag and attributes, or return None."""
    tag_label = _LABEL_BY_TAG.get(tag)
    if not raw_attrs or tag_label == HIDDEN or tag in ("html", "body"):
        return tag_label
    attrs = parse_attributes(raw_attrs)
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return HIDDEN
    role = attrs.get("role", "").lower()
    class_and_id = _STATE_CLASS_PATTERN.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    words = map(str.lower, _NAME_WORD_PATTERN.findall(class_and_id))
    if role in _BOILERPLATE_ROLES or not _BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    return (
        LANDMARK
        if role in ("main", "article") or attrs.get("itemprop") == "articleBody"
        else tag_label
    )
