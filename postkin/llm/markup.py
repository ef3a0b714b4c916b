"""A single-pass HTML tokenizer that tolerates malformed markup."""

import re
from collections.abc import Iterator
from html import unescape

OPEN, CLOSE, TEXT = "open", "close", "text"

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <!\[CDATA\[.*?(?:]]>|\Z)
    | <[!?][^>]*>?
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in ("script", "style", "title", "textarea", "noscript", "iframe")
}


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield `(OPEN, name, raw attributes)`, `(CLOSE, name, "")` and `(TEXT, "", decoded text)` tokens.

    Comments, declarations and the contents of raw text elements such as `<script>` are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT, "", decode(html[pos : match.start()])
        pos = match.end()
        closing_slash, name, raw_attrs = match.groups()
        if closing_slash:
            yield CLOSE, name.lower(), ""
        elif name:
            name = name.lower()
            yield OPEN, name, raw_attrs
            if name in _RAW_TEXT_END_PATTERNS and not raw_attrs.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
    if pos < len(html):
        yield TEXT, "", decode(html[pos:])


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict of lowercase name to undecoded value. Duplicate names keep the first value."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(raw_attrs))
    }


def decode(text: str) -> str:
    """Decode HTML character references. Numeric references too long for Python to parse become U+FFFD."""
    return (
        unescape(re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
