"""URL filtering that propagates blocks to a page's aliases.

A URL that matches a rule gets that rule's verdict. Distributed connected components over redirects and
canonical links then groups URLs for the same page into alias classes. A URL with no matching rule is blocked
if its class contains a blocked URL, crawled or not. An explicit allow overrides an inherited block but does
not propagate, so a page cannot bypass a block by declaring an allowed page as its canonical URL.
"""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postkin.llm.corpus import count_and_maybe_broadcast, clean_text
from postkin.llm.markup import OPEN, parse_attributes, decode, tokenize_html
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.components import connected_components
from postkin.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE
)


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _ascii_lower(F.regexp_extract(clean_text(url), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to `?` or `#`."""
    return F.regexp_extract(clean_text(url), _URL_PATTERN, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalize a URL to HTTPS without user info, default port, trailing host dot or fragment.

    Returns null if the URL has no host.
    """
    host = F.regexp_replace(extract_host(url), r"(?s)^.*@|\.?(:80|:443|:)?\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(
        host != "",
        F.concat(
            F.lit("https://"),
            host,
            path,
            F.regexp_extract(clean_text(url), _URL_PATTERN, 3),
        ),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the `url` and absolute `target` of every canonical link and meta refresh redirect in `html`."""
    candidates = pages.filter(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    cleaned = candidates.select(
        clean_text("url").alias("url"), clean_text("html").alias("html")
    )
    return cleaned.mapInArrow(_extract_link_batches, "url string, target string")


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `url`, `alias_class` and `blocked_by` for each page row.

    A rule matches by path prefix on its host and all subdomains. The longest rule takes precedence, with ties
    resolved in favour of allow. A null rule path matches every path, and rules without a host or a known verdict
    are ignored. `links` holds `url` and `target` pairs from `extract_page_links` and any crawler-logged redirects.

    `alias_class` is the minimum URL in the page's class, and `blocked_by` the minimum one blocked by a rule.
    URLs that are null or have no host get no rule or class and are allowed. IDs may be null or duplicated.
    """
    page_urls = pages.select("page_id", "url", normalize_url("url").alias("node"))
    with Scratch(pages.sparkSession) as scratch:
        valid_rules = rules.filter(
            (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
        )
        rules = scratch.table(
            valid_rules.select(
                _ascii_lower("host").alias("domain"),
                clean_text("path").alias("prefix"),
                "verdict",
            )
        )
        normalized_links = links.select(
            normalize_url("url").alias("node"), normalize_url("target").alias("target")
        )
        edges = scratch.table(normalized_links.filter("node != target").distinct())

        nodes = (
            page_urls.select("node")
            .union(edges.select(F.explode(F.array("node", "target"))))
            .dropna()
            .distinct()
        )
        node_components = nodes.join(
            connected_components(edges, "node", "target"), "node", "left"
        )
        node_classes = node_components.select(
            "node", F.coalesce("component", "node").alias("alias_class")
        )
        node_verdicts = scratch.table(
            _with_matching_rule(scratch.table(node_classes), "node", rules).drop(
                "host", "path", "rule"
            )
        )
        blocked = (
            node_verdicts.filter(F.col("verdict") == BLOCK)
            .groupBy("alias_class")
            .agg(F.min("node").alias("blocked_by"))
        )
        inherited = F.coalesce(
            "verdict", F.when(F.col("blocked_by").isNotNull(), BLOCK)
        ).alias("inherited")
        alias_verdicts = (
            lookup_join(node_verdicts, blocked, ["alias_class"], "left")
            .select("*", inherited)
            .drop("verdict")
        )

        classified = lookup_join(
            _with_matching_rule(page_urls, "url", rules),
            alias_verdicts,
            ["node"],
            "left",
        )
        verdict = F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict")
        return stage_table(
            classified.select(
                "page_id",
                "host",
                "path",
                "rule",
                verdict,
                "url",
                "alias_class",
                "blocked_by",
            )
        )


def _with_matching_rule(df: DataFrame, url_col: str, rules: DataFrame) -> DataFrame:
    """Add the URL's `host` and `path`, plus the best matching `rule` and its `verdict` (null if none matches)."""
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed = df.withColumns(
        {"host": extract_host(url_col), "path": extract_path(url_col)}
    )
    n_labels = F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    suffixes = parsed.select(
        "host", "path", F.explode(F.sequence(F.lit(1), n_labels)).alias("n_labels")
    )
    domains = suffixes.withColumn(
        "domain", F.expr("substring_index(host, '.', -n_labels)")
    )
    matches = lookup_join(domains, count_and_maybe_broadcast(rules), ["domain"]).filter(
        F.startswith("path", "prefix")
    )
    rule = F.concat("domain", "prefix")
    best_rule = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
        )
    ).alias("best")
    best_matches = (
        matches.groupBy("host", "path")
        .agg(best_rule)
        .select("host", "path", "best.rule", "best.verdict")
    )
    return lookup_join(parsed, best_matches, ["host", "path"], "left")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _extract_link_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"url": pa.string(), "target": pa.string()})
    for batch in batches:
        pages = zip(batch["url"].to_pylist(), batch["html"])
        links = [
            {"url": url, "target": target}
            for url, html in pages
            for target in _extract_link_targets(url, html.as_py())
        ]
        yield pa.RecordBatch.from_pylist(links, schema)


def _extract_link_targets(url: str, html: str) -> set[str]:
    base_hrefs, targets = [], []
    for token_type, tag, raw_text in tokenize_html(html):
        attrs = (
            parse_attributes(raw_text)
            if token_type == OPEN and tag in ("base", "link", "meta")
            else {}
        )
        if tag == "base" and "href" in attrs:
            base_hrefs.append(attrs["href"])
        elif tag == "link" and "canonical" in attrs.get("rel", "").lower().split():
            targets.append(attrs.get("href", ""))
        elif tag == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh_match = _META_REFRESH_PATTERN.match(attrs.get("content", ""))
            targets.append(refresh_match[1] if refresh_match else "")
    base_url = base_hrefs and _resolve(url, base_hrefs[0]) or url
    return {_resolve(base_url, target) for target in targets} - {None}


def _resolve(base_url: str, raw_url: str) -> str | None:
    """Resolve an attribute value to an absolute URL, or return None if it is empty or invalid.

    Only character references that end in a semicolon are decoded, so `?a=1&copy=2` is left intact.
    """
    decoded_url = re.sub(r"&#?\w+;", lambda match: decode(match[0]), raw_url).strip()
    try:
        return urljoin(base_url, decoded_url) if decoded_url else None
    except ValueError:
        return None
