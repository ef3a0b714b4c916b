"""All addresses here are made up for the tests."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.queries import URL_RULES
from postkin.llm.url_filter import RULES_SCHEMA, classify_urls, extract_page_links
from tests.support import SMALL_BATCH_SETTINGS, collect_sorted, settings


def make_pages(spark, pages: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    return df.withColumns(
        {
            name: F.lit(0)
            for name in ("host", "path", "rule", "verdict", "node", "target")
        }
    )


def canonical_link(target: str) -> str:
    return f'<LINK href="{target}" rel="Canonical">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/#x": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://internet/x?u=http://a.net/": ("internet", "/x", None, "allow"),
        "ftp://ÄB.org/fr/a\nb": ("Äb.org", "/fr/a\nb", "org/fr/", "allow"),
        "http://bare.net": ("bare.net", "", None, "block"),
        "http://ann@port.net.:80/x": ("ann@port.net.:80", "/x", None, "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages(
        spark, [(page_id, url, None) for url in cases for page_id in (None, 1, 1)]
    )
    ignored_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("com", "/", None),
        ("org", "/fr/", "block"),
    ]
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(URL_RULES + ignored_rules, RULES_SCHEMA),
        extract_page_links(pages_df),
    )
    expected = {(url, *outcome): 3 for url, outcome in cases.items()}
    assert (
        Counter(collect_sorted(classified_df, "url", "host", "path", "rule", "verdict"))
        == expected
    )


def test_link_extraction_matches_browser_behaviour(spark):
    pages = [
        (1, "http://a.test/x/y", canonical_link("../z?a=1&amp;b=2&copy=3")),
        (
            2,
            "http://b.test/",
            """<base href="//c.test/d/"><meta content="0; URL='e'" http-equiv=Refresh>""",
        ),
        (
            3,
            "http://c.test/",
            f"<!-- {canonical_link('/1')} --><script>'{canonical_link('/2')}'</script>{canonical_link('http://[')}",
        ),
        (
            4,
            "http://d.test/",
            '<meta http-equiv="refresh" content="30"><link rel="next" href="/canonical">',
        ),
        (5, None, canonical_link("http://e.test/")),
    ]
    assert collect_sorted(extract_page_links(make_pages(spark, pages))) == [
        ("http://a.test/x/y", "http://a.test/z?a=1&b=2&copy=3"),
        ("http://b.test/", "http://c.test/d/e"),
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    chain = [
        (i, f"http://hop{i}.test/", canonical_link(f"//hop{i + 1}.test"))
        for i in range(200)
    ]
    fan_in = [
        (1_000 + i, f"http://fan.test/{i}", canonical_link("http://hop7.test/#top"))
        for i in range(300)
    ]
    edge_cases = [
        (2_000, "https://allowed.org/fr/", canonical_link("http://hop3.test/")),
        (2_001, "https://laundered.test/", canonical_link("https://allowed.org/fr/")),
        (2_002, "https://loop.test/a", canonical_link("b")),
        (2_003, "https://loop.test/b", canonical_link("a")),
        (2_004, "http://hop3.test/?other", None),
    ]
    pages_df = make_pages(spark, chain + fan_in + edge_cases)
    redirects = [("http://hop200.test/", "http://never-crawled.net/"), (None, "x")]
    redirects_df = spark.createDataFrame(redirects, "url string, target string")
    with settings(spark, SMALL_BATCH_SETTINGS):
        classified_df = classify_urls(
            pages_df,
            spark.createDataFrame(URL_RULES, RULES_SCHEMA),
            extract_page_links(pages_df).union(redirects_df),
        )
    assert collect_sorted(classified_df.filter("verdict = 'allow'"), "page_id") == [
        (2_000,),
        (2_002,),
        (2_003,),
        (2_004,),
    ]
    blocked = collect_sorted(
        classified_df.filter("verdict = 'block'"), "rule", "alias_class", "blocked_by"
    )
    assert Counter(blocked) == {
        (None, "https://allowed.org/fr/", "https://never-crawled.net/"): 501
    }
