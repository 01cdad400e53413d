"""Tests for URL rules and block propagation via redirects and canonical links, using fake URLs."""

from collections import Counter
from urllib.parse import urljoin

from pyspark.sql import functions as F

from barloom.llm.recipe import URL_RULES
from barloom.llm.url_filter import (
    extract_alias_links,
    apply_url_rules,
    create_rule_table,
)
from barloom.llm.urls import extract_address, extract_alias_targets, resolve_url
from tests.llm.corpora import table, with_conflicting_columns

PAGES_SCHEMA = "url string, html string"


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def refresh(target: str) -> str:
    return f"<META content='0; URL={target}' HTTP-EQUIV=Refresh>"


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 20_000 + "com"
    long_path = "/de/" + "x" * 100_000
    cases = [
        (
            "https://Example.ORG/es/1?x#y",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.b.example.org/en/12",
            "a.b.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://x.com/de/", "example.org", "", None, "allow"),
        ("http://É.COM/de/", "É.com", "/de/", "com/de/", "block"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        ("http://x.com/de", "x.com", "/de", None, "allow"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "allow"),
        (f"http://{long_host}{long_path}", long_host, long_path, "com/de/", "block"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("x.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    edge_case_rules = [
        ("block", "tie.net", "/"),
        ("allow", "tie.net", "/"),
        ("block", None, "/"),
    ]
    pages = with_conflicting_columns(
        table(spark, [(case[0], None) for case in cases], PAGES_SCHEMA)
    )
    result = apply_url_rules(
        pages,
        create_rule_table(spark, [*URL_RULES * 2, *edge_case_rules]),
        extract_alias_links(pages),
    )
    actual = result.select("url", "host", "path", "rule", "verdict").collect()
    assert Counter(map(tuple, actual)) == Counter(cases)
    assert result.columns[: len(pages.columns)] == pages.columns


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        ("http://bad.com/de/1", make_canonical_link("//hop.net/0"), "block", None),
        *(
            (f"https://hop.net/{n}#top", refresh(n + 1), "block", "bad.com/de/1")
            for n in range(5)
        ),
        ("http://www.hop.net/5?utm_source=feed", "", "block", "bad.com/de/1"),
        (
            "http://good.org/copy",
            make_canonical_link("http://hop.net/3"),
            "allow",
            None,
        ),
        (
            "http://short.net/x",
            refresh("http://unseen.com/de/9"),
            "block",
            "unseen.com/de/9",
        ),
        ("http://logged.net/", None, "block", "bad.com/de/1"),
        ("http://hop.net/5?page=2", "", "allow", None),
        ("http://loop.net/a", refresh("/b"), "allow", None),
        ("http://loop.net/b", refresh("/a") + make_canonical_link("/b"), "allow", None),
        (None, make_canonical_link("http://bad.com/de/1"), "allow", None),
    ]
    pages = table(spark, cases, PAGES_SCHEMA)
    redirects = [
        ("http://logged.net/", "http://hop.net/2"),
        ("http://loop.net/a", None),
    ]
    links = extract_alias_links(pages).union(
        table(spark, redirects, "source string, target string")
    )
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES), links)
    assert set(
        result.select("url", "html", "verdict", "blocked_alias").collect()
    ) == set(cases)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_url_resolution_matches_urljoin(spark):
    base = "http://a.net/b/c/d?q"
    references = (
        "g ./g g/ /g //g/h ?y g?y#s #s . .. ../g ../../../g /./g g/../h https://x.org/y"
    )
    rows = [
        (base, reference, urljoin(base, reference)) for reference in references.split()
    ]
    cases = table(
        spark,
        [*rows, (base, "mailto:a", None)],
        "base string, given string, url string",
    )
    result = cases.select(
        extract_address(resolve_url(cases.base, cases.given)),
        extract_address(cases.url),
    )
    assert [pair for pair in result.collect() if pair[0] != pair[1]] == []


def test_extracts_links_only_from_active_canonical_and_refresh_tags(spark):
    html = (
        f"<!-- {make_canonical_link('/old')} --><script>'{refresh('/js')}'</script>"
        '<link rel="stylesheet" href="/css"><meta http-equiv="refresh" content="30">'
        f"<link data-href=/no href=/a?b&amp;c rel=canonical>{refresh('/next')}"
    )
    assert spark.range(1).select(extract_alias_targets(F.lit(html))).first()[0] == [
        "/a?b&c",
        "/next",
    ]


def test_empty_pages_and_rules(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            pages, create_rule_table(spark, []), extract_alias_links(pages)
        ).count()
        == 0
    )
