import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from kerbheat.llm.queries import URL_RULES, url_verdicts
from kerbheat.llm.url_filter import find_alias_classes, classify_urls, create_rule_table
from kerbheat.llm.urls import extract_declared_aliases, resolve_url
from tests.llm.corpus import (
    assert_columns_passed_through,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_rows


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_for_host_or_parent_domain_takes_precedence(
    spark, tmp_path
):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        ("ftp://É.com/de/a://b.org/", "É.com", "/de/a://b.org/", "com/de/", "block"),
        ("http://a.com/fr/#/de/", "a.com", "/fr/", "com/fr/", "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("file:///de/", "", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = [(None, url, "<p>x" * 50_000 if url else None) for url, *_ in cases]
    verdicts_df = url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(verdicts_df, [(None, *expected, None) for _, *expected in cases])


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://a.com/de/bad"
    pages = [
        (1, blocked_url, make_canonical_link_html("https://mirror.net/1")),
        (2, "http://MIRROR.net/1#top", None),
        (3, "http://mirror.net/x/2", '<META content="0; URL=../1" http-equiv=Refresh>'),
        (4, "http://b.com/fr/good", make_canonical_link_html(blocked_url)),
        (5, "http://short.net/s", ""),
        (
            6,
            "http://other.net/",
            make_canonical_link_html("http://never-fetched.com/de/"),
        ),
        (
            7,
            "http://clean.net/",
            f'<a href="{blocked_url}">link</a><!-- {make_canonical_link_html(blocked_url)} -->',
        ),
    ]
    redirect_rows = [
        ("http://short.net/s", "http://hop.net/"),
        ("http://hop.net", "http://mirror.net/x/2"),
        (None, blocked_url),
    ]
    redirects_df = make_df(spark, redirect_rows, "url string, target string")
    args = (
        table(spark, pages, "pages"),
        create_rule_table(spark, URL_RULES),
        redirects_df,
    )

    blocked_df = (
        classify_urls(*args).filter("verdict = 'block'").select("page_id", "blocked_by")
    )
    assert_same_rows(
        blocked_df,
        [
            (1, None),
            (2, blocked_url),
            (3, blocked_url),
            (5, blocked_url),
            (6, "http://never-fetched.com/de/"),
        ],
    )
    lenient_df = classify_urls(*args, allow_clears_aliases=True)
    assert_same_rows(
        lenient_df.filter("verdict = 'block'").select("page_id"), [(1,), (6,)]
    )


def test_allow_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "A.net", "/"),
        ("allow", "a.net", "/"),
        ("block", "a.net", None),
        ("ban", "a.net", "/x"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(1, "http://a.net/x", None)], "pages")
    )
    verdicts_df = classify_urls(pages_df, create_rule_table(spark, rules))
    assert collect_rows(verdicts_df.select("rule", "verdict")) == [("a.net/", "allow")]
    assert_columns_passed_through(verdicts_df, "host", "rule", "verdict")


def test_alias_classes_are_connected_components_of_chains_stars_and_cycles(
    spark, as_if_huge
):
    chain = [f"c{n:02}" for n in range(24)]
    star = [f"h{n}" for n in range(600)]
    cycle = ["x", "y", "z"]
    edges = [
        *zip(chain, chain[1:]),
        *((node, "h0") for node in star),
        *zip(cycle, "yzx"),
        ("self", "self"),
        ("x", None),
    ]
    random.Random(0).shuffle(edges)
    components_df = (
        find_alias_classes(make_df(spark, edges, "a string, b string"))
        .groupBy("label")
        .agg(F.collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in collect_rows(components_df)) == [
        chain,
        sorted(star),
        cycle,
    ]


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "/g",
        "//g/h",
        "?y",
        "#s",
        "../g",
        "../../g",
        "../../../g",
        "g?y/../x",
        "https://z/",
    ]
    cases = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "http://a")
        for reference in references
    ]
    resolved_df = make_df(spark, cases, "base string, reference string").select(
        resolve_url(F.col("base"), F.col("reference"))
    )
    assert collect_rows(resolved_df) == [(urljoin(*case),) for case in cases]


def test_only_canonical_links_and_redirects_are_aliases(spark):
    html = """<link href='/a?x=1&amp;y=2' rel='alternate canonical'><link rel=stylesheet href=canonical.css>
        <meta http-equiv="refresh" content="30"><script>'<link rel=canonical href=/no>'</script>"""
    pages_df = make_df(spark, [("http://h.net/", html)], "url string, html string")
    assert collect_rows(
        pages_df.select(extract_declared_aliases(F.col("url"), F.col("html")))
    ) == [(["http://h.net/a?x=1&y=2"],)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert url_verdicts(spark, write_corpus(tmp_path)).isEmpty()
