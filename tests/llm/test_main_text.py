import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbheat.llm.main_text import extract_main_text, build_site_style_tree
from kerbheat.llm.page_tree import parse_page
from kerbheat.llm.queries import page_texts
from tests.llm.corpus import (
    assert_columns_passed_through,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def make_text_line(seed: int, n_words: int = 30) -> str:
    return " ".join(generate_text(seed, n_words).split())


def make_article_lines(page_index: int) -> list[str]:
    return [make_text_line(100 * page_index + n) for n in range(2 + page_index % 4)]


def make_non_semantic_page(page_index: int, blocks: list[str]) -> str:
    """Render ``blocks`` in a synthetic site template with no semantic markup."""
    return f"""<div><div>Welcome to our site, {make_text_line(-1)}</div></div>
        <div><div>{"".join(f"<p>{block}" for block in blocks)}<div>Tell your friends about it</div></div>
        <div><p>{make_text_line(-2 - page_index % 2, 200)}</p></div></div><div>All rights reserved</div>"""


def extract_page_texts(spark, pages: list[tuple], **options) -> list[str]:
    extracted_df = extract_main_text(
        table(spark, [(n, *page) for n, page in enumerate(pages)], "pages"), **options
    )
    return [
        text for _, text in sorted(collect_rows(extracted_df.select("page_id", "text")))
    ]


def test_entropy_alone_removes_site_template(spark, as_if_huge):
    articles = [
        make_article_lines(n) + ["A line that many articles share."] * (n % 2)
        for n in range(30)
    ]
    articles += [make_article_lines(0)] * 20 + [[]]
    pages = [
        (f"http://site.net/{n}", make_non_semantic_page(n, blocks) + f"<!-- {n} -->")
        for n, blocks in enumerate(articles)
    ]
    pages.append(
        (
            "http://elsewhere.net/",
            "<div><div>Welcome</div></div><div>All rights reserved</div>",
        )
    )
    expected = [*map("\n\n".join, articles), "Welcome\n\nAll rights reserved"]
    assert extract_page_texts(spark, pages, use_markup=False) == expected


def test_node_importance_is_based_on_style_and_block_entropy(spark):
    bodies = ["<p>a</p>", "<p>a</p><p>b</p>", "<p>c</p>", "<h2>d</h2>"]
    pages = [
        (n, "http://s.net/", f"<div>{body}</div>")
        for n, body in enumerate(bodies + bodies[:1])
    ]
    root, leaf = (
        build_site_style_tree(table(spark, pages, "pages")).orderBy("styles").collect()
    )
    assert (root.parent, root.styles, root.content) == (None, 1, None)
    assert (leaf.parent, leaf.pages, leaf.styles) == (root.node, 4, 3)
    style_entropy = -sum(p * math.log(p, 4) for p in (0.5, 0.25, 0.25))
    block_importance = 1 - math.log(2, 4) / 4
    assert (leaf.presentation, leaf.content) == pytest.approx(
        [(4 * style_entropy + 2) / 6, (4 * block_importance + 2) / 6]
    )


def test_falls_back_to_markup_when_site_statistics_are_uninformative(spark):
    page_with_boilerplate = f"""<html><head><title>T</title><style>p{{}}</style></head><body class="nav-open">
        <form><div class="page has-sidebar"><header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div>
        <ul><li><a href="/">Home</a><li><a href="/b">More</a></ul><div>An offer that is new every time</div>
        <article class="post tag-social x3ad9f"><header><h1>The  title</h1></header><script>x("</p><p>no")</script>
        <p title="a > b">One &amp; <b>t</b>wo&nbsp;&#x263A;<br>three &lt;p&gt; 1 < 2<p class="ad">Buy</p>
        <ul><li><a href="/x">First</a><li>Second</ul><table><tr><td>Cell<td>Cell</table><p hidden>No</p>
        <p>{make_text_line(1, 80)}<button>Like</button><section id="comments"><article><p>{make_text_line(2)}</p></article></section>
        </article><aside>{make_text_line(3)}</aside><form><label>Search</label></form><footer>End</footer></div></form>"""
    duplicate_pages = [
        (
            f"http://copies.net/{n}",
            f"<div><p>{make_text_line(4)}</div><div><p>{make_text_line(5)}</div><!--{n}-->",
        )
        for n in range(9)
    ]
    article_text, *duplicate_texts = extract_page_texts(
        spark, [("http://one.net/", page_with_boilerplate), *duplicate_pages]
    )
    expected_blocks = [
        "The title",
        "One & two ☺ three <p> 1 < 2",
        "First",
        "Second",
        "Cell",
        "Cell",
        make_text_line(1, 80),
    ]
    assert article_text.split("\n\n") == expected_blocks
    assert set(duplicate_texts) == {f"{make_text_line(4)}\n\n{make_text_line(5)}"}


def test_locates_article_by_title_when_article_element_is_missing(spark):
    def make_page(page_index: int) -> str:
        first, second, third = (
            make_text_line(10 * page_index + n, 60) for n in range(3)
        )
        comments = "".join(
            f"<div><p>{make_text_line(-10 * page_index - n - 1000, 12)}</div>"
            for n in range(3)
        )
        return f"<div><h1>No. {page_index}</h1>{first}<br> <br>{second}</div><div><p>{third}</div><div>{comments}</div>"

    expected = [
        "\n\n".join([f"No. {i}", *(make_text_line(10 * i + n, 60) for n in range(3))])
        for i in range(5)
    ]
    assert (
        extract_page_texts(
            spark, [(f"http://site.net/{i}", make_page(i)) for i in range(5)]
        )
        == expected
    )


def test_extracts_exact_article_text_from_every_page(spark, medium_dir):
    expected = []
    for page_id, url, page in read_rows(medium_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_dir), expected)


def test_preserves_edge_case_pages(spark):
    cases = [
        (None, None, ""),
        ("http://a.net/", "", ""),
        (
            "http://a.net/",
            "<nav>Menu</nav><article></article><div class=ad>Buy</div>",
            "",
        ),
        (None, "plain 😀 text", "plain 😀 text"),
        (None, "plain 😀 text", "plain 😀 text"),
        ("http://b.net/", f"&#{'9' * 5000};", "\ufffd"),
        (
            "http://deep.net/",
            "<div>" * 5000 + "deep</b></p><script>never closed",
            "deep",
        ),
        ("http://long.net/", "<p>word" * 50_000, "\n\n".join(["word"] * 50_000)),
    ]
    pages = [(len(page) if page else None, url, page) for url, page, _ in cases]
    extracted_df = extract_main_text(
        with_conflicting_columns(table(spark, pages, "pages"))
    )
    expected = [
        (page_id, url, text) for (page_id, url, _), (*_, text) in zip(pages, cases)
    ]
    assert_same_rows(extracted_df.select("page_id", "url", "text"), expected)
    assert_columns_passed_through(extracted_df)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '< > </ <div <p <td <a <svg <!-- --> div p a svg x = " / &#0; &'.split()
            + [" "]
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    tree = parse_page("host", "".join(fragments))
    assert all(node.parent < index for index, node in enumerate(tree.nodes))
    assert all(text == " ".join(text.split()) != "" for _, text in tree.blocks)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert page_texts(spark, write_corpus(tmp_path)).isEmpty()
