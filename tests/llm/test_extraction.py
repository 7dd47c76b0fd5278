"""Tests for main text extraction using cross-page diffs and markup-based boilerplate removal."""

from __future__ import annotations

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm.extraction import find_common_lines, extract_main_text
from demandloom.llm.html_lines import FURNITURE, extract_text_lines
from demandloom.llm.queries import main_texts
from demandloom.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import (
    PAGES_SCHEMA,
    collect_by_id,
    read_input_rows,
    generate_text,
)


def generate_paragraphs(seed: int) -> list[str]:
    return generate_text(seed, 80).split("\n")


def make_page_without_markup_hints(template: str, seed: int) -> str:
    """Build a synthetic page whose boilerplate cannot be identified from markup alone."""
    body = "".join(f"<div>{line}</div>" for line in generate_paragraphs(seed))
    return f"<div>Welcome to {template}</div>{body}<div>All of {template} is ours</div>"


def extract_paragraphs(spark, pages):
    pages_df = create_literal_df(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    actual = collect_by_id(extract_main_text(pages_df, keep=["page_id"]), "page_id")
    assert all(row.n_chars == len(row.text) for row in actual.values())
    return [
        actual[n].text.split("\n\n") if actual[n].text else []
        for n in range(len(pages))
    ]


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    actual = collect_by_id(main_texts(spark, medium_dir), "page_id")
    for page in read_input_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        expected = "\n\n".join(
            filter(None, (" ".join(unescape(b).split()) for b in blocks))
        )
        assert actual[page["page_id"]][1:4] == (page["url"], expected, len(expected))


def test_diffing_removes_section_templates_without_markup_hints(spark, as_if_large):
    sections = [("big.example", "news")] * 150 + [("big.example", "shop")] * 2
    sections += [("big.example", "blog")] * 3 + [("small.example", "news")] * 2
    pages = [
        (
            f"https://{host}/{section}/{n}",
            make_page_without_markup_hints(host + section, n),
        )
        for n, (host, section) in enumerate(sections)
    ]
    assert extract_paragraphs(spark, pages) == [
        generate_paragraphs(n) for n in range(len(pages))
    ]


def test_preserves_content_of_duplicate_pages_and_rows(spark):
    seeds = {"a/1": 1, "a/2": 2, "a/2?print=1": 2, "a/3": 3, "a/3#top": 3}
    pages = [
        (f"http://x.example/{path}", make_page_without_markup_hints("x", seed))
        for path, seed in seeds.items()
    ]
    assert (
        extract_paragraphs(spark, pages * 3)
        == [generate_paragraphs(seed) for seed in seeds.values()] * 3
    )


def test_unpaired_pages_fall_back_to_markup_rules(spark):
    urls = [None, None, "no url", "http://one.example/", "http://two.example/"]
    pages = [
        (url, make_page_without_markup_hints("x", n)) for n, url in enumerate(urls)
    ]
    pages += [("http://e.example/1", None), ("http://e.example/2", "")]
    full_pages = [
        ["Welcome to x", *generate_paragraphs(n), "All of x is ours"]
        for n in range(len(urls))
    ]
    assert extract_paragraphs(spark, pages) == [*full_pages, [], []]


def test_keeps_shared_article_text_and_removes_widgets(spark):
    def make_page(n: int) -> tuple[str, str]:
        return (
            f"http://x.example/{n}",
            f"<body class='has-sidebar'><header>Site {n}</header><div id=cookieNotice>Yes {n}</div>"
            f"<article><header class=entry-header><h1>Title {n}</h1></header><div>Print this</div>"
            f"<p>{generate_paragraphs(n)[0]}<p>A quoted line.<div class='ad-slot'><p>Buy {n}</div></article>"
            f"<section id=comments><article><p>Reader {n}</article></section>"
            f"<aside>More {n}</aside><form><label>Mail {n}</label></form><footer>Foot {n}",
        )

    expected = [
        [f"Title {n}", generate_paragraphs(n)[0], "A quoted line."] for n in range(3)
    ]
    assert extract_paragraphs(spark, [make_page(n) for n in range(3)]) == expected


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("a &amp;lt; b&#233;&nbsp;\n\t c < d &bogus;", ["a &lt; bé c < d &bogus;"]),
        (
            "<P>un<b>bro</B>ken<br>line<p>next</div></p>tail",
            ["unbroken line", "next", "tail"],
        ),
        (
            "<script>'</p>x'</script><style>p{}</style><title>t</title>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p title='a > b' lang=it's>text</p><svg><text>x</text></svg><svg/>end",
            ["text", "end"],
        ),
        (
            "<p class=ad>buy<p>read<ul><li class=share>post<li>item</ul>",
            ["read", "item"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div><p>see <a href=x>it</a>",
            ["see it"],
        ),
        (
            "<pre>x <span class=comment># why</span></pre>text<script>cut off",
            ["x # why", "text"],
        ),
        (
            "<form><div class=sidebar-left><h1>Hi</h1>the text<aside>more",
            ["Hi", "the text"],
        ),
        (
            "<header><h1>Site</h1></header>short<div id=comments>a far longer comment",
            ["short"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a " * 20_000, ["deep"]),
    ],
    ids=range(10),
)
def test_extracts_lines_from_malformed_html(html, lines):
    assert [
        line for line, flags in extract_text_lines(html) if not flags & FURNITURE
    ] == lines


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), max_size=25), st.lists(st.integers(1, 6), max_size=25)
)
def test_common_lines_are_a_longest_common_subsequence(left, right):
    indices = find_common_lines(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[i] in right_iter for i in indices)
    assert len(indices) == brute_force.common_subsequence_length(left, right)
