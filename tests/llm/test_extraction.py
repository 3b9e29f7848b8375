"""Tests for HTML main-text extraction. All pages, notices and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwatch.llm import extraction
from cellwatch.llm.extraction import (
    LineBlockSettings,
    extract_main_text,
    surges_and_dives,
)
from cellwatch.llm.markup import strip_markup
from cellwatch.llm.queries import page_texts, read_corpus_table
from cellwatch.runtime import create_local_df
from tests.llm.samples import generate_text, with_conflicting_columns

BLOCKS = [
    "Title",
    *(
        " ".join(generate_text(n, size).split())
        for n, size in enumerate([60, 1, 2, 90, 3])
    ),
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + '<li><a href="/a">Another page of this site</a>' * 6 + "</ul>"
COMMENT_HTML = "<p>I read this twice and I still do not agree with a word of it.</p>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside>{COMMENT_HTML * 30}</aside></main><form>{COMMENT_HTML}<button>Send</button></form><footer>End",
    "named": f'<div class="cookie-notice">{COMMENT_HTML}</div><div class="page has-sidebar"><div id=text>'
    f'{BODY}</div><div id="readerComments">{COMMENT_HTML * 30}</div></div><p role=contentinfo>End',
    "anonymous": f"<div>{LINKS}</div><div>We count visits to this site.</div><div>{BODY}</div>"
    f"<div>{f'<div><b>A reader</b>{COMMENT_HTML}</div>' * 30}</div><div>All of it is ours.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>Buy more things<tr><td>End</table>",
    "page in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article></form>",
    "menu left open": f"<nav>{LINKS}<article>{BODY}</article>",
    "wrapped blocks": "<div>"
    + "".join(f"<div><p>{block}</div>" for block in BLOCKS)
    + "</div>",
    "adverts within": BODY.replace(
        "<p>", '<div class="ad">Buy</div><p><span class=ad>Now</span>'
    ),
    "misleading article": f'<article class="post comments-open">{BODY}</article><div>Bye</div>',
    "misleading wrapper": f'<div class="content-sidebar-wrap"><article>{BODY}</article>'
    f'<div class="sidebar">{COMMENT_HTML * 30}</div></div><div>All of it is ours.</div>',
    "misleading page": f'<div class="site sticky-header">{BODY}</div><div>All of it is ours.</div>',
    "wrongly named": f'<div class="sidebar">{BODY}</div><div>All of it is ours.</div>',
    "comments as articles": f'<article>{BODY}</article><div id="comments">'
    f"{f'<article>{COMMENT_HTML * 30}</article>' * 3}</div>",
    "long aside within": BODY.replace("<p>", f"<aside>{COMMENT_HTML * 30}</aside><p>"),
    "unseen": "<title>Tab</title><style>p{}</style><script>w('</p><p>no')</script><!-- <p>no -->"
    f'{BODY}<p hidden>no</p><div style="display: none">no</div><svg><text>no</text></svg>',
}


def extract_main_blocks(page):
    return LineBlockSettings().main_blocks(strip_markup(page))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_main_blocks(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
        )
        == BLOCKS
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n\t<b>b</b><i>c</i> ", ["a bc"]),
        ("&lt;p&gt; &amp;amp; &#x1F600; &eacute;", ["<p> &amp; 😀 é"]),
        ("<p>one<br>line<br> <br>next<hr>last", ["one line", "next", "last"]),
        ("1 < 2 & 3 > 2", ["1 < 2 & 3 > 2"]),
        ("</div></b>stray</p>tags", ["stray", "tags"]),
        (
            f"<nav>{LINKS}</nav><article>Hi</article><footer>{COMMENT_HTML}</footer>",
            ["Hi"],
        ),
        ("<article><header><h1>Top</h1></header><p>Text</article>", ["Top", "Text"]),
        (
            f"<article>Up{LINKS}Down</article>",
            ["Up", *["Another page of this site"] * 6, "Down"],
        ),
        (f"{LINKS}<footer>End</footer>", []),
        (f'{LINKS}<div class="cookie-notice">{COMMENT_HTML}</div>', []),
        (f'<div class="sidebar">{f"<p>{BLOCKS[1]}" * 3}</div>', [BLOCKS[1]] * 3),
        ("<div>up<noscript><p>no</p></noscript>down</div>", ["up", "down"]),
        ("<div>up<span class=ad>no<div>no</div></span>down</div>", ["up", "down"]),
        ('<pre>go() <span class="comment"># now</span></pre>', ["go() # now"]),
    ],
)
def test_blocks_are_decoded_and_trimmed(page, blocks):
    assert extract_main_blocks(page) == blocks


@given(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.integers(1, 4))
def test_span_ends_at_fully_empty_window(lengths, window):
    mask = "".join("x" if length else "." for length in lengths)
    expected = [
        match.span() for match in re.finditer(rf"x(\.{{0,{window - 1}}}x)*", mask)
    ]
    assert surges_and_dives(np.array(lengths), window) == expected


def generate_words(n):
    return " ".join(generate_text(n, n).split())


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_keeps_sections_and_headings_with_misleading_ids(wrapper):
    sections = (
        f'<section id="related-work"><h2>Others</h2><p>{generate_words(9)}</section>'
    )
    sections += f'<h2 id="social-history">Past</h2><p>{generate_words(5)}'
    page = f"<nav>{LINKS}</nav><{wrapper}>{BODY}{sections}</{wrapper}><div>All of it is ours.</div>"
    assert extract_main_blocks(page) == [
        *BLOCKS,
        "Others",
        generate_words(9),
        "Past",
        generate_words(5),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><p>{}</p>{}<p>{}</p></div>",
        "<div>{}</div><div>{}</div><div><div>{}</div></div>",
    ],
)
def test_keeps_table_and_shorter_trailing_text(layout):
    table = "<table>" + "<tr><td>1<td>2" * 40 + "</table>"
    page = f"<div>{LINKS}</div>{layout.format(generate_words(200), table, generate_words(60))}<div>Bye</div>"
    assert extract_main_blocks(page) == [
        generate_words(200),
        *"12" * 40,
        generate_words(60),
    ]


@pytest.mark.parametrize("sizes", [(300, 120), (40, 900, 30)])
def test_keeps_all_article_sections_regardless_of_length(sizes):
    sections = "".join(
        f"<div><h2>Part</h2><p>{generate_words(size)}</p></div>" for size in sizes
    )
    actual = extract_main_blocks(
        f"<div>We count visits.</div>{sections}<div>All of it is ours.</div>"
    )
    assert actual == [
        block for size in sizes for block in ("Part", generate_words(size))
    ]


def test_keeps_both_spans_of_equal_weight():
    assert (
        extract_main_blocks(f"<div>{BODY}</div><div>{LINKS}</div><div>{BODY}</div>")
        == BLOCKS * 2
    )


TAGS = [
    f"<{slash}{tag}>"
    for tag in (
        "p",
        "div",
        "a",
        "li",
        "td",
        "tr",
        "nav",
        "main",
        "article",
        "b class=ad",
        "br",
        "svg",
    )
    for slash in ("", "/")
]


@given(
    st.lists(
        st.sampled_from([*TAGS, "word ", *"<form> < <![ <!-- --> &# <div/>".split()])
    )
)
@settings(max_examples=500, deadline=None)
def test_malformed_html_yields_nonempty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks("".join(fragments))
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<p>same", "same"),
        ("<p>same", "same"),
        ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("text" + "<a b='" * 100_000, "text"),
        ("<div><b>" * 20_000 + "deep", "deep"),
        (BODY * 2000, "\n\n".join(BLOCKS * 2000)),
    ]
    pages = with_conflicting_columns(
        create_local_df(spark, cases, "html string, expected string"), "text"
    )
    assert [row.text for row in extract_main_text(pages).collect()] == [
        text for _, text in cases
    ]
    assert extract_main_text(pages.where("false")).collect() == []


def test_sample_page_text_matches_article_element(spark, medium_dir):
    rows_by_id = {row.page_id: row for row in page_texts(spark, medium_dir).collect()}
    for page in read_corpus_table(spark, medium_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        assert rows_by_id[page.page_id][1:] == (page.url, text, len(text))


def test_text_density_finds_articles_without_semantic_markup(
    spark, large_dir, monkeypatch
):
    pages = [
        page.html for page in read_corpus_table(spark, large_dir, "pages").collect()
    ]
    articles = [extract_main_blocks(page) for page in pages]
    stripped_pages = [
        re.sub(r"<(/?)(?:article|nav|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]

    def compute_match_rate():
        return np.mean(
            [
                extract_main_blocks(page) == article
                for page, article in zip(stripped_pages, articles)
            ]
        )

    assert compute_match_rate() >= 0.97
    monkeypatch.setattr(
        extraction, "surges_and_dives", lambda lengths, _: [(0, len(lengths))]
    )
    assert compute_match_rate() == 0
