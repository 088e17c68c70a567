"""Tests for main-text extraction. All pages, including comments and notices, are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import extraction, queries
from starcast.llm.extraction import (
    extract_text,
    gaussian_smooth,
    extract_main_text,
    two_means_threshold,
)
from tests.llm.support import create_df, generate_text, with_conflicting_columns
from tests.support import read_table

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BLOCKS = [
    "A headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 50),
    generate_text(3, 90),
    "The end.",
]
HEADLINE_HTML = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
BODY_HTML = "".join(PARAGRAPHS)
LINKS_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section {i}</a></li>" for i in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{i}</b><p>{generate_text(10 + i, 150)}</p></div>" for i in range(4)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{LINKS_HTML}</header><main><article><header>{HEADLINE_HTML}"
    f"<p>By a writer</p></header>{BODY_HTML}<footer>Filed away</footer></article>"
    f"<section id='comments'>{COMMENTS_HTML}</section></main><aside>{generate_text(4)}</aside>",
    "named": f"<div class='cookieNotice'>{generate_text(5, 40)}</div><div class='page has-sidebar'>"
    f"<div class='post'>{HEADLINE_HTML}{PARAGRAPHS[0]}<div class='ad-slot'>{generate_text(6, 30)}</div>"
    f"{''.join(PARAGRAPHS[1:])}</div><div id='sidebar'>{generate_text(7)}</div></div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><span>Welcome</span> <span>back</span></div>"
    f"<div>{HEADLINE_HTML}{BODY_HTML}</div><div><h3>More</h3>{LINKS_HTML}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{HEADLINE_HTML}{BODY_HTML}<td><b>Offer</b><br>Buy now</table>",
    "flat": f"{LINKS_HTML}{HEADLINE_HTML}{BODY_HTML}{LINKS_HTML}<div><i>Made</i> <i>here</i></div>",
    "headline apart": f"{LINKS_HTML}<div>{HEADLINE_HTML}</div><div class='text'>{BODY_HTML}</div>{LINKS_HTML}",
    "split": f"<div class='text'>{HEADLINE_HTML}{''.join(PARAGRAPHS[:3])}</div>{LINKS_HTML}"
    f"<div class='text'>{''.join(PARAGRAPHS[3:])}</div>",
    "inside a form": f"<form><nav>{LINKS_HTML}</nav><div>{HEADLINE_HTML}{BODY_HTML}</div></form>",
    "line breaks": f"{LINKS_HTML}<div>{'<br>'.join(BLOCKS)}</div><form><p>{generate_text(8)}</p></form>",
}
# These layouts have no semantic tags or class hints, so extraction relies on the ratios alone.
TEASERS_HTML = (
    "".join(f"{LINKS_HTML}<p>{generate_text(20 + i, 30)}</p>" for i in range(3))
    + LINKS_HTML
)
FACTS_HTML = "".join(f"<p><b>Desk</b> <i>{i}</i></p>" for i in range(12))
BARE_LAYOUTS = {
    "teasers among links": f"<div>{HEADLINE_HTML}{BODY_HTML}{TEASERS_HTML}</div>",
    "facts beside the text": f"<div>{HEADLINE_HTML}{BODY_HTML}</div><div>{FACTS_HTML}</div>",
    "siblings": f"{LINKS_HTML}<div>{HEADLINE_HTML}{PARAGRAPHS[0]}</div><div>{''.join(PARAGRAPHS[1:3])}</div>"
    f"<div>{''.join(PARAGRAPHS[3:])}</div>{LINKS_HTML}",
    "a box per block": f"{LINKS_HTML}{HEADLINE_HTML}<div>{'</div><div>'.join(PARAGRAPHS)}</div>{TEASERS_HTML}",
    "comments": f"<div>{generate_text(9, 40)}</div>{LINKS_HTML}<div>{HEADLINE_HTML}{BODY_HTML}</div>{COMMENTS_HTML}",
    "legal line": f"{LINKS_HTML}<div>{HEADLINE_HTML}{BODY_HTML}</div><div>{generate_text(9, 25)}</div>",
}
LAYOUTS |= BARE_LAYOUTS | {
    "unlike parts": f"{LINKS_HTML}<div class='a'>{HEADLINE_HTML}{PARAGRAPHS[0]}</div>{LINKS_HTML}"
    f"<div class='b'>{''.join(PARAGRAPHS[1:])}</div><div class='c'><h3>Us</h3><p>{generate_text(9, 30)}",
    "header of a post": f"{LINKS_HTML}<div><div class='post-header'>{HEADLINE_HTML}<div>By a writer</div>"
    f"{PARAGRAPHS[0]}</div><div class='text'>{''.join(PARAGRAPHS[1:])}</div></div>{LINKS_HTML}",
}
# Article content that resembles boilerplate, mapped to the lines it should produce.
LEAD_TEXT = generate_text(30, 25)
EXPECTED_LINES_BY_SNIPPET = {
    f"<section id='related-work'><h2>Before</h2><p>{LEAD_TEXT}</p></section>": [
        "Before",
        LEAD_TEXT,
    ],
    "<section id='social-impact'><p>None so far.</p></section>": ["None so far."],
    f"<div id='market-share'><h2>Share</h2><p>{LEAD_TEXT}</p></div>": [
        "Share",
        LEAD_TEXT,
    ],
    f"<section class='comment-on-results'><p>{LEAD_TEXT}</p></section>": [LEAD_TEXT],
    f"<div class='history-of-the-banner'><h2>Flags</h2><p>{LEAD_TEXT}</p></div>": [
        "Flags",
        LEAD_TEXT,
    ],
    "<pre><code><span class='token comment'># sum</span><br>a + b</code></pre>": [
        "# sum",
        "a + b",
    ],
    "<ul><li>It rose to <span class='share-price'>12 USD</span> today</ul>": [
        "It rose to 12 USD today"
    ],
    "<ul><li>Plain<li><a href='/source'>The source</a></ul>": ["Plain", "The source"],
    "<table><tr><td>1<td>2<tr><td>3<td>4</table>": ["1", "2", "3", "4"],
}


def extract_lines(body):
    head = "<head><title>Tab</title><style>p{}</style><script>w('<p>no</p>')</script></head>"
    return extract_main_text(f"<html>{head}<body>{body}</body></html>").split("\n")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_lines(LAYOUTS[layout]) == BLOCKS


@pytest.mark.parametrize(
    ("step", "stand_in", "layout"),
    [
        ("gaussian_smooth", lambda values, sigma: values, "teasers among links"),
        ("two_means_threshold", lambda values: 0.0, "teasers among links"),
        ("two_means_threshold", lambda values: 0.0, "facts beside the text"),
    ],
)
def test_boilerplate_removal_requires_smoothing_and_threshold(
    monkeypatch, step, stand_in, layout
):
    monkeypatch.setattr(extraction, step, stand_in)
    assert set(extract_lines(BARE_LAYOUTS[layout])) > set(BLOCKS)


def test_threshold_adapts_to_short_lines():
    short_lines = [generate_text(i, 4) for i in range(12)]
    assert (
        extract_lines(
            f"{LINKS_HTML}<div><p>{'</p><p>'.join(short_lines)}</p></div>{LINKS_HTML}"
        )
        == short_lines
    )


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    "insert", EXPECTED_LINES_BY_SNIPPET, ids=range(len(EXPECTED_LINES_BY_SNIPPET))
)
def test_keeps_article_blocks_that_resemble_boilerplate(wrapper, insert):
    for position in (1, len(PARAGRAPHS)):
        body = "".join([*PARAGRAPHS[:position], insert, *PARAGRAPHS[position:]])
        lines = extract_lines(
            f"<nav>{LINKS_HTML}</nav><{wrapper}>{HEADLINE_HTML}{body}</{wrapper}><div>Bye</div>"
        )
        assert lines == [
            *BLOCKS[: position + 1],
            *EXPECTED_LINES_BY_SNIPPET[insert],
            *BLOCKS[position + 1 :],
        ]


@pytest.mark.parametrize(
    "name", ["ad-on-top", "ad-leaderboard", "comments-and-replies"]
)
def test_drops_ads_and_comments_inside_article(name):
    snippet = f"<div class='{name}'><p>{LEAD_TEXT}</p></div>"
    body = "".join([PARAGRAPHS[0], snippet, *PARAGRAPHS[1:]])
    assert extract_lines(f"<article>{HEADLINE_HTML}{body}</article>") == BLOCKS


def test_keeps_header_lead_and_link_list_inside_article():
    header = f"<header>{HEADLINE_HTML}<h2>In brief</h2><p>By a writer</p><p>{LEAD_TEXT}</p></header>"
    lines = extract_lines(
        f"<header>{LINKS_HTML}</header><article>{header}{BODY_HTML}{LINKS_HTML}</article>{LINKS_HTML}"
    )
    assert lines == [
        BLOCKS[0],
        "In brief",
        LEAD_TEXT,
        *BLOCKS[1:],
        *(f"Section {i}" for i in range(8)),
    ]


def test_prefers_short_article_over_long_boilerplate():
    template = f"<div class='ad'>{generate_text(1, 500)}</div>{{}}<footer>{generate_text(2, 500)}</footer>"
    assert extract_lines(
        template.format("<article><h1>A</h1><p><b>A<br></article>")
    ) == ["A", "A"]
    assert extract_lines(template.format("<article></article>")) == [""]


def test_decodes_entities_and_keeps_words_intact_across_inline_tags():
    page = (
        "<p> Fish &amp;\n\t<b>ch</b>ips&#33;<!-- x --> &lt;p&gt;<span hidden>no</span>"
    )
    page += "<p>caf&eacute;<a hre"
    assert extract_main_text(page) == "Fish & chips! <p>\ncafé"


def test_smoothing_and_clustering():
    np.testing.assert_allclose(gaussian_smooth(np.full(2, 3.0), 2.0), [3, 3])
    impulse_response = gaussian_smooth(np.eye(21)[10], 1.0)
    assert impulse_response[9] / impulse_response[10] == pytest.approx(np.exp(-0.5))
    assert two_means_threshold(np.array([9.0, 0, 1, 2, 8, 0])) == 8


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <nav> <article> <li> <td> <svg> </svg> <a/href=x> <br/>"
            " </body> <![x <!-- <script> & &#9999999; < word".split()
        )
    )
)
def test_malformed_html_yields_trimmed_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert all(line and line == line.strip() for line in text.split("\n")) or text == ""


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "<p>deep</p>" + "</span>" * 20_000
    long_html = "<article>" + "<p>one more line</p>" * 30_000
    oversized_entity_html = f"<p>a &#{'9' * 5000}; b"
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "plain",
        "plain",
        nested_html,
        long_html,
        oversized_entity_html,
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [(None, None, page) for page in pages], PAGE_SCHEMA)
    )
    texts = [
        row.text
        for row in extract_text(pages_df.selectExpr("*", "1 AS text")).collect()
    ]
    long_text = "\n".join(["one more line"] * 30_000)
    assert texts == ["", "", "", "plain", "plain", "deep", long_text, "a � b"]
    assert extract_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_page_texts_query_returns_article_for_each_page(spark, larger_sample_dir):
    pages = read_table(larger_sample_dir, "pages").set_index("page_id")
    rows = queries.page_texts(spark, larger_sample_dir).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "<article>(.*)</article>", pages.html[row.page_id], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        assert row.text == "\n".join(filter(None, blocks))
        assert (row.url, row.n_chars) == (pages.url[row.page_id], len(row.text))
