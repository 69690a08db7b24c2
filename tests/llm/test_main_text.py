"""Tests for main text extraction from HTML. All pages, including malformed ones, are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelgrove.llm import queries
from reelgrove.llm.main_text import extract_main_text, main_text
from tests.helpers import read_records
from tests.llm.corpora import generate_text

BLOCKS = [
    " ".join(generate_text(seed, size).split())
    for seed, size in enumerate([5, 70, 2, 90, 3])
]
ARTICLE_START_HTML = f"<h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</p><p>{BLOCKS[2]}</p>"
ARTICLE_END_HTML = f"<p>{BLOCKS[3]}</p><p>{BLOCKS[4]}</p>"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(30))
    + "</ul>"
)
BOILERPLATE_HTML = f"<p>{generate_text(9, 400)}</p>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_START_HTML}<aside>{BOILERPLATE_HTML}"
        f"</aside>{ARTICLE_END_HTML}<footer>Tags</footer></article></main><footer>{BOILERPLATE_HTML}</footer>"
    ),
    "named parts": (
        f'<body class="has-sidebar"><div id="cookieNotice">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_START_HTML}'
        f'<div class="ad-slot"><div>Buy</div></div>{ARTICLE_END_HTML}</div><form>{BOILERPLATE_HTML}</form>'
        f'<section id="comments"><article>{BOILERPLATE_HTML}</article></section>'
    ),
    "bare": (
        f"<div>{MENU_HTML}</div><div><p>We use cookies.</p></div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div>"
        f"<div><h3>About</h3><p>{generate_text(8, 20)}</p></div><div><p>All rights reserved.</p></div>"
    ),
    "bare notices": f"<div>We use cookies.</div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div>Imprint</div>",
    "unnamed comments": f"<div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div>"
    + f"<div><b>Ann</b><p>{generate_text(7, 25)}</div>" * 9,
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_START_HTML}{ARTICLE_END_HTML}<td><p>Weather: fine</table>",
    "one div a block": f"<div>{MENU_HTML}</div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS),
    "line breaks": f"{MENU_HTML}<div>{'<br> <BR/>'.join(BLOCKS)}</div>{MENU_HTML}",
    "links inside": f"<article>{ARTICLE_START_HTML}{MENU_HTML}{ARTICLE_END_HTML}</article><div>{BOILERPLATE_HTML}</div>",
    "headline in a header": (
        f"<article><header><h1>{BLOCKS[0]}</h1><p>By nobody</p></header>"
        + "".join(f"<p>{block}" for block in BLOCKS[1:])
    ),
    "all in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><button>Send</button></form>",
    "frames named like furniture": (
        f'<header><h1>Site</h1></header><form><div class="content-sidebar-wrap"><article>{ARTICLE_START_HTML}'
        f'{ARTICLE_END_HTML}</article><div class="sidebar">{BOILERPLATE_HTML}</div>'
    ),
    "article named like furniture": (
        f'{MENU_HTML}<article class="post comments-open">{ARTICLE_START_HTML}{ARTICLE_END_HTML}</article><div>Imprint</div>'
    ),
    "comments with a headline": (
        f'<div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div class="comments"><h1>Replies</h1>{BOILERPLATE_HTML}</div>'
    ),
    "comments known by their title": (
        f"<div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div><div><h3>3 Comments</h3><div>{BOILERPLATE_HTML}</div></div>"
    ),
    "comments as articles": (
        f"<main><article>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</article><section><h2>Comments</h2><article>{BOILERPLATE_HTML}"
    ),
    "titled parts inside": (
        f"<article>{ARTICLE_START_HTML}<div><h4>Related stories</h4>{BOILERPLATE_HTML}</div>{ARTICLE_END_HTML}"
        f"<section><h2>Responses (12)</h2>{BOILERPLATE_HTML}</section></article>"
    ),
    "advert labels": f"<article><div><div>ADVERTISEMENT</div>{ARTICLE_START_HTML}<p>Sponsored</p>{ARTICLE_END_HTML}</div>",
    "frame under a furniture title": f"<div><h4>Advertisement</h4>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div>",
    "headline set apart": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_START_HTML.replace('</h1>', '</h1></div></div><div><div>')}{ARTICLE_END_HTML}"
    ),
    "site name set apart": f"<div><h1>Site</h1></div><div>{ARTICLE_START_HTML}{ARTICLE_END_HTML}</div>",
}


def test_query_extracts_article_blocks(spark, supplied_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    pages = read_records(supplied_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in pages
    ]
    actual = sorted(map(tuple, queries.page_main_texts(spark, supplied_dir).collect()))
    assert actual == [(*page, len(page[-1])) for page in expected]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_across_layouts(layout):
    assert main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)
    assert main_text(LAYOUTS[layout].replace("><", ">\n\n  <")) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a &amp;lt; b&nbsp;\n&#x1F600;&#233; </p>", "a &lt; b 😀é"),
        ("<p>un<b>broken</b> <a href=x>link</a> in<br>text", "unbroken link in text"),
        ('<p title="a > b">1 < 2</p><!-- <p>no</p> -->', "1 < 2"),
        ("<title>no</title><script>'</p><p>no'</SCRIPT><style>p{}</style>yes", "yes"),
        ('<p hidden>no<p style="display: none">no<p>yes</div></span>', "yes"),
        ("<p>yes<script>never closed", "yes"),
        ("<div><p>one</div><div><p>two</div><div><p>no</div>", "one\n\ntwo"),
        ("<nav>only a menu</nav>", ""),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ('<h2 id="side-effects">Side effects</h2><p>None', "Side effects\n\nNone"),
        (
            '<pre>x = 1 <span class="comment"># one</span></pre><p class=ad>no',
            "x = 1 # one",
        ),
        ("<form><h1>Sign in</h1><p>Your name</form>", ""),
        (f"<div hidden><h1>Offer</h1>{BOILERPLATE_HTML}</div>", ""),
        (
            '<article class="share-enabled"><h1>Brief</h1><p>One line',
            "Brief\n\nOne line",
        ),
        (
            "<article><section><h2>Comments</h2><p>Start with #",
            "Comments\n\nStart with #",
        ),
        (f"<div><h1>Site</h1></div>{MENU_HTML}<div><p>{BLOCKS[1]}</div>", BLOCKS[1]),
        ("<div><h1>Advertisement</h1><li>Sponsored", "Advertisement\n\nSponsored"),
    ],
    ids=range(17),
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    "scrap", ["<div>", "</b>", "<", '<a b="', "<!--", "<script>", "<a b='c' "]
)
def test_large_malformed_pages_parse_in_linear_time(scrap):
    assert main_text("<p>kept</p>" + scrap * 100_000).startswith("kept")


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' &;x", "p", "article", "nav", "br", "!--", "li"])
    )
)
def test_blocks_are_non_empty_and_whitespace_normalized(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_handles_edge_case_tables(awkward):
    pages = awkward.docs.withColumn("html", awkward.docs.text)
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns
    expected = [
        (doc_id, " ".join((text or "").split())) for doc_id, text, _ in awkward.rows
    ]
    assert Counter((row.doc_id, row.text) for row in extracted.collect()) == Counter(
        expected
    )
