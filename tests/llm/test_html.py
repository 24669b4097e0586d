"""Test main-content extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicklens.llm import jobs
from clicklens.llm.html_extraction import extract_article
from tests.support import sort_rows, collect_sorted_rows

FIRST_PARAGRAPH = "The harbour opened in spring, after years of work. Boats came, and the town grew quickly around it."
SECOND_PARAGRAPH = "By autumn, however, the sand had returned. Nobody, it seems, had asked the fishermen about the tides."
BODY_HTML = f"<h1>The harbour</h1><p>{FIRST_PARAGRAPH}</p><p>Really.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"The harbour\n\n{FIRST_PARAGRAPH}\n\nReally.\n\n{SECOND_PARAGRAPH}"
MENU_HTML = "<ul>" + '<li><a href="/x">News, sport and weather</a></li>' * 12 + "</ul>"
READER_COMMENT = (
    "I was there, and it was not like that at all. Who writes this, anyway?"
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</main><footer>{READER_COMMENT}",
    "named": f'<div id="cookieNotice"><p>{READER_COMMENT * 9}</div><div>{BODY_HTML}</div><div class="side-bar">{READER_COMMENT}</div>',
    "commented": f"<article>{BODY_HTML}<aside>{READER_COMMENT}</aside><div id=comments>"
    + f"<article><p>{READER_COMMENT}</article>" * 30,
    "unnamed": f"<div class=a>{MENU_HTML}</div><div class=b>{BODY_HTML}</div>"
    + f"<div class=c><b>Kim</b><p>{READER_COMMENT}</div>" * 4
    + "<div>(c) Us",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td><div class=z>All rights reserved.</div></table>",
    "plain": f"<div><p>We use cookies.</div><div>{BODY_HTML}</div><div>"
    + f"<div>Kim<p>{READER_COMMENT * 3}</div>" * 9,
    "cells": f"<table><tr><td><p>Sale, today.<td>{BODY_HTML}<tr><td>All rights reserved.</table>",
    "breaks": f"<table><tr><td>Sale, today.<td><b>The harbour</b><br><br>{FIRST_PARAGRAPH}<br> <br>Really.<br/><br/>{SECOND_PARAGRAPH}",
    "sections": f"<div><h1>The harbour</h1><div class=s><p>{FIRST_PARAGRAPH}<p>Really.</div><div class=ad>{READER_COMMENT}</div>"
    + f"<div class=s><p>{SECOND_PARAGRAPH}</div></div><div class=s><p>{READER_COMMENT}",
    "followed": f"<main><article>{BODY_HTML}</article><section><h3>Replies</h3><div>Kim<p>{READER_COMMENT}</div></section></main>",
    "blog": f"<div class=post-header><h1>The harbour</h1></div><div class=post><p>{FIRST_PARAGRAPH}<p>Really.<p>{SECOND_PARAGRAPH}</div>",
    "wrapped": f'<form><div class="with-sidebar"><div>{BODY_HTML}</div><form><label>Mail</label>Join, now!</form></div>',
    "titled": f"<article><header><h1>The harbour</h1></header><div class=a><p>{FIRST_PARAGRAPH}<p class=b>Really.<p>{SECOND_PARAGRAPH}",
    "interrupted": f"<article>{BODY_HTML}<div class=q>Buy now</div>{MENU_HTML}<p hidden>{READER_COMMENT}</p><button>Share it</button>",
    "scripted": f"<title>T</title><script>a = '<p>{READER_COMMENT}'</script><style>p{{}}</style><!-- <p>Hi -->{BODY_HTML}<a href='",
}
MARKUP_FRAGMENTS = "< > </ / = \" ' <!-- & x <p> </p> <li> <td> <ul> </ul> <h1> <svg> </svg> <script> <nav>".split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article(LAYOUTS[layout]) == ARTICLE_TEXT


def test_preserves_lists_quotes_and_tables_in_article():
    extra_html = "<h2>Costs</h2><ul><li>Sand<li>Stone</ul><blockquote><p>Oh</blockquote><table><tr><td>1<td>2</table>"
    expected_blocks = [ARTICLE_TEXT, "Costs", "Sand", "Stone", "Oh", "1", "2", "x y"]
    assert extract_article(
        f"<nav>{MENU_HTML}</nav><div>{BODY_HTML}{extra_html}<pre>x\n y</pre></div>"
    ) == "\n\n".join(expected_blocks)


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a &amp;lt; b&#x21; &eacute;&nbsp;\n <b>bo</b>ld<br>1 < 2",
            "a &lt; b! é bold 1 < 2",
        ),
        (
            '<P title="a>b">Read <a href=x>this</a> and <i style="display: none">not</i>more.',
            "Read this and more.",
        ),
        (
            f'<div class="ad">{READER_COMMENT}</div><article><p>Hi</p></article><footer>{READER_COMMENT}',
            "Hi",
        ),
        (
            f"<nav>{MENU_HTML}</nav><article></article><footer>{READER_COMMENT}</footer>",
            "",
        ),
        ("<div>" * 30_000 + "deep" + "</span></p>" * 30_000, "deep"),
        ("&#" + "9" * 5_000 + ";", "�"),
    ],
    ids="references inline tiny fringe_only deep huge_reference".split(),
)
def test_handles_markup_edge_cases(page, text):
    assert extract_article(page) == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_returns_trimmed_text_for_arbitrary_markup(fragments):
    text = extract_article("".join(fragments))
    assert text == text.strip()


def test_extracts_articles_from_pages_table(spark, corpus):
    def extract_expected_text(page: str | None) -> str:
        article_html = (
            (page or "").split("<article>")[-1].split("</article>")[0].split("<nav>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in article_html.split("<p>")
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (page_id, url, extract_expected_text(page))
        for page_id, url, page in corpus.rows("pages", "page_id", "url", "html")
    ]
    assert collect_sorted_rows(
        jobs.extract_articles(spark, corpus.folder)
    ) == sort_rows((*row, len(row[2])) for row in expected)
