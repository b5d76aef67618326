"""The main text of web pages made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfscope.llm import main_text

MENU = '<div class="menu"><a href="/">Home</a> <a href="/b">Books</a></div>'
STORY = "<p>A first paragraph that tells the story at some length.</p><p>Short.</p><ul><li>one<li>two</ul>"
STORY_TEXT = "A first paragraph that tells the story at some length. Short. one two"

PAGES = {
    "nothing": (None, ""),
    "empty": ("", ""),
    "no text": ("<html><body><p> &nbsp; </p><script>var t = '</p>';</script></body>", ""),
    "no markup": ("fish &amp; chips", "fish & chips"),
    "menus only": (f"<body>{MENU}</body>", ""),
    "article": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>menu</nav><article><h1>Title</h1>{STORY}</article>"
        "<div>A text outside of the article, which is longer than the article is, but still outside.</div>"
        "<footer>&copy; us</footer>",
        f"Title {STORY_TEXT}",
    ),
    "plain elements": (
        f'<body class="has-sidebar"><div class="site-header"><h1>Site</h1></div>{MENU}<div id="content"><h2>Title</h2>'
        f'<div class="text">{STORY}</div></div><div id="sidebar"><p>Something else, told at great length, at great length.</p></div>'
        '<div class="user-comments"><p>I liked this story so much that I write a comment longer than the story itself is.</p></div>'
        '<div class="cookie-notice">We use cookies.</div><form><label>Name</label><input></form></body>',
        f"Title {STORY_TEXT}",
    ),
    "sections": (
        f"<body><main><section><h2>A</h2>{STORY}{STORY}</section><section><h2>B</h2><p>Brief.</p></section></main></body>",
        f"A {STORY_TEXT} {STORY_TEXT} B Brief.",
    ),
    "broken markup": (
        '<article><p><b>un<i>clo</b>sed<br>bold</span><p title="a > b">next\n\t line<table><tr><td>1<td>2</table><a href="x>y</a',
        "unclosed bold next line 1 2 y",
    ),
    "comments are articles": (f'<article>{STORY}</article><article class="comment"><p>Nice.</p></article>', STORY_TEXT),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert (main_text.Page(html).main_text() if html else "") == expected


def test_every_row_comes_back_with_its_text(spark):
    rows = [(i, html, "old") for i, (html, _) in enumerate(PAGES.values())] * 2
    found = main_text.with_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    texts = [text for _, text in PAGES.values()]
    assert sorted(r.page_id for r in found) == sorted(i for i, *_ in rows)
    assert all(r.text == texts[r.page_id] and r.n_chars == len(r.text) for r in found)


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert main_text.with_main_text(none).count() == 0


def test_deep_and_unclosed_pages_take_linear_time():
    for part in ("<b>", "<div><p>x", "<a '", "<!--", "</i>", "<li><ul>"):
        assert main_text.Page(part * 50_000).main_text() is not None


def test_tables_pages_lose_menus_and_adverts_only(spark, tiny_dir):
    pages = spark.read.parquet(f"{tiny_dir}/pages.parquet")
    article = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    plain = F.regexp_replace(F.regexp_replace(article, "</?(p|br|h1)>", " "), "</?b>", "")
    for entity, char in (("&quot;", '"'), ("&amp;", "&")):
        plain = F.replace(plain, F.lit(entity), F.lit(char))
    expected = F.trim(F.regexp_replace(plain, r"\s+", " "))
    rows = main_text.with_main_text(pages).select("text", expected.alias("expected")).collect()
    assert rows and all(r.text == r.expected for r in rows)
