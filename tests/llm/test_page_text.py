"""The main text of made-up pages in several layouts."""

from __future__ import annotations

import pytest

from paysight.llm.page_text import extract, main_text

ARTICLE = "<h1>The &eacute;vent</h1><p>It was long, and it was said <b>to be</b>\n\t good.<p>Short<ul><li>one<li><a>two</a></ul><p>More was said,<br>in the end; much more."
LINES = "The évent\nIt was long, and it was said to be good.\nShort\none\ntwo\nMore was said, in the end; much more."
REMARKS = "<h3>Comments</h3><p>I think, that, this, is, wrong. A very, very long remark, with more text than all of the article, and more."
MENU = "<ul><li><a href=/>Home page</a><li><a href=/n>All the news</a></ul>"

LAYOUTS = {
    "article": f"<nav>{MENU}</nav><article>{ARTICLE}</article><footer>&copy; We, us, and them.</footer>",
    "header within": f"<header><p>The site, at last.</header><article><header>{ARTICLE.replace('<p>', '</header><p>', 1)}</article>",
    "comments within": f"<main><article>{ARTICLE}<section id=comments>{REMARKS}</section></article><aside>{REMARKS}</aside></main>",
    "named boxes": f"{MENU}<div class='box cookie-notice'>{REMARKS}</div><div class='content has-sidebar'>{ARTICLE}</div><div id=sidebar>{REMARKS}</div>",
    "forms and scripts": f"<div>{ARTICLE}<script>var t = '</p>';</script></div><form>Name, mail, and more. <input></form><style>p {{}}</style><!-- <p>no -->",
    "hidden": f"<div>{ARTICLE}</div><div hidden>{REMARKS}</div><div style='display: none'>{REMARKS}</div>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_only_the_article_is_left(name):
    assert main_text(f"<!DOCTYPE html><html><head><title>No</title></head><body>{LAYOUTS[name]}</body></html>") == LINES


def test_broken_and_empty_pages(spark):
    pages = {1: None, 2: "", 3: "a < b &lt;p&gt; &amp", 4: "</div></p><p>x", 5: "<div>" * 3000 + "deep", 6: "<p>" + "long, " * 200_000, 7: "<nav>menu", 8: "<script>x"}
    rows = [(i, "u", html, "x", 1) for i, html in pages.items()] + [(None, None, "<p>é", "x", 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = {r["page_id"]: r["text"] for r in extract(df).collect()}
    assert found == {1: "", 2: "", 3: "a < b <p> &", 4: "x", 5: "deep", 6: ("long, " * 200_000).strip(), 7: "", 8: "", None: "é"}
    assert extract(df.limit(0)).count() == 0
