"""Main texts of made-up pages with different ways of marking up the parts around an article."""

from __future__ import annotations

import pytest

from hearthscope.llm.html_text import extract_main_text, main_text, main_text_report

TITLE = "Harbour reopens"
FIRST = "The harbour opened again on Monday, after three years of work."
SECOND = 'Ships & ferries now dock at the new pier; "it is a relief", said the pilot.'
MARKUP = (f"<h1>{TITLE}</h1><p>The harbour <a href=/h>opened</a> again on\n <b>Monday,</b> after three&#32;years of work.<br>"
          f"<p>Ships &amp; ferries now dock at the new pier; &quot;it is a relief&quot;, said the pilot.</p>")
EXPECTED = "\n".join([TITLE, FIRST, SECOND])
LINKS = "<ul><li><a href=/a>Home</a></li><li><a href=/b>World news</a></li><li><a href=/c>Sport</a></li></ul>"


@pytest.mark.parametrize("page", [
    f"<nav>{LINKS}</nav><article>{MARKUP}</article><footer>&copy; Harbour News, all rights reserved.</footer>",
    f"<div class='top-nav'>{LINKS}</div><main>{MARKUP}<section class='comments'><p>First! What a story, really.</p></section></main>",
    f"<header><h2>Harbour News. Every day.</h2></header><article>{MARKUP}<form><p>Stay informed, every day.</p><input></form></article>",
    f"<article>{MARKUP}<div class=ad>Buy now. Only today!</div></article><aside><p>Also read: ferry prices, explained.</p></aside>",
    f"<div role=dialog>We use cookies, as all do.</div><div class='page has-sidebar'><article>{MARKUP}</article></div>",
    f"<form action=/page><article>{MARKUP}</article></form><!-- </article> <p>no</p> --><script>var t = '<p>no</p>';</script>",
    f"<article><style>p > a {{}}</style>{MARKUP}<div id=relatedStories>{LINKS}</div></article>",
    f"<article><header>{MARKUP}</header>{LINKS}</article><script>never closed <p>no</p>",
])
def test_marked_articles(page):
    assert main_text(f"<!DOCTYPE html><html><head><title>{TITLE} | News</title></head><body>{page}") == EXPECTED


def test_ratios_find_unmarked_articles():
    long = "<p>" + "Long paragraphs, with commas and full stops, make up the story. " * 4
    page = f"<div class=x1>{LINKS}</div><div class=x2><h2>Title</h2>{long}</p>{long}</p>{long}</p></div><div class=x3><span>Imprint</span></div>"
    text = main_text(page)
    assert text.startswith("Title\nLong") and text.count("\n") == 3 and text.count("the story.") == 12
    assert "Sport" not in text and "Imprint" not in text


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("<nav>Home</nav>", ""), ("<p>", ""), ("a < b, 3 > 2 & so on", "a < b, 3 > 2 & so on"),
    ("<article><p>one</div><p>two</article></article>", "one\ntwo"), ("<article><p a='>'>x &#x41;&nbsp;&nbsp;y</p>", "x A y"),
    ('<article><p title="never closed>text</p>', "text"), ("<ARTICLE><P>Shout</P></ARTICLE>", "Shout"),
    ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\nb\nc"), ("<article><p>w" + "o" * 100_000, "w" + "o" * 100_000),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_report_and_clashing_columns(spark):
    rows = [(1, "u", "<article>Grüße</article>", "old"), (1, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {tuple(r) for r in main_text_report(pages).collect()} == {(1, "u", "Grüße", 5), (1, None, "", 0)}
    assert extract_main_text(pages).columns == ["page_id", "url", "text"]
    assert main_text_report(pages.limit(0)).collect() == []
