"""Main text of made-up pages."""

from __future__ import annotations

import re

from meterwise.llm.pages import _belongs, extracted, main_text, training_rows
from meterwise.sources.tables import read_table

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="has-sidebar">
<header><h2>Site name</h2></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies on this site and you can read about it.</div>
<main><article class="post"><header><h1>Title &amp; more</h1></header><script>var t="</p><p>no";</script>
<p>First <b>bold</b>er   text&nbsp;with a <a href="x>y">link</a>.<br>Next &lt;line&gt; 3 < 4 é.<p>Short.
<div class='ad'>Buy this now, it is very good and cheap for you.</div><ul><li>Point one<li>Point two</ul>
<aside>Also on this site, something that is not about this.</aside></article>
<section id="comments"><article><p>Reader says this is a fine long comment about the text.</p></article></section></main>
<form><p>Sign up for more of this with your address</p></form><footer>&copy; Site</footer></body></html>"""


def test_article_without_what_stands_beside_it():
    assert main_text(PAGE).split("\n\n") == ["Title & more", "First bolder text with a link. Next <line> 3 < 4 é.", "Short.", "Point one", "Point two"]


def test_page_without_an_article_element():
    text = "This paragraph has a good number of words that are not links at all, so it reads like an article."
    page = f"<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><div>{text}</div><div>{text}</div><div><a>More</a></div><div><a>Top</a></div>"
    assert main_text(page) == f"{text}\n\n{text}"


def test_text_after_an_empty_drawing():
    text = "This paragraph has a good number of words that are not links at all, so it reads like an article."
    for drawing in ("<svg/>", '<svg class="icon" />', "<svg><title>No</title></svg>"):
        assert main_text(f"<article>{drawing}<p>{text}</p></article>") == text


def test_names_that_only_sound_like_something_else():
    text = "This paragraph has a good number of words that are not links at all, so it reads like an article."
    comments = f'<section id="comments"><article><p>{text} {text}</p></article></section>'
    for page in (
        f'<div class="layout with-sidebar"><article><p>{text}</p></article>{comments}</div>',
        f'<article class="post comments-open"><p>{text}</p></article>{comments}',
        f'<div class="sidebar"><article><p>{text}</p></article>{comments}</div>',
        f'<article><section class="related-work"><p>{text}</p></section><div class="related-posts"><p>{text}</p></div></article>',
        f'<article><section id="social-history"><p>{text}</p></section></article>',
    ):
        assert main_text(page) == text, page


def test_broken_pages_take_time_in_proportion():
    import time

    start = time.process_time()
    for part in ("a<b ", "<i>", "</i>", '<a href="', "<b><div></b>", "<div class=ad>", "<!-", "<p"):
        main_text("<div><b><div>" + "<i>" * 5000 + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 60


def test_tree_agrees_with_its_table():
    assert all(_belongs(row[:-1]) == bool(row[-1]) for row in training_rows())


def test_odd_pages(spark):
    odd = [None, "", "<", "<p", "plain words", '<a href="unclosed>x</a><p>y', "<!-- open", "<script>open", "</p></p></div>", "<b>" * 3000 + "x"]
    pages = spark.createDataFrame([(i, None, h, "clash") for i, h in enumerate(odd)], "page_id bigint, url string, html string, text string")
    found = {r.page_id: r for r in extracted(pages).collect()}
    assert len(found) == len(odd) and (found[0].text, found[0].n_chars) == ("", 0)
    assert extracted(pages.limit(0)).collect() == []


def test_every_article_of_the_pages_table(spark, small_dir):
    """The table's pages hold one article element each; its tags are all that is taken out."""
    import html

    for r in read_table(spark, small_dir, "pages").collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        words = html.unescape(re.sub(r"<[a-z/][^>]*>", " ", article)).split()
        assert main_text(r.html).split() == words
