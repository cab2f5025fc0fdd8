"""Main text of pages made up for the tests, other than those that the tree is trained on."""

from __future__ import annotations

import time

from shoplens.llm import html

PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="no-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href="/a">a</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy this.</div>
<article><header><h1>Title &amp; more</h1></header><p><b>First.<br><p>Caf&eacute; &lt;b&gt;
 two\tlines&nbsp;here <a href="x>y">link</a>ed.</p><p>Ok.</p><ul><li>One<li><a>Two</a></ul>
<div class="readerComments"><p>Great article, I read it with much joy and will be back soon.</p></div></article>
<aside>Popular now</aside><form><p>Write to us</p></form><div id="cookie-notice">We use cookies.</div><footer>&copy; us</footer></body></html>"""


def test_page():
    assert html.main_text(PAGE, html.train()) == "Title & more\nFirst.\nCafé <b> two lines here linked.\nOk.\nOne\nTwo"


def test_page_without_structure():
    words = "a plain page of some words that tell a long story about nothing much at all in the end"
    source = f"<div><a>Home</a> <a>News</a></div><p>{words}</p><p>{words} again</p><div><a>Next</a></div>"
    assert html.main_text(source, html.train()) == f"{words}\n{words} again"


def test_page_that_ends_with_its_text():
    tree = html.train()
    words = "the last words of this page tell how the long story came to its end"
    for text in (words, "Short text."):
        for menu in ("", "<nav><a>Home</a></nav>", "<div><a>Home</a> <a>News</a></div>"):
            assert html.main_text(f"<html><body>{menu}<article><p>{text}</p></article></body></html>", tree) == text
            assert html.main_text(f"<body>{menu}<p>{text}</p></body>", tree) == text
    assert html.main_text(f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{words}</p><p>The end.</p></article>", tree) == f"Title\n{words}\nThe end."
    assert html.main_text(f"<h1>The title</h1><article><p>{words}</p></article><div>All rights reserved by us</div>", tree) == f"The title\n{words}"
    assert html.main_text(f"<h1>Title</h1><p>Short.</p><p>{words}</p>", tree) == f"Title\nShort.\n{words}"


def test_wrappers_around_the_main_text():
    tree = html.train()
    words = "a plain page of some words that tell a long story about nothing much at all in the end"
    comments = f"<div class='comment-list'><p>{words}</p><p>{words}</p><p>{words}</p></div>"
    for start, end in (("<form id='form1'>", "</form>"), ("<div class='content has-sidebar'>", "</div>"), ("<div class='page sidebar-right'>", "</div>"), ("<form><div id='nav-page'>", "</div></form>")):
        for article in (f"<article><h1>Title</h1><p>{words}</p><p>Ok.</p></article>", f"<h1>Title</h1><p>{words}</p><p>Ok.</p>"):
            source = f"<body>{start}<nav><a>Home</a></nav>{article}{comments}<aside>Popular now</aside>{end}<footer>By us</footer></body>"
            assert html.main_text(source, tree) == f"Title\n{words}\nOk.", source
    assert html.main_text(f"<article><p>Short.</p></article>{comments}", tree) == "Short."
    assert html.main_text(f"<div class='cookie-notice'><p>{words}</p></div>", tree) == ""


def test_self_closed_icons():
    tree = html.train()
    for icon in ("<svg/>", "<svg class='icon' title=\"a > b\" />", "<math />", "<svg-icon name='x'></svg-icon>", "<svg><path d='M0'/><text>no</text></svg>"):
        source = f"<article><p>The first part.</p><p>{icon}The second part.</p><p>The third part.</p></article><footer><svg></svg>By us</footer>"
        assert html.main_text(source, tree) == "The first part.\nThe second part.\nThe third part.", icon


def test_names_that_say_nothing_about_the_text():
    tree = html.train()
    words = "a plain part of some words that tell a long story about nothing much at all"
    built = "".join(f"<div class='elementor-element elementor-widget elementor-widget-text-editor'><p>{words} {i}</p></div>" for i in range(3))
    for before, after in (("<article>", "</article>"), ("", "")):
        source = f"<nav><a>Home</a></nav>{before}<h1>Title</h1>{built}{after}<div class='widget'><p>Popular: {words}</p></div><footer>By us</footer>"
        assert html.main_text(source, tree) == "\n".join(["Title", *(f"{words} {i}" for i in range(3))])
    source = f"<article><h2 id='related-work'>Related work</h2><p>{words}</p><h2 id='search'>Search</h2><p data-role='share'>{words}</p><p class='advert'>Buy {words}</p><div class='comments'>I liked {words}</div></article>"
    assert html.main_text(source, tree) == f"Related work\n{words}\nSearch\n{words}"


def test_large_broken_pages_take_seconds():
    tree, start = html.train(), time.process_time()
    for part in ("a<b ", "<p", "<!", "<div>", "</table>", "<a title='", "<!-- ", "&", "<svg ", "<div></p>"):
        for end in ("", "<p>The end.</p>"):
            html.main_text("<article><p>x</p>" + part * (2_000_000 // len(part)) + end, tree)
    html.main_text("<div>" * 200_000 + "</table>" * 200_000, tree)
    assert time.process_time() - start < 120
    for hidden in ("<script>var a", "<!-- never closed", "<!-- a > b", "<style>p > a"):
        assert html.main_text(f"<article><p>Seen.</p>{hidden}", tree) == "Seen."


def test_training_pages_are_learned():
    tree = html.train()
    for page in html.LABELLED:
        kept = html.main_text("".join(f for f, _ in page), tree)
        assert kept == "\n".join(b[0] for f, main in page if main for b in html.blocks_of(f))


def test_odd_pages(spark):
    sources = [None, "", "<", "<p", "<script>never closed <p>x</p>", "</div></div>", "a < b & c", "<p>" * 5000, "<a title=\"x><p>y</p>"]
    pages = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sources)], "page_id long, html string, text string")
    rows = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert len(rows) == len(sources) and None not in rows.values()
    assert rows[0] == rows[1] == rows[4] == ""
    assert html.extract_text(pages.limit(0)).collect() == []
