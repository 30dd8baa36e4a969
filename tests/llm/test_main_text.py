"""The article of made-up pages, with and without elements that name it."""

from __future__ import annotations

import time

import pytest

from skywx.llm.main_text import extract_main_text, main_text

PARAGRAPH = "A paragraph with a good number of words &amp; signs in it."
PAGES = {
    "article element": (
        f"<html><head><title>T</title></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>Head</h1><p>{PARAGRAPH}"
        "<p>Yes.</article><section id=comments><p>A reader's long comment on the whole article above.</p></section><footer>End</footer>",
        "Head\nA paragraph with a good number of words & signs in it.\nYes.",
    ),
    "no article element": (
        f"<body><header><h1>Site</h1></header><div><h2>Head</h2><p>{PARAGRAPH}</p><aside>See also</aside><p>Last<br>line\n here</p>"
        "<form><p>Your mail</p></form></div><div class='cookie-notice'>We use cookies and many more words than that</div></body>",
        "Head\nA paragraph with a good number of words & signs in it.\nLast line here",
    ),
    "markup inside scripts and attributes": (
        "<article><script>if (a</b) document.write('<p>no</p>')</script><p title='a > b'>x<!-- <p>no</p> --> y &lt;b&gt; &#233;&nbsp;z</p></article>",
        "x y <b> é z",
    ),
    "whole page in a form": (
        f"<body><form id=page method=post><input type=hidden name=state value=1><nav><a>Menu</a></nav><div><h1>Head</h1><p>{PARAGRAPH}</p>"
        "<p>Last.</p></div><footer>End</footer></form></body>",
        "Head\nA paragraph with a good number of words & signs in it.\nLast.",
    ),
    "article in a form beside longer text": (
        f"<body><form><article><p>{PARAGRAPH}</p></article></form><div class=comments>{PARAGRAPH * 3}</div><p><a>{PARAGRAPH}</a></p></body>",
        "A paragraph with a good number of words & signs in it.",
    ),
    "only a form to fill in": ("<form><p>Your name <input name=a></p><p>Your mail <input type=email></p></form>", ""),
    "plain text": ("just  text\nhere", "just text here"),
    "stray quotes": ("<body><p title=Bob's>one</p><div class=\"x\"\">two</div><p id='a' \">it's three</p></body>", "one\ntwo\nit's three"),
    "nothing": ("<nav><a>Menu</a></nav>", ""),
    "unclosed": ("<div><p>one<p>two<script>never closed", "one\ntwo"),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


def test_every_row_stays(spark):
    rows = [(1, None, "old"), (2, "", "old"), (2, "", "old"), (3, "<p>" + "word " * 100_000, "old")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, main_text string")).collect()
    assert sorted(len(row.main_text) for row in found) == [0, 0, 0, 499_999]


def test_unclosed_tags_take_linear_time():
    begun = time.perf_counter()
    for piece in ("<a ", "</ ", "<a b=", "<a b='", "<script ", "<!-- ", "<p x=\"'", "<![ "):
        assert main_text("<p>text</p>" + piece * 100_000) == "text"
    assert time.perf_counter() - begun < 20
