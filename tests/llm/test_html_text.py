"""Main text of made-up pages, odd markup included."""

import time

import pytest

from flowlens.llm.html_text import extract_text, main_text

LONG = "A long paragraph of the article, with commas, clauses, and enough words to tell it from the frame around it. " * 3
LONG = LONG.strip()
FRAME = '<nav><a href="/">Home</a></nav>{}<footer>All rights reserved</footer>'


def _page(body):
    return f"<html><head><title>t</title></head><body>{FRAME.format(body)}</body></html>"


CASES = {
    "sections without an article element": (
        f"<div><section><p>{LONG}</p><p>{LONG}</p></section><section><p>A short end.</p></section></div>", [LONG, LONG, "A short end."]),
    "plain containers built alike": (f'<div id="a"><div class="t"><p>{LONG}</p></div><div class="t"><p>End.</p></div></div>', [LONG, "End."]),
    "a name that misleads": (f'<div class="legal-news"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><p>Tiny.</p>', [LONG, LONG, LONG, "Tiny."]),
    "a notice beside the text": (f'<div class="cookie-notice"><p>We use cookies, as others do.</p></div><div><p>{LONG}</p><p>{LONG}</p></div>', [LONG, LONG]),
    "two articles": (f"<main><article><p>{LONG}</p></article><article><p>A short one.</p></article></main>", [LONG, "A short one."]),
    "formulas and sources of quotations": (
        f"<article><p>{LONG}</p><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p><blockquote><p>Be.</p><footer>A. Writer</footer></blockquote>"
        "<footer>Filed under news</footer></article>", [LONG, "So x=2.", "Be.", "A. Writer"]),
    "headers in an article": (
        f'<article><header class="entry-header"><h1>Title</h1></header><p>{LONG}</p><h2 class="section-header">Part</h2>'
        f'<section class="related-work"><p>{LONG}</p></section></article>', ["Title", LONG, "Part", LONG]),
    "an apostrophe in a value without quotes": (f"<article><p title=it's>{LONG}</p><p title='a>b'>It's here.</p></article>", [LONG, "It's here."]),
    "reader comments": (f'<article><p>{LONG}</p></article><section id="comments"><p>{LONG} No!</p><p>{LONG} Yes!</p></section>', [LONG]),
    "references, white space and line breaks": ("<article><p>a &lt;b&gt;\n\t&amp;&nbsp;c<br>d</p><ul><li>one<li>two</ul></article>", ["a <b> & c d", "one", "two"]),
    "scripts, hidden parts and forms": (
        f'<article><script>var a = "<p>no</p>";</script><p hidden>no</p><p style="display: none">no</p><p>{LONG}</p><form><p>no</p></form></article>', [LONG]),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    body, want = CASES[name]
    assert main_text(_page(body)).split("\n") == want


def test_text_after_a_broken_tag_stays():
    assert main_text("<p>one</p><p>1 < 2 <3</p><b") == "one\n1 < 2 <3\n<b"
    assert main_text(f'<article><p>{LONG}</p><a href="x>more</a><p>end</p></article>').startswith(LONG)


@pytest.mark.parametrize("piece", ["<div>", "<a <b ", "<p><b>x", "<div><p>a</div>", "<td><p>x", "</i><i><b>", "<!-- ", "<a b='", "x < ", "<script>", "<li>x"])
def test_time_grows_with_length(piece):
    def seconds(size):
        page, begin = piece * (size // len(piece)), time.process_time()
        main_text(page)
        return time.process_time() - begin

    seconds(1000)
    assert seconds(800_000) < 10 * max(seconds(200_000), 0.02)  # 16 times if it grew with the square


def test_odd_rows(spark):
    rows = [(1, "u", None, "x"), (1, None, "", "x"), (None, "v", _page(f"<article><p>{LONG}</p></article>"), "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {tuple(r) for r in extract_text(frame).collect()} == {(1, "u", ""), (1, None, ""), (None, "v", LONG)}
    assert extract_text(frame.limit(0)).collect() == []
