"""Main-text extraction: pages with known text that were not trained on, and broken markup."""

from __future__ import annotations

import re

import pytest

from adtally.llm.html_blocks import blocks
from adtally.llm.html_text import extract_text, main_text, trained_model
from adtally.llm.labelled_pages import labelled_page


@pytest.fixture(scope="module")
def model():
    return trained_model()


def test_unseen_pages(model):
    right = total = 0
    for seed in range(10_000, 10_300):
        html, text = labelled_page(seed)
        got = main_text(html, model).split("\n")
        right += 2 * len(set(got) & set(text))
        total += len(set(got)) + len(set(text))
    assert right / total > 0.97


def test_article_with_everything_around_it(model):
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
    <body><header><a href="/">Site</a></header><nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <div class="cookie-notice">We use cookies to make this site work. Accept them.</div><!-- no -->
    <article><h1>Rain &amp; wind</h1><p>It <b>rained</b>   all&nbsp;day,<br>and the river rose above the old bridge.
    <p>Nobody was hurt when the water reached the mill &#8212; it had been empty for years.</article>
    <section class="comments"><div class="comment"><p>Great article, thank you for writing it down.</p></div></section>
    <form><label>Name</label><input><button>Send</button></form><footer>&copy; 2024 Site. All rights reserved.</footer>"""
    assert main_text(html, model) == (
        "Rain & wind\nIt rained all day, and the river rose above the old bridge.\n"
        "Nobody was hurt when the water reached the mill — it had been empty for years.")


def test_broken_markup():
    assert [b.text for b in blocks("a<b>b</p> c<div>d<li>e<li>f</ul> 1 < 2 <!-- g")] == ["ab", "c", "d", "e", "f", "1 < 2"]
    assert blocks(None) == blocks("") == blocks("<script>x") == []
    assert len(blocks("<div>" * 5000 + "x" * 100_000)) == 1


def test_odd_rows(spark, model):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (2, "u", "<p>"), (None, "u", "\0<a")],
                                  "page_id long, url string, html string")
    assert {(r.text, r.n_chars) for r in extract_text(pages, model).collect()} <= {("", 0), ("\0<a", 3), ("\0", 1)}
    assert extract_text(pages.limit(0), model).count() == 0


@pytest.mark.parametrize("before", [
    "<svg-icon></svg-icon>", "<svg-icon name='x'/>", "<select-box>", "<template-view></template-view>", "<svg/>",
    "<svg viewBox='0 0 1 1' />", "<svg class=\"a>b\"/>", "<svg><path d='M0'/><title>no</title></svg>",
    "<svg><svg/><text>no</text></svg>", "<script src=x />no</script>",
    "<svg data-x=a/>no</svg>"])
def test_text_behind_icons_and_custom_elements(before):
    page = f"<body>{before}<article><p>Rain fell all day.</p></article><svg></svg><p>It stopped.</p></body>"
    assert [b.text for b in blocks(page)] == ["Rain fell all day.", "It stopped."]


@pytest.mark.parametrize("page, texts", [
    ('<a href="x"">link text</a><p class="y">Para one</p><p class="z">Para two</p>', ["link text", "Para one", "Para two"]),
    ("<p title=it's>Rain fell</p><p>it's late</p>", ["Rain fell", "it's late"]),
    ("<!--><p>one</p><!---><p>two</p><!-- > no --><p>three</p><!--no--!>four", ["one", "two", "three", "four"]),
    ('<p title="a > b">one</p><p data-x=a="b>two</p>', ["one", "two"]),
    ("<script data-x=it's>no</script><p>it's one</p>", ["it's one"]),
])
def test_stray_quotes_and_short_comments(page, texts):
    assert [b.text for b in blocks(page)] == texts


def test_a_stray_quote_in_any_tag_loses_no_text():
    page = labelled_page(10_001)[0]
    want = [b.text for b in blocks(page)]
    ends = [m.end() - 1 for m in re.finditer(r"<[a-z][^<>]*>", page) if page[m.end() - 2] != "/"]
    assert len(ends) > 20
    for quote in "\"'":
        for end in ends:
            assert [b.text for b in blocks(f"{page[:end]} {quote}{page[end:]}")] == want
