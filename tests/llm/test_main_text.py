import re
from html import unescape

import numpy as np
import pytest

from strata.llm.dom import Page
from strata.llm.main_text import decode, extract_main_text, learn_main_text

#: A made-up page with everything that isn't main text.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header class="masthead"><a href="/">Daily Paper</a> news and more</header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">World</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<div class="wrapper"><article><h1>Bridge &amp; river</h1><p>The old <b>br</b>idge was closed,
  because the river rose.<p>It opens again &lt;soon&gt;.<div class="ad">Buy cheap boats now</div>
<p>Trains go on.</article>
<aside class="sidebar"><h3>Popular</h3><p>Ten best boats of the year, a long list.</p></aside></div>
<section class="comments"><h3>Comments</h3><p>I walked there every day, and I will miss it.</p>
<p>So will I, it was a fine old bridge.</p></section>
<form>Mail <input name="m"></form><script>var t = "</p>";</script>
<footer>&copy; Daily Paper</footer></body></html>"""


@pytest.fixture(scope="module")
def trees(spark, sf001):
    return learn_main_text(spark.read.parquet(f"{sf001}/pages.parquet"))


def test_article_alone_is_kept(spark, trees):
    rows = [(1, PAGE, "x"), (2, None, "y"), (3, "", None), (4, "<p>" * 20_000 + "deep", None),
            (5, "<" * 50_000, None), (6, "<article><p>" + "long text, " * 100_000, "z")]
    frame = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r for r in extract_main_text(frame, trees).collect()}
    assert got[1].text == ("Bridge & river The old bridge was closed, because the river rose. "
                           "It opens again <soon>. Trains go on.")
    assert (got[2].text, got[3].text, got[3].n_chars) == ("", "", 0)
    assert got[6].n_chars == len("long text, ") * 100_000 - 1
    assert extract_main_text(frame.limit(0), trees).count() == 0


#: Made-up paragraphs, and plain pages that hold them.
WORDS = ["The old bridge was closed on Monday, because the river rose by two metres in one night.",
         "Engineers will look at the pillars this week, and trains take the way over the hills.",
         "The town hopes to open it again before winter, when the ferry stops, said the mayor."]
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">World</a></li></ul>'
PLAIN = ["<html><body><div><div>{0}</div><div>{1}</div><div>{2}</div></div></body></html>",
         "<html><body><p>{0}</p><p>{1}</p><p>{2}</p></body></html>",
         "<body>{0}<br><br>{1}<br><br>{2}</body>",
         "<body><nav>" + MENU + "</nav><div><p>{0}</p><p>{1}</p><p>{2}</p></div>"
         "<footer>Daily Paper</footer></body>",
         '<body><div class="x7">' + MENU + '</div><div class="z9"><p>{0}</p><p>{1}</p><p>{2}</p>'
         "</div></body>",
         '<article><p>{0}</p><p><a href="/c">{1}</a></p><p>{2}</p></article>']


def test_plain_pages_and_linked_paragraphs(spark, trees):
    rows = [(i, html.format(*WORDS)) for i, html in enumerate(PLAIN)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string"), trees)
    assert {r.page_id: r.text for r in got.collect()} == dict.fromkeys(
        range(len(PLAIN)), " ".join(WORDS))


def test_given_pages(spark, trees, sf01):
    """The given pages hold their main text in one article element."""
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    wrong = [r.page_id for r in extract_main_text(pages, trees).collect() if r.text != " ".join(
        unescape(re.sub("<[^>]*>", lambda m: "" if m[0] in ("<b>", "</b>") else " ", re.search(
            "(?s)<article>(.*?)</article>", r.html)[1])).split())]
    assert len(wrong) <= 0.01 * pages.count()


def test_decoding_is_consistent():
    parents = [-1, 0, 1, 1, 3, 0]
    likely = np.array([0.1, 0.9, 0.9, 0.2, 0.6, 0.1])
    assert decode(parents, likely).tolist() == [False, True, True, False, False, False]
    assert decode([-1], np.array([0.3])).tolist() == [False]


def test_blocks_and_inline_elements():
    page = Page("<p>a<i>b</i> c<p>d<br>e</p><ul><li>f<li>g</ul>")
    assert page.read([True] * 9) == "ab c d e f g"


def test_only_skipped_elements_are_skipped():
    page = Page("<title>t</title><p>a<svg width='9' label='>'/>b<svg/>c<svg ><text>d</text></svg>e"
                "<svg-icon name='x'></svg-icon><title-bar>f</title-bar><script src='g'>h</script>i")
    assert page.read([True] * 9) == "abce f i"


def test_stray_closing_tags():
    page = Page("<div><i>a</b></i>b</div></div><p>c</i>d")
    assert [page.tags[n] for n, _, _ in page.texts] == ["i", "div", "p", "p"]
