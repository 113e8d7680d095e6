"""Main text of made-up pages whose layouts the classifier has not seen, and odd markup."""

import numpy as np
import pytest

from padron.llm.page_layouts import made_up_page
from padron.llm.pages import Page, selection, train_page_model
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def model(spark):
    return train_page_model(spark)


def test_unseen_made_up_pages(model):
    right = total = 0
    for seed in range(10_000, 10_200):
        html = made_up_page(seed)
        page, kept = Page(html), model.main_text(html).split("\n")
        for element, text in page.blocks:
            total += 1
            right += (text in kept) == (page.elements[element].main and not page.elements[element].children)
    assert right / total > 0.98


def test_article_among_the_usual_parts(model):
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Daily News</h1></header>
        <nav><ul><li><a href=1>Home</a></li></ul></nav><div class="cookie-banner">We use cookies on this site. Accept all.</div>
        <article><h1>The   big &lt;story&gt; &amp; more</h1><p>It began on a <b>cold</b> morning,<br>in the hills.<p>Yes.</p>
        <form>Sign up <button>now</button></form><div class="ad">Buy one, get one free!</div><p>The end came quickly after that.</p></article>
        <section id="comments"><p>I liked this article, thanks for writing it.</p></section><footer>&copy; 2020</footer>"""
    assert model.main_text(page) == "The big <story> & more\nIt began on a cold morning, in the hills.\nYes.\nThe end came quickly after that."


def test_article_in_a_page_wide_form(model):
    page = """<html><body><form method="post" action="./" id="aspnetForm"><div class="nav"><a href=1>Home</a> <a href=2>News</a></div>
        <div class="content"><h1>The river rose again</h1><p><svg class="icon"/>By noon the water had reached the old bridge, and the road was closed.</p>
        <p>Nobody was hurt, but the market moved to the upper square for the rest of the week.</p></div>
        <div class="footer">&copy; Daily News</div></form></body></html>"""
    assert model.main_text(page).split("\n") == [
        "The river rose again", "By noon the water had reached the old bridge, and the road was closed.",
        "Nobody was hurt, but the market moved to the upper square for the rest of the week."]


def test_siblings_share_of_a_long_article():
    rows = Page("<body>" + "<p>One more line.</p>" * 200 + "</body>").features()
    assert [row[-3:-1] for row in rows[2:]] == [[200, 1.0]] * 200


def test_odd_pages(spark, model):
    pages = [None, "", "no markup at all here", "<p>open <b>ends", "<<<>>> &", "<div>" * 3000 + "deep text is here", "<script>only()</script>", "<p>" + "long text " * 50000]
    table = spark.createDataFrame([(p,) for p in pages], "html string").select(model.column(F.col("html")).alias("text"))
    texts = [r.text for r in table.collect()]
    assert texts[0] == texts[1] == texts[6] == "" and texts[2] == "no markup at all here" and texts[3] == "open ends"
    assert len(texts[7]) == 50000 * 10 - 1


def test_selection_never_keeps_an_element_in_a_dropped_one():
    page = Page("<div><ul><li>a</li><li>b</li></ul><p>c</p></div>")
    likely = dict(zip(range(len(page.elements)), [0.9, 0.9, 0.2, 0.9, 0.6, 0.3], strict=True))
    keep = selection(page, np.array([*likely.values()]))
    assert all(keep[e.parent] for i, e in enumerate(page.elements) if i and keep[i])
    assert keep == [True, True, True, True, True, False]
    assert selection(page, np.array([0.9, 0.9, 0.05, 0.7, 0.7, 0.6]))[2:5] == [False] * 3


def test_head_ends_without_a_tag():
    for page in ("<head><title>T</title><p>Article text", "<title>T</title><p>Article text", "<html><head><meta charset=x>Article <b>text</b>", "<head><title>T</title></head><body>Article text"):
        assert [text for _, text in Page(page).blocks] == ["Article text"]


def test_links_around_blocks():
    page = Page("<body><a href=x><div>linked <p>text</p></div></a><div>free<a>in</a></div><p><a>left open</p><p>free again</p>")
    assert sum(e.linked for e in page.elements if e.parent == -1) == sum(map(len, ("linked", "text", "in", "left open")))
