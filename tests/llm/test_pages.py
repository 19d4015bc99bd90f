"""Main text of web pages: exact marginals, unseen layouts, and odd pages. All pages are made up."""

import html
import re
from itertools import product

import pytest

from larder.llm import pages
from larder.llm.tables import read_corpus
from tests.conftest import data_dir


def test_marginals_match_all_labellings():
    nodes = pages.parse('<div class=ad><p>Buy now<p><a href=1>this</a></div><article><h1>Title</h1><p>Text of some length, with words.</article>')
    model, total, weight = pages.trained(), 0.0, [0.0] * len(nodes)
    for labels in product((0, 1), repeat=len(nodes)):
        p = 1.0
        for i, node in enumerate(nodes):
            content = model.below[node.kind][labels[node.parent] if i else 0]
            odds = 2.718281828459045 ** sum(model.looks.get(x, 0.0) for x in node.looks)
            p *= content * odds if labels[i] else 1 - content
        total += p
        weight = [w + p * label for w, label in zip(weight, labels)]
    assert pages.marginals(nodes, model) == pytest.approx([w / total for w in weight])


def test_pages_with_an_article(spark):
    root = data_dir("sf0.1")
    rows = {r.page_id: r for r in pages.page_text_job(spark, root).collect()}
    wrong = 0
    for r in read_corpus(spark, root, "pages").collect():
        article = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        article = re.sub(r"</?(?:b|i|a|em|strong|span)\b[^>]*>", "", article)
        want = " ".join(html.unescape(re.sub(r"<[^>]*>", " ", article)).split())
        wrong += rows[r.page_id].text != want
        assert rows[r.page_id].n_chars == len(rows[r.page_id].text)
    print("pages that differ:", wrong, "of", len(rows))
    assert wrong == 0


def test_unseen_layout():
    page = """<html><head><title>x</title></head><body><div id=masthead><a href=/>Daily</a></div><div class="story-content">
      <h1>Fish &amp; chips</h1><p>They have been eaten here<br>for over a <b>hun</b>dred years, and more.</p><div class="ads">Buy fish now, only today.</div>
      <p>They are good.</p></div><div class="comments"><p>I prefer soup, to be honest, and always have.</p></div><div class=footer>All rights reserved</div></body>"""
    assert pages.main_text(page) == "Fish & chips They have been eaten here for over a hundred years, and more. They are good."


@pytest.mark.parametrize("before", [
    "<head><meta charset=utf-8><title>x</title><script>'<p>'</script><body>",
    "<head><title>x</title>",
    "<head><title>x</title></head><body><svg class='a' viewBox=\"0 0 1 1\"/>",
    "<body><math/>",
    "<body><svg/><svg><text>drawn</text></svg>",
    "<body><form><select><option>One<option>Two",
    "<body><select><option>One</select>",
    "<body><object data=x><param name=a>",
    "<body><object data=x>Not shown</object>",
    "<body><template><p>Not shown</p></template><noscript>Nor this</noscript>",
])
def test_text_after_elements_without_end_tag(before):
    assert pages.main_text(f"<html>{before}<article><h1>Title</h1><p>Text of some length, with words.</article>") == "Title Text of some length, with words."


@pytest.mark.parametrize("inside, text", [
    ("<p><a href=1>Read the whole report</a></p>", "Read the whole report"),
    ("<p><a href=1>More</a>", "More"),
    ("<ul><li><a href=1>Maps</a></li><li><a href=2>Tables</a></li></ul>", "Maps Tables"),
    ("<ol><li><a href=1>One<li><a href=2>Two<li><a href=3>Three</ol>", "One Two Three"),
    ("<object data=x><p>And a note below it.</p>", "And a note below it."),
    ("<table><tr><td><a href=1>Monday</a><td>9 to 5</table>", "Monday 9 to 5"),
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<div class=content>{}</div>", "<main><div>{}</div></main>"])
def test_links_in_an_article_are_text(around, inside, text):
    article = around.format(f"<h1>Title</h1><p>Text of some length, with words.</p>{inside}<p>The last words of the article.</p>")
    page = f"<body><nav><ul><li><a href=1>Home</a><li><a href=2>News</a></ul></nav>{article}<div class=related><p><a href=1>Other things to read</a></p></div><footer><a href=1>Imprint</a></footer></body>"
    assert pages.main_text(page) == f"Title Text of some length, with words. {text} The last words of the article."


def test_article_without_an_element_of_its_own():
    page = "<body><nav><a href=1>Home</a></nav><h1>Title</h1><p>Just words here without much, but a sentence.</p><p>More of them, in a second paragraph.</p><footer>(c) 2020</footer>"
    assert pages.main_text(page) == "Title Just words here without much, but a sentence. More of them, in a second paragraph."


def test_odd_pages(spark):
    odd = [None, "", "<", "<p", "<p>one paragraph of text without anything around it", "<div>" * 30_000 + "deep", "<a \"" * 20_000, "<!--" * 20_000, "<script>" * 5_000, "<select>" * 20_000, "<object>" * 20_000, "<svg>" * 20_000, "</p></div>", "&#0; &bogus;"]
    rows = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate(odd)], "page_id int, url string, html string, text int")
    got = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    assert len(got) == len(odd) and got[0] == got[1] == "" and got[4] == odd[4][3:]
    assert pages.extract_text(rows.limit(0)).count() == 0
