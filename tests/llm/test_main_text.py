"""Names of elements around a whole page do not cost the article."""

from __future__ import annotations

import pytest

from cohortml.llm.main_text import extract_main_text, main_text, train

ARTICLE = "<h1>A title</h1>" + "<p>Plain words of the article, long enough to count.</p>" * 4
TEXT = "\n".join(["A title", *["Plain words of the article, long enough to count."] * 4])
SHARE = '<div class="share"><p>Tell your friends</p></div>'


@pytest.mark.parametrize("page", [
    '<html><body class="has-sidebar">{}</body></html>',
    '<body><div class="content with-sidebar">{}</div></body>',
    '<body><form action="/"><div>{}</div></form></body>',
    "<html><head><meta charset=utf-8><body>{}</body></html>",
])
def test_names_around_the_article(page):
    assert main_text(page.format(ARTICLE + SHARE), {"p": 3.0}) == TEXT


def test_learned_weights_can_outweigh_a_name():
    page = f'<div class="related">{ARTICLE}</div><div>{"<p>Other words of the page that are as many.</p>" * 6}</div>'
    assert "Plain words" in main_text(page, {"p": 3.0})


@pytest.mark.parametrize("share", [0.1, 0.3, 0.7])
@pytest.mark.parametrize("page", [
    "<body><div>{article}</div>{box}</body>",
    "<body><div>{box}{article}</div></body>",
    "<body><article>{article}{box}</article></body>",
    '<body><div class="with-sidebar">{article}{box}</div></body>',
])
@pytest.mark.parametrize("name", ["comments", "sidebar"])
def test_boxes_beside_and_inside_the_article(page, name, share):
    # Comments made up for the test, until they have this share of the page's words.
    rows = round(len(TEXT.split()) * share / (1 - share) / 8) or 1
    box = f'<div id="{name}"><h3>More</h3>{"<div><p>Nice post by a reader of the site</p></div>" * rows}</div>'
    assert main_text(page.format(article=ARTICLE, box=box), {"p": 3.0}) == TEXT


def test_adverts_in_a_line_go_and_formulas_stay():
    page = '<h1>T</h1><p>Some <b>bold</b> words <span class="ad">Buy <span>shoes</span> now</span>here. Let <math><mi>x</mi></math> be a number.'
    assert main_text(page, {"p": 3.0}) == "T\nSome bold words here. Let x be a number."
    unclosed = '<h1>T</h1><p>Some words <span class="ad">Buy shoes<p>More words follow here'
    assert main_text(unclosed, {"p": 3.0}) == "T\nSome words\nMore words follow here"


def test_a_text_that_lies_only_in_a_named_element_is_kept():
    page = '<h1>Title</h1><div class="share-body"><p>All of the text is here.</p></div>'
    assert main_text(page, {"p": 3.0}) == "Title\nAll of the text is here."


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert extract_main_text(pages, train(pages)).count() == 0
