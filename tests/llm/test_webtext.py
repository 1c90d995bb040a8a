import os
import time

import pytest
from pyspark.sql import functions as F

from logloom.llm import webtext
from logloom.llm.webtext import text_blocks

PROSE = "The ferry leaves at nine and returns before dark, unless the wind turns north and the captain waits for the tide."


def test_examples_are_learned():
    for page, labels in webtext.PAGES:
        blocks = webtext.text_blocks(page)
        assert len(blocks) == len(labels)
        assert webtext.main_text(page).count("\n") + 1 == labels.count("+")


def test_page_furniture_goes():
    page = f"""<!DOCTYPE html><head><title>T</title><script>var a = "</p><p>{PROSE}";</script></head>
    <div class="cookie-banner"><p>{PROSE}</p></div><nav><a href="/">Home</a></nav>
    <article><h1>Ferry &amp; tide</h1><p>{PROSE}<br>A <b>b</b>old&nbsp;x &lt;i&gt;
    <p>Short.<form><p>{PROSE}</p></form><div class="comments"><p>{PROSE}</p></div></article>
    <footer>&copy; {PROSE}"""
    assert webtext.main_text(page) == f"Ferry & tide\n{PROSE} A bold x <i>\nShort."


def test_pages_without_article_tags():
    page = f"<div><a href=/a>Home</a></div><div><p>{PROSE}</p><p>{PROSE}</p></div><div><a href=/b>Imprint</a></div>"
    assert webtext.main_text(page) == f"{PROSE}\n{PROSE}"


@pytest.mark.parametrize("wrapper", ["form id=aspnetForm", "div class='has-sidebar'", "div class='content-sidebar-wrap'"])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_wrappers_of_the_whole_page(wrapper, article):
    aside = f"<div class=sidebar><p>{PROSE}</p></div>"
    page = f"<{wrapper}><{article}><p>{PROSE}</p><p>{PROSE}</p></{article}>{aside}</{wrapper.split()[0]}><footer>{PROSE}</footer>"
    assert webtext.main_text(page) == f"{PROSE}\n{PROSE}"


def test_wrapper_within_the_main_element():
    assert webtext.main_text(f"<main><div class=has-sidebar><p>{PROSE}</p><p>{PROSE}</p></div></main>") == f"{PROSE}\n{PROSE}"


def test_articles_in_side_sections():
    article, long = f"<article><p>{PROSE}</p></article>", f"<p>{PROSE}</p>" * 5
    assert webtext.main_text(f"<div class=widget>{article}</div><footer>{long}</footer>") == PROSE
    assert webtext.main_text(f"<form>{article}</form>{article}") == f"{PROSE}\n{PROSE}"
    # Teasers and reader comments are often articles of their own.
    assert webtext.main_text(f"{article}<div class=related-posts>{article * 3}</div><div class=comments>{article * 9}</div>") == PROSE


def test_odd_pages(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "<p", "c"), (4, "<article>x</article>" , "d"), (4, "<article>x</article>", "d"), (None, "<a 'b" * 50, "e")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = webtext.extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert [r.text for r in found.where("page_id = 4").collect()] == ["x", "x"]
    assert found.where("text = ''").where("page_id < 3").count() == 2 and found.count() == 6


def test_article_of_every_stored_page(spark):
    """Stored pages keep their text in one article element."""
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    found = webtext.extract_main_text(pages.withColumn("page", F.col("html"))).collect()
    for r in found:
        inner = r.page[r.page.index("<article>") + 9 :].split("</article>")[0]
        assert r.text == "\n".join(block.text for block in webtext.text_blocks(inner))


def only_text(page):
    return [block.text for block in text_blocks(page)]


def test_quotes_inside_unquoted_attributes():
    assert only_text("<p>One <a href=/it's-here>two</a></p><p>It's three</p><p title='a > b'>four</p>") == ["One two", "It's three", "four"]


def test_scripts_never_close_themselves():
    assert only_text("<script src=/lib/>var leaked = 1;</script><p>Text</p><svg/><p>More</p><script>if (a</b/.c) {}</script >End") == ["Text", "More", "End"]


def test_open_ends():
    assert only_text("<p>a < b and 3<4</p><!-- <p>hidden</p> --><p>c</p><!-- never closed <p>d</p>") == ["a < b and 3<4", "c"]
    assert only_text("<p>a</p><p title=\"never closed>b</p>") == ["a", "b"]
    assert only_text("<p>a</p><script>never closed <p>b</p>") == ["a"]


@pytest.mark.parametrize(
    "page",
    ["<a " * 350_000, "<div>" * 60_000 + "</form>" * 60_000, '<a b=" > " ' * 100_000, "<!" * 500_000, "<script " * 120_000 + ">", "</script " * 120_000 + ">", "<script>" + "</scrip" * 150_000],
    ids=["open tags", "unmatched ends", "quoted ends", "declarations", "attributes", "open ends", "script"],
)
def test_time_is_linear_in_broken_pages(page):
    start = time.process_time()
    text_blocks(page)
    assert time.process_time() - start < 5
