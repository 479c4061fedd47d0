"""What counts as template on a host's pages, and what stays; all pages are made up for the test."""

from __future__ import annotations

import random
import time

import pytest

from ledgerline.llm.page_wrappers import extract, extract_main_text


def _texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://host/{i}", page, "x") for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_texts_that_recipes_share_stay(spark):
    pages = [f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</li></ul><h2>Method</h2><p>Preheat the oven.</p><p>Stir {i} times.</p></article>" for i in range(6)]
    assert _texts(spark, pages) == [f"Cake {i} Ingredients {i} eggs Method Preheat the oven. Stir {i} times." for i in range(6)]


def test_a_different_text_in_a_repeated_place_stays(spark):
    news = ["No delays today."] * 7 + ["Flood closes the main street.", "New bridge.", "Fair on Sunday."]
    pages = [f"<article><p>Story {i}, told at length.</p><div><p>{n}</p></div></article>" for i, n in enumerate(news)]
    assert _texts(spark, pages)[7:] == [f"Story {i}, told at length. {n}" for i, n in enumerate(news)][7:]


def test_sign_up_boxes_go_from_every_page(spark):
    box = "<div class=letter><h3>Stay in touch</h3><p>Our letter, every <b>Friday</b>.</p></div>"
    pages = [f"<article><p>Story {i}</p>{'<p>And more.</p>' * (i % 3)}{box}<p>End {i}</p></article>" for i in range(9)]
    assert _texts(spark, pages) == [" ".join([f"Story {i}", *["And more."] * (i % 3), f"End {i}"]) for i in range(9)]


def test_an_id_counts_only_if_pages_share_it(spark):
    pages = [f"<h1>Page {i}</h1><p>Text {i}</p><div id=promo-links>Links {i}</div>" for i in range(4)]
    pages += ["<h1>Page 4</h1><section id=notice>Read this.</section><div id=promo-links>Links 4</div>"]
    assert _texts(spark, pages) == [*[f"Page {i} Text {i}" for i in range(4)], "Page 4 Read this."]


@pytest.mark.parametrize("page, text", [
    ('<article><h2 id="related-work" class="related">Related work</h2><p>Much.</p></article>', "Related work Much."),
    ('<div class="entry"><div class="entry-header"><h1>Title</h1></div><p>Text</p></div>', "Title Text"),
    ('<div class="site-header">Shop</div><p>Text</p><div class="comments"><p>First!</p></div>', "Text"),
    ("<article><p>a<b>b</b> c<script>x</script>d</p></div></p><p>e &amp; f</article><aside>no</aside>", "ab cd e & f"),
    ("<nav>menu</nav><form>name <input></form><div class='cookie-notice'>ok?</div>", ""),
])
def test_names_and_elements(page, text):
    assert extract(page) == text


def test_a_long_mixed_page_takes_seconds(spark):
    make = random.Random(9)
    page = lambda: "".join(f"<{t}>word {make.random()}</{t}>" for t in make.choices(["p", "div", "h2", "li", "td", "section", "pre"], k=30_000))
    start = time.monotonic()
    assert all(text.count("word") == 30_000 for text in _texts(spark, [page(), page(), page()]))
    assert time.monotonic() - start < 60
