"""Template texts are told from main text by how often they come again on a host; all pages are made up for the test."""

from __future__ import annotations

from ledgerline.llm.page_wrappers import extract_main_text


def _texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://host/{i}", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_pages_without_an_article_keep_their_text_beside_others(spark):
    pages = [f"<article><p>story {i}</p></article>" for i in range(6)]
    pages += [f"<div><h2>our shop</h2></div><p>item {i}</p>" for i in range(6)] + ["<p>item 6</p><table><tr><td>only here</td></tr></table>"]
    assert _texts(spark, pages) == [*[f"story {i}" for i in range(6)], *[f"item {i}" for i in range(6)], "item 6 only here"]


def test_repeated_boxes_inside_the_article_go(spark):
    pages = [f"<article><p>story {i}</p><div class=box><b>Sign up</b> today</div></article>" for i in range(6)]
    assert _texts(spark, pages) == [f"story {i}" for i in range(6)]


def test_every_page_of_a_host_counts(spark):
    # Whatever few pages one looks at, most hold the same news; only over all of them is it less than three quarters.
    news = ["Nothing new today."] * 74 + [f"News {i}" for i in range(26)]
    pages = [f"<article><p>story {i}</p><div>{n}</div></article>" for i, n in enumerate(news)]
    assert _texts(spark, pages) == [f"story {i} {n}" for i, n in enumerate(news)]


def test_a_box_on_few_pages_of_a_large_host_goes(spark):
    pages = [f"<article><p>story {i}</p></article>" for i in range(300)]
    pages += [f"<article><p>story {i}</p><div><b>Sign up</b> today</div></article>" for i in range(300, 304)]
    assert _texts(spark, pages) == [f"story {i}" for i in range(304)]


def test_copies_of_a_page_are_no_template(spark):
    pages = ["<article><p>A story, told at length.</p><div>And its end.</div></article>"] * 8
    assert _texts(spark, pages) == ["A story, told at length. And its end."] * 8
