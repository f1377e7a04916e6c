"""Main text of made-up pages, and line alignment against a plain table."""

from __future__ import annotations

import random
import re
from html import unescape

from cohortlab.llm import queries
from cohortlab.llm.page_text import extract_main_text, page_lines, shared_lines


def common_length(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(2)
    for _ in range(400):
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == common_length(a, b) and all(line in rest for line in shared)


def test_markup_places_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li>Home</ul></nav>
      <div class="cookie-notice"><div>We use</div> cookies</div><article><h1>A &amp; B</h1><p>one<br>two&nbsp; <b>thr</b>ee
      <p>4 &lt; 5<script>var t="</p>";</script><!-- x > --><div id=comments><p>nice!</div><aside>see also</aside>tail</article>
      <p>loose</p><form>mail</form><footer>&copy; me</footer><p class="ad">buy"""
    lines = page_lines(page)
    assert [t for p, t in lines if p == 0] == ["A & B", "one two three", "4 < 5", "tail"]
    assert [t for p, t in lines if p == 1] == ["loose"]
    assert page_lines(None) == page_lines("") == page_lines("<p") == []


def test_names_do_not_drop_articles():
    texts = lambda page: [t for p, t in page_lines(page) if p == 0]
    assert texts('<main class="content has-sidebar"><p>kept</p><div class="main-sidebar">gone</div></main>') == ["kept"]
    assert texts('<div id="search-results-page"><article>kept</article></div>') == ["kept"]
    assert texts('<div class="search box">find<article>kept</article></div>') == ["kept"]
    assert texts('<article>kept<div id="comments"><article class="comment">nice!</article></div></article>') == ["kept"]


def test_nearest_page_settles_lines_without_markup(spark):
    body = lambda text: f"<div>My site</div><div>{text}</div><div>All rights reserved</div>"
    rows = [(1, "http://a.org/x/1", body("first")), (2, "http://a.org/x/2?q", body("second")), (3, "http://b.org/x/1", body("alone")),
            (4, "http://a.org/y", None), (5, None, "<article>no address</article>"), (6, "::", ""),
            (1, "http://a.org/x/1", body("first"))]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id bigint, url string, html string, host string").coalesce(1)
    held = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).collect())
    spark.conf.set("spark.sql.shuffle.partitions", held)
    assert got[2:] == [(2, "second"), (3, "My site\nalone\nAll rights reserved"), (4, ""), (5, "no address"), (6, "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_articles_of_the_pages(spark, medium):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    rows = queries.page_articles(spark, medium).collect()
    assert {r.page_id for r in rows} == set(pages) and len(rows) == len(pages)
    for r in rows:
        article = re.search("<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(b for b in blocks if b) and r.n_chars == len(r.text)
