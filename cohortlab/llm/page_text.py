"""Main text of web pages: markup says what it can, the nearest page of the same host settles the rest.

Text inside an article is kept and text inside menus, adverts and the like is
dropped by its markup; a name alone never drops an article. Lines that no markup places are compared with the page whose
URL path is nearest on the same host: what both pages show in the same order,
found as their longest common subsequence, is furniture of the site and goes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.token_files import in_order

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

ARTICLE = {"article", "main"}
FURNITURE = {"head", "title", "nav", "menu", "header", "footer", "aside", "form", "dialog"}
CONTAINERS = ARTICLE | FURNITURE | {"div", "section", "ul", "ol", "dl", "table", "figure", "fieldset", "details"}
BLOCKS = CONTAINERS | {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption",
                       "pre", "blockquote", "address", "hr", "figcaption", "summary", "option"}
# Words that mark site furniture where a class, id or role is made of them, and words that may stand beside them.
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "banner", "cookie", "cookies",
                   "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "sidebar", "menu",
                   "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "footer", "share", "social",
                   "related", "login", "search", "complementary", "contentinfo"}
COMMENT_NAMES = {"comment", "comments"}
NEUTRAL = {"site", "page", "main", "global", "top", "bottom", "left", "right", "box", "bar", "block", "wrapper", "container", "widget",
           "area", "list", "links", "buttons", "section", "slot", "posts", "articles", "stories", "user", "reader"}

# NAMED is dropped because of a name alone, so an article in it still counts.
KEPT, OPEN, DROPPED, NAMED = 0, 1, 2, 3


def place_of(name: str, more: str, around: int) -> int:
    """Where the text of an element belongs, given where the element itself lies."""
    if around == DROPPED or name in FURNITURE:
        return DROPPED
    names = " ".join("".join(found) for found in NAMES.findall(more)).lower().split() if "=" in more else []
    names = [set(re.split(r"[^a-z0-9]+", value)) - NEUTRAL - {""} for value in names]
    if any(words and words <= COMMENT_NAMES for words in names):
        return DROPPED
    if name in ARTICLE:
        return KEPT
    return NAMED if any(words and words <= FURNITURE_NAMES | COMMENT_NAMES for words in names) else around


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """The text blocks of a page in order, each with its place: KEPT, OPEN, DROPPED or NAMED."""
    lines, held, inside, place, at = [], [], [], OPEN, 0

    def end_block() -> None:
        line = " ".join(unescape("".join(held)).split())
        if line:
            lines.append((place, line))
        held.clear()

    html = html or ""
    for mark in MARKUP.finditer(html):
        if mark.start() > at:
            held.append(html[at:mark.start()])
        at = mark.end()
        name = (mark["name"] or "").lower()
        if name == "br":
            held.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if name == "body":
            inside.clear()
        elif name in CONTAINERS and not mark["close"]:
            inside.append((name, place_of(name, mark["more"], inside[-1][1] if inside else OPEN)))
        elif name in CONTAINERS and any(name == opened for opened, _ in inside):
            while inside.pop()[0] != name:
                pass
        place = inside[-1][1] if inside else OPEN
        if name not in CONTAINERS and not mark["close"]:
            place = place_of(name, mark["more"], place)
    held.append(html[at:])
    end_block()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Which of ``own`` lie on a longest common subsequence of both lists (bit-parallel, one step per other line)."""
    places: dict[str, int] = {}
    for i, line in enumerate(own):
        places[line] = places.get(line, 0) | 1 << i
    everywhere = (1 << len(own)) - 1
    row, rows = everywhere, []
    for line in other:
        met = row & places.get(line, 0)
        row = ((row + met) | (row - met)) & everywhere
        rows.append(row)
    found, i, j = set(), len(own) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            found.add(i)
            i, j = i - 1, j - 1
    return found


def main_text(lines: list[tuple[int, str]], nearest: list[tuple[int, str]]) -> str:
    """The text of a page without the lines it shares with its nearest page, articles excepted."""
    unplaced = [i for i, (place, _) in enumerate(lines) if place == OPEN]
    shared = shared_lines([lines[i][1] for i in unplaced], [line for place, line in nearest if place == OPEN])
    gone = {unplaced[i] for i in shared}
    return "\n".join(line for i, (place, line) in enumerate(lines) if place in (KEPT, OPEN) and i not in gone)


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url and main text of every page; a page without html or text has an empty string.

    Pages are sorted by host and path, so that the nearest page is one of the two
    neighbours in the order: the one on the same host with the longer common path,
    the former if equal. At the border of a partition there is one neighbour only.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    kinds = pages.schema[page_id].dataType.simpleString()
    placed = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                          F.lower(F.regexp_extract(address, "^[^/?#]*//([^/?#]*)", 1)).alias("host"),
                          F.regexp_extract(address, "^(?:[^/?#]*//[^/?#]*)?([^?#]*)", 1).alias("path"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(page, former, later):
            key, site, lines = page
            near = max((p for p in (former, later) if p and p[1][0] == site[0]),
                       key=lambda p: len(commonprefix((p[1][1], site[1]))), default=(0, 0, []))
            return *key, main_text(lines, near[2])

        def parsed():
            for batch in batches:
                ids, urls, bodies, hosts, paths = (batch.column(k) for k in range(5))
                for i in range(len(batch)):
                    yield (ids[i], urls[i].as_py()), (hosts[i].as_py(), paths[i].as_py()), page_lines(bodies[i].as_py())

        def batch_of(rows):
            ids, urls, texts = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array([i.as_py() for i in ids], ids[0].type), pa.array(urls, pa.string()), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

        former, page, ready = None, None, []
        for later in parsed():
            if page:
                ready.append(result(page, former, later))
            former, page = page, later
            if len(ready) == 1000:
                yield batch_of(ready)
                ready = []
        if page:
            yield batch_of([*ready, result(page, former, None)])

    return in_order(placed, "host", "path", "page_id").mapInArrow(extract, f"page_id {kinds}, url string, text string")
