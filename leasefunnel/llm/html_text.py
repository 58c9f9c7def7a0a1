"""Extract the main text of web pages by line-block distribution.

Markup is stripped into lines, one per block element.  Lines of menus, adverts
and other page furniture count as empty.  Text lengths are summed over a
sliding window of lines.  The main text runs from each point where the sum
surges to the point where it dives back to nothing.
"""

from __future__ import annotations

import html
import itertools
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3
SURGE_CHARS = 86  # shorter texts are captions and labels
ARTICLE_WEIGHT = 8  # lets short first lines of an article surge
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>?""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is never text for readers.
OPAQUE = {"script", "style", "noscript", "template", "svg", "iframe", "object", "title", "textarea", "select", "button", "canvas", "math"}
FURNITURE = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
MAIN = {"article", "main"}
CELLS = {"td", "th", "caption"}
ROWS = {"tr", "tbody", "thead", "tfoot"}
#: Elements whose end tag may be left out, and the siblings that then end them.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": CELLS | ROWS, "th": CELLS | ROWS, "tr": ROWS, "tbody": ROWS - {"tr"}, "thead": ROWS - {"tr"}, "tfoot": ROWS - {"tr"},
    "p": set(), "html": set(), "body": set(), "head": {"body"},
}
#: Elements that a tag can't end anything beyond; other end tags stay within their table cell.
BARRIERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, **dict.fromkeys(CELLS | ROWS, {"table"}), **dict.fromkeys(("table", "body", "html"), {""}), "head": {""}}
#: First or last words of class, id and role names that mark page furniture.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal",
    "overlay", "subscribe", "newsletter", "signup", "login", "search", "sidebar", "sidenav", "rail", "widget", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "share", "sharing", "social", "related",
    "recommended", "comment", "comments", "replies", "respond", "disqus", "discussion", "footer", "header", "masthead", "contentinfo", "complementary",
}


def _is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in FURNITURE:
        return tag != "header" or not in_main
    if tag in ("html", "body", "main") or re.fullmatch("h[1-6]", tag) or "=" not in attributes:
        return False
    for found in NAMES.finditer(attributes):
        for name in "".join(filter(None, found.groups())).lower().split():
            words = re.split(r"[-_]+", name)
            marks = {words[0], words[-1]} & MARKS
            if in_main:
                marks.discard("header")
            if marks and words[0] not in ("no", "has", "with", "without"):
                return True
    return False


def _tags(page: str) -> list[tuple[int, int, bool, str, str]]:
    """Start, stop, whether it closes, name and attributes of each tag; comments and opaque elements have no name."""
    tags, at = [], 0
    while found := TAG.search(page, at):
        at, closing, tag = found.end(), bool(found[1]), (found[2] or "").lower()
        if tag in OPAQUE and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at, tag = end.end() if end else len(page), ""
        if tag in VOID or (tag and not closing and found[0].endswith("/>")):
            tags.append((found.start(), at, closing, tag, "/"))
        else:
            tags.append((found.start(), at, closing, tag, found[3] or ""))
    return tags


def _element_ends(tags: list[tuple[int, int, bool, str, str]]) -> tuple[dict[int, int], set[int]]:
    """The tag that ends each element, by the place of its start tag, and the elements that lack a needed end tag.

    An element also ends where one around it closes, or where the start of a sibling implies its end.
    """
    ends: dict[int, int] = {}
    unclosed: set[int] = set()
    open_: list[tuple[int, str]] = []

    def close(depth: int, at: int, own: bool) -> None:
        for k in range(len(open_) - 1, depth - 1, -1):
            place, name = open_[k]
            ends[place] = at
            if name not in ENDED_BY and not (own and k == depth):
                unclosed.add(place)
        del open_[depth:]

    for i, (_, _, closing, tag, attributes) in enumerate(tags):
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            k = len(open_) - 1
            while k >= 0 and open_[k][1] in INLINE:
                k -= 1
            if k >= 0 and open_[k][1] == "p" and not (closing and tag == "p"):
                close(k, i, False)
        if closing:
            for k in range(len(open_) - 1, -1, -1):
                name = open_[k][1]
                if name == tag:
                    close(k, i, True)
                    break
                if (tag in INLINE and name not in INLINE) or name in BARRIERS.get(tag, CELLS):
                    break
        elif attributes != "/":
            for k in range(len(open_) - 1, -1, -1):
                name = open_[k][1]
                if name in BARRIERS.get(tag, {name}):
                    break
                if tag in ENDED_BY.get(name, ()):
                    close(k, i, False)
            open_.append((i, tag))
    close(0, len(tags), False)
    return ends, unclosed


def text_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's lines outside furniture: text, characters that aren't links, and whether an article holds it.

    Furniture without its end tag covers one line only, as what follows may be the main text.  So does furniture that
    took the end tag of an element around it, if it holds most of the page.  A form around most of the page is none.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked, anchors, main, at = 0, 0, 0, 0
    tags = _tags(page)
    ends, unclosed = _element_ends(tags)
    robbed = {tags[i][3] for i in unclosed}
    stops = [0, *(stop for _, stop, *_ in tags)]
    starts = [*(start for start, *_ in tags), len(page)]
    written = [0, *itertools.accumulate(len(page[a:b].strip()) for a, b in zip(stops, starts))]

    def end_line(closed: bool = False) -> None:
        nonlocal linked
        if closed and not parts:
            lines.append(("", 0, main > 0))
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text or (lines and lines[-1][0]):
                lines.append((text, max(0, len(text) - linked), main > 0))
            parts.clear()
        linked = 0

    i = 0
    while i < len(tags):
        start, stop, closing, tag, attributes = tags[i]
        if start > at:
            parts.append(page[at:start])
            linked += (start - at) * (anchors > 0)
        at, place, i = stop, i, i + 1
        if not tag:
            continue
        if tag not in INLINE:
            end_line(closed=closing)
        if closing:
            anchors -= tag == "a" and anchors > 0
            main -= tag in MAIN and main > 0
        elif attributes != "/":
            end = ends[place]
            most = 2 * (written[end + 1] - written[place + 1]) > written[-1]
            if _is_furniture(tag, attributes, main > 0) and not (tag == "form" and most):
                end_line()
                lines.append(("", 0, main > 0))
                if place in unclosed or (most and tag in robbed):
                    end = next((k for k in range(i, end) if tags[k][3] and tags[k][3] not in INLINE), end)
                own = end < len(tags) and tags[end][2] and tags[end][3] == tag and place not in unclosed
                at, i = (tags[end][1], end + 1) if own else (starts[end], end)
            else:
                anchors = 1 if tag == "a" else anchors
                main += tag in MAIN
    parts.append(page[at:])
    end_line()
    return lines


def _weighted(lines: list[tuple[str, int, bool]]) -> list[tuple[str, float]]:
    """Text and weighted length of each line, with gaps where articles meet other text.

    Lines in articles weigh more, but lines on the side that holds less of the page's text weigh less, be it the
    articles (teasers beside the main text) or the rest.  Lines of links only count in articles.
    """
    own = [1 + sum(n for _, n, inside in lines if inside == side) for side in (False, True)]
    weights = [min(1, own[0] / own[1]) ** 3, ARTICLE_WEIGHT * min(1, own[1] / own[0]) ** 3]
    if not any(inside and text for text, _, inside in lines):
        weights = [1, 1]
    weighted: list[tuple[str, float]] = []
    before, gap = False, 0
    for text, n, inside in lines:
        if inside != before:
            weighted += [("", 0)] * WINDOW
        gap = 0 if text else gap + 1
        if not inside or gap < WINDOW:  # adverts and figures in a row don't end an article
            weighted.append((text, weights[inside] * (len(text) if inside else n * (2 * n >= len(text)))))
        before = inside
    return weighted


def main_text(page: str | None) -> str:
    """The main text of an HTML page, its blocks joined by one space; empty if there is none."""
    lines = _weighted(text_lines(page or ""))
    sums = [sum(length for _, length in lines[i : i + WINDOW]) for i in range(len(lines))]
    surge = min(SURGE_CHARS, max(sums, default=0) - 1)
    kept, inside = [], False
    for (text, length), total in zip(lines, sums):
        inside = total > 0 and (inside or total > surge)
        if inside and length:
            kept.append(text)
    return " ".join(kept)


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    return pages.map(main_text, na_action=None)


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``): adds ``text`` and ``n_chars``.

    A page that is NULL, empty or without text gives an empty text.  Rows are independent, whole and kept in number.
    """
    texts = pages.select("page_id", "url", extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the table ``pages``."""
    return page_texts(spark.read.parquet(f"{folder}/pages.parquet"))
