"""Main text of web pages by text-to-tag ratios.

A page is read as a stream of parser events and cut into lines, one for each
block element.  A line's ratio is its number of characters for each tag in it,
on a logarithmic scale, so that one long paragraph doesn't outweigh the page.
The ratios are smoothed with a Gaussian along the page and split by a
threshold into content and the rest.  The main text runs from the first
content line to the last, with the short lines between them; what lies before
or after is menus, notices and the like.  Parts that are marked as page
furniture are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Width of the smoothing, in lines, and the share of the page's mean ratio from which a line is content.
SPREAD = 1.5
THRESHOLD = 0.4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math meter output q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object script select "
    "style svg template textarea title video".split()
)
#: Names, in the class, id or role, of an element that isn't part of the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr login masthead menu modal "
    "nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in one name, as in ``site-footer`` or ``post-comments``; any other word, as in
#: ``comments-open``, gives it another meaning.
PLACES = frozenset(
    "area bar block bottom box container content global left list main page primary right secondary section site top "
    "wrap wrapper".split()
)
SUBJECTS = frozenset("article articles entry post posts story".split())
ARTICLES = frozenset(("article", "main"))
#: Elements of a page's head; any other start tag ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: A start tag of the key closes an open element of the value that was left open.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+")


class Element(NamedTuple):
    """An element that hasn't ended yet."""

    tag: str
    furniture: bool
    in_article: bool


class PageLines(HTMLParser):
    """Lines of a page, outside its furniture: the text of each and its number of tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False)]
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.tag_count = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tag_count))
        self.parts, self.tag_count = [], 0

    def close_to(self, depth: int) -> None:
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        block = tag not in INLINE
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(-1)
        if block:
            self.end_line()
            ended = CLOSES.get(tag, {"p"})
            # What a paragraph left open ends with it; lists and tables inside keep their own parts.
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ended:
                    self.close_to(depth)
                elif self.open[depth].tag not in INLINE:
                    break
        self.tag_count += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        above = self.open[-1]
        furniture = above.furniture or tag in FURNITURE or tag == "header" and not above.in_article
        if not furniture and attrs and tag not in ("html", "body", "main"):
            furniture = self.marked_as_furniture(tag, attrs, above.in_article)
        self.open.append(Element(tag, furniture, above.in_article or tag in ARTICLES))

    @staticmethod
    def marked_as_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        given = {name: (value or "").lower() for name, value in attrs}
        if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", ""):
            return True
        if tag in INLINE:
            return False
        for name in " ".join(given.get(name, "") for name in ("class", "id", "role")).split():
            words = set(NAME.findall(name)) - PLACES
            if words & FURNITURE_NAMES and words <= FURNITURE_NAMES | SUBJECTS or words == {"header"} and not in_article:
                return True
        return False

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tag_count += 1
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].furniture:
            self.parts.append(data)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """The ratios, each averaged with its neighbours by a Gaussian of ``SPREAD`` lines."""
    reach = int(3 * SPREAD)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    total = np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]
    return np.convolve(ratios, weights)[reach : reach + len(ratios)] / total


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by one space; empty if there is no text."""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    ratios = smoothed(np.log1p([len(text) / max(tags, 1) for text, tags in page.lines]))
    content = np.flatnonzero(ratios >= THRESHOLD * ratios.mean())
    return " ".join(text for text, _ in page.lines[content[0] : content[-1] + 1])


def main_text_column(html: Column) -> Column:
    """Main text of each whole page; empty for null."""

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(lambda html: main_text(html or "")).astype(object)

    return F.pandas_udf(extract, "string")(html)
