"""Main text of web pages by scoring the tree of their elements.

Every paragraph earns points for its length and its commas and passes them to the elements
around it, the nearest most.  An element's score is discounted by the share of its text that
lies in links.  The element with the best score shows where the article is: all of the
``article`` or ``main`` around it belongs to the article.  What stands beside that, short or
long, belongs to it as well unless it mostly consists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
DROPPED_TAGS = frozenset(
    "head title nav footer aside button select option input textarea script style noscript template iframe "
    "object svg canvas dialog menu".split()
)
# Words in class or id that mark something beside the article.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
    "cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "subscription share sharing social breadcrumb breadcrumbs pagination pager related recommended "
    "nav navbar navigation menu".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
# The same, unless the name also speaks of content ("content-with-sidebar").
DOUBTFUL_NAMES = frozenset("sidebar header footer banner masthead toolbar widget login search".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu".split())
# What an opening tag closes, and the elements in which that stops.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# From this share of link text on, something beside the article only points to other pages.
LINK_SHARE = 0.5


class Element:
    """An element, what is known when it opens, and what its content adds up to."""

    __slots__ = ("tag", "parent", "dropped", "doubt", "in_article", "in_link", "block", "points", "chars", "link_chars", "titled", "articles")

    def __init__(self, tag: str, parent: Element | None, doubt: str | None = None) -> None:
        self.tag, self.parent, self.doubt = tag, parent, doubt
        self.dropped = doubt == "never" or (parent is not None and parent.dropped)
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)
        inside = parent if parent is not None and tag in INLINE else None
        self.in_link = tag == "a" or (inside is not None and inside.in_link)
        # The element that holds the text of a line.
        self.block = inside.block if inside is not None and inside.parent else self
        self.clear()
        self.titled, self.articles = tag in ("main", "h1"), int(tag == "article")

    def clear(self) -> None:
        self.points, self.chars, self.link_chars = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.link_chars / max(self.chars, 1))


def _doubt(tag: str, attrs: dict[str, str | None], in_article: bool) -> str | None:
    """Why an element may stand beside the article: "never" part of it, "comments", a "header", or "beside"."""
    if tag in ("html", "body", "article", "main"):
        return None
    if tag in DROPPED_TAGS:
        return "never"
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in DROPPED_ROLES:
        return "never"
    if re.search(r"display\s*:\s*none", attrs.get("style") or "", re.I):
        return "never"
    names = [set(re.findall(r"[a-z]+", n)) for n in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".lower().split()]
    words = set().union(*names)
    # In "post comments-open" the first name says what the element is, the second only how.
    content = any(n <= CONTENT_NAMES for n in names)
    for marks, doubt in ((COMMENT_NAMES, "comments"), (DROPPED_NAMES, "beside")):
        if any(n & marks and (len(n) == 1 or not content) for n in names):
            return doubt
    if tag == "header":
        return "header" if in_article else "never"
    return "beside" if tag == "form" or (words & DOUBTFUL_NAMES and not words & CONTENT_NAMES) else None


class PageTree(HTMLParser):
    """Reads a page into text blocks, each with the element that holds it and its number of linked characters."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = Element("", None)
        self.elements = [self.here]
        self.open: Counter = Counter()
        self.blocks: list[tuple[str, Element, int]] = []
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.here.block.dropped:
            self.blocks.append((text, self.here.block, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def leave(self) -> None:
        self.open[self.here.tag] -= 1
        self.here = self.here.parent

    def close_to(self, element: Element) -> None:
        """Leaves ``element`` and everything open inside it."""
        self.end_block()
        while self.here is not element:
            self.leave()
        self.leave()

    def open_element(self, tags: set[str], stops: set[str]) -> Element | None:
        if not any(self.open[tag] for tag in tags):
            return None
        at = self.here
        while at.parent and at.tag not in stops:
            if at.tag in tags:
                return at
            at = at.parent
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            elif tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            if old := self.open_element({"p"}, {"td", "th", "button", "object"}):
                self.close_to(old)
            if tag in CLOSES and (old := self.open_element(*CLOSES[tag])):
                self.close_to(old)
        self.here = Element(tag, self.here, None if self.here.dropped else _doubt(tag, dict(attrs), self.here.in_article))
        self.open[tag] += 1
        self.elements.append(self.here)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.pieces.append(" ")
        if not (element := self.open_element({tag}, {"td", "th", "table"} - {tag} if tag in INLINE or tag == "p" else set())):
            return
        if tag in INLINE:
            while self.here is not element:
                self.leave()
            self.leave()
        else:
            self.close_to(element)

    def handle_data(self, data: str) -> None:
        if not self.here.dropped:
            self.pieces.append(data)
            if self.here.in_link:
                self.linked += len(data.strip())

    def add_up(self) -> None:
        """Gives every element the sums over the blocks inside it that aren't dropped."""
        for element in self.elements:
            element.clear()
        for text, element, linked in self.blocks:
            if not element.dropped:
                element.chars += len(text)
                element.link_chars += linked
                # The block's own element doesn't compete: a container gathers several.
                above = element.parent if element.tag in PARAGRAPHS and element.parent else element
                above.points += 1 + text.count(",") + min(len(text) / 100, 3)
        for element in reversed(self.elements[1:]):
            above = element.parent
            above.points += element.points / 2
            above.chars += element.chars
            above.link_chars += element.link_chars

    def settle_doubts(self) -> None:
        """Drops doubtful elements, but not one that holds most of the text and the title or article of the page."""
        self.add_up()
        for element in reversed(self.elements[1:]):
            element.parent.titled |= element.titled or element.tag in HEADINGS and element.parent.tag == "header"
            element.parent.articles += element.articles
        page = self.elements[0]
        unmarked = not (page.titled or page.articles)
        for element in self.elements[1:]:
            most = 2 * element.chars > page.chars
            kept = {
                "comments": most and element.titled,
                "header": element.titled,
                "beside": most and (element.titled or element.articles or unmarked),
            }.get(element.doubt, True)
            element.dropped = element.dropped or element.parent.dropped or not kept
        self.add_up()


PARAGRAPHS = frozenset("p pre blockquote li dt dd td th tr h1 h2 h3 h4 h5 h6 figcaption caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def main_text(html: str) -> str:
    """The article of a page: one line for each block, white space inside blocks collapsed.

    Markup may be broken: unclosed elements end where their parent does.  A page without
    markup is one block.  Returns an empty string if nothing is left.
    """
    tree = PageTree()
    tree.feed(html)
    tree.close()
    tree.end_block()
    tree.settle_doubts()
    scored = [e for e in tree.elements if e.chars and not e.dropped]
    if not scored:
        return ""
    # Of equal elements the innermost counts.
    article = above = max(reversed(scored), key=lambda e: e.score())
    while above := above.parent:
        # A list of articles belongs to none of them.
        if above.tag in ("article", "main") and not (article.articles and above.articles - (above.tag == "article") > article.articles):
            article = above
    around, above = set(), article
    while above := above.parent:
        around.add(above)
    # What lies in or beside the article: the outermost element that doesn't enclose it decides.
    outermost: dict[Element, Element] = {}
    for element in tree.elements:
        if element not in around:
            outermost[element] = outermost.get(element.parent, element)
    several = any(e.tag == "main" and e.articles > article.articles for e in around)

    def belongs(element: Element, text: str, linked: int) -> bool:
        if element.dropped:
            return False
        top = outermost.get(element)
        if top is article:
            return True
        if several and top is not None and top.articles:
            return False
        return (linked / len(text) if top is None else top.link_chars / top.chars) < LINK_SHARE

    return "\n".join(text for text, element, linked in tree.blocks if belongs(element, text, linked))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    The whole html is read; null counts as empty.  Pages are independent: nothing is
    shuffled, and memory holds one batch of pages.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html or ""))

    return pages.select("page_id", "url", extract("html").alias("text"))
