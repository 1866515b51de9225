"""The main text of web pages, by tag-path ratios.

The blocks of a page are grouped by their tag path, the elements from the root
down to the block. A path whose blocks hold much text and punctuation outside of
links is likely to be the article's. The ratios of both are multiplied, smoothed
along the page, and the paths above a threshold are the core of the article. The
text is everything in the element around that core, so short paragraphs,
headings and lists of the article stay too.

Elements that say what they are (menus, sidebars, forms, adverts, notices, reader
comments) are left out before. Pages are independent, so they are read where they
lie. A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from paysight.llm.tokens import slices

# Elements that begin a block of text. All others are part of the text around them.
BLOCKS = frozenset(
    "html head title body article section main nav aside header footer div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd menu "
    "table caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary dialog form fieldset "
    "legend center hr search".split())
# Elements whose content isn't text of the page.
SILENT = frozenset("script style template noscript svg math iframe object canvas audio video select textarea button".split())
# Elements that are never part of an article.
ASIDES = frozenset("head nav aside footer form menu dialog search".split())
# An element of the first kind ends an open one of the second, up to the nearest of the third.
IMPLIED_ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})),
    **dict.fromkeys(["tr", "tbody", "tfoot"], ({"tr"}, {"table"})),
}
# Words in a class, id or role that mark an element as something beside the article,
# but for names like has-sidebar, which tell what it holds.
BESIDE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri\w+"
    r"|signup|login|side-?bar|widgets?|complementary|menu|nav|navbar|navigation|breadcrumbs?|toolbar|footer|contentinfo"
    r"|share|sharing|social|related|recommend\w*|comments?|comment-?list|respond|replies|disqus|search)(?![a-z])")
HEADER = re.compile(r"(?<![a-z])(header|masthead)(?![a-z])")
HIDDEN = re.compile(r"display\s*:\s*none")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟]")

# How much the blocks next to each other count when ratios are smoothed.
WEIGHTS = (1, 2, 4, 2, 1)
# Paths of at least this share of the best path's ratio are the core.
CORE = 0.3


class Element(NamedTuple):
    tag: str
    parent: Element | None
    depth: int
    path: int
    beside: bool


class Block(NamedTuple):
    element: Element
    text: str
    linked: int


class PageBlocks(HTMLParser):
    """Collects the blocks of a page with the element each one stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = Element("", None, 0, 0, False)
        self.paths: dict[tuple[int, str], int] = {}
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked, self.in_link, self.silent = 0, False, ""

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(self.at, text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close the nearest open element among ``tags``, if there is one before any of ``within``."""
        found = self.at
        while found.parent and found.tag not in tags and found.tag not in within:
            found = found.parent
        if found.parent and found.tag in tags:
            self.at = found.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.silent = self.silent or tag
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if self.at.tag == "p":
                self.leave({"p"})
            if tag in IMPLIED_ENDS:
                self.leave(*IMPLIED_ENDS[tag])
            if tag != "hr":
                self.enter(tag, dict(attrs))

    def enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        named = " ".join(attrs.get(a) or "" for a in ("class", "id", "role")).lower()
        beside = tag in ASIDES or "hidden" in attrs or bool(HIDDEN.search(attrs.get("style") or ""))
        if tag not in ("html", "body", "main", "article"):
            beside |= bool(BESIDE.search(named))
            # A header within an article holds its title.
            beside |= (tag == "header" or bool(HEADER.search(named))) and article_around(self.at) is None
        path = self.paths.setdefault((self.at.path, f"{tag} {named}"), len(self.paths) + 1)
        self.at = Element(tag, self.at, self.at.depth + 1, path, beside or self.at.beside)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.silent:
            self.silent = ""
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_block()
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0

    def close(self) -> None:
        super().close()
        self.end_block()


def article_around(element: Element | None) -> Element | None:
    """The outermost article that holds the element, or else the outermost main element."""
    found = None
    while element:
        if element.tag == "article" or element.tag == "main" and (found is None or found.tag == "main"):
            found = element
        element = element.parent
    return found


def path_ratios(blocks: list[Block]) -> dict[int, float]:
    """Text and punctuation per block of each tag path, fused and smoothed along the page."""
    sums = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = sums[block.element.path]
        total[0] += 1
        total[1] += max(len(block.text) - block.linked, 0)
        total[2] += len(PUNCTUATION.findall(block.text))
    fused = [text / n * (1 + marks / n) for n, text, marks in (sums[b.element.path] for b in blocks)]
    half = len(WEIGHTS) // 2
    ratios = dict.fromkeys(sums, 0.0)
    for i, block in enumerate(blocks):
        near = [(w, fused[j]) for j, w in enumerate(WEIGHTS, i - half) if 0 <= j < len(fused)]
        ratios[block.element.path] += sum(w * x for w, x in near) / sum(w for w, _ in near) / sums[block.element.path][0]
    return ratios


def common_element(elements: Iterator[Element]) -> Element:
    """The innermost element that holds all of the given ones."""
    shared = next(elements)
    for other in elements:
        while shared is not other:
            if shared.depth >= other.depth:
                shared = shared.parent
            else:
                other = other.parent
    return shared


def main_text(html: str | None) -> str:
    """The blocks of the article, one to a line."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    blocks = [b for b in page.blocks if not b.element.beside]
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    least = CORE * max(ratios.values())
    around = common_element(b.element for b in blocks if ratios[b.element.path] >= least)
    article = article_around(around)
    around = article or around

    def belongs(block: Block) -> bool:
        element = block.element
        while element.depth > around.depth:
            element = element.parent
        # Outside of an article, lists of links are menus.
        return element is around and (article is not None or 2 * block.linked < len(block.text) or ratios[block.element.path] >= least)

    return "\n".join(b.text for b in blocks if belongs(b))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = pa.array([main_text(html) for html in batch.column("html").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every page."""
    rows = pages.selectExpr("CAST(page_id AS BIGINT) AS page_id", "CAST(url AS STRING) AS url", "CAST(html AS STRING) AS html")
    return rows.mapInArrow(_texts, "page_id long, url string, text string")
