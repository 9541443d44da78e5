"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams events; block elements end lines. Each
line has a ratio of text to tags. The ratios are smoothed with a Gaussian and
split by a threshold, which groups neighbouring lines into content regions. The
result is the element that holds those regions, less the parts that its markup
names as something else (menus, notices, adverts, comments and the like), so
that a short paragraph between long ones is not lost. Such a name does not count
on an element around the article, as in ``<div class="has-sidebar">``, a form
around the whole page or a menu that is never closed.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import read_table

SIGMA = 1.0
#: Part of the content regions' text that the chosen element must hold if the page marks its article; else all.
HELD_SHARE = 0.9

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search"
    " section summary table tbody td tfoot th thead tr ul".split())
SKIPPED = frozenset(
    "audio button canvas dialog iframe noscript object script select style svg template textarea title video".split())
#: Elements that are parts other than the article, unless they turn out to hold it.
PARTS = frozenset("aside footer form menu nav search".split())
#: Elements that a new one of the same group closes.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                  "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTENT = frozenset(("article", "main"))
HOLDERS = CONTENT | {"", "html", "body", "div", "section", "table", "td", "center"}
#: Words in class, id or role that name parts other than the article.
OTHER_PARTS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright disqus footer gdpr login menu modal nav navbar"
    " navigation newsletter notice notification notifications pager pagination popup promo promotion"
    " recommendations recommended related replies reply respond search share sharing sidebar signup social"
    " sponsor sponsored subscribe subscription toolbar widget widgets".split())
#: The same, but for the article's own heading: inside the article, or named after it.
PAGE_HEADS = frozenset("banner header masthead".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """Collects elements and lines; what to leave out is decided at the end.

    Elements are numbered in the order they open, so an element's number is higher than
    those around it, and what is inside has the numbers up to its ``last``. For each element:
    ``kind``, and the innermost block, part and article or main it is in or is itself.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.kind, self.parent, self.last = [""], [0], [0]
        self.block, self.part, self.content = [0], [0], [0]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # name, number, skipped
        self.links = 0
        self.text: list[tuple[str, int, bool]] = []  # text, element, in a link
        self.tags = 0
        self.raw: list[tuple[list[tuple[str, int, bool]], int, int]] = []

    def end_line(self) -> None:
        if any(data.strip() for data, _, _ in self.text):
            self.raw.append((self.text, self.tags, self.block[self.open[-1][1]]))
            self.tags = 0
        self.text = []

    def finish(self) -> None:
        self.close()
        self._close(1)
        self.end_line()
        self.last[0] = len(self.kind) - 1

    def around(self, number: int, inner: list[int]) -> int:
        """What ``inner`` (block, part or content) has for the element around ``number``."""
        return inner[self.parent[number]]

    def summed(self, sizes: dict[int, int], inner: list[int]) -> dict[int, int]:
        """Sizes with those of everything inside added."""
        total = dict(sizes)
        waiting = [-number for number in total if number]
        heapq.heapify(waiting)
        while waiting:
            number = -heapq.heappop(waiting)
            outer = self.around(number, inner)
            if outer and outer not in total:
                heapq.heappush(waiting, -outer)
            total[outer] = total.get(outer, 0) + total[number]
        return total

    def _kept_parts(self) -> set[int]:
        """Parts that hold the article in spite of what they are, and what is around them.

        These are the parts around ``main``, else the outermost around an ``article``; on
        pages without either, parts with most of the text. A form with most of it is kept too.
        """
        sizes: dict[int, int] = {0: 0}
        filled: dict[int, int] = {}
        for pieces, *_ in self.raw:
            for data, number, _ in pieces:
                size = len(data.strip())
                sizes[self.part[number]] = sizes.get(self.part[number], 0) + size
                if size and self.content[number]:
                    filled[self.content[number]] = 1
        sizes = self.summed(sizes, self.part)
        large = {part for part, size in sizes.items() if 2 * size > sizes[0]}
        filled = [number for number in self.summed(filled, self.content) if number]
        if not filled:
            return {0} | large
        kept = {0} | {part for part in large if self.kind[part] == "form"}
        depth = {0: 0}
        for part in sorted({*sizes, *(self.around(number, self.part) for number in filled)}):
            chain = []
            while part not in depth:
                chain.append(part)
                part = self.around(part, self.part)
            for one in reversed(chain):
                depth[one] = depth[part] + 1
                part = one
        holders = [self.around(number, self.part) for number in filled if self.kind[number] == "main"]
        if not holders:
            holders = [self.around(number, self.part) for number in filled]
            least = min(depth[part] for part in holders)
            holders = [part for part in holders if depth[part] == least]
        for part in set(holders):
            while part not in kept:
                kept.add(part)
                part = self.around(part, self.part)
        return kept

    def lines(self) -> list[tuple[str, int, int, int]]:
        """Text, tags, link characters and block of each line."""
        kept = self._kept_parts()
        found, before = [], 0
        for pieces, tags, block in self.raw:
            before += tags
            text = " ".join("".join(data for data, number, _ in pieces if self.part[number] in kept).split())
            if text:
                linked = sum(len(data) for data, number, link in pieces if link and self.part[number] in kept)
                found.append((text, before, linked, block))
                before = 0
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append((" ", self.open[-1][1], False))
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT:
            at = len(self.open) - 1
            while at and self.open[at][0] not in BLOCKS:
                at -= 1
            if self.open[at][0] in CLOSED_BY_NEXT[tag]:
                self._close(at)
        _, parent, skipped = self.open[-1]
        number = len(self.kind)
        skipped = skipped or tag in SKIPPED or self._hidden(tag, attrs)
        self.kind.append(tag)
        self.parent.append(parent)
        self.last.append(number)
        self.block.append(number if tag in BLOCKS else self.block[parent])
        self.part.append(number if not skipped and self._other(tag, attrs) else self.part[parent])
        self.content.append(number if tag in CONTENT else self.content[parent])
        self.open.append((tag, number, skipped))
        self.links += tag == "a"

    def _hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in CONTENT and tag not in ("html", "body", "header") and any(
            name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def _other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_content = self.content[self.open[-1][1]] > 0
        if tag == "header":
            return not in_content
        if tag in PARTS:
            return True
        if tag in CONTENT or tag in ("html", "body"):
            return False
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                words = {word.lower() for word in _NAME.findall(value)}
                if words & OTHER_PARTS or words & PAGE_HEADS and not in_content and not words & ARTICLE_NAMES:
                    return True
        return False

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            tag, number, _ = self.open[-1]
            if tag in BLOCKS:
                self.end_line()
            self.last[number] = len(self.kind) - 1
            self.links -= tag == "a"
            self.open.pop()

    def handle_data(self, data: str) -> None:
        _, number, skipped = self.open[-1]
        if not skipped:
            self.text.append((data, number, self.links > 0))


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Ratios after a Gaussian with its ends folded back."""
    reach = min(int(3 * sigma + 0.5), len(ratios) - 1)
    if reach < 1:
        return ratios
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(ratios, reach, "reflect"), weights / weights.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article of a page: blocks joined by an empty line, "" if there is none."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.finish()
    lines = page.lines()
    if not lines:
        return ""
    ratios = smoothed(np.array([(len(text) - linked) / max(1, tags) for text, tags, linked, _ in lines]))
    chosen = ratios >= min(ratios.std(), ratios.max())
    own: dict[int, int] = {}
    for (text, _, _, block), is_content in zip(lines, chosen, strict=True):
        if is_content:
            own[block] = own.get(block, 0) + len(text)
    held = page.summed({0: 0} | own, page.block)
    needed = held[0] * (HELD_SHARE if any(page.content[block] for *_, block in lines) else 1)
    holder = max(number for number, size in held.items() if size >= needed and page.kind[number] in HOLDERS)
    marked = holder
    found: dict[str, int] = {}
    while marked := page.content[marked]:
        found.setdefault(page.kind[marked], marked)
        marked = page.parent[marked]
    holder = found.get("article", found.get("main", holder))

    inside = [line for line in lines if holder <= line[3] <= page.last[holder]]
    # Outside an article, links that follow each other are a menu; a single one is part of the text.
    links = [not page.content[block] and 2 * linked > len(text) for text, _, linked, block in inside]
    alone = [not before and not after for before, after in zip([False, *links], [*links[1:], False], strict=False)]
    return "\n\n".join(text for (text, *_), link, single in zip(inside, links, alone, strict=True) if not link or single)


def extract_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """The main text of every page and its length in code points.

    Returns one row per input row with the input's other columns, ``text`` and
    ``n_chars``; a column of those names in the input is replaced. Null and
    empty pages, and pages without text, give "" and 0.
    """
    kept = [name for name in pages.columns if name not in (html, "text", "n_chars")]
    schema = pages.select(*[f"`{name}`" for name in kept]).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 128):
                batch = whole.slice(at, 128)
                texts = [main_text(value.as_py()) for value in batch.column(len(kept))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[: len(kept)], pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], names=schema.names)

    return pages.select(*[f"`{name}`" for name in kept], html).mapInArrow(run, schema)


def page_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
