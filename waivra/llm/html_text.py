"""The main text of web pages, found by how densely text fills the page's elements.

Prose has many characters per tag and few of them in links; menus and lists of teasers
are the other way round. Every element gets a density, its characters per tag adjusted
for links, and the sum of the densities of what stands directly in it. The sum is
largest at the element that holds the paragraphs side by side. What is marked as
something other than the article (menus, adverts, comments and so on) counts as absent.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_words = lambda text: frozenset(text.split())
#: Elements that never hold any of the article.
DROPPED = _words("head title script style noscript template nav footer aside form button select textarea "
                 "iframe object svg dialog menu")
#: Parts of a class, id or role that mark something other than the article.
MARKS = _words("ad ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs comment comments "
               "complementary consent contentinfo cookie cookies copyright dialog disqus footer form login masthead menu "
               "modal nav navbar navigation newsletter notice notices overlay pagination popup promo related respond "
               "search share sharing sidebar social sponsor sponsored subscribe widget")
#: A class that begins so describes its surroundings, as in has-sidebar.
_ABOUT = _words("has no with without")
VOID = _words("area base br col embed hr img input link meta source track wbr")
#: Elements that begin and end a block of text. A paragraph ends where another block begins.
BLOCKS = _words("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot "
                "tr td th blockquote pre figure figcaption address details summary fieldset hgroup header center "
                "nav footer aside form dialog menu")
#: Elements that end others of their kind that are still open, up to the list or table around them.
_ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "tr td th",
         "tbody": "thead tbody tr td th", "tfoot": "thead tbody tr td th", "option": "option"}
_ENDS = {tag: _words(ended) for tag, ended in _ENDS.items()}
_AROUND = _words("ul ol dl table select")


class _Page(HTMLParser):
    """The elements of a page in the order in which they begin, and its text in pieces."""

    def __init__(self, html: str):
        super().__init__()
        self.names, self.parents, self.marked = ["html"], [0], [False]
        self.pieces: list[tuple[int, str]] = []
        self._open, self._count = [0], Counter(["html"])
        self.feed(html)
        self.close()

    def _close_down_to(self, depth: int) -> None:
        for node in self._open[depth:]:
            self._count[self.names[node]] -= 1
        del self._open[depth:]

    def _end(self, tags: frozenset[str], stop: frozenset[str]) -> None:
        """Close the outermost of ``tags`` that is open within the nearest of ``stop``."""
        if not any(self._count[tag] for tag in tags):
            return
        found = None
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.names[self._open[depth]]
            if name in tags:
                found = depth
            elif name in stop:
                break
        if found:
            self._close_down_to(found)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self._count[tag]:
            return
        if tag in BLOCKS:
            self._end(frozenset(["p"]), BLOCKS)
        if tag in _ENDS:
            self._end(_ENDS[tag], _AROUND)
        node = len(self.names)
        self.names.append(tag)
        self.parents.append(self._open[-1])
        self.marked.append(tag not in ("body", "main") and _is_marked(attrs))
        if tag in BLOCKS or tag in ("br", "hr"):
            self.pieces.append((node, " "))
        if tag not in VOID:
            self._open.append(node)
            self._count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._count[tag] or tag == "html":
            return
        stop = _words("table td th") if tag in BLOCKS and tag not in ("table", "thead", "tbody", "tfoot", "tr") else (
            _words("table") if tag in BLOCKS else BLOCKS)
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.names[self._open[depth]]
            if name == tag:
                self._close_down_to(depth)
                break
            if name in stop:
                return
        if tag in BLOCKS:
            self.pieces.append((self._open[-1], " "))

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._open[-1], data))


def _is_marked(attrs: list[tuple[str, str | None]]) -> bool:
    for name, value in attrs:
        if name == "hidden":
            return True
        if name in ("class", "id", "role"):
            for label in (value or "").lower().split():
                parts = re.split("[-_]+", label)
                if parts[0] not in _ABOUT and not MARKS.isdisjoint(parts):
                    return True
    return False


def _density(chars: int, tags: int, link_chars: int, link_tags: int, share: float) -> float:
    """Characters per tag, less the more of them are links; ``share`` is that of links in the page."""
    if not chars:
        return 0.0
    base = log(chars / max(chars - link_chars, 1) * link_chars + share * chars + e ** e)
    return chars / max(tags, 1) * log(max(1.0, chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1))) / log(base)


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none.

    The densest element is looked for within the page's articles if it marks any, and
    the whole article around it is taken. Otherwise the element grows along its path to
    the body, as long as what is around it is denser than a threshold between the
    densities of the body and of the element.
    """
    page = _Page(html or "")
    names, parents, size = page.names, page.parents, len(page.names)
    holds = [name in ("article", "main") and not mark for name, mark in zip(names, page.marked)]
    ends = list(range(1, size + 1))
    for node in range(size - 1, 0, -1):
        ends[parents[node]] = max(ends[parents[node]], ends[node])
        holds[parents[node]] |= holds[node]

    # A mark on what surrounds the article doesn't speak of the article.
    absent, within, linked = [False] * size, [""] * size, [False] * size
    for node in range(1, size):
        name, parent = names[node], parents[node]
        within[node] = "article" if "article" in (name, within[parent]) else "main" if name == "main" else within[parent]
        absent[node] = (absent[parent] or name in DROPPED or page.marked[node] and not (holds[node] and name != "article")
                        or name == "header" and not within[parent])
        linked[node] = linked[parent] or name == "a"

    own = [0] * size
    for node, text in page.pieces:
        if not absent[node]:
            own[node] += len(text.strip())
    chars, tags = own[:], [0] * size
    link_chars = [n if link else 0 for n, link in zip(own, linked)]
    link_tags = [int(name == "a") for name in names]
    for node in range(size - 1, 0, -1):
        if not absent[node]:
            for total, more in ((chars, 0), (tags, 1), (link_chars, 0), (link_tags, 0)):
                total[parents[node]] += total[node] + more
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    density = [_density(*counts, share) for counts in zip(chars, tags, link_chars, link_tags)]
    sums = [_density(n, 1, n if link else 0, int(link), share) for n, link in zip(own, linked)]
    for node in range(1, size):
        sums[parents[node]] += density[node]

    for kind in ("article", "main", ""):
        pool = [node for node in range(size) if chars[node] and not absent[node] and within[node].startswith(kind)]
        if pool:
            break
    best = max(pool, key=sums.__getitem__)
    if kind:
        while names[best] != kind or within[parents[best]] == kind == "article":
            best = parents[best]
    else:
        body = next((node for node in range(size) if names[node] == "body"), 0)
        threshold = sqrt(density[body] * density[best])
        while best > body and density[parents[best]] >= threshold:
            best = parents[best]
    return " ".join("".join(
        text for node, text in page.pieces if best <= node < ends[best] and not absent[node]).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (characters of text) of every row of ``pages`` (page_id, url, html).

    A null or empty html has an empty text. Repeated rows give repeated rows, a null
    page_id or url stays null, and other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
