"""Main text of web pages, found by comparing each page with its nearest neighbour on the same host.

Pages are brought into URL order per host. A page's lines are aligned with those of the page before
it by a longest common subsequence. The block that differs most is the article; outside it everything
goes, and lines that both pages share are deleted as the site's template, except where an article
quotes them. Copies of a page, which would share all its lines, are passed over and get the same text.
Elements that say by tag, role, class or id that they surround an article (menus, adverts, forms,
reader comments) take no part, as their words may differ on every page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.session import shuffle_partitions

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that can hold an article.
BLOCKS = set("article center div main section table td".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = "script style template noscript title svg iframe object select textarea button"
FURNITURE_TAGS = set("nav footer aside form dialog menu head".split())
FURNITURE_ROLES = set("navigation banner contentinfo complementary search form dialog alert".split())
# Words that class names and ids use for what surrounds an article.
FURNITURE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead menu nav "
    "navbar navigation newsletter notice pager pagination popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)

# Up to so many bits, the rows of a comparison of two pages are kept in memory.
KEPT_BITS = 1 << 26

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<unseen>{UNSEEN.replace(' ', '|')})\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Line:
    text: str
    # Number of the innermost block element around the line; 0 is the page itself.
    block: int
    headline: bool
    furniture: bool
    article: bool


@dataclass
class Page:
    lines: list[Line] = field(default_factory=list)
    # By block, the block around it. Blocks are numbered in the order of their start tags.
    parents: list[int] = field(default_factory=lambda: [0])


def _is_furniture(tag: str, rest: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "main") or "=" not in rest:
        return False
    for name, *values in NAMED.findall(rest):
        for word in "".join(values).lower().split():
            parts = [word] if name.lower() == "role" else re.split("[-_]+", word)
            names = FURNITURE_ROLES if name.lower() == "role" else FURNITURE_NAMES - {"header"} if in_article else FURNITURE_NAMES
            if parts[-1] in names or parts[0] in names - {"header", "nav", "menu", "social", "share"}:
                return True
    return False


@dataclass
class _Reader:
    """The page found so far and the elements that are open."""

    page: Page = field(default_factory=Page)
    open: list[tuple[str, int, bool, bool]] = field(default_factory=lambda: [("", 0, False, False)])
    words: list[str] = field(default_factory=list)
    # By tag, where its open elements are in ``open``.
    places: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))

    def end_line(self) -> None:
        text = " ".join(unescape("".join(self.words)).split())
        self.words.clear()
        if text:
            _, block, furniture, article = self.open[-1]
            self.page.lines.append(Line(text, block, bool(self.places["h1"]), furniture, article))

    def start(self, tag: str, rest: str) -> None:
        if tag == "p" and self.open[-1][0] in ("p", *INLINE):
            self.end("p")
        if tag == "li" and self.open[-1][0] == "li":
            self.end("li")
        _, block, furniture, article = self.open[-1]
        named = _is_furniture(tag, rest, article)
        if tag in ("article", "main") and not named:
            furniture, article = furniture and article, True
        if tag in BLOCKS:
            self.page.parents.append(block)
            block = len(self.page.parents) - 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, block, furniture or named, article))

    def end(self, tag: str) -> None:
        if self.places[tag]:
            i = self.places[tag][-1]
            for inner, *_ in self.open[i:]:
                self.places[inner].pop()
            del self.open[i:]


def read_page(html: str | None) -> Page:
    """The lines of text of a page in order, with character references decoded and single spaces."""
    reader, at, html = _Reader(), 0, html or ""
    for token in TOKEN.finditer(html):
        reader.words.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            reader.words.append(" ")
        elif tag not in INLINE and token[0][1] not in "!?" and not token["unseen"]:
            reader.end_line()
        if tag and token["close"]:
            reader.end(tag)
        elif tag and tag not in VOID and not token["rest"].endswith("/"):
            reader.start(tag, token["rest"])
    reader.words.append(html[at:])
    reader.end_line()
    return reader.page


def _subsequence_rows(own: list, other: list) -> Iterator[int]:
    """After each item of ``own``, a number whose bit j is 0 where ``other[j]`` lengthens the common subsequence."""
    places, full = defaultdict(int), (1 << len(other)) - 1
    for j, item in enumerate(other):
        if item is not None:
            places[item] |= 1 << j
    row = full
    for item in own:
        met = row & places.get(item, 0)
        row = ((row + met) | (row - met)) & full
        yield row


def _subsequence_lengths(own: list, other: list) -> np.ndarray:
    """Length of the longest common subsequence of ``own`` with each prefix of ``other``."""
    *_, row = _subsequence_rows(own, other)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[: len(other)] == 0)])


def shared_lines(own: list, other: list) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``; null items match nothing.

    A whole column of the comparison is one number, so that pages of 50,000 lines take seconds. Long
    pages are halved where the best subsequence passes (Hirschberg), which bounds the memory.
    """
    found, parts = set(), [(0, len(own), 0, len(other))]
    while parts:
        first, last, low, high = parts.pop()
        if first == last or low == high:
            continue
        mine, theirs = own[first:last], other[low:high]
        if len(mine) > 1 and len(mine) * len(theirs) > KEPT_BITS:
            half = len(mine) // 2
            ahead = _subsequence_lengths(mine[:half], theirs)
            behind = _subsequence_lengths(mine[half:][::-1], theirs[::-1])[::-1]
            cut = low + int(np.argmax(ahead + behind))
            parts += [(first, first + half, low, cut), (first + half, last, cut, high)]
            continue
        rows = [(1 << len(theirs)) - 1, *_subsequence_rows(mine, theirs)]
        i, j = len(mine), len(theirs)
        while i and j:
            if rows[i] >> (j - 1) & 1:
                j -= 1
            elif not rows[i - 1] >> (j - 1) & 1:
                i -= 1
            else:
                i, j = i - 1, j - 1
                found.add(first + i)
    return found


def main_text(page: Page, neighbour: list[str] | None) -> str:
    """The lines of the block in which a page differs most from its neighbour (given as its lines of text).

    From the page inwards, a block is entered while it holds over half of the differing text around
    it and every differing headline. Shared lines go, but for those in blocks that also have text of
    their own: these are passages that articles quote.
    """
    lines = [x for x in page.lines if not x.furniture]
    shared = shared_lines([x.text for x in lines], neighbour or [])
    size = len(page.parents)
    differing, headlines, last, largest = [0] * size, [0] * size, list(range(size)), [0] * size
    for i, line in enumerate(lines):
        if i not in shared:
            differing[line.block] += len(line.text)
            headlines[line.block] += line.headline
    own = [n > 0 for n in differing]
    for i in range(size - 1, 0, -1):
        around = page.parents[i]
        differing[around] += differing[i]
        headlines[around] += headlines[i]
        last[around] = max(last[around], last[i])
        if not largest[around] or differing[i] > differing[largest[around]]:
            largest[around] = i
    at = 0
    while (inner := largest[at]) and 2 * differing[inner] > differing[at] and headlines[inner] == headlines[at]:
        at = inner
    kept = [x for i, x in enumerate(lines) if at <= x.block <= last[at] and (i not in shared or x.article or (x.block and own[x.block]))]
    marked = any(x.article for x in kept)
    return "\n".join(x.text for x in kept if x.article or not marked)


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """``key, url, text, n_chars`` of every page: its main text, blocks joined by line breaks.

    The neighbour is the nearest page before in URL order on the same host (without scheme, query or
    fragment) that has other lines, or the next such page for the first one that a
    task reads. Where a task reads only copies of one page of a host, nothing counts as shared. A page
    without html has an empty text; one without url is compared with other such pages. Repeated rows
    have the text of one row. Other columns are ignored.
    """
    address = F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z]+://|[?#].*$", "")
    host, path = F.lower(F.substring_index(address, "/", 1)), F.regexp_replace(address, "^[^/]*", "")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    order = ["host", "path", "key"]

    def run(batches):
        host, page, content, text = None, Page(), None, ""
        # The host's first page and its copies, until a page with other lines is met.
        waiting: list[tuple] = []

        def result(row):
            return pa.RecordBatch.from_arrays([*row, pa.array([text]), pa.array([len(text)], pa.int64())], ["key", "url", "text", "n_chars"])

        for batch in batches:
            hosts, sources = batch.column("host").to_pylist(), batch.column("html")
            for i, name in enumerate(hosts):
                # Taken, not sliced: a row that waits must not keep its batch in memory.
                row = (batch.column("key").take(pa.array([i])), batch.column("url").take(pa.array([i])))
                found = read_page(sources[i].as_py())
                own = [x.text for x in found.lines if not x.furniture]
                if name == host and own == content:
                    if waiting:
                        waiting.append(row)
                    else:
                        yield result(row)
                    continue
                if waiting:
                    text = main_text(page, own if name == host else None)
                    yield from map(result, waiting)
                    waiting = []
                if name == host:
                    text = main_text(found, content)
                    yield result(row)
                else:
                    waiting = [row]
                host, page, content = name, found, own
        if waiting:
            text = main_text(page, None)
            yield from map(result, waiting)

    kind = pages.schema[key].dataType.simpleString()
    near = rows.repartitionByRange(shuffle_partitions(pages.sparkSession), *order).sortWithinPartitions(*order)
    found = near.mapInArrow(run, f"key {kind}, url string, text string, n_chars long")
    return found.toDF(key, url, "text", "n_chars")
