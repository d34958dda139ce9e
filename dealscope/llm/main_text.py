"""The main text of web pages, separated from what surrounds it by minimum cuts.

A page is cut into blocks of text at its block-level elements.  A classifier
prices both labels of each block: what the markup around it says (semantic
elements, and words in ``class`` and ``id``), and what its shape says (length,
share of links, kind of element, closing punctuation).  The evidence of shapes is
learned from the given pages, whose semantic elements label most blocks.

The blocks are nodes of a flow network.  Their prices are capacities from the
source (content) or to the sink (boilerplate); edges tie each block to the one
before it and to the one before it in the same parent element.  The minimum cut
is the cheapest labelling, so a short line between two paragraphs stays with
them, and marked blocks, such as an advert inside the text, still drop out.

White space inside a block becomes one space, and blocks are joined by line
breaks.  Pages that are null, empty or without an article give empty text.
Broken markup never fails: unclosed elements end with their parent, and a tag cut
off at the end of a page is ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.session import tables

#: Words in class or id that name page furniture; it stays furniture with all it holds.
FURNITURE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    captcha comment comments consent cookie cookies copyright discussion disqus feedback
    footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices
    notification pager pagination popup promo promoted promotion recommended related replies reply
    respond share sharing sidebar signup skip social sponsor sponsored subscribe teaser
    toolbar""".split())
#: Words in class or id that name the main text, unless a word above stands beside them.
ARTICLE_WORDS = frozenset("article articlebody content entry main post prose story".split())
#: Prefixes of class names that describe the page and not the element itself.
_ABOUT_PAGE = re.compile(r"\b(?:has|with|without|no)[-_]\S*")

FURNITURE = frozenset("nav footer aside menu dialog".split())
HIDDEN = frozenset("button canvas datalist head math object select svg template video audio".split())
_RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
_INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark
    meter nobr output picture progress q s samp small source span strike strong sub sup time track
    tt u var wbr""".split())
_EMPTY = frozenset("area base col embed hr link meta param".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LISTED = frozenset("li dd dt td th".split())

_TAG = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+(?:["'][^>]*+)?)(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Log-odds of content given by the markup around a block.
IN_ARTICLE, IN_ARTICLE_CLASS, IN_FURNITURE, BESIDE_ARTICLE = 4.0, 1.5, -10.0, -4.0
#: What cutting between two blocks costs: neighbours, and neighbours in one parent.
NEXT_TO, SAME_PARENT = 0.5, 1.0

#: Sightings assumed before any page is read: (content, boilerplate) for each trait.
PRIOR = {("links", 0): (60, 20), ("links", 1): (30, 20), ("links", 2): (5, 30), ("links", 3): (2, 60),
         ("words", 0): (5, 60), ("words", 1): (20, 40), ("words", 2): (40, 10), ("words", 3): (60, 3),
         ("kind", "heading"): (30, 15), ("kind", "listed"): (20, 40), ("kind", "other"): (60, 40),
         ("ends", True): (60, 15), ("ends", False): (20, 60)}


@dataclass
class Block:
    """A stretch of text between two block-level tags."""
    text: str
    markup: float
    parent: int
    traits: tuple


@dataclass
class _Element:
    """An open element: ``fixed`` if no article inside can change what its markup says."""
    tag: str
    number: int = 0
    markup: float = 0.0
    fixed: bool = False
    hidden: bool = False


def _enter(tag: str, attributes: str, parent: _Element, number: int) -> _Element:
    """What the markup says inside an element, given its parent."""
    here = _Element(tag, number, parent.markup, parent.fixed, parent.hidden or tag in HIDDEN)
    if here.fixed or here.hidden:
        return here
    names = " ".join(_NAMES.findall(attributes)) if attributes else ""
    words = {w.lower() for w in _WORDS.findall(_ABOUT_PAGE.sub("", names))} if names else set()
    in_article = parent.markup == IN_ARTICLE
    if tag in FURNITURE or (words & FURNITURE_WORDS and tag not in ("html", "body", "main")):
        here.markup, here.fixed = IN_FURNITURE, True
    elif tag in ("article", "main"):
        here.markup = IN_ARTICLE
    elif tag == "form" or (tag == "header" and not in_article):
        here.markup = IN_FURNITURE  # but some pages are one large form
    elif words & ARTICLE_WORDS:
        here.markup = max(parent.markup, IN_ARTICLE_CLASS)
    return here


def _traits(text: str, linked: float, tag: str) -> tuple:
    """The shape of a block; ``linked`` is the share of its text inside links."""
    words = text.count(" ") + 1
    return (("links", 0 if not linked else 1 if linked < 0.34 else 2 if linked < 0.67 else 3),
            ("words", 0 if words < 4 else 1 if words < 12 else 2 if words < 30 else 3),
            ("kind", "heading" if tag in _HEADINGS else "listed" if tag in _LISTED else "other"),
            ("ends", text[-1] in ".!?:;…。！？"))


class _Reader:
    """Follows the tags of a page and collects its visible blocks."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [_Element("")]
        self.elements = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.link_depth = 0

    def add(self, text: str):
        if text and not self.open[-1].hidden:
            self.pieces.append(text)
            self.linked += len(text) if self.link_depth else 0

    def close_block(self):
        raw = "".join(self.pieces)
        text = " ".join(html.unescape(raw).split())
        if text:
            here = self.open[-1]
            self.blocks.append(Block(text, here.markup, self.open[-2].number if here.tag else 0,
                                     _traits(text, self.linked / len(raw), here.tag)))
        self.pieces.clear()
        self.linked = 0

    def start(self, tag: str, attributes: str):
        if self.open[-1].tag == "p" or (tag in _LISTED and self.open[-1].tag == tag):
            self.open.pop()
        self.elements += 1
        self.open.append(_enter(tag, attributes, self.open[-1], self.elements))

    def end(self, tag: str):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if self.link_depth > len(self.open):
            self.link_depth = 0


def read_blocks(source: str) -> list[Block]:
    """All visible blocks of a page, in order."""
    page, end, found = _Reader(), 0, _TAG.search(source)
    while found:
        page.add(source[end:found.start()])
        end, (closing, tag, attributes) = found.end(), found.groups()
        tag = tag.lower() if tag else ""
        if tag in _RAW:
            close = None if closing else re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, end)
            end = end if closing else close.end() if close else len(source)
        elif tag == "br":
            page.add(" ")
        elif tag == "a":
            page.link_depth = 0 if closing else len(page.open)
        elif tag and tag not in _INLINE:
            page.close_block()
            if closing:
                page.end(tag)
            elif tag not in _EMPTY:
                page.start(tag, attributes)
        found = _TAG.search(source, end)
    page.add(source[end:])
    page.close_block()
    return page.blocks


def minimum_cut(prices: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the network is cut most cheaply.

    A positive price is a node's capacity from the source, a negative one that to
    the sink.  Flow leaves each supplied node by shortest paths.  Once it finds no
    more way to the sink, neither will any later flow from the nodes it reached, so
    these are settled and never searched again.
    """
    room: list[dict[int, float]] = [{} for _ in prices]
    for a, b, capacity in edges:
        room[a][b] = room[b][a] = room[a].get(b, 0.0) + capacity
    left, with_source = list(prices), [False] * len(prices)
    for start in range(len(prices)):
        while left[start] > 0 and not with_source[start]:
            came, queue, goal = {start: start}, deque([start]), None
            while queue and goal is None:
                at = queue.popleft()
                for to, capacity in room[at].items():
                    if capacity > 0 and to not in came and not with_source[to]:
                        came[to] = at
                        queue.append(to)
                        if left[to] < 0:
                            goal = to
                            break
            if goal is None:
                for at in came:
                    with_source[at] = True
                break
            way, at = [], goal
            while at != start:
                way.append((came[at], at))
                at = came[at]
            flow = min(left[start], -left[goal], *(room[a][b] for a, b in way))
            for a, b in way:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[goal] += flow
    return with_source


def main_text(source: str | None, shapes: dict) -> str:
    """The blocks of a page on the content side of its minimum cut."""
    blocks = read_blocks(source or "")
    beside = BESIDE_ARTICLE if any(b.markup == IN_ARTICLE for b in blocks) else 0.0
    prices, edges, last = [], [], {}
    for i, block in enumerate(blocks):
        shape = sum(shapes[t] for t in block.traits) / len(block.traits)
        prices.append(shape + (block.markup if block.markup in (IN_ARTICLE, IN_FURNITURE)
                               else block.markup + beside))
        if i:
            edges.append((i - 1, i, NEXT_TO))
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    return "\n".join(b.text for b, kept in zip(blocks, minimum_cut(prices, edges)) if kept)


def _count_traits(batches):
    """How often each trait occurs in blocks that their markup labels."""
    seen = Counter()
    for batch in batches:
        for source in batch.column(0):
            for block in read_blocks(source.as_py() or ""):
                if block.markup in (IN_ARTICLE, IN_FURNITURE):
                    seen.update((name, str(value), block.markup > 0) for name, value in block.traits)
    yield pa.RecordBatch.from_pylist(
        [{"name": n, "value": v, "content": c, "n": k} for (n, v, c), k in seen.items()],
        pa.schema([("name", pa.string()), ("value", pa.string()), ("content", pa.bool_()),
                   ("n", pa.int64())]))


def learn_shapes(pages: DataFrame) -> dict:
    """Log-odds of content for each trait of a block, counted over all pages."""
    rows = pages.select("html").mapInArrow(
        _count_traits, "name string, value string, content boolean, n long").groupBy(
        "name", "value", "content").agg(F.sum("n").alias("n")).collect()  # a row per trait and label
    seen = {(r["name"], r["value"], r["content"]): r["n"] for r in rows}
    totals = {(name, side): sum(p[side] for (n, _), p in PRIOR.items() if n == name)
              + sum(k for (n, _, c), k in seen.items() if n == name and c == (side == 0))
              for name, _ in PRIOR for side in (0, 1)}

    def share(name, value, side):
        count = PRIOR[name, value][side] + seen.get((name, str(value), side == 0), 0)
        return count / totals[name, side]
    return {t: max(-4.0, min(4.0, log(share(*t, 0) / share(*t, 1)))) for t in PRIOR}


def _extract(batches, shapes: dict):
    for batch in batches:
        texts = [main_text(source.as_py(), shapes) for source in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["row", "text", "n_chars"])


def extract_main_text(pages: DataFrame, shapes: dict, keep: list[str]) -> DataFrame:
    """``row`` with the columns to keep, the main text and its number of characters."""
    rows = pages.select(F.struct(*keep).alias("row"), "html")
    return rows.mapInArrow(partial(_extract, shapes=shapes),
                           f"row {rows.schema['row'].dataType.simpleString()}, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    pages = tables(spark, data_dir, "pages")
    return extract_main_text(pages, learn_shapes(pages), ["page_id", "url"]).select(
        "row.page_id", "row.url", "text", "n_chars")
