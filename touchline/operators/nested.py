"""Candidate extraction from rendered (fallback-tier) pages by tree structure.

Rendered result pages nest a card table inside each result row, so the flat
record regex of the primary tier would cut rows short.  Here each page is
parsed into an element tree with the standard library's ``html.parser`` and
rows are the outermost ``tr`` around each profile link.  Spark partitions
the pages and runs the parser via ``mapInArrow``; a page is the unit of work,
so no group or page set is ever gathered into one task.

Spark hands rows to Python thousands at a time, whatever their length.  So pages
go there in short pieces, one a row, and a worker needs about the same memory
however many pages a task has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import EURO_MOJIBAKE, POUND_MOJIBAKE
from touchline.schemas import FALLBACK
from touchline.session import ship_package
from touchline.site import DEFAULT_SITE, SiteLayout
from touchline.sources.pages import good_pages, spread_pages

NESTED_SCHEMA = "request_key string, pos int, name string, url string, labels array<string>, value_raw string"
NESTED_ARROW = pa.schema(
    {"request_key": pa.string(), "pos": pa.int32(), "name": pa.string(), "url": pa.string(), "labels": pa.list_(pa.string()), "value_raw": pa.string()}
)
PAGE_ARROW = pa.schema({"request_key": pa.string(), "url": pa.string(), "html": pa.string()})

# Pages that a Python worker holds as text at a time, and characters in a piece of a page.
PAGES_AT_ONCE = 100
PIECE = 2000

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is not rendered.
HIDDEN_TAGS = frozenset(("script", "style", "template"))

_MONEY = re.compile(r"[€$£]\s*[\d.,]+\s*[mkMK]?")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in HIDDEN_TAGS:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed(node.children))


class TreeBuilder(HTMLParser):
    """Element tree with the implied closings browsers apply to tables."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open = [self.root]

    def updatepos(self, i, j):
        """Line numbers aren't needed, and counting them takes time."""
        return j

    def _attrs(self, attrs) -> dict:
        first: dict = {}
        for k, v in attrs:
            first.setdefault(k, "" if v is None else v)
        return first

    def _close_to(self, tag: str, stop: tuple[str, ...]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            t = self.open[i].tag
            if t == tag:
                del self.open[i:]
                return
            if t in stop:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self._close_to("tr", ("table",))
        elif tag in ("td", "th"):
            self._close_to("td", ("tr", "table"))
            self._close_to("th", ("tr", "table"))
        node = Node(tag, self._attrs(attrs), self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, self._attrs(attrs), self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _is_profile(node: Node, site: SiteLayout) -> bool:
    return node.tag == "a" and site.profile_path in node.attrs.get("href", "")


def _outermost_row(node: Node) -> Node | None:
    row = None
    p = node.parent
    while p is not None:
        if p.tag == "tr":
            row = p
        p = p.parent
    return row


def _value_of(row: Node, site: SiteLayout) -> str:
    for cell in row.descendants():
        if cell.tag != "td":
            continue
        classes = cell.attrs.get("class", "").split()
        if all(c in classes for c in site.value_classes):
            txt = cell.text().strip().replace(EURO_MOJIBAKE, "€").replace(POUND_MOJIBAKE, "£")
            if _MONEY.search(txt):
                return txt
    return ""


def candidates_of_page(page_url: str, html: str, site: SiteLayout = DEFAULT_SITE) -> list[tuple]:
    """``(pos, name, url, labels, value_raw)`` of each result row of a page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    out = []
    seen: set[int] = set()
    for link in builder.root.descendants():
        if not _is_profile(link, site):
            continue
        row = _outermost_row(link)
        if row is None or id(row) in seen:
            continue
        seen.add(id(row))
        name = link.text().strip()
        if not name:
            texts = [t for t in (a.text().strip() for a in row.descendants() if _is_profile(a, site)) if t]
            if texts:
                name = max(texts, key=len)
        labels: list[str] = []
        for img in row.descendants():
            if img.tag == "img":
                for attr in ("title", "alt"):
                    v = img.attrs.get(attr, "").strip()
                    if v:
                        labels.append(v)
        for a in row.descendants():
            if a.tag == "a" and site.club_path in a.attrs.get("href", ""):
                t = a.text().strip()
                if t:
                    labels.append(t)
        url = urljoin(page_url or "", link.attrs.get("href", ""))
        out.append((len(out), name, url, labels, _value_of(row, site)))
    return out


def _batch_extractor(site: SiteLayout):
    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = []
                for page in batch.slice(start, PAGES_AT_ONCE).to_pylist():
                    for found in candidates_of_page(page["url"], page["html"] or "", site):
                        rows.append(dict(zip(NESTED_ARROW.names, (page["request_key"], *found))))
                yield pa.RecordBatch.from_pylist(rows, NESTED_ARROW)

    return extract


def in_pieces(pages: DataFrame) -> DataFrame:
    """``request_key, url, piece``: the pieces of each page in order, and after them a row with NULL."""
    pieces = F.regexp_extract_all("html", F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    end = F.array(F.lit(None).cast("string"))
    return pages.select("request_key", "url", F.explode(F.concat(F.coalesce(pieces, F.array().cast("array<string>")), end)).alias("piece"))


def whole_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages that :func:`in_pieces` has cut, up to ``PAGES_AT_ONCE`` in a batch."""
    pages: list[dict] = []
    pieces: list[str] = []
    for batch in batches:
        for key, url, piece in zip(*(batch.column(name) for name in ("request_key", "url", "piece"))):
            if piece.is_valid:
                pieces.append(piece.as_py())
                continue
            pages.append({"request_key": key.as_py(), "url": url.as_py(), "html": "".join(pieces)})
            pieces = []
            if len(pages) == PAGES_AT_ONCE:
                yield pa.RecordBatch.from_pylist(pages, PAGE_ARROW)
                pages = []
    yield pa.RecordBatch.from_pylist(pages, PAGE_ARROW)


def extract_nested(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    """Candidates of every good fallback page, one per outermost result row."""
    ship_package(pages.sparkSession)
    fallback = spread_pages(good_pages(pages, FALLBACK).select("request_key", "url", "html"))
    extract = _batch_extractor(site)
    return in_pieces(fallback).mapInArrow(lambda batches: extract(whole_pages(batches)), NESTED_SCHEMA)


def nested_candidates(pages: DataFrame, site: SiteLayout = DEFAULT_SITE) -> DataFrame:
    return extract_nested(pages, site).select(
        "request_key", F.lit(FALLBACK).alias("tier"), "pos", "name", "url", "labels", "value_raw"
    )
