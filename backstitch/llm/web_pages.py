"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each task aligns the DOM trees of its pages
with those of the same host by simple tree matching, and notes which text each
aligned node holds. Alike siblings (same tag and class) count as one node. Over
all tasks, a node that holds the same text on most pages of its host is
template, inside articles too; nodes whose text varies are content. Pages with
the same text count once, and an article that would lose half of its text or more
is one that its host repeats with changes, so it stays whole.

Of the content, blocks whose tag or class marks them as something else than an
article (menus, adverts, forms, comments and so on) are left out. If a page has
article or main elements with text, only text inside those counts.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined in page order by one space. Null and empty pages, and
pages without an article, give ''. Rows with the same URL are judged one by one.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backstitch.operators.skew import join_dimension
from backstitch.tables import read_table

# Elements without text of their own, and those that break a line of text.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt",
         "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
         "html", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
         "thead", "tr", "ul"}
# Opening one of these ends an open element of the same row, as browsers do.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Anything else ends an open head.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
NOISE_TAGS = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "button",
              "select", "textarea", "iframe", "svg", "object", "canvas", "dialog", "menu"}
COMMENTS = {"comment", "comments", "disqus"}
NOISE_NAMES = COMMENTS | {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
# Words that only say where or how something is shown: 'site-footer' is a footer, 'share-price' is no share button.
PLACES = {"area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "inner", "item", "items", "left",
          "links", "list", "main", "page", "post", "posts", "right", "section", "site", "slot", "text", "top", "wrapper"}
ARTICLE = {"article", "main"}
SHARE = 0.5
MIN_PAGES = 3


@dataclass
class Node:
    """Alike siblings of a page; ``path`` stands for the labels down to here."""

    path: int
    children: dict[str, Node] = field(default_factory=dict)


@dataclass(eq=False)
class Element:
    """An open element. ``noise`` is the element that makes it noise; ``doubt`` is noise that an article was found in."""

    tag: str
    node: Node
    noise: Element | None = None
    doubt: tuple[Element, ...] = ()
    article: bool = False
    comments: bool = False
    closed: bool = False


def noise_words(names: list[str]) -> set[str]:
    """The noise words among the names that have no other words, but for places and numbers."""
    parts = [set(re.split(r"[-_\d]+", name)) - {""} for name in names]
    return NOISE_NAMES & set().union(*(p for p in parts if p <= NOISE_NAMES | PLACES))


def text_hash(text: str, before: int = 0) -> int:
    return zlib.crc32(text.encode("utf-8", "replace"), before)


def node_texts(blocks: list[tuple[Element, str]]) -> dict[int, int]:
    """For each node's path, a hash of all its text."""
    found: dict[int, int] = {}
    for element, text in blocks:
        found[element.node.path] = text_hash(text, found.get(element.node.path, 0))
    return found


class Page(HTMLParser):
    """The tree of a page, and ``blocks``: (element, text) in page order, without noise."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node(0)
        self.stack, self.open, found = [Element("", self.root)], [], []
        self.blocks = found
        self.feed(html)
        self.close()
        self.end_block()
        # An article counts if the advert or menu around it was only left open before it.
        self.blocks = [(element, text) for element, text in found if not any(around.closed for around in element.doubt)]

    def end_block(self) -> None:
        text = " ".join("".join(self.open).split())
        if text:
            self.blocks.append((self.stack[-1], text))
        self.open = []

    def close_to(self, depth: int) -> None:
        if any(element.tag in BLOCK for element in self.stack[depth:]):
            self.end_block()
        del self.stack[depth:]

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            for depth, element in enumerate(self.stack[:4]):
                if element.tag == "head":
                    self.close_to(depth)
                    break
        if tag in BLOCK:
            self.end_block()
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.stack[depth].tag == "p" or self.stack[depth].tag in CLOSES.get(tag, ()):
                    self.close_to(depth)
                if depth < len(self.stack) and self.stack[depth].tag in BLOCK - {"p"}:
                    break
        if tag in EMPTY:
            return
        above = self.stack[-1]
        values = dict(attrs)
        classes = (values.get("class") or "").lower()
        names = [] if tag in ("html", "body", "main") else \
            f"{classes} {values.get('id') or ''} {values.get('role') or ''}".lower().split()
        words = noise_words(names) if names else set()
        element = Element(tag, above.node, above.noise, above.doubt, above.article or tag in ARTICLE)
        if tag in ARTICLE and above.noise and not above.article and not above.noise.comments:
            element.noise, element.doubt = None, (*above.doubt, above.noise)
        element.comments = not COMMENTS.isdisjoint(words)
        if element.comments or not element.noise and (
                words or tag in NOISE_TAGS or "hidden" in values or (tag == "header" and not above.article)):
            element.noise = element
        if tag in BLOCK or element.noise is not above.noise:  # text inside other inline elements belongs to the block around
            label = re.sub(r"\d+", "", f"{tag} {classes}")
            element.node = above.node.children.get(label) or Node(text_hash(label, above.node.path))
            above.node.children[label] = element.node
        self.stack.append(element)

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self.stack[depth].closed = True
                self.close_to(depth)
                return
            if self.stack[depth].tag in ARTICLE and tag not in ("body", "html", *ARTICLE):
                return

    def handle_data(self, data):
        if not self.stack[-1].noise:
            self.open.append(data)


def heaviest_in_order(places: list[int], sizes: list[int]) -> list[int]:
    """Indexes of the rising places with the largest sum of sizes; no place occurs twice."""
    ends, totals, last, before = [], [], [], []  # for each useful last place: the best sum up to it, and its index
    for i, (place, size) in enumerate(zip(places, sizes)):
        at = bisect_left(ends, place)
        before.append(last[at - 1] if at else -1)
        total = size + (totals[at - 1] if at else 0)
        stop = at
        while stop < len(ends) and totals[stop] <= total:
            stop += 1
        ends[at:stop], totals[at:stop], last[at:stop] = [place], [total], [i]
    chain, i = [], last[-1] if last else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(known: Node, page: Node) -> set[int]:
    """Paths of the page's nodes that fit the host's tree, which takes in nodes new to it.

    Simple tree matching: the most nodes that pair up level by level and in order.
    """
    pairs, places, below = [(known, page)], [0], []
    for a, b in pairs:  # grows on the way down
        order = {label: i for i, label in enumerate(a.children)}
        common = [label for label in b.children if label in order]
        below.append(range(len(pairs), len(pairs) + len(common)))
        pairs += [(a.children[label], b.children[label]) for label in common]
        places += [order[label] for label in common]
    sizes, kept = [1] * len(pairs), [[]] * len(pairs)
    for i in range(len(pairs) - 1, -1, -1):
        found = below[i]
        kept[i] = [found[k] for k in heaviest_in_order([places[j] for j in found], [sizes[j] for j in found])]
        sizes[i] += sum(sizes[j] for j in kept[i])
    matched, new = [0], []
    for i in matched:
        matched += kept[i]
        a, b = pairs[i]
        if b.children.keys() <= a.children.keys():
            continue
        merged, waiting = {}, []
        for label, node in b.children.items():  # new siblings go before the next one that both have
            if label in a.children:
                merged.setdefault(label, []).extend(waiting)
                waiting = []
            else:
                waiting.append((label, node))
                new.append(node)
        children = {}
        for label, node in a.children.items():
            children.update(merged.get(label, ()))
            children[label] = node
        a.children = children | dict(waiting)
    for node in new:
        new += node.children.values()
    return {pairs[i][1].path for i in matched} | {node.path for node in new}


def host_of(url):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """(host, constant): per host, the nodes (path and text) that are the same on most pages that have them."""

    def nodes(batches):
        trees: dict[str, Node] = {}
        for rows in batches:
            found = []
            for host, html in zip(rows.column("host").to_pylist(), rows.column("html").to_pylist()):
                page = Page(html or "")
                if not page.blocks:
                    continue
                whole = text_hash(" ".join(text for _, text in page.blocks))
                fitting = align(trees.setdefault(host, Node(0)), page.root)
                found += [(host, path, text, whole) for path, text in node_texts(page.blocks).items() if path in fitting]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()), *(
                pa.array([f[k] for f in found], pa.int64()) for k in (1, 2, 3))], ["host", "path", "text", "page"])

    held = pages.select("host", "html").mapInArrow(nodes, "host string, path long, text long, page long").distinct()
    counts = held.groupBy("host", "path", "text").agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("host", "path").agg(F.sum("n").alias("pages"), F.max_by("text", "n").alias("text"), F.max("n").alias("n"))
    constant = most.where((F.col("n") >= MIN_PAGES) & (F.col("n") > F.col("pages") * SHARE))
    return constant.groupBy("host").agg(F.collect_list(F.struct("path", "text")).alias("constant"))


def main_text(html: str | None, constant: set[tuple[int, int]]) -> str:
    """The blocks that are not template, joined; only those inside articles if there are any."""
    blocks = Page(html or "").blocks
    template = {path for path, text in node_texts(blocks).items() if (path, text) in constant}
    inside = [block for block in blocks if block[0].article]
    varying = " ".join(text for element, text in inside or blocks if element.node.path not in template)
    whole = " ".join(text for _, text in inside)
    return whole if 2 * len(varying) <= len(whole) else varying


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text) for every row."""
    plain = pages.select(pages[page_id].alias("page_id"), pages[url].alias("url"), pages[html].alias("html"),
                         host_of(pages[url]).alias("host"))
    learned = templates(plain).checkpoint().withColumnRenamed("host", "template_host")
    known = join_dimension(plain, "host", learned, "template_host", "left", skewed=True)

    def extract(batches):
        for rows in batches:
            texts = [main_text(body, {(c["path"], c["text"]) for c in constant or ()}) for body, constant in
                     zip(rows.column("html").to_pylist(), rows.column("constant").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = plain.schema["page_id"].dataType.simpleString()
    return known.select("page_id", "url", "html", "constant").mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The article of every web page, without anything around it."""
    found = extract_text(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
