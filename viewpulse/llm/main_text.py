"""Extract the main text of web pages by composite text density.

A page is parsed to a tree. Each node's density is its characters per tag,
lowered where much of the text is links. The node whose children have the
largest sum of densities lies in the article; other parts join it where they are
as dense as the sparsest node between it and the page's body. Menus, comments and
the like are left out by tag and name, unless they wrap the article.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Outside quotes a tag never holds another "<", so stray ones cost no search through the rest of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>"
    r"|<[!?][^<>]*+>",
    re.I | re.S,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Parts of a page that are never its article.
OTHER_TAGS = frozenset("nav footer aside form button menu dialog head".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: An open element of the value's tags ends where one of the key's begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = frozenset("article main".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "other", "hidden", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, other: bool = False, hidden: bool = False):
        self.tag, self.parent, self.other, self.hidden = tag, parent, other or hidden, hidden
        self.parts: list[Node | str] = []


def parse(html: str) -> Node:
    """The page as a tree of elements and text; unclosed and stray tags are tolerated."""
    root = node = Node("body", None)
    at = 0
    for m in MARKUP.finditer(html):
        if m.start() > at:
            node.parts.append(unescape(html[at : m.start()]))
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            above = node
            while above is not None and above.tag != tag:
                above = above.parent
            if above is not None and above.parent is not None:
                node = above.parent
            continue
        if tag in ("html", "body"):
            continue
        if tag not in INLINE and tag not in VOID:
            node = _close_before(node, tag)
        child = Node(tag, node, _is_other(tag, m[4], node), _is_hidden(tag, m[4]))
        node.parts.append(child)
        if tag not in VOID and not m[4].endswith("/"):
            node = child
    if at < len(html):
        node.parts.append(unescape(html[at:]))
    _keep_wrappers(root)
    return root


def _keep_wrappers(root: Node) -> None:
    """Take back the mark of other parts from forms and named elements that wrap the page's article.

    Such an element holds a main element, or the first article and more text than all unmarked
    parts, or, on a page with neither, most of the text. Text of links doesn't count.
    """
    nodes = _in_page_order(root)
    marked = [node for node in nodes if node.other and not node.hidden and node.tag not in OTHER_TAGS - {"form"}]
    if not marked:
        return
    plain, unmarked = {}, {}
    for node in reversed(nodes):
        inner = [part for part in node.parts if isinstance(part, Node)]
        own = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        shown = node.tag != "a" and not node.hidden
        plain[id(node)] = shown * (own + sum(plain[id(n)] for n in inner))
        unmarked[id(node)] = (shown and not node.other) * (own + sum(unmarked[id(n)] for n in inner))
    main = _around(next((node for node in nodes if node.tag == "main"), None))
    article = _around(next((node for node in nodes if node.tag == "article"), None))
    for node in marked:
        if id(node) in main or id(node) in article and plain[id(node)] > unmarked[id(root)]:
            node.other = False
        elif not main and not article:
            node.other = 2 * plain[id(node)] <= plain[id(root)]


def _around(node: Node | None) -> set[int]:
    found = set()
    while node is not None:
        found.add(id(node))
        node = node.parent
    return found


def _close_before(node: Node, tag: str) -> Node:
    """Where a block element begins, an open paragraph ends; so does an open item before the next one."""
    ends, above = ENDS.get(tag, ()), node
    while above.parent is not None and (above.tag in INLINE or above.tag == "p" or above.tag in ends):
        if above.tag == "p" or above.tag in ends:
            node = above.parent
        above = above.parent
    return node


def _is_other(tag: str, attributes: str, parent: Node) -> bool:
    if tag in OTHER_TAGS or tag == "header" and not _inside(parent, HOLDERS):
        return True
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return bool(names) and tag not in HOLDERS and not OTHER_NAMES.isdisjoint(names.split())


def _is_hidden(tag: str, attributes: str) -> bool:
    return tag == "head" or "hidden" in attributes and re.search(r"\shidden(\s|=|/|$)", attributes) is not None


def _inside(node: Node | None, tags: frozenset) -> bool:
    while node is not None and node.tag not in tags:
        node = node.parent
    return node is not None


def _ordered(root: Node) -> list[Node]:
    """Every node of the page proper, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [part for part in node.parts if isinstance(part, Node) and not part.other]
    return nodes


def main_nodes(root: Node) -> list[Node]:
    """The node with the largest sum of its children's densities, and other parts as dense as its path to the body.

    An article or main element around the node comes whole, and so does another one with a part that dense.
    """
    nodes = _ordered(root)
    for node in reversed(nodes):
        inner = [part for part in node.parts if isinstance(part, Node) and not part.other]
        node.chars = sum(len(part.strip()) for part in node.parts if isinstance(part, str)) + sum(n.chars for n in inner)
        node.tags = sum(n.tags + 1 for n in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(n.link_chars for n in inner)
        node.link_tags = sum(n.link_tags + (n.tag == "a") for n in inner)
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, node.link_tags
        base = log(c / max(1, c - lc) * lc + share * c + e)
        node.density = c / t * log(max(1.0, c / max(1, lc) * t / max(1, lt)), max(base, 1.01)) if c else 0.0
    sums = {id(node): sum(n.density for n in node.parts if isinstance(n, Node) and not n.other) for node in nodes}
    best = max(nodes, key=lambda node: sums[id(node)] if node.chars > node.link_chars else -1.0)
    path, above = [], best
    while above is not None:
        path.append(above)
        above = above.parent
    threshold = min(node.density for node in path)
    first = next((k for k, node in enumerate(path) if node.tag in HOLDERS), None)
    if first is None:
        first = next(k for k, node in enumerate(path) if node.tag not in INLINE and node.tag != "p")
    found = [path[first]]
    for above in path[first + 1 :]:
        beside = [n for n in above.parts if isinstance(n, Node) and not n.other and n not in path]
        while beside:
            node = beside.pop()
            if node.chars <= 2 * node.link_chars:
                continue
            parts = _ordered(node) if node.tag in HOLDERS else [node]
            if node.tag == "h1" or max(part.density for part in parts) >= threshold:
                found.append(node)
            else:
                beside += [n for n in node.parts if isinstance(n, Node) and not n.other]
    places = {id(node): place for place, node in enumerate(_in_page_order(root))}
    return sorted(found, key=lambda node: places[id(node)])


def _in_page_order(root: Node) -> list[Node]:
    found, waiting = [], [root]
    while waiting:
        found.append(node := waiting.pop())
        waiting += [part for part in reversed(node.parts) if isinstance(part, Node)]
    return found


def text_of(node: Node) -> list[str]:
    """Blocks of text below the node, white space inside each turned into single spaces."""
    blocks, line = [], []
    waiting: list[Node | str | None] = [node]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
        elif part is None or part.tag == "br":
            blocks.append("".join(line))
            line = []
        elif not part.other:
            block = part.tag not in INLINE
            waiting += [None] * block + part.parts[::-1] + [None] * block
    return [" ".join(block.split()) for block in [*blocks, "".join(line)] if block.strip()]


def extract(html: str) -> str:
    """The page's main text, its blocks joined by one space; empty if there is none."""
    return " ".join(block for node in main_nodes(parse(html)) for block in text_of(node))


def main_text(html: Column) -> Column:
    """The main text of a column of pages; a null page gives an empty text."""

    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page or "") for page in pages.to_pylist()], pa.string())

    extracted.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(extracted, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return pages.select("page_id", "url", main_text(pages["html"]).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
