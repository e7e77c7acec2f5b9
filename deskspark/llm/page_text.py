"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to their container and, halved each
time, to the containers around it. A container's points are discounted by the share of its
text that is links. The best container is the article, or the longest part of it: the whole
article or main element around it is taken, and siblings that score well or read like prose. Elements that say what they are (menus, forms, adverts, reader
comments, ...) are left out wherever they stand, unless they turn out to be wrapped around
the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

# Comments, elements whose content is not text, declarations, and tags with attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|object|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden""", re.I)
# Words in a class, id or role that mark what is not the article.
_ASIDE = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|adsense|banner|breadcrumbs?|comments?|commentlist|respond|reply|replies|disqus"
    r"|consent|cookies?|gdpr|disclaimer|footer|header|masthead|menu|menubar|nav|navbar|navigation|newsletter|notices?|alert"
    r"|pager|pagination|popup|modal|promo|promotion|related|recommended|share|sharing|sidebar|social|sponsor|sponsored"
    r"|subscribe|signup|login|toolbar|widget|complementary|contentinfo|search)(?:$|[^a-z])"
)
# Of these, what may hold longer texts or more articles than the page's own.
_OTHERS = re.compile(r"(?:^|[^a-z])(?:comments?|commentlist|respond|reply|replies|disqus|related|recommended)(?:$|[^a-z])")
_WORD_EDGE = re.compile(r"(?<=[a-z])(?=[A-Z])")

LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "option", "head", "menu", "dialog", "canvas", "audio", "video", "map", "fieldset", "label", "legend"}
PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "li", "dt", "dd", "td", "th", "blockquote", "figcaption", "address", "caption"}
CONTAINERS = {"html", "body", "div", "section", "article", "main", "header", "ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "tr", "figure", "center", "details", "summary", "hr"}
BLOCKS = LEFT_OUT | PARAGRAPHS | CONTAINERS
EMPTY = {"hr"}
_TITLED = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
# Opening one of these closes an open one of the same kind.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
# What an element is taken for: text, an aside that may be a wrapper, a sure aside.
TEXT, LOOSE, FIRM = 0, 1, 2
# Elements that mark the article: an aside around one may be a wrapper.
_MARKS = {"h1": 1, "article": 2, "main": 4}
_BONUS = {"article": 50.0, "main": 30.0, "section": 3.0, "div": 3.0}


class _Node:
    __slots__ = ("tag", "names", "parent", "aside", "out", "prose", "marks", "points", "chars", "link_chars")

    def __init__(self, tag: str, names: str, parent: _Node | None, aside: int):
        self.tag, self.names, self.parent, self.aside = tag, names, parent, aside
        self.out, self.prose, self.marks = False, 0, 0
        self.points, self.chars, self.link_chars = _BONUS.get(tag, 0.0), 0, 0


def _class(attrs: str) -> str:
    found = _CLASS.search(attrs) if attrs else None
    return (found[1] or found[2] or found[3] or "") if found else ""


def _aside(tag: str, attrs: str, parent: _Node) -> int:
    if tag in LEFT_OUT:
        return LOOSE if tag in ("form", "fieldset", "head") else FIRM
    if tag == "header":  # the page's header, not an article's own
        node = parent
        while node and node.tag not in ("article", "main"):
            node = node.parent
        if node is None:
            return LOOSE
    if not attrs or tag in ("html", "body"):
        return TEXT
    if _HIDDEN.search(attrs):
        return FIRM
    # Ids of headlines and paragraphs are made from their text.
    naming = _CLASS if tag in _TITLED else _NAMES
    names = _WORD_EDGE.sub(" ", " ".join(a or b or c for a, b, c in naming.findall(attrs))).lower()
    if tag == "article":
        return FIRM if "comment" in names else TEXT
    if not names or tag in ("main", "header") or not _ASIDE.search(names):
        return TEXT
    return FIRM if _OTHERS.search(names) else LOOSE


def _wraps(node: _Node, free: int) -> bool:
    """Whether an aside is a wrapper around the article, with ``free`` characters of prose
    outside all asides."""
    if node.prose <= max(80, free):
        return False
    if node.marks & _MARKS["h1"] or node.tag == "form":
        return True
    if node.aside == LOOSE:
        return bool(node.marks) or node.prose > 4 * free
    return bool(node.marks) and free <= 80


def _leave_out(nodes: list[_Node], blocks: list[tuple[_Node, str, int]]) -> None:
    """Sets ``out`` for all that lies in an aside. ``nodes`` has parents before children."""
    own: dict[int, int] = {}
    for node, line, linked in blocks:
        if len(line) >= 25:
            node.prose += len(line) - linked
            own[id(node)] = node.prose
    for n in reversed(nodes[1:]):
        if n.prose and n.aside == TEXT or n.tag == "h1":
            n.marks |= _MARKS.get(n.tag, 0)
        n.parent.prose += n.prose
        n.parent.marks |= n.marks
        if n.marks & _MARKS["main"]:
            n.aside = TEXT
    while True:
        free, asides = own.get(id(nodes[0]), 0), []
        for n in nodes[1:]:
            n.out = n.parent.out or n.aside != TEXT
            if not n.out:
                free += own.get(id(n), 0)
            elif n.aside != TEXT and not n.parent.out:
                asides.append(n)
        wrappers = [n for n in asides if _wraps(n, free)]
        if not wrappers:
            return
        outer = max(wrappers, key=lambda n: (n.marks, n.aside == LOOSE, n.prose))
        # Wrappers right within one another are opened together.
        chain = {id(outer)}
        for n in nodes[1:]:
            if n is outer or id(n.parent) in chain and n.prose == outer.prose and (n.aside == TEXT or _wraps(n, free)):
                n.aside = TEXT
                chain.add(id(n))


def _blocks(page: str) -> list[tuple[_Node, str, int]]:
    """Every block of text with its element and the characters of it that are links."""
    node = _Node("html", "", None, TEXT)
    nodes = [node]
    found: list[tuple[_Node, str, int]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close() -> None:
        nonlocal linked
        if parts:
            if line := " ".join(html.unescape("".join(parts)).split()):
                found.append((node, line, min(linked, len(line))))
            parts.clear()
        linked = 0

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = m["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not m["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close()
            in_link = False
            if m["end"]:
                up = node
                while up.parent and up.tag != tag:
                    up = up.parent
                if up.parent:
                    node = up.parent
                continue
            shut = _SELF_CLOSING.get(tag, ())
            if node.tag == "p" or node.tag in shut:
                node = node.parent
                if tag == "tr" and node.tag in shut:
                    node = node.parent
            if tag not in EMPTY:
                node = _Node(tag, _class(m["attrs"]), node, _aside(tag, m["attrs"], node))
                nodes.append(node)
    if at < len(page):
        parts.append(page[at:])
    close()
    _leave_out(nodes, found)
    return [b for b in found if not b[0].out]


def _container(node: _Node) -> _Node:
    while node.parent and node.tag in PARAGRAPHS:
        node = node.parent
    return node


def _inside(node: _Node, tag: str) -> bool:
    while node.parent and node.parent.tag != tag:
        node = node.parent
    return node.parent is not None


def _article(best: _Node) -> _Node:
    """The outermost article around the best container, or else the main element, or else
    the container itself."""
    found, node = best, best
    while node:
        if node.tag == "article" or node.tag == "main" and found.tag != "article":
            found = node
        node = node.parent
    return found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; "" if there is none."""
    blocks = _blocks(page) if page else []
    if not blocks:
        return ""
    seen: dict[int, _Node] = {}
    for node, line, linked in blocks:
        up = _container(node)
        prose = 1 + line.count(",") + min(len(line) / 100, 3) if len(line) >= 25 else 0.2
        share = 1.0
        while up:
            seen[id(up)] = up
            up.points += share * prose
            up.chars += len(line)
            up.link_chars += linked
            share /= 2
            up = up.parent

    def score(n: _Node) -> float:
        return n.points * (1 - n.link_chars / n.chars)

    best = max(seen.values(), key=score)
    top = score(best)
    part, best = best, _article(best)
    in_main = _inside(best, "main")
    kept = {id(best)}
    for n in seen.values():
        if n is not best and n.parent is best.parent and n.parent is not None:
            # A short part of a long text has few points next to the longest one.
            same = n.tag in ("section", "div") and (n.tag, n.names) == (best.tag, best.names)
            prose = n.link_chars < 0.25 * n.chars and (same or in_main and n.tag != "article" and n.chars > 80)
            if prose or score(n) >= max(10, 0.2 * top):
                kept.add(id(n))
    # A main element may have columns of links beside the text.
    beside = [n for n in seen.values() if best.tag == "main" and part is not best and part is not n and n.parent is part.parent]
    links = {id(n) for n in beside if n.link_chars > 0.5 * n.chars}
    out = []
    for node, line, linked in blocks:
        up = node
        while up and id(up) not in kept and id(up) not in links:
            up = up.parent
        if up and id(up) in links:
            continue
        if up is None:
            # Headlines and prose right beside the article.
            beside = node.parent is best.parent and node.parent is not None and linked < 0.25 * len(line)
            if not (beside and (node.tag in ("h1", "h2") or node.tag == "p" and len(line) > 80)):
                continue
        # A list or box that is nothing but links is a menu, even within the article.
        box = _container(node)
        if box is not best and box.tag in ("ul", "ol", "div", "table") and box.link_chars > 0.8 * box.chars:
            continue
        out.append(line)
    return "\n".join(out)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, html -> page_id, url, text, n_chars, a row per input row.

    Null and empty pages, and pages without an article, have an empty text. Character
    references are decoded and white space within a block is one space. Other columns are
    not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole, "html"):
                found = [main_text(h) for h in batch.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array([len(x) for x in found], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
