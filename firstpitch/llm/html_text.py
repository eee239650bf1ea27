"""Extract the main text of web pages by composite text density.

A page becomes a tree of elements. Site furniture (menus, forms, adverts,
reader comments and the like) is set aside by element and class names, unless
it turns out to be a layout that holds the text. Every remaining element has a
density: its characters per tag, lowered where many of them belong to links. The element whose children's densities add up to most
holds the text; the lowest density on the path from the densest element to
the body is the threshold that other parts must reach to be searched as well.

Defined cases: null, empty and textless pages give an empty text; unclosed
tags, quotes, comments and scripts are closed where the page or their parent
ends; repeated rows give repeated results.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstpitch.llm.frames import map_rows

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[A-Za-z/!?][^>]*+(?:>|\Z)""",
    re.S,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LOOSE_NAME = re.compile(r"<(/?)([A-Za-z][^\s/>\"']*)")

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE = set("head script style nav footer aside noscript template iframe button select textarea svg dialog menu object title".split())
#: Words in class, id and role names that mark furniture.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Classes with such a first or last word tell a state, as in no-sidebar or comments-open.
STATE_FIRST, STATE_LAST = {"has", "no", "not", "with", "without"}, {"open", "opened", "closed"}
#: Often longer than the text they are about.
READERS = {"comment", "comments", "disqus", "respond"}
#: Set aside only outside the article, whose own header holds its title.
OUTSIDE = {"header", "masthead"}
ARTICLES = {"article", "main"}
#: An opening tag on the left closes an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"table", "ul", "ol", "dl", "div", "section", "article", "main", "body", "td", "th", "blockquote"}


class Node:
    __slots__ = ("tag", "parent", "children", "depth", "within", "aside", "linked", "free", "article", "chars", "link_chars", "tags", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Node | None, aside: int):
        self.tag, self.parent, self.aside, self.children = tag, parent, aside, []
        self.depth = parent.depth + 1 if parent else 0
        self.within: Node | None = self if tag in ARTICLES else parent and parent.within  # the nearest article around
        self.linked = tag == "a" or bool(parent) and parent.linked
        self.free = self.article = 0  # unlinked characters inside, and in the longest article inside
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.score = 0.0


#: How surely an element is furniture: by its tag, or by names that a layout may have too.
NOT, NAMED, NAMED_READERS, SURELY = range(4)


def _aside(tag: str, rest: str, parent: Node) -> int:
    if parent.aside == SURELY or tag in FURNITURE:
        return SURELY
    words = {tag} & OUTSIDE
    for found in LABELS.findall(rest) if rest else ():
        for name in "".join(found).lower().split():
            parts = re.findall("[a-z]+", name)
            if parts and parts[0] not in STATE_FIRST and parts[-1] not in STATE_LAST:
                words.update(parts)
    if tag == "form" or words & FURNITURE_NAMES:
        return NAMED_READERS if words & READERS else NAMED
    return NAMED if words & OUTSIDE and not parent.within else NOT


def _settle(nodes: list[Node], blocks: list[list[tuple[Node, str, int]]]) -> None:
    """Set aside what has a name of furniture, except layouts: what holds an
    article at least half as long as the longest, or elements with most of the
    unlinked text around: nearly all of it beside an article and for comments."""
    for node, _, size in (piece for block in blocks for piece in block):
        if not node.linked and node.aside != SURELY:
            node.free += size
    for node in reversed(nodes[1:]):
        above = node.parent
        above.free += node.free
        # An article within another or named like furniture is a comment or a teaser.
        counts = node.tag in ARTICLES and not node.aside
        above.article = max(above.article, node.article or counts * node.free) if above.tag != "article" else 0
    for node in nodes[1:]:
        if node.parent.aside:
            node.aside = SURELY
        elif node.tag in ARTICLES:
            node.aside = NOT
        elif node.aside in (NAMED, NAMED_READERS):
            around = node.parent.within or nodes[0]
            least = 0.9 if around.article or node.aside == NAMED_READERS else 0.5
            if node.article and 2 * node.article >= around.article or node.children and node.free > least * around.free:
                node.aside = NOT


def parse(page: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """All elements in page order, and the text blocks with the element each
    belongs to. A block ends where a block element starts or ends."""
    root = Node("html", None, False)
    nodes, blocks, pieces, here, at = [root], [], [], root, 0
    unclosed: dict[str, list[Node]] = defaultdict(list)  # open elements by tag, the innermost last

    def flush() -> None:
        if pieces:
            blocks.append(pieces.copy())
        pieces.clear()

    def innermost(tags: set[str]) -> int:
        return max((unclosed[t][-1].depth for t in tags if unclosed[t]), default=0)

    def close(tags: set[str], limits: set[str]) -> None:
        """End the innermost open element of ``tags`` and all within it, unless
        one of ``limits`` lies between."""
        nonlocal here
        depth = innermost(tags)
        if depth and depth >= innermost(limits):
            while here.depth >= depth:
                unclosed[here.tag].pop()
                here = here.parent

    while at < len(page):
        found = MARKUP.search(page, at)
        start = found.start() if found else len(page)
        if start > at:
            text = page[at:start]
            pieces.append((here, text, len(" ".join(text.split()))))
        if not found:
            break
        at, name = found.end(), found["name"]
        end, rest = found["end"], found["rest"] or ""
        if name is None and (loose := LOOSE_NAME.match(found[0])):  # a tag with an unclosed quote
            end, name = loose.groups()
        if name is None:
            continue
        tag = name.lower()
        if tag == "br":
            pieces.append((here, " ", 0))
            continue
        if tag not in INLINE:
            flush()
        if end:
            close({tag}, {"article", "main", "body"} - {tag} if tag in INLINE or tag == "p" else {"body"} - {tag})
            continue
        if tag in ("html", "body") and here.tag != "head":
            continue
        if tag == "body":
            close({"head"}, set())
            continue
        if tag not in INLINE and here.tag != "head":
            close({"p"}, HOLDS)
        close(CLOSES.get(tag, set()), HOLDS - CLOSES.get(tag, set()))
        node = Node(tag, here, _aside(tag, rest, here))
        here.children.append(node)
        nodes.append(node)
        if tag in RAW:
            closing = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            here = node
            unclosed[tag].append(node)
    flush()
    _settle(nodes, blocks)
    return nodes, [found for block in blocks for found in _joined(block)]


def _joined(pieces: list[tuple[Node, str, int]]):
    """The text of one block without what is set aside, and its element."""
    kept = [piece for piece in pieces if not piece[0].aside]
    text = " ".join(unescape("".join(t for _, t, _ in kept)).split())
    if text:
        for node, _, size in kept:
            node.chars += size
            if node.linked:
                node.link_chars += size
        yield next(node for node, _, size in kept if size), text


def _weigh(nodes: list[Node]) -> None:
    """Densities from the leaves up."""
    for node in reversed(nodes):
        for child in node.children:
            if not child.aside:
                node.chars += child.chars
                node.link_chars += child.link_chars
                node.tags += child.tags + 1
                node.link_tags += child.link_tags + (child.tag == "a")
    body = nodes[0]
    for node in nodes:
        if node.aside or not node.chars:
            continue
        free, links = max(node.chars - node.link_chars, 1), max(node.link_chars, 1)
        base = math.log(node.chars / free * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
        weight = math.log(max(node.chars / links * max(node.tags, 1) / max(node.link_tags, 1), 1.0) + 1e-9) / max(math.log(base + 1.0), 1e-9)
        node.density = node.chars / max(node.tags, 1) * max(weight, 0.0)
    for node in nodes:
        node.score = sum(child.density for child in node.children) or node.density


def _content(body: Node) -> list[Node]:
    """The subtrees that hold the text."""
    order, stack = [], [body]
    while stack:
        node = stack.pop()
        if not node.aside and node.chars:
            order.append(node)
            stack += reversed(node.children)
    if not order:
        return []
    densest = max(order, key=lambda n: n.density)
    least, node = densest.density, densest
    while node:
        least, node = min(least, node.density), node.parent
    best = {}
    for node in reversed(order):
        below = [best[id(c)] for c in node.children if id(c) in best]
        best[id(node)] = max([node, *below], key=lambda n: n.score)
    chosen, stack = [], [body]
    while stack:
        node = stack.pop()
        if id(node) not in best or node.density < least:
            continue
        top = best[id(node)]
        article = top.within
        if article and _holds(node, article):
            top = article
        chosen.append(top)
        while top is not node:  # what lies beside the path to it is searched as well
            stack += [c for c in top.parent.children if c is not top]
            top = top.parent
    if chosen[0].within:  # the page marks its text; the rest is not part of it
        return [c for c in chosen if c.within]
    return chosen


def _holds(node: Node, other: Node | None) -> bool:
    while other and other is not node:
        other = other.parent
    return other is node


def main_text(page: str | None) -> str:
    """The text blocks of the page's article, in page order, a line each."""
    nodes, blocks = parse(page or "")
    _weigh(nodes)
    chosen = {id(node) for node in _content(nodes[0])}
    inside = {}
    for node in nodes:
        inside[id(node)] = id(node) in chosen or bool(node.parent) and inside[id(node.parent)]
    return "\n".join(text for node, text in blocks if inside[id(node)])


def extract(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, text, n_chars) of every page."""
    kind = dict(pages.dtypes)[key]
    given = pages.select(F.col(f"`{key}`"), F.col(f"`{html}`").cast("string"))

    def each(page_id, page):
        text = main_text(page)
        return page_id, text, len(text)

    return map_rows(given, each, f"`{key}` {kind}, text string, n_chars long")
