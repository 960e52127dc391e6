"""The main text of web pages, found by scoring the document tree.

Every paragraph earns points for its length and commas and passes them on to
its parent, and smaller shares to the ancestors above. A container's points are
discounted by the share of its text that is in links. The best container is
kept together with those of its siblings that also hold running text. Without
an ``article`` or ``main`` element, an article may be split over several
containers: all text around the best one belongs to it, however short, up to
the next block of links. Elements
that never belong to an article (navigation, forms, scripts and the like) are
left out before scoring, and so are those that a class, id or role names as an
advert, reader comments or another part beside the article, unless the article
itself is in them.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SKIPPED = frozenset("""aside button canvas datalist dialog footer frame frameset head iframe input label map menu nav
noscript object option select svg template textarea title video audio""".split())
_BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
form h1 h2 h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in class and id that mark parts beside the article.
_BESIDE = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs
comment comments consent cookie cookies disclaimer disqus footer masthead menu modal nav navbar navigation newsletter
notice notices pager pagination popup promo promoted promotion recommended related replies respond share sharing sidebar
social sponsor sponsored subscribe subscription toolbar widget""".split())
#: Those of them whose text can be longer than the article.
_FOREIGN = frozenset("""ad ads advert advertisement adverts advertising comment comments disqus promo promoted promotion
recommended related replies respond sponsor sponsored""".split())
#: Words that make a name tell what is around or allowed, as in has-sidebar and comments-open.
_STATES = frozenset("closed disabled enabled has no open with without".split())
#: Last words of a name that tell the kind of element, not what it is about.
_KINDS = frozenset("""area bar block box button buttons container content count form group holder icon icons inner item items
link links list outer panel post posts row section signup slot text title unit wrap wrapper""".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)[^>]*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass(slots=True)
class _Node:
    tag: str
    parent: int
    skipped: bool
    linked: bool
    beside: int = 0
    #: Its name may as well be a topic of the article, as in social-impact.
    topic: bool = False
    #: Within a line, in an element whose name sets it beside the article.
    muted: bool = False
    points: float = 0.0
    size: int = 0
    link_size: int = 0


def _beside(attributes: str) -> tuple[int, bool]:
    """Do the names of an element set it beside the article, and may they be a topic instead?

    The first is 2 if its text can be the longer one, else 1; 0 if not.
    """
    found, topic = 0, True
    for marks in _MARKS.findall(attributes):
        for name in "".join(marks).lower().split():
            words = re.findall("[a-z0-9]+", name)
            named = _BESIDE.intersection(words)
            if named and not _STATES.intersection(words):
                found = max(found, 2 if named & _FOREIGN else 1)
                topic &= len(named) == 1 and words[-1].isalpha() and words[-1] not in named | _KINDS
    return found, found > 0 and topic


def _read(page: str) -> tuple[list[_Node], list[tuple[int, str, int]]]:
    """The tree and the text blocks in page order, each with the element it is in and its characters in links."""
    nodes, blocks = [_Node("body", -1, False, False)], []
    at, block, held, place, linked = 0, 0, [], 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((block, text, linked))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not nodes[at].skipped and not nodes[at].muted:
            held.append(text)
            if nodes[at].linked:
                linked += len(text.strip())

    for token in _TOKEN.finditer(page):
        add(page[place:token.start()])
        place = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS or tag in _SKIPPED:
            flush()
        elif tag == "br":
            add(" ")
        if token["end"]:
            found = at
            while found > 0 and nodes[found].tag != tag:
                # an inline end tag does not close the block around it
                found = -1 if tag not in _BLOCKS | _SKIPPED and nodes[found].tag in _BLOCKS else nodes[found].parent
            at = nodes[found].parent if found > 0 else at
        elif tag not in _EMPTY and tag not in ("html", "body"):
            if tag in _BLOCKS:
                # a paragraph, list item or cell ends where the next block or item starts
                open_one = at
                while open_one > 0 and nodes[open_one].tag not in _BLOCKS:
                    open_one = nodes[open_one].parent
                if nodes[open_one].tag == "p" or tag in ("li", "td", "th", "tr", "dt", "dd") and nodes[open_one].tag == tag:
                    at = nodes[open_one].parent
            inside = nodes[at]
            beside, topic = _beside(token["more"])
            if tag == "form" or tag == "header" and at == 0:
                beside, topic = max(beside, 1), False
            nodes.append(_Node(tag, at, inside.skipped or tag in _SKIPPED, inside.linked or tag == "a", beside, topic,
                               tag not in _BLOCKS and (inside.muted or beside > 0 and not topic)))
            at = len(nodes) - 1
        block = at
        while block > 0 and nodes[block].tag not in _BLOCKS:
            block = nodes[block].parent
    add(page[place:])
    flush()
    return nodes, blocks


def _without_beside(nodes: list[_Node], blocks: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The blocks outside the elements whose names set them beside the article.

    A name can mislead, so an element stays if it holds ``main``, the only
    ``article``, or most of the running text of a page without another article.
    A part of an article also stays if its name may be a topic and its text is not mostly links.
    Forms and the page's header are treated as if they were named so.
    """
    named = [i for i, node in enumerate(nodes) if node.beside and not node.skipped]
    if not named:
        return blocks
    last, running, size = list(range(len(nodes))), [0] * len(nodes), [0] * len(nodes)
    for at, text, linked in blocks:
        running[at] += max(len(text) - linked, 0)
        size[at] += len(text)
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        last[up] = max(last[up], last[i])
        running[up] += running[i]
        size[up] += size[i]
    # for each article, how many elements around it may still be left out
    articles = {i: 0 for i, node in enumerate(nodes) if node.tag in ("article", "main") and not node.skipped}
    for i in named:
        for j in articles:
            articles[j] += i <= j <= last[i]
    dropped = [False] * len(nodes)
    for i in sorted(named, key=lambda i: (-running[i], i)):
        if dropped[i]:
            continue
        inside = [j for j in articles if i <= j <= last[i]]
        other = any(not around and not j <= i <= last[j] for j, around in articles.items())
        within = any(j < i <= last[j] for j in articles)
        most = 2 * running[i] > running[0] and not (within and nodes[i].tag == "form")
        if (within and nodes[i].topic and 2 * running[i] > size[i] or any(nodes[j].tag == "main" for j in inside) or inside and not other
                or nodes[i].beside == 1 and (nodes[i].tag == "article" or most and (inside or not other))):
            for j in inside:
                articles[j] -= 1
        else:
            dropped[i:last[i] + 1] = [True] * (last[i] + 1 - i)
    left = [block for block in blocks if not dropped[block[0]]]
    return left if articles or any(len(text) > linked for _, text, linked in left) else blocks


def _around(nodes: list[_Node], blocks: list[tuple[int, str, int]], best: int, kept: set[int]) -> set[int]:
    """Add to ``kept`` what else belongs to an article without an element of its own, from its best container outwards.

    At each level, kept elements and paragraphs are joined with the running
    text between and next to them. If that is all the text of the element
    around them, the article may go on beside that element too. Returns the
    blocks that belong to it but lie directly in an element that does not.
    """
    # what lies directly in each element, in page order: text, size, characters in links, and the child or -1
    parts: dict[int, list[tuple[int, int, int, int]]] = {}
    start = [len(blocks)] * len(nodes)
    for i, (at, text, linked) in enumerate(blocks):
        parts.setdefault(at, []).append((i, len(text), linked, -1))
        start[at] = min(start[at], i)
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i].size:
            parts.setdefault(nodes[i].parent, []).append((start[i], nodes[i].size, nodes[i].link_size, i))
            start[nodes[i].parent] = min(start[nodes[i].parent], start[i])
    loose: set[int] = set()
    while best > 0:
        beside = sorted(parts[nodes[best].parent])
        running = [2 * linked < size for _, size, linked, _ in beside]
        sure = [child in kept or runs and child > 0 and nodes[child].tag == "p"
                for (*_, child), runs in zip(beside, running, strict=True)]
        first, last = sure.index(True), len(sure) - 1 - sure[::-1].index(True)
        while first > 0 and running[first - 1]:
            first -= 1
        while last < len(sure) - 1 and running[last + 1]:
            last += 1
        belongs = [first <= n <= last and (running[n] or sure[n]) for n in range(len(sure))]
        kept |= {child for (*_, child), yes in zip(beside, belongs, strict=True) if yes and child > 0}
        loose |= {i for (i, *_, child), yes in zip(beside, belongs, strict=True) if yes and child < 0}
        best = nodes[best].parent if all(belongs) else 0
        if best:
            kept.add(best)
    return loose


def _article(nodes: list[_Node], blocks: list[tuple[int, str, int]]) -> list[bool]:
    """Which blocks are in the best container or in what is kept with it."""
    for at, text, linked in blocks:
        if nodes[at].tag not in _HEADINGS:
            points, share = 1 + text.count(",") + min(len(text) / 100, 3), 1.0
            up = nodes[at].parent if nodes[at].tag in ("p", "li", "td", "pre", "blockquote", "dd") else at
            while up >= 0 and share > 0.1:
                nodes[up].points += points * share
                up, share = nodes[up].parent, share / 2
        nodes[at].size += len(text)
        nodes[at].link_size += linked
    for node in reversed(nodes):
        if node.parent >= 0:
            nodes[node.parent].size += node.size
            nodes[node.parent].link_size += node.link_size
    for node in nodes:
        node.points *= 1 - min(1.0, node.link_size / max(node.size, 1))
    best = max(range(len(nodes)), key=lambda i: (nodes[i].points, -i))
    up, marked = best, False
    while up > 0:
        if nodes[up].tag in ("article", "main"):
            best, marked = up, True
            break
        up = nodes[up].parent
    if best == 0:
        # paragraphs lie directly in the page: all of it but what is mostly links
        top = list(range(len(nodes)))
        for i, node in enumerate(nodes[1:], 1):
            top[i] = top[node.parent] if node.parent else i
        return [2 * linked < len(text) if at == 0 else 2 * nodes[top[at]].link_size < nodes[top[at]].size
                for at, text, linked in blocks]
    kept = {best}
    for i, node in enumerate(nodes):
        if node.parent == nodes[best].parent and i != best and node.size:
            links = node.link_size / node.size
            if (node.points >= max(5.0, 0.2 * nodes[best].points) or node.tag in _HEADINGS
                    or node.tag == "p" and links < 0.25 and node.size > 80):
                kept.add(i)
    loose = set() if marked else _around(nodes, blocks, best, kept)
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        inside[i] = i in kept or inside[node.parent]
    return [inside[at] or i in loose for i, (at, _, _) in enumerate(blocks)]


def main_text(page: str | None) -> str:
    """The article of one page: blocks in page order, one a line; empty if there is none."""
    nodes, blocks = _read(page or "")
    blocks = _without_beside(nodes, blocks)
    if not blocks:
        return ""
    return "\n".join(text for (_, text, _), kept in zip(blocks, _article(nodes, blocks), strict=True) if kept)


def main_text_column(page: Column) -> Column:
    """:func:`main_text` for a column of whole pages; a null page gives an empty text."""
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text).astype(object)

    return of(page)


def extracted_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``; other columns are not read."""
    return pages.select("page_id", "url", main_text_column(pages["html"]).alias("text"))
