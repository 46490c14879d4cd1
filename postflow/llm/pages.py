"""Main text of web pages by minimum-cut labelling.

A page becomes a list of text blocks. A linear classifier gives each block the log-odds of being
content, from the elements around it, what these are called, its links and its length. The odds
are capacities from a source (content) or to a sink (boilerplate); neighbours on the page and in
the same element are joined by edges that cost something to cut. The minimum cut then labels all
blocks of the page at once.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from postflow.llm.storage import text_slices, wider_schema

#: Elements that end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose text is never shown as text of the page.
HIDDEN_TAGS = "script style title noscript template textarea select button svg iframe object canvas audio video".split()
#: Elements that are boilerplate wherever they stand, and those that are so outside the article.
SIDE_TAGS = frozenset("nav aside footer form menu dialog".split())
SITE_TAGS = frozenset(["header"])
MAIN_TAGS = frozenset(["article", "main"])
#: What classes, ids and roles of boilerplate outside the article start with.
SIDE_NAMES = re.compile(
    r"(?:^|[\W_])(?:ads?(?:$|[\W_])|advert|adsense|sponsor|promo|banner|cookie|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"menu|nav(?:$|[\W_]|bar|igation)|breadcrumb|paginat|pager|sidebar|widget|aside|complementary|foot(?:$|[\W_]|er)|contentinfo|"
    r"copyright|masthead|topbar|site-?header|page-?header|comment|repl(?:y|ies)|respond|discussion|disqus|share|sharing|social|"
    r"follow|related|recommend|newsletter|subscri|signup|login|search)", re.I)
MAIN_NAMES = re.compile(r"(?:^|[\W_])(?:article|content|post|entry|story|main)(?:$|[\W_])", re.I)

#: Names of boilerplate inside the article, and words that may stand beside them: ``share-buttons`` is boilerplate
#: there, but ``share-price`` is not.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promos promotion banner cookie cookies consent gdpr "
    "popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs pagination pager sidebar widget widgets aside complementary "
    "footer copyright masthead comment comments reply replies respond discussion disqus share sharing shares social follow related "
    "recommended recommendations newsletter subscribe subscription signup login search".split())
_BESIDE = frozenset(
    "a an and the of on by us box bar block area section container wrapper wrap inner outer list item items link links button buttons btn icon "
    "icons form field input tools toolbar panel slot unit top bottom left right inline small large mobile desktop js post posts article articles "
    "story stories news more media count counts header title heading".split())

_ATTRIBUTES = r"""(?:[^"'>]++|"[^"]*+"|'[^']*+')*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Only drawings can be closed by the slash of their own tag.
    r"""|<svg(?=[\s/])(?:[^"'>/]++|/(?!>)|"[^"]*+"|'[^']*+')*+/>"""
    r"|<(" + "|".join(HIDDEN_TAGS) + r")(?=[\s/>])(?:" + _ATTRIBUTES + r">|[^>]*>).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)(" + _ATTRIBUTES + r")>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
#: Short texts that say little by themselves: they go with the section around them.
_PARTS = frozenset("li dt dd td th caption figcaption summary h1 h2 h3 h4 h5 h6".split())
#: An opened element ends one of these that is still open in the same parent.
_IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
                "tr": {"td", "th", "tr"}}
#: Text inside an article counts this many times when the page's body is looked for.
_ARTICLE_WEIGHT = 4
#: The least weight of a body inside an element marked as boilerplate, and the share of the greatest
#: weight that is enough for text inside fewer such elements.
_LEAST_BODY, _ENOUGH = 150, 1 / 8


class Opened(NamedTuple):
    """An element as it stands in the page, with what its own tag and names say."""

    tag: str
    parent: int
    main: bool
    side: bool
    side_in_main: bool


class Element(NamedTuple):
    """An element with what those around it say as well."""

    tag: str
    number: int
    depth: int
    main: bool
    marked: int  # the nearest element marked as boilerplate, itself included; 0 if there is none

    @property
    def side(self) -> bool:
        return self.marked > 0


class Block(NamedTuple):
    text: str
    linked: int  # characters of text inside links
    element: Element


def names_boilerplate(names: str) -> bool:
    """Whether one of the names means boilerplate inside an article as well."""
    for name in names.split():
        words = {word.lower() for word in _WORDS.findall(name)}
        if words & SIDE_WORDS and words <= SIDE_WORDS | _BESIDE:
            return True
    return False


def inherited(opened: list[Opened], wrappers: frozenset[int] = frozenset()) -> list[Element]:
    """Pass the marks of all elements down to those inside; ``wrappers`` are no boilerplate."""
    elements = [Element(opened[0].tag, 0, 0, False, 0)]
    for number, (tag, parent, main, side, side_in_main) in enumerate(opened[1:], 1):
        above = elements[parent]
        side = ((side_in_main if above.main else side) or (tag in SITE_TAGS and not above.main)) and number not in wrappers
        elements.append(Element(tag, number, above.depth + 1, above.main or main and not side, number if side else above.marked))
    return elements


def body_wrappers(opened: list[Opened], blocks: list[Block]) -> frozenset[int]:
    """Elements marked as boilerplate that enclose the body of the page.

    A layout class such as ``has-sidebar`` or a form around the whole page says nothing about the
    text inside. Text is weighed by the marked element nearest to it, so that comments inside such a
    wrapper are not taken for its own. The body is the text inside the fewest marked elements that
    has enough weight.
    """
    weights: dict[int, int] = {0: 0}
    for text, linked, element in blocks:
        at = element.number
        while at != element.marked and not opened[at].main:
            at = opened[at].parent
        weights[element.marked] = weights.get(element.marked, 0) + (len(text) - linked) * (_ARTICLE_WEIGHT if opened[at].main else 1)
    enough = max(weights.values()) * _ENOUGH
    if weights[0] >= enough:
        return frozenset()
    elements = inherited(opened)

    def around(number: int) -> list[int]:
        found = []
        while number:
            found.append(number)
            number = elements[opened[number].parent].marked
        return found

    wrappers = min((around(n) for n, weight in weights.items() if n and weight >= max(enough, _LEAST_BODY)),
                   key=lambda found: (len(found), -weights[found[0]]), default=[])
    return frozenset(wrappers)


def page_blocks(source: str) -> list[Block]:
    """Split a page into its non-empty text blocks, in page order."""
    opened = [Opened("html", -1, False, False, False)]
    stack = [0]
    found: list[tuple[str, int, int]] = []
    pieces: list[str] = []
    linked: list[str] = []
    in_link, at = False, 0

    def close() -> None:
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append((text, len(" ".join("".join(linked).split())), stack[-1]))
            pieces.clear()
            linked.clear()

    def say(text: str) -> None:
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if in_link:
                linked.append(text)

    for token in _TOKEN.finditer(source):
        say(source[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            close()
            in_link = False
            if token[2]:
                places = [i for i in range(1, len(stack)) if opened[stack[i]].tag == tag]
                if places:
                    del stack[places[-1] :]
                continue
            if tag == "hr":
                continue
            if opened[stack[-1]].tag == "p":
                stack.pop()
            while opened[stack[-1]].tag in _IMPLIED_END.get(tag, ()):
                stack.pop()
            names = " ".join("".join(m) for m in _NAMES.findall(token[4])) if token[4] else ""
            # The page's outer elements carry names for its layout, not for what they hold.
            names = "" if tag in ("html", "body") else names
            opened.append(Opened(tag, stack[-1], tag in MAIN_TAGS or bool(names and MAIN_NAMES.search(names)),
                                 tag in SIDE_TAGS or bool(names and SIDE_NAMES.search(names)),
                                 tag in SIDE_TAGS or bool(names and names_boilerplate(names))))
            stack.append(len(opened) - 1)
    say(source[at:])
    close()
    elements = inherited(opened)
    blocks = [Block(text, n_linked, elements[number]) for text, n_linked, number in found]
    if wrappers := body_wrappers(opened, blocks):
        elements = inherited(opened, wrappers)
        blocks = [Block(text, n_linked, elements[number]) for text, n_linked, number in found]
    return blocks


def content_odds(blocks: list[Block]) -> list[float]:
    """Log-odds of each block being content; positive for content."""
    has_main = any(b.element.main and not b.element.side for b in blocks)
    odds = []
    for text, linked, element in blocks:
        words = text.count(" ") + 1
        score = -1.0 + min(words, 40) / 15 - 4.0 * linked / len(text)
        score += 0.5 * (text[-1] in ".!?…:;\"”»)") + 0.5 * (element.tag in ("p", "h1", "h2", "h3", "blockquote"))
        if element.tag in _PARTS and not linked:
            score = max(score, 0.0)
        if element.side:
            score -= 8.0
        if element.main:
            score += 4.0
        elif has_main:
            score -= 5.0
        odds.append(score)
    return odds


def neighbour_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks next to each other, heavier in one element, and between next siblings."""
    edges = []
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        element = block.element
        if i:
            before = blocks[i - 1].element
            apart = element.side != before.side or element.main != before.main
            edges.append((i - 1, i, 0.1 if apart else 0.8 if element.depth == before.depth else 0.4))
        if last.get(element.number, i - 1) != i - 1:
            edges.append((last[element.number], i, 0.4))
        last[element.number] = i
    return edges


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that contradicted odds plus cut edges cost least; ties go to ``False``.

    Nodes whose odds outweigh all their edges have their label for certain. They are settled first,
    which moves the weight of their edges to their neighbours; maximum flow decides the rest.
    """
    n = len(odds)
    around: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    odds = list(odds)
    label: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(odds[i]) > sum(around[i].values()):
            label[i] = odds[i] > 0
            for j, weight in around[i].items():
                odds[j] += weight if label[i] else -weight
                del around[j][i]
                waiting.append(j)
            around[i] = {}

    # Shortest augmenting paths from nodes with spare odds for content to those against it.
    spare = {i: odds[i] for i in range(n) if label[i] is None}
    tiny = 1e-9
    while True:
        reached: dict[int, int] = {i: -1 for i, left in spare.items() if left > tiny}
        queue = deque(reached)
        end = -1
        while queue and end < 0:
            i = queue.popleft()
            for j, weight in around[i].items():
                if weight > tiny and j not in reached:
                    reached[j] = i
                    if spare[j] < -tiny:
                        end = j
                        break
                    queue.append(j)
        if end < 0:
            break
        path = [end]
        while reached[path[-1]] >= 0:
            path.append(reached[path[-1]])
        flow = min([-spare[end], spare[path[-1]], *(around[b][a] for a, b in zip(path, path[1:]))])
        spare[end] += flow
        spare[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            around[b][a] -= flow
            around[a][b] += flow
    return [i in reached if label[i] is None else bool(label[i]) for i in range(n)]


def main_text(source: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    blocks = page_blocks(source or "")
    if not blocks:
        return ""
    chosen = minimum_cut(content_odds(blocks), neighbour_edges(blocks))
    return "\n".join(block.text for block, kept in zip(blocks, chosen) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` to pages, from the whole of ``html``, which is dropped.

    A null page has an empty text. Columns already so named are replaced.
    """

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(source) for source in batch.column("html").to_pylist()]
            yield (batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))
                   .append_column("n_chars", pa.array([len(t) for t in texts], pa.int64())))

    pages = pages.drop("text", "n_chars")
    return pages.mapInArrow(extracted, wider_schema(pages.drop("html"), text="string", n_chars="bigint"))
