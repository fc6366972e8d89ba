"""Main text of web pages by minimum-cut labelling.

A page is split into blocks of text. Simple evidence about each block (the
elements around it, their class names, its share of link text, its length)
gives the cost of calling it boilerplate or content. Neighbouring blocks and
blocks of the same parent element tend to belong together, so telling them
apart costs something too. The cheapest labelling of a page is a minimum cut
between content and boilerplate, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import ship_by_value

ship_by_value(__name__)

OPENING = re.compile(r"<!--|<[!?]|</?[a-zA-Z]")
NAME = re.compile(r"[^\s/>]+")
TAG_STOP = re.compile("[>\"']")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "title", "textarea", "select", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Evidence for content (positive) or boilerplate from an element around a block.
ELEMENTS = {
    "article": 4.0, "main": 3.0, "nav": -9.0, "aside": -9.0, "footer": -9.0, "header": -6.0, "form": -9.0, "menu": -9.0,
    "dialog": -9.0, "head": -20.0, "p": 1.0, "h1": 1.0, "h2": 0.5, "h3": 0.5, "blockquote": 1.0, "pre": 1.0, "figcaption": 0.5,
}
#: Words of class, id and role names that mark what surrounds an article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookie\w*|consent|notice|alert|gdpr|privacy|comments?|respond|replies|"
    r"disqus|sidebar|side|widget\w*|menu|nav\w*|breadcrumbs?|footer|header|masthead|copyright|share|sharing|social|related|recommend\w*|"
    r"newsletter|subscri\w*|signup|login|popup|modal|overlay|toolbar|pagination|pager|search|tags|complementary|contentinfo|form)(?:$|[\s_-])",
    re.I,
)
MAIN = re.compile(r"(?:^|[\s_-])(?:article\w*|content|main|post|entry|story|body|text)(?:$|[\s_-])", re.I)
NEXT_TO, SAME_PARENT = 0.6, 0.6


@dataclass
class Block:
    text: str
    parent: int
    evidence: float


@dataclass
class Aside:
    """An element whose name or class speaks for boilerplate. Lengths are
    characters of text that isn't in links."""

    outer: int  # the next such element around it; number 0 is the page itself
    evidence: float
    own: int = 0  # length of what is in no inner one
    inside: int = 0  # length of all in it


def wrappers(asides: list[Aside], article: int, length: int) -> set[int]:
    """Which of ``asides`` surround what the page is about, such as a form
    around everything, and so say nothing about it.

    ``article`` is the innermost of them around the longest article or main
    element, whose text has ``length`` characters. Those around it are wrappers
    unless more text stands outside of all asides. So are those that hold most
    of the page's text while next to nothing stands outside."""
    found, free, path = {0}, asides[0].own, []
    while article:
        path.append(article)
        article = asides[article].outer
    for i in reversed(path):
        if length <= free:
            break
        found.add(i)
        free += asides[i].own
    for i, aside in enumerate(asides):
        if i not in found and aside.outer in found and 2 * aside.inside > asides[0].inside and 10 * free < aside.inside:
            found.add(i)
            free += aside.own
    return found


def tag_end(page: str, at: int, known: dict[int, int]) -> int:
    """Where a tag ends that is open at ``at``, past a ``>`` outside of quotes;
    -1 if it never does. ``known`` keeps what was found from each stop on, so
    that many unfinished tags cost no more than one."""
    passed, end = [], -1
    while at < known.get(-1, len(page)):
        stop = TAG_STOP.search(page, at)
        if not stop:
            known[-1] = at  # nothing stops a tag from here on
            break
        if stop.start() in known:
            end = known[stop.start()]
            break
        passed.append(stop.start())
        if stop[0] == ">":
            end = stop.end()
            break
        close = page.find(stop[0], stop.end())
        if close < 0:
            break
        at = close + 1
    known.update(dict.fromkeys(passed, end))
    return end


def next_tag(page: str, at: int, known: dict[int, int]) -> tuple[int, int, bool, str, str] | None:
    """Start, end, whether it closes, name and attributes of the next tag.
    Comments and declarations have no name; what never ends is text."""
    while mark := OPENING.search(page, at):
        if mark[0] in ("<!--", "<!", "<?"):
            close = "-->" if mark[0] == "<!--" else ">"
            end = page.find(close, mark.end())
            return mark.start(), end + len(close) if end >= 0 else len(page), False, "", ""
        at = mark.end()
        if (end := tag_end(page, at, known)) >= 0:
            name = NAME.match(page, at - 1, end - 1)
            return mark.start(), end, mark[0][1] == "/", name[0].lower(), page[name.end() : end - 1]
    return None


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order. Inline elements don't end a block,
    unclosed elements end with their parent, and a cut-off page is read as far
    as it goes."""
    found: list[Block] = []
    asides, within = [Aside(0, 0.0)], []  # within: the innermost aside around each block
    articles = [[0, 0]]  # the innermost aside around each outermost article, and its length
    stack = [("", 0.0, 0, 0, 0)]  # element, evidence for content of it and all around it, number, aside, article
    number, parts, linked, links, at = 0, [], 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            share = min(1.0, linked / len(text))
            _, evidence, parent, aside, article = next(e for e in reversed(stack) if e[0] not in INLINE)
            found.append(Block(text, parent, evidence + min(len(text), 200) / 100 - 1.0 - 4.0 * share))
            within.append(aside)
            asides[aside].own += max(0, len(text) - linked)
            articles[article][1] += max(0, len(text) - linked) if article else 0
        linked = 0

    known: dict[int, int] = {}
    open_names: Counter[str] = Counter()

    def close_from(depth: int) -> None:
        nonlocal links
        closed = Counter(e[0] for e in stack[depth:])
        links -= closed["a"]
        open_names.subtract(closed)
        del stack[depth:]

    while at < len(page):
        tag = next_tag(page, at, known)
        text = page[at : tag[0] if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        _, at, closing, name, attributes = tag
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b", re.I).search(page, at)
            at = page.find(">", end.end()) + 1 if end else 0
            if not at:
                break
            continue
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            flush()
        if closing:
            if open_names[name]:
                close_from(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name))
        elif name not in VOID:
            if name in ("p", "li", "tr", "td", "dt", "dd") and any(e[0] == name for e in stack[-3:]):
                close_from(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == name))
            _, evidence, _, aside, article = stack[-1]
            signs = [ELEMENTS.get(name, 0.0)]
            if attributes and name not in ("body", "html"):
                names = " ".join(next(filter(None, m.groups()), "") for m in NAMED.finditer(attributes))
                signs.append(-9.0 if ASIDE.search(names) else 2.0 if MAIN.search(names) else 0.0)
            if min(signs) < 0:
                asides.append(Aside(aside, sum(s for s in signs if s < 0)))
                aside = len(asides) - 1
            if name in ("article", "main") and not article:
                articles.append([aside, 0])
                article = len(articles) - 1
            number += 1
            stack.append((name, evidence + sum(s for s in signs if s > 0), number, aside, article))
            links += name == "a"
            open_names[name] += 1
    flush()
    for aside in reversed(asides):
        aside.inside += aside.own
        if aside is not asides[0]:
            asides[aside.outer].inside += aside.inside
    ignored, against = wrappers(asides, *max(articles, key=lambda a: a[1])), []
    for i, aside in enumerate(asides):
        against.append((against[aside.outer] if i else 0.0) + (0.0 if i in ignored else aside.evidence))
    for block, aside in zip(found, within):
        block.evidence += against[aside]
    return found


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content in the labelling of least cost. A node with
    positive ``gain`` costs that much as boilerplate, one with negative gain as
    content, and an edge costs its weight when its ends differ."""
    n = len(gain)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    spare = [max(g, 0.0) for g in gain]  # what still flows from the source
    drain = [max(-g, 0.0) for g in gain]  # what the sink still takes
    near = [list(r) for r in room]
    while True:
        level = {i: 0 for i in range(n) if spare[i] > 1e-9}
        sources, queue = list(level), deque(level)
        while queue:
            i = queue.popleft()
            for j, left in room[i].items():
                if left > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not any(drain[i] > 1e-9 for i in level):
            return [i in level for i in range(n)]
        # One search finds the way for many flows, each along rising levels.
        turn = [0] * n
        for source in sources:
            path = [source]
            while path and spare[source] > 1e-9:
                i = path[-1]
                if drain[i] > 1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(spare[source], drain[i], *[room[a][b] for a, b in steps])
                    spare[source] -= flow
                    drain[i] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    full = next((k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9), len(steps))
                    del path[full + 1 :]
                    continue
                while turn[i] < len(near[i]) and not (room[i][near[i][turn[i]]] > 1e-9 and level[near[i][turn[i]]] == level[i] + 1):
                    turn[i] += 1
                if turn[i] < len(near[i]):
                    path.append(near[i][turn[i]])
                else:
                    path.pop()
                    if path:
                        turn[path[-1]] += 1


def main_text(page: str | None) -> str:
    """The main text of a page, one line for each block; empty if none."""
    found = blocks(page or "")
    edges = [(i, i + 1, NEXT_TO) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], i, SAME_PARENT))
        last[block.parent] = i
    content = minimum_cut([b.evidence for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, content) if keep)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row
    of ``pages``. A null page is empty and has no text. Character references
    are decoded, white space in a block becomes one space, and blocks are
    joined by line breaks; nothing is cut."""

    @F.pandas_udf("string")
    def extracted(source: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in source], dtype=object)

    found = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), extracted(F.col(html)).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
