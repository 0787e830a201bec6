"""Extracting a page's main text from its HTML.

A page is read as a flat list of text blocks. Each block is described by its number of words, the share of them
that are links, the same of its neighbours, and where it stands; a decision tree, trained on the small labelled
table below, tells main text from everything around it.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as text, and those that don't interrupt a sentence.
UNSEEN = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "textarea", "select"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements, roles and parts of class names or ids that mark what stands around an article.
AROUND = {"nav", "footer", "aside", "button", "dialog", "menu"}
AROUND_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog"}
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notice|newsletter|subscribe|signup"
    r"|sidebar|widgets?|related|recommended|share|sharing|social|comments?|repl(?:y|ies)|respond|menu|nav|navbar|navigation"
    r"|breadcrumbs?|footer|masthead|popup|modal|overlay|login|toolbar|pagination|copyright)(?:$|[\s_-])",
    re.I,
)
# Names that tell how a page is laid out or set, such as has-sidebar or comments-open, say nothing about the element.
STATE_NAMES = re.compile(r"(?:has|no|not|with|without)[_-].*|.*[_-](?:open|opened|closed|enabled|disabled)", re.I)
# An element without the page's heading wraps the page if fewer words than these stand outside: so many, and this share.
FEW_WORDS, FEW_SHARE = 100, 0.1
# Comments and elements that hold no shown text are skipped whole, up to the page's end if they aren't closed. So is
# a tag in which the page breaks off.
_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<unseen>" + "|".join(sorted(UNSEEN)) + r")\b.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|</(?P<end>[a-z][^\s/>]*)[^>]*(?:>|\Z)"
    r"|<(?P<start>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_TELLING = re.compile(r"\b(?:class|id|role|hidden)\b", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
ARTICLE = {"article", "main"}
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)(?:$|[\s_-])", re.I)

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "around"]
# Labelled blocks: the features, then whether the block is main text (1) or not (0). Links are shares of the words.
LABELLED = """
  3 1.0   0 0.0   2 1.0 0 1 0     2 1.0   3 1.0  12 0.0 0 1 0     1 1.0   1 1.0   1 1.0 0 1 0    14 0.0   1 1.0   9 0.0 0 1 0
 45 0.0   2 1.0  60 0.0 0 1 0    30 0.1  80 0.0   0 0.0 0 1 0     8 0.2  50 0.0   0 0.0 0 1 0   120 0.0  90 0.0   8 0.2 0 1 0
 60 0.0  40 0.0   4 1.0 1 1 0     4 1.0  60 0.0   5 1.0 1 1 0    18 0.0  70 0.0  22 0.0 1 1 0     9 0.0  12 0.0  80 0.0 1 1 0
  6 0.0   1 1.0  70 0.0 1 0 1     9 0.0  14 0.0  55 0.0 1 0 1    75 0.0   9 0.0  60 0.1 1 0 1     1 0.0  80 0.0  90 0.0 1 0 1
  2 0.0  60 0.0   8 0.2 1 0 1    40 0.3  35 0.0  20 0.0 1 0 1     5 1.0  60 0.0  50 0.0 1 0 1   400 0.0   6 0.0   9 0.3 1 0 1
  3 0.0   5 1.0   7 0.2 1 0 1    12 0.0   0 0.0   0 0.0 1 0 1    25 0.9  70 0.0  44 0.0 1 0 1     1 0.0   1 0.0   1 0.0 1 0 1
 70 0.0   5 0.0  65 0.0 0 0 1    90 0.1  70 0.0   3 1.0 0 0 1    55 0.0   2 1.0  48 0.0 0 0 1    35 0.0  60 0.0  75 0.1 0 0 1
150 0.0   0 0.0   0 0.0 0 0 1    28 0.0  40 0.0   6 0.9 0 0 1    22 0.1  30 0.0  33 0.0 0 0 1    65 0.2   4 1.0  50 0.0 0 0 1
  7 0.0   3 1.0  70 0.0 0 0 1     5 0.0  60 0.0  80 0.0 0 0 1     4 0.0  45 0.0  52 0.0 0 0 1     6 0.0  35 0.1  64 0.0 0 0 1
  3 1.0   0 0.0   2 1.0 0 0 0     2 1.0   3 1.0   2 1.0 0 0 0     4 0.9   2 1.0   6 0.0 0 0 0    26 0.9   5 1.0  30 0.8 0 0 0
  5 0.0   3 1.0   4 1.0 0 0 0     6 0.0   2 0.0   3 0.0 0 0 0     8 0.3   4 1.0   0 0.0 0 0 0     3 0.0   0 0.0   2 1.0 0 0 0
 40 0.8  60 0.0   5 1.0 0 0 0    12 1.0  70 0.0  60 0.0 0 0 0     2 0.0   5 0.0   1 1.0 0 0 0     7 0.5   3 0.9   8 0.6 0 0 0
  9 0.0   4 0.0 220 0.0 1 0 1    11 0.0  90 0.0   3 1.0 1 0 1    60 0.0   6 1.0   5 0.9 1 0 1     8 1.0   7 0.8   6 1.0 1 0 1
 33 0.0  15 1.0 110 0.0 1 0 1     2 0.0  40 0.0   4 1.0 1 0 1    16 0.5  25 0.9  14 1.0 1 0 1    85 0.0 130 0.0   2 1.0 1 0 1
  1 1.0  30 0.0   9 0.0 1 0 1     4 0.0   3 0.0   6 0.0 1 0 1    20 0.0   2 1.0   2 1.0 1 0 1     7 0.3   8 0.0   0 0.0 1 0 1
"""


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    in_article: bool
    around: bool


class Place(NamedTuple):
    """Where text stands: in an article, in something around one, and in which of the page's doubtful elements."""

    in_article: bool = False
    around: bool = False
    doubtful: int = 0


def _place(tag: str, attributes: str, place: Place) -> tuple[Place, bool]:
    """Where text in this element stands, and whether the element is doubtful: around an article, or a page's wrapper."""
    if tag == "main":
        return Place(True), False
    in_article, around, doubtful = place
    around = around or tag in AROUND or tag == "header" and not in_article
    in_article = in_article or tag in ARTICLE
    unsure = tag == "form"
    if _TELLING.search(attributes) and tag not in {"html", "body"}:
        given = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)}
        around = around or "hidden" in given or given.get("role") in AROUND_ROLES
        unsure = unsure or given.get("role") == "form"
        for name in f"{given.get('class', '')} {given.get('id', '')}".split():
            if AROUND_NAMES.search(name):
                unsure = unsure or not STATE_NAMES.fullmatch(name)
            elif ARTICLE_NAMES.search(name):
                in_article = True
    return Place(in_article, around, doubtful), unsure


def _wrappers(parents: list[int], words: list[int], headed: list[bool]) -> list[bool]:
    """Which doubtful elements wrap the page's text rather than stand around it.

    Element 0 is the page. Every other comes after its parent; ``words`` are those directly in it, links left out, and
    ``headed`` tells whether a main heading is. An element is a wrapper if it has the heading and more words than
    stand free outside, or if hardly any stand there. Comments may be longer than their article, but leave it outside.
    """
    inside, headed = list(words), list(headed)
    children: list[list[int]] = [[] for _ in parents]
    for n in range(len(parents) - 1, 0, -1):
        inside[parents[n]] += inside[n]
        headed[parents[n]] |= headed[n]
        children[parents[n]].append(n)
    wraps = [True] + [False] * (len(parents) - 1)
    free = words[0]
    waiting = [(not headed[n], -inside[n], n) for n in children[0]]
    heapq.heapify(waiting)
    while waiting:
        *_, n = heapq.heappop(waiting)
        if inside[n] > free if headed[n] else free < min(FEW_WORDS, FEW_SHARE * inside[n]):
            wraps[n] = True
            free += words[n]
            for child in children[n]:
                heapq.heappush(waiting, (not headed[child], -inside[child], child))
    return wraps


def blocks(html: str | None) -> list[Block]:
    """The page's text blocks in order, character references decoded, white space as single spaces."""
    found: list[tuple[str, int, int, Place]] = []
    parts: list[str] = []
    linked = links = 0
    place = Place()
    stack = [("", place)]
    # The doubtful elements: the one around each, and whether a main heading stands in it.
    parents, headed = [0], [False]

    def end_block() -> None:
        nonlocal linked
        if parts:
            if words := "".join(parts).split():
                found.append((" ".join(words), len(words), min(linked, len(words)), place))
            parts.clear()
            linked = 0

    for piece in _PIECE.finditer(html if isinstance(html, str) else ""):
        kind = piece.lastgroup
        if kind == "text":
            if stack[-1][1] != place:
                end_block()
                place = stack[-1][1]
            text = piece["text"]
            text = unescape(text) if "&" in text else text
            parts.append(text)
            if links:
                linked += len(text.split())
        elif kind == "attributes":
            tag = piece["start"].lower()
            if tag not in INLINE:
                end_block()
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    stack.pop()
            if tag not in VOID:
                links += tag == "a"
                inner, unsure = _place(tag, piece["attributes"], stack[-1][1])
                if unsure:
                    parents.append(inner.doubtful)
                    headed.append(False)
                    inner = inner._replace(doubtful=len(parents) - 1)
                if tag == "h1" and not inner.around:
                    headed[inner.doubtful] = True
                stack.append((tag, inner))
        elif kind == "end":
            tag = piece["end"].lower()
            if tag not in INLINE:
                end_block()
            for at in range(len(stack) - 1, 0, -1):
                if stack[at][0] == tag:
                    links -= sum(open_tag == "a" for open_tag, _ in stack[at:])
                    del stack[at:]
                    break
    end_block()
    plain = [0] * len(parents)
    for _, words, linked, at in found:
        plain[at.doubtful] += 0 if at.around else words - linked
    wraps = _wrappers(parents, plain, headed)
    return [Block(text, words, linked, at.in_article, at.around or not wraps[at.doubtful]) for text, words, linked, at in found]


def describe(found: list[Block]) -> list[tuple]:
    """One row of :data:`FEATURES` per block of a page."""
    own = [(0, 0.0), *((b.words, b.linked / b.words) for b in found), (0, 0.0)]
    return [(*own[n], *own[n - 1], *own[n + 1], b.in_article, b.around) for n, b in enumerate(found, 1)]


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | bool:
    """A decision tree as nested ``(feature, limit, below, above)``, split by Gini impurity until leaves are pure."""
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            below = rows[:, feature] < limit
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (labels[below], labels[~below]))
            if best is None or impurity < best[0] - 1e-9:
                best = (impurity, feature, limit, below)
    if best is None or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    _, feature, limit, below = best
    return feature, limit, grow(rows[below], labels[below]), grow(rows[~below], labels[~below])


@cache
def trained_tree() -> tuple | bool:
    table = np.array(LABELLED.split(), float).reshape(-1, len(FEATURES) + 1)
    return grow(table[:, :-1], table[:, -1])


def is_main(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's verdict for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, below, above = tree
    return np.where(rows[:, feature] < limit, is_main(below, rows), is_main(above, rows))


def main_texts(pages: Iterable[str | None]) -> list[str]:
    """The main text of each page."""
    found = [blocks(html) for html in pages]
    rows = np.array([row for page in found for row in describe(page)], float).reshape(-1, len(FEATURES))
    main = iter(is_main(trained_tree(), rows))
    return [" ".join(block.text for block, keep in zip(page, main) if keep) for page in found]


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text: its blocks in page order, joined by single spaces.

    Null or empty HTML and pages without main text get an empty text. A column named ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(main_texts(batch), dtype=object)

    return pages.withColumn("text", texts("html"))
