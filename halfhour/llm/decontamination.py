"""Benchmark decontamination with a generalised suffix automaton.

The automaton of all test items' words recognises every word sequence that occurs in an item. A document's words
are streamed through it once; at each word the automaton knows the longest sequence ending there that an item
contains. Where that reaches the window length, or completes an item shorter than a window, the words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Words of test items in one automaton. A larger benchmark is cut into blocks, each with a pass over the documents.
BLOCK_WORDS = 1_000_000
# ASCII letters, ASCII digits and every character beyond ASCII, in UTF-8 after ASCII capitals became small.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "struct<n_words: long, hits: array<struct<start: long, end: long>>, items: array<string>, cleaned: string>"


def words_of(text: str | None) -> list[bytes]:
    return _WORD.findall(text.encode("utf-8", "replace").lower()) if isinstance(text, str) else []


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items each recognised window belongs to."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Items by the state that stands for their windows, and short items by the state that completes them.
        self.owners: dict[int, set] = {}
        self.complete: dict[int, list] = {}
        for name, words in items:
            state = 0
            for count, word in enumerate(words, 1):
                state = self.next[state][word]
                if count >= window:
                    self.owners.setdefault(self._shortened(state), set()).add(name)
            if len(words) < window:
                self.complete.setdefault(state, []).append((len(words), name))
        # A completed item is also completed by every longer sequence that ends with it.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            if above := self.complete.get(self.link[state]):
                self.complete[state] = self.complete.get(state, []) + above

    def _extend(self, last: int, word: bytes) -> int:
        """Adds ``word`` after the sequence that ends in state ``last``; returns the new sequence's state."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _state(self, moves: dict, length: int) -> int:
        self.next.append(moves)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Gives the shorter sequences of state ``target``, reached from ``at``, a state of their own."""
        copy = self._state(dict(self.next[target]), self.length[at] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a sequence in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Hit spans as merged ``[start, end)`` word positions, and the items with an occurring window."""
        moves, link, length, complete, window = self.next, self.link, self.length, self.complete, self.window
        spans: list[list[int]] = []
        found: set = set()

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append([start, end])

        state = matched = 0
        for at, word in enumerate(words):
            while (to := moves[state].get(word)) is None and state:
                state = link[state]
                matched = length[state]
            if to is None:
                continue
            state = to
            matched += 1
            if matched >= window:
                hit(at + 1 - window, at + 1)
                found |= self.owners[self._shortened(state)]
            if state in complete:
                for size, name in complete[state]:
                    if size <= matched:
                        hit(at + 1 - size, at + 1)
                        found.add(name)
        return spans, found


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def without_spans(text: str, spans: list[list[int]]) -> str:
    """The text without the words of the spans and what stands between them."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = words_of(row.text)
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    yield block


def find_items(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int | None = None, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with a column ``found``: which words repeat test items, and which items.

    ``found`` has ``n_words``; ``hits``, merged spans of word positions; ``items``, the distinct ids (as text) of items
    with a window in the document, null ids left out; and ``cleaned``, the text without hit spans of more than
    ``longest`` words, null where there is none to remove. An item shorter than the window is one window. Null and
    blank texts have no words, on either side. A column named ``found`` is replaced.
    """
    docs = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in _blocks(items, block_words):
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))
        docs = docs.withColumn("found", _search(automaton, longest)(F.col("text"), F.col("found.hits"), F.col("found.items")))
    return docs


def _search(automaton, longest: int | None):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, earlier_hits, earlier_items in batches:
            rows = []
            for text, hits, names in zip(texts, earlier_hits, earlier_items):
                words = words_of(text)
                spans, found = automaton.value.scan(words)
                if hits is not None and len(hits):
                    spans = merged(spans + [[h["start"], h["end"]] for h in hits])
                if names is not None:
                    found = found | set(names)
                long = [s for s in spans if longest is not None and s[1] - s[0] > longest]
                rows.append(
                    (
                        len(words),
                        [{"start": start, "end": end} for start, end in spans],
                        sorted(found - {None}),
                        without_spans(text, long) if long else None,
                    )
                )
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items", "cleaned"])

    # Otherwise a filter on the result would search every text once more for the columns that follow.
    return search.asNondeterministic()


def hit_words() -> Column:
    """Number of hit words, from ``found``."""
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def is_contaminated() -> Column:
    """Whether hit words are at least a twentieth of the document's, from ``found``."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("found.n_words"))


def decontaminate(docs: DataFrame, items: DataFrame, longest: int | None = None) -> DataFrame:
    """The documents that aren't contaminated, with the columns of ``docs``.

    With ``longest``, spans of more hit words than that are cut from the texts that stay; without, they stay as they are.
    Documents without words stay.
    """
    searched = find_items(docs.select(F.struct("*").alias("record"), "text"), items, longest=longest).where(~is_contaminated())
    return searched.select(F.col("record").withField("text", F.coalesce("found.cleaned", "text")).alias("record")).select("record.*")
