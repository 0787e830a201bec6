"""Text scores against the same models worked out node by node. The texts are made up for the test."""

import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from halfhour.llm import context_tree

DEPTH = context_tree.DEPTH
pick = random.Random(8)
WORDS = ["river", "stone", "Rivers", "ston", "é", "in", "a", "zebra"]
TEXTS = [" ".join(pick.choice(WORDS[: 4 + n % 5]) for _ in range(n % 9)) for n in range(60)] + [None, " \t\n", "River \x0b stone\r\n"]


def plain(text):
    return " ".join((text or "").lower().split()).encode()


def decisions(text):
    """Each byte's eight bits, with the context and the bits before."""
    data = bytes(DEPTH) + text + b"\0"
    for at in range(DEPTH, len(data)):
        for level in range(8):
            yield data[at - DEPTH : at], data[at] >> (8 - level), data[at] >> (7 - level) & 1


def test_scores_match_plain_models(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "CHUNK_BYTES", 200)
    rows = [(n, text) for n, text in enumerate(TEXTS)]
    got = context_tree.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), F.col("doc_id") % 4 == 1).collect()
    training = [plain(text) for n, text in rows if n % 4 != 1]

    seen = Counter((context[DEPTH - depth :], level, bits, bit) for text in training for context, level, bits, bit in leveled(text) for depth in range(DEPTH + 1))
    children = {}
    for context, level, bits, _ in seen:
        if context:
            children.setdefault((context[1:], level, bits), set()).add(context)

    def own(node):
        zeros, ones = seen[*node, 0], seen[*node, 1]
        return math.lgamma(ones + 0.5) + math.lgamma(zeros + 0.5) - math.lgamma(ones + zeros + 1) - math.log(math.pi)

    @cache
    def longer(context, level, bits):
        return sum(weighted(child, level, bits) for child in children.get((context, level, bits), ()))

    @cache
    def weighted(context, level, bits):
        alone = own((context, level, bits))
        if len(context) == DEPTH:
            return alone
        below = longer(context, level, bits)
        return max(alone, below) + math.log1p(math.exp(-abs(alone - below))) - math.log(2)

    def chance(context, level, bits, bit):
        found = None
        for depth in range(DEPTH, -1, -1):
            node = context[DEPTH - depth :], level, bits
            total = seen[*node, 0] + seen[*node, 1]
            if total:
                estimate = (seen[*node, bit] + 0.5) / (total + 1)
                weight = 1 if depth == DEPTH else 1 / (1 + math.exp(longer(*node) - own(node)))
                found = estimate if found is None else weight * estimate + (1 - weight) * found
        return 0.5 if found is None else found

    tokens = Counter(token for text in training for token in [*text.split(), None])
    total = sum(tokens.values())
    assert sorted(row.doc_id for row in got) == list(range(len(TEXTS)))
    for row in got:
        text = plain(TEXTS[row.doc_id])
        words = [*text.split(), None]
        base = sum(math.log10((tokens[word] + 0.5) / (total + 0.5 * (len(tokens) + 1))) for word in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(tokens[word] > 0 for word in words), total)
        assert row.base_score == pytest.approx(base, rel=1e-6)
        assert row.score == pytest.approx(sum(math.log10(chance(*decision)) for decision in leveled(text)), rel=1e-5)


def leveled(text):
    for number, (context, bits, bit) in enumerate(decisions(text)):
        yield context, number % 8, bits, bit
