"""Scoring texts with a context-tree weighted language model, beside a plain word-frequency model.

The model predicts a text byte by byte from the bytes before it. A byte is eight binary decisions; each decision has
a Krichevsky-Trofimov estimate in every context of 0 to :data:`DEPTH` bytes, and the estimates are mixed by how well
each context, against all longer ones below it, has coded the training texts.

The model grows with the corpus, so no task holds it. Each chunk of documents asks for what it needs: its distinct
byte sequences and words, with their counts in its training texts. These are added up over all chunks, weighed, and
sent back to the chunks that asked, which then score their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhour.llm.shingles import slices, word_hashes
from halfhour.llm.store import CAPITALS, bucketed, saved

# Bytes of context. A key holds a context and the byte after it; words have negative keys.
DEPTH = 5
END_OF_TEXT = -1
# Text that a chunk holds, about: one task counts and scores it at a time.
CHUNK_BYTES = 32 << 20
SMALL = bytes.maketrans(CAPITALS.encode(), CAPITALS.lower().encode())
# Byte sequences of this length (two bytes and the next) tie the tree's top to its branches: at most 2**24 of them,
# far fewer in UTF-8 text.
TOP = 2


def _plain(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Slices of the texts as they count: words in small ASCII letters with single spaces between them."""
    for part in slices(texts):
        yield [b" ".join(text.translate(SMALL).split()) for text in part]


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in any order, and how often each occurs or the sum of its counts. Hashing beats sorting here."""
    place, found = pd.factorize(keys)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def byte_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all bytes of the texts, each text's end included, and where each text starts among them."""
    pad = bytes(DEPTH)
    data = np.frombuffer(b"".join(pad + text + b"\0" for text in texts), np.uint8)
    lengths = np.array([len(text) + 1 for text in texts])
    keys = np.zeros(len(data) - DEPTH, np.int64)
    for back in range(DEPTH, -1, -1):
        keys <<= 8
        keys |= data[DEPTH - back : len(data) - back]
    starts = np.r_[0, np.cumsum(lengths)]
    # Between two texts stand the next one's padding bytes, which aren't predicted.
    own = np.arange(starts[-1]) + np.repeat(np.arange(len(texts)) * DEPTH, lengths)
    return keys[own], starts[:-1]


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, in order, and where each text starts among them (one more at the end)."""
    hashes, bounds = word_hashes(texts)
    keys = (hashes | np.uint64(1 << 63)).view(np.int64)
    return np.where(keys == END_OF_TEXT, END_OF_TEXT - 1, keys), bounds


def _gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct keys of each chunk with their counts in training texts."""
    chunk, held = None, []

    def summed() -> pd.DataFrame:
        keys, counts = _counted(np.concatenate([k for k, _ in held]), np.concatenate([n for _, n in held]))
        return pd.DataFrame({"chunk": chunk, "key": keys, "n": counts})

    for batch in batches:
        for (number, held_out), rows in batch.groupby(["chunk", "held_out"], sort=False):
            if number != chunk and held:
                yield summed()
                held = []
            chunk = number
            for texts in _plain(rows["text"]):
                for keys in (byte_keys(texts)[0], word_keys(texts)[0], np.full(len(texts), END_OF_TEXT)):
                    found, counts = _counted(keys)
                    held.append((found, counts * (not held_out)))
            if len(held) > 60:
                whole = summed()
                held = [(whole["key"].to_numpy(), whole["n"].to_numpy())]
    if held:
        yield summed()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series from 7 up."""
    y = x + 7
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))


def _nodes(keys: np.ndarray, level: int, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree's nodes of one depth and bit, in order, the first key of each, and each key's node."""
    return np.unique((keys & ((1 << 8 * (depth + 1)) - 1)) >> (8 - level), return_index=True, return_inverse=True)


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How well each branch codes the training texts, as a logarithm, for the nodes where it leaves the tree's top."""
    rows = pd.concat([*batches, pd.DataFrame({"key": [], "n": []}, dtype="int64")])
    for level in range(8 if len(rows) else 0):
        top = Estimates(rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.float64), level, TOP, DEPTH)
        yield pd.DataFrame({"level": level, "node": top.nodes, "weighted": top.weighted})


class Estimates:
    """For one binary decision of every key, the estimate and the weight of each depth from ``low`` to ``high``.

    ``deeper`` has, for the contexts one byte longer than ``high``, in order, how well they code with all below them.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, level: int, low: int, high: int, deeper: np.ndarray | None = None):
        bit = (keys >> (7 - level)) & 1
        self.estimate, self.weight, self.seen = {}, {}, {}
        below = None if deeper is None else (_nodes(keys, level, high + 1)[1], deeper)
        for depth in range(high, low - 1, -1):
            nodes, first, place = _nodes(keys, level, depth)
            ones = np.bincount(place, counts * bit, len(nodes))
            both = np.bincount(place, counts, len(nodes))
            zeros = both - ones
            own = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - _log_gamma(both + 1) - np.log(np.pi)
            if below is None:
                weighted, weight = own, np.ones(len(nodes))
            else:
                longer = np.bincount(place[below[0]], below[1], len(nodes))
                weighted = np.logaddexp(own, longer) - np.log(2)
                weight = 1 / (1 + np.exp(np.clip(longer - own, -500, 500)))
            below = first, weighted
            self.nodes, self.weighted = nodes, weighted
            self.estimate[depth] = (np.where(bit == 1, ones[place], zeros[place]) + 0.5) / (both[place] + 1)
            self.weight[depth] = weight[place]
            self.seen[depth] = both[place] > 0

    def mixed(self, longer: np.ndarray | None = None) -> np.ndarray:
        """The probability of each key's bit: from ``longer`` contexts, if given, down to the shortest here.

        A context never seen in training (NaN) leaves the decision to the shorter ones.
        """
        for depth in self.estimate:
            own, weight = self.estimate[depth], self.weight[depth]
            mix = own if longer is None else np.where(np.isnan(longer), own, weight * own + (1 - weight) * longer)
            longer = np.where(self.seen[depth], mix, np.nan)
        return longer


def _weigh(top_keys: np.ndarray, top_counts: np.ndarray, branches: list[np.ndarray]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Turns keys and counts into log10 probabilities. Whole branches, all keys with the same last two bytes of
    context, must come together. ``branches`` has what :func:`_branches` found, for each bit in order of the nodes."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"key": [], "n": []}, dtype="int64")])
        keys, counts = rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.float64)
        if not len(keys):
            return
        total = np.zeros(len(keys))
        at = np.searchsorted(top_keys, keys & ((1 << 8 * (TOP + 1)) - 1))
        for level in range(8):
            chance = Estimates(keys, counts, level, TOP, DEPTH).mixed()
            top = Estimates(top_keys, top_counts, level, 0, TOP - 1, branches[level])
            for depth in range(TOP - 1, -1, -1):
                own, weight = top.estimate[depth][at], top.weight[depth][at]
                mix = np.where(np.isnan(chance), own, weight * own + (1 - weight) * chance)
                chance = np.where(top.seen[depth][at], mix, np.nan)
            total += np.log10(np.where(np.isnan(chance), 0.5, chance))
        # Single precision is enough for a term and leaves less to send.
        yield pd.DataFrame({"key": keys, "value": total.astype(np.float32).astype(np.float64)})

    return weigh


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Both models' log10 probabilities of every document, learned from those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Texts count as their words, in
    small ASCII letters, with single spaces between them, and an end; null is an empty text. ``base_score`` adds up
    the words' smoothed frequencies; ``score`` is the context tree's. Both count the end as a token. Without training
    texts every byte decision is even. Other columns are ignored.
    """
    size = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    rows_per_chunk = max(1, size.rows * CHUNK_BYTES // max(1, size.bytes))
    # A chunk is named by its first row. The number's lower 33 bits count the rows of one scan task, so a chunk lies in one task
    # and is written to one bucket.
    row = F.monotonically_increasing_id()
    chunk = row - row.bitwiseAND(F.lit((1 << 33) - 1)) % F.lit(rows_per_chunk)
    texts = bucketed(docs.select(chunk.alias("chunk"), "doc_id", held_out.alias("held_out"), "text"), "texts", "chunk")
    asked = saved(texts.select("chunk", "held_out", "text").mapInPandas(_gather, "chunk long, key long, n long"), "asked")
    totals = saved(asked.groupBy("key").agg(F.sum("n").alias("n")), "totals")
    sequences, words = totals.where("key >= 0"), totals.where("key < 0")
    train = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("kinds")).first()

    top = sequences.groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * (TOP + 1)) - 1)).alias("key")).agg(F.sum("n").alias("n"))
    top = top.toPandas().sort_values("key")
    branch = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * TOP) - 1))
    dealt = sequences.repartition(branch)
    nodes = dealt.mapInPandas(_branches, "level int, node long, weighted double").toPandas().sort_values("node")
    branches = [nodes["weighted"][nodes["level"] == level].to_numpy() for level in range(8)]
    weigh = _weigh(top["key"].to_numpy(np.int64), top["n"].to_numpy(np.float64), branches)
    values = dealt.mapInPandas(weigh, "key long, value double")
    values = saved(values.union(words.select("key", F.col("n").cast("double"))), "values")
    answers = asked.select("chunk", "key").join(values, "key")

    def log_chance(counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.5) / (train.tokens + 0.5 * (train.kinds + 1)))

    def scored(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        keys, values = pd.Index(known["key"]), known["value"].to_numpy()
        end = values[keys.get_loc(END_OF_TEXT)]
        out = []
        for texts in _plain(rows["text"]):
            sequences, starts = byte_keys(texts)
            bytewise = np.add.reduceat(values[keys.get_indexer(sequences)], starts)
            tokens, bounds = word_keys(texts)
            counts = values[keys.get_indexer(tokens)]
            sums = np.r_[0.0, np.cumsum(log_chance(counts))]
            seen = np.r_[0, np.cumsum(counts > 0)]
            out.append(
                pd.DataFrame(
                    {
                        "n_tokens": np.diff(bounds) + 1,
                        "n_known": np.diff(seen[bounds]) + int(end > 0),
                        "train_tokens": train.tokens,
                        "base_score": np.diff(sums[bounds]) + log_chance(end),
                        "score": bytewise,
                    }
                )
            )
        return pd.concat([rows[["doc_id", "held_out"]].reset_index(drop=True), pd.concat(out, ignore_index=True)], axis=1)

    kind = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(scored, schema)
