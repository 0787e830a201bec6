"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as small letters with everything between words as one space. Their one- to three-character
sequences are hashed into a fixed number of buckets, and a language's score is the sum of its log-probabilities
of the buckets. The log-probability matrix is small whatever the corpus, so every task holds it and scores many
texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Training reads at most about this many texts of each language, drawn by hash; every drawn text is read whole.
TEXTS_PER_LANGUAGE = 5000
# Characters scored at a time, which bounds a task's memory.
SLICE_CHARS = 250_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Per code point: its small letter, or a space for anything that isn't a letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(small) if len(small := char.lower()) == 1 else code
    return table


def features(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the n-gram buckets of their words, and each bucket's text as its number in ``texts``.

    A text longer than a slice is spread over several runs, so sums over runs are sums over whole texts.
    """
    held, owners, size = [], [], 0

    def hashed() -> tuple[np.ndarray, np.ndarray]:
        codes = _letters()[np.frombuffer(" ".join(["", *held, ""]).encode("utf-32-le", "replace"), np.uint32)]
        owner = np.repeat(np.array([owners[0], *owners]), [1, *(len(t) + 1 for t in held)])
        kept = np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]
        codes, owner = codes[kept].astype(np.uint64), owner[kept]
        grams = [codes, codes[:-1] * np.uint64(0x1F123BB5) + codes[1:]]
        grams.append(grams[1][:-1] * np.uint64(0x1F123BB5) + codes[2:])
        is_letter = codes != 32
        use = [is_letter, is_letter[:-1] | is_letter[1:], is_letter[1:-1]]
        buckets = [((g[u] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48) for n, (g, u) in enumerate(zip(grams, use))]
        return np.concatenate(buckets).astype(np.int64), np.concatenate([owner[n:][u] if n < 2 else owner[1:-1][u] for n, u in enumerate(use)])

    for number, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        for start in range(0, len(text), SLICE_CHARS):
            piece = text[start : start + SLICE_CHARS]
            held.append(piece)
            owners.append(number)
            size += len(piece)
            if size >= SLICE_CHARS:
                yield hashed()
                held, owners, size = [], [], 0
    if held:
        yield hashed()


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the natural log-probability of every bucket (rows) in each (columns).

    ``labelled`` has ``doc_id, text, lang``; rows without a language are left out. Each task adds up its own counts,
    so what reaches the driver is a matrix per language, not texts.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    drawn = F.lit(False)
    for lang in languages:
        share = min(1.0, texts_per_language / sizes[lang])
        drawn = drawn | ((F.col("lang") == lang) & (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(languages), BUCKETS))
        for batch in batches:
            number = pd.Categorical(batch["lang"], languages).codes
            for buckets, owner in features(batch["text"]):
                counts += np.bincount(number[owner] * np.int64(BUCKETS) + buckets, minlength=counts.size).reshape(counts.shape)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"cell": used, "n": counts.ravel()[used].astype(np.int64)})

    cells = labelled.where(drawn).select("text", "lang").mapInPandas(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = cells.toPandas()
    counts = np.full(len(languages) * BUCKETS, 0.1)
    counts[found["cell"].to_numpy(np.int64)] += found["n"]
    counts = counts.reshape(len(languages), BUCKETS)
    return languages, np.log(counts / counts.sum(1, keepdims=True)).T.astype(np.float32)


def _predictions(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``record``, each whole row of ``docs``, beside ``predicted``, its language and the score."""
    model = docs.sparkSession.sparkContext.broadcast(log_probabilities)

    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            sums, letters = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
            for buckets, owner in features(texts):
                letters += np.bincount(owner, minlength=len(texts))
                for k in range(len(languages)):
                    sums[:, k] += np.bincount(owner, model.value[buckets, k], len(texts))
            if not languages:
                yield pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts))})
                continue
            best = sums.argmax(1)
            chance = 1 / np.exp(np.minimum(sums - sums.max(1, keepdims=True), 0)).sum(1)
            known = letters > 0
            yield pd.DataFrame({"lang_pred": np.where(known, np.array(languages, object)[best], UNKNOWN), "score": np.where(known, chance, 0.0)})

    return docs.select(F.struct("*").alias("record"), predict("text").alias("predicted"))


def identify(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the model's probability of that language from 0 to 1.

    Only ``text`` is looked at. Null texts and texts without a letter get ``und`` with score 0, as all do when no
    language was learned. Columns of these two names are replaced; languages that tie go by name.
    """
    others = [F.col("record")[name].alias(name) for name in docs.columns if name not in ("lang_pred", "score")]
    return _predictions(docs, languages, log_probabilities).select(*others, "predicted.*")


def drop_unknown(docs: DataFrame, languages: list[str], log_probabilities: np.ndarray, least: float = 0.5) -> DataFrame:
    """The documents whose language is told with a score of ``least`` or more, with all their columns as they are."""
    told = (F.col("predicted.lang_pred") != UNKNOWN) & (F.col("predicted.score") >= least)
    return _predictions(docs, languages, log_probabilities).where(told).select("record.*")


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to one of ``folds`` folds, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
