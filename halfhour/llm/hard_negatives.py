"""Hard negatives for contrastive training: rows of another label that an anchor takes for one of its own.

Vectors are turned by one random rotation and stored as a bit for each entry: its sign. Beside the bits stands how well
they align with the vector. How many bits an anchor shares with a row then estimates their inner product, and by the
Cauchy-Schwarz inequality the estimate can be off by no more than what lies outside both. Only pairs whose interval
reaches into what is asked for are scored, in whole numbers; no pair is lost.

Anchors are taken in blocks of a fixed size, and each block meets all rows in one pass. Every task keeps only the best
rows for each anchor, so what is shuffled doesn't grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.llm.store import saved
from halfhour.llm.vectors import complete, matrix
from halfhour.session import fresh_dir

# Anchors that one pass looks up, about: their vectors and best rows are what a task and the driver hold.
ANCHORS = 8192
# Bits for each entry of an anchor's turned vector.
PLANES = 4
# Rows and anchors compared at a time.
ROWS_AT_ONCE, ANCHORS_AT_ONCE = 2048, 256


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same on every machine for one seed."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector its code, its length along the code's direction, and its length across it."""
    turned = vectors @ turn
    along = np.abs(turned).sum(1) / np.sqrt(max(1, turned.shape[1]))
    return pack_bits(turned > 0), along, np.sqrt(np.maximum((turned**2).sum(1) - along**2, 0))


class Queries:
    """Anchors ready to be compared with codes."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.size = max(1, turned.shape[1])
        self.low = turned.min(1, initial=0)
        self.step = np.maximum((turned.max(1, initial=0) - self.low) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = [pack_bits((levels >> bit) & 1) for bit in range(PLANES)]
        self.levels = levels.sum(1)
        # What rounding to levels can add to the product with a code.
        self.slack = np.abs(turned - self.low[:, None] - levels * self.step[:, None]).sum(1) / np.sqrt(self.size)
        self.square = (turned**2).sum(1)

    def intervals(self, part: slice, codes: np.ndarray, along: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of some anchors (rows) with the coded vectors (columns)."""
        shared = np.zeros((len(self.levels[part]), len(codes)))
        for bit, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                shared += np.bitwise_count(plane[part, word, None] & codes[None, :, word]).astype(np.float64) * (1 << bit)
        ones = np.bitwise_count(codes).sum(1)
        # The code's direction has entries of one size, positive where its bit is set.
        product = self.low[part, None] * (2.0 * ones - self.size) + self.step[part, None] * (2 * shared - self.levels[part, None])
        product /= np.sqrt(self.size)
        slack = self.slack[part, None]
        rest = np.sqrt(np.maximum(self.square[part, None] - np.maximum(np.abs(product) - slack, 0) ** 2, 0))
        # The last term covers rounding in this calculation.
        width = along * slack + across * rest + 1e-9 * (along + across) * np.sqrt(self.square[part, None]) + 1e-6
        return along * product - width, along * product + width


@dataclass
class Search:
    """A block of anchors and, for each, one or more ranges of scores (columns of ``low`` and ``high``) to find rows in."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    wanted: int


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products. Doubles hold them as long as they stay below 2**53; beyond, whole numbers are slower."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    kind = np.float64 if largest < 2**53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def _finder(search: Search, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's best rows for every range of every anchor: greatest score first, then smallest id."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(search.vectors.shape[1], seed)
        queries = Queries(search.vectors, turn)
        ranges = search.low.shape[1]
        # The least score still of use for each range; it rises as better rows are found.
        least = search.low.copy()
        best = np.zeros((3, 0), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids, labels, along, across = (rows.column(name).to_numpy() for name in ("id", "label", "along", "across"))
                vectors, codes = matrix(rows.column("vector")), matrix(rows.column("code")).view(np.uint64)
                found = [best]
                for first in range(0, len(search.ids), ANCHORS_AT_ONCE):
                    part = slice(first, first + ANCHORS_AT_ONCE)
                    low, high = queries.intervals(part, codes, along, across)
                    fits = (search.labels[part, None] == labels) == search.same_label
                    fits &= search.ids[part, None] != ids
                    fits &= (high >= least[part].min(1)[:, None]) & (low <= search.high[part].max(1)[:, None])
                    used = np.flatnonzero(fits.any(0))
                    if not len(used):
                        continue
                    exact = scores(search.vectors[part], vectors[used])
                    for number in range(ranges):
                        inside = fits[:, used] & (exact >= least[part, number, None]) & (exact <= search.high[part, number, None])
                        if len(used) > search.wanted:
                            ranked = np.where(inside, exact, np.iinfo(np.int64).min)
                            inside &= exact >= np.partition(ranked, -search.wanted, axis=1)[:, -search.wanted, None]
                        anchor, row = np.nonzero(inside)
                        found.append(np.stack([(anchor + first) * ranges + number, exact[anchor, row], ids[used[row]]]))
                if len(found) == 1:
                    continue
                every = np.concatenate(found, axis=1)
                every = every[:, np.lexsort((every[2], -every[1], every[0]))]
                starts = np.searchsorted(every[0], every[0])
                place = np.arange(every.shape[1]) - starts
                best = every[:, place < search.wanted]
                full = every[:, place == search.wanted - 1]
                least[full[0] // ranges, full[0] % ranges] = full[1]
        yield pa.record_batch({"anchor": best[0] // ranges, "range": best[0] % ranges, "score": best[1], "id": best[2]})

    return find


def _search(rows: DataFrame, search: Search, seed: int) -> DataFrame:
    """``anchor`` and ``range`` (their numbers), ``rank``, ``score`` and ``id`` of the best rows of all tasks."""
    found = rows.mapInArrow(_finder(search, seed), "anchor long, range long, score long, id long")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.wanted)


def encoded(rows: DataFrame, key: str, column: str, label: str, anchor: Column, scale: int, seed: int) -> DataFrame:
    """Usable rows with their vector in whole numbers, its code and the two lengths."""
    quantised = F.transform(column, lambda c: F.floor(c.cast("double") * scale))
    usable = complete(rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()), column)
    plain = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), anchor.alias("anchor"), quantised.alias("vector"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = None
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector"))
            turn = rotation(vectors.shape[1], seed) if turn is None else turn
            codes, along, across = encode(vectors, turn)
            code = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1], codes.view(np.int64).ravel())
            yield pa.record_batch([*batch.columns, code, pa.array(along), pa.array(across)], [*batch.schema.names, "code", "along", "across"])

    schema = "id long, label long, anchor boolean, vector array<long>, code array<long>, along double, across double"
    return plain.mapInArrow(coded, schema)


def mine(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    column: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
    seed: int = 7,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    Entries are compared as ``floor(scale * entry)``, so scores are whole numbers and reruns agree. An anchor's positives are the
    ``positives`` best other rows of its label; a positive's negatives are the ``negatives`` best rows of other labels
    from ``least`` to ``most`` percent of its score. Ties go to the smaller key. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without a key, a label or a usable vector (see :func:`halfhour.llm.vectors.complete`) take no part. Keys and
    labels are whole numbers. Repeated rows are rows like others, but no row with an anchor's key is its partner.
    """
    spark = rows.sparkSession
    table = saved(encoded(rows, key, column, label, anchor, scale, seed), "codes")
    asked = table.where("anchor")
    total = asked.count()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total:
        return spark.createDataFrame([], schema)
    blocks = total // ANCHORS + 1
    number = F.pmod(F.xxhash64("id"), F.lit(blocks))
    path = fresh_dir(spark, "hard-negatives")
    for block in range(blocks):
        held = asked.where(number == block).select("id", "label", "vector").toArrow().combine_chunks().to_batches()
        if not held:
            continue
        ids, labels, vectors = held[0]["id"].to_numpy(), held[0]["label"].to_numpy(), matrix(held[0]["vector"])
        bounds = np.iinfo(np.int64)
        shape = len(ids), 1
        own = Search(ids, labels, vectors, np.full(shape, bounds.min), np.full(shape, bounds.max), True, positives)
        partners = _search(table, own, seed).toPandas()
        low, high = np.ones((len(ids), positives), np.int64), np.zeros((len(ids), positives), np.int64)
        at = partners["anchor"].to_numpy(), partners["rank"].to_numpy() - 1
        score = partners["score"].to_numpy()
        hundreds, rest = score // 100, score % 100  # score * most may not fit 64 bits
        low[at], high[at] = hundreds * least - (-rest * least // 100), hundreds * most + rest * most // 100
        others = _search(table, Search(ids, labels, vectors, low, high, False, negatives), seed)
        pairs = pd.DataFrame(
            {"anchor": at[0], "range": at[1].astype(np.int64), "anchor_id": ids[at[0]], "positive_id": partners["id"], "positive_score": score}
        )
        named = others.join(spark.createDataFrame(pairs, "anchor long, range long, anchor_id long, positive_id long, positive_score long"), ["anchor", "range"])
        result = named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result.write.parquet(f"{path}/block={block}")
    return spark.read.schema(schema).parquet(path).drop("block")
