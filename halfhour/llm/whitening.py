"""Whitening embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that no machine holds. Each step multiplies it by a direction v and
its transpose by the outcome u, both in one pass over the rows, and makes v and u orthogonal to all earlier ones. In
these two bases X is a small bidiagonal matrix, whose singular values and vectors give the components.

A left vector u is as long as the table. It always is X times some short vector, so that short vector stands for it:
nothing as long as the table is stored, and a lost executor costs only the pass it was in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhour.llm.store import saved
from halfhour.llm.vectors import complete, matrix

# Bytes of vectors that a task multiplies at a time.
PACK_BYTES = 8 << 20
# A direction counts as exhausted, and a component as found, below this share of the largest deviation.
TINY = 1e-13


@dataclass
class Whitening:
    """Components as columns, with the deviation of the vectors along each; ``floor`` and ``rest`` add up to the mean."""

    rows: int
    floor: np.ndarray
    left: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def rest(self) -> np.ndarray:
        return self.left / max(self.rows, 1)


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of X, and its right singular vectors as columns.

    ``multiply(a)`` returns the transpose of X times X times ``a``. Ends when the wanted vectors don't change any more, after
    ``size`` steps at most. Values that are zero next to the largest are left out.
    """
    random = np.random.default_rng(seed)
    right = np.zeros((size, 0))
    # Left vectors as the short vectors that X turns into them, and the transpose of X times each left vector.
    short, images = np.zeros((size, 0)), np.zeros((size, 0))
    small = np.zeros((0, 0))
    direction, beta = random.standard_normal(size), 0.0
    direction /= np.linalg.norm(direction)
    for step in range(size):
        right = np.c_[right, direction]
        source = direction - (beta * short[:, -1] if beta else 0)
        image = multiply(source)
        for _ in range(2):
            overlap = short.T @ image
            source, image = source - short @ overlap, image - images @ overlap
        alpha = np.sqrt(max(source @ image, 0.0))
        small = np.pad(small, (0, 1))
        small[step, step] = alpha
        if step:
            small[step - 1, step] = beta
        scale = np.linalg.norm(small, 2)
        spent = alpha <= TINY * scale
        short = np.c_[short, source * 0 if spent else source / alpha]
        images = np.c_[images, image * 0 if spent else image / alpha]

        direction = _orthogonal(images[:, -1], right)
        beta = np.linalg.norm(direction)
        left, values, turned = np.linalg.svd(small)
        if step + 1 >= min(wanted, size) and 0 < beta * np.abs(left[-1, :wanted]).max() <= TINY * values[0]:
            break
        if beta <= TINY * scale:
            # The directions so far are closed under X: go on from a new one, which finds components of equal deviation.
            direction, beta = _orthogonal(random.standard_normal(size), right), 0.0
        length = np.linalg.norm(direction)
        if length:
            direction = direction / length
    found = values[:wanted] > TINY * max(values[0], 1e-300)
    return values[:wanted][found], (right @ turned.T)[:, :wanted][:, found]


def _vectors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    if batch.num_rows:
        yield matrix(batch.column(0))


def _packs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for size, pack in zip(batch.column("size").to_pylist(), batch.column("pack")):
        yield np.frombuffer(pack.as_buffer(), np.int64).reshape(size, -1)


def _add_up(rows: DataFrame, read: Callable, add: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``add(matrix)``, a flat array, over all matrices: each task adds up its own, Spark adds up the tasks."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in (part for batch in batches for part in read(batch)):
            total = add(part) if total is None else total + add(part)
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total), dtype=np.int32), "value": total})

    sums = rows.mapInArrow(added, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def fit(rows: DataFrame, column: str, components: int = 32) -> tuple[DataFrame, Whitening]:
    """The rows that have a usable vector, and the whitening learned from all of them.

    Vectors hold whole numbers, such as quantised embeddings: sums are then exact and don't depend on the order of
    rows. Directions in which the vectors don't vary aren't components, so there may be fewer than asked for.
    """
    rows = complete(rows, column).withColumn(column, F.col(column).cast("array<long>"))
    sums = _add_up(rows.select(column), _vectors, lambda x: np.r_[len(x), x.sum(0)], "long")
    if len(sums) < 2:
        nothing = np.zeros(0)
        return rows, Whitening(0, nothing, nothing, np.zeros((0, 0)), nothing, nothing, 0.0)
    count, sums = int(sums[0]), sums[1:]
    floor, left = sums // count, sums % count
    size = len(sums)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, most = [], max(1, PACK_BYTES // (8 * size))

        def pack() -> pa.RecordBatch:
            whole = np.concatenate(held)
            return pa.record_batch({"size": [len(whole)], "pack": [whole.tobytes()]}, pa.schema({"size": pa.int32(), "pack": pa.binary()}))

        for batch in batches:
            near = matrix(batch.column(0)) - floor
            for start in range(0, len(near), most):
                held.append(near[start : start + most])
                if sum(map(len, held)) >= most:
                    yield pack()
                    held = []
        if held:
            yield pack()

    packs = saved(rows.select(column).mapInArrow(packed, "size int, pack binary"), "vectors")
    rest = left / count
    squares = _add_up(packs, _packs, lambda near: ((near - rest) ** 2).sum(0))

    def multiply(direction: np.ndarray) -> np.ndarray:
        def both(near: np.ndarray) -> np.ndarray:
            centred = near - rest
            return (centred @ direction) @ centred

        return _add_up(packs, _packs, both)

    values, found = bidiagonalise(multiply, size, components) if squares.any() else (np.zeros(0), np.zeros((size, 0)))
    deviations = values / np.sqrt(count)
    error = 0.0
    if len(values):

        def products(near: np.ndarray) -> np.ndarray:
            white = (near - rest) @ found / deviations
            return (white.T @ white).ravel()

        error = np.abs(_add_up(packs, _packs, products) / count - np.eye(len(values)).ravel()).max()
    explained = values**2 / squares.sum() if len(values) else values
    return rows, Whitening(count, floor, left, found, deviations, explained, float(error))


def whiten(rows: DataFrame, column: str, components: int = 32) -> DataFrame:
    """The rows that have a usable vector, each with ``whitened`` beside its whole row, ``record``.

    ``whitened`` has one element for each component, in falling order of deviation: ``component`` (from 1), ``value``
    (the vector's place along it, in deviations from the mean) and ``explained`` (the component's share of all
    variance). ``rows`` counts the vectors; ``deviation`` adds up, over the entries x, the squares of ``rows * x - sum``, exactly, and is
    null where a long can't hold it; ``identity_error`` is how far the covariance of all values is from the identity
    matrix. Null, incomplete and odd-sized vectors have no row (see :func:`halfhour.llm.vectors.complete`).
    """
    kept, model = fit(rows, column, components)

    @F.pandas_udf("deviation long, value array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        near = np.stack(vectors.to_numpy()) - model.floor if len(vectors) else np.zeros((0, len(model.floor)))
        apart = near * model.rows - model.left
        fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 - 2.0**20
        exact = pd.array((apart * apart).sum(1), "Int64")
        exact[~fits] = pd.NA
        white = (near - model.rest) @ model.components / model.deviations
        return pd.DataFrame({"deviation": exact, "value": list(white)})

    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    values = F.transform(
        F.arrays_zip(F.col("placed.value").alias("value"), explained.alias("explained")),
        lambda pair, at: F.struct((at + 1).cast("int").alias("component"), pair["value"].alias("value"), pair["explained"].alias("explained")),
    )
    return kept.select(F.struct("*").alias("record"), place(column).alias("placed")).select(
        "record",
        F.lit(model.rows).cast("long").alias("rows"),
        "placed.deviation",
        values.alias("whitened"),
        F.lit(model.identity_error).alias("identity_error"),
    )
