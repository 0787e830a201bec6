"""Embedding vectors: which rows have a usable one, and their numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be computed with.

    Left out are null vectors, vectors with a null, infinite or NaN entry, and vectors that don't have the commonest
    length (the longer one, if two are as common).
    """
    entry = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))  # NaN is greater than infinity
    whole = rows.where(F.col(column).isNotNull() & F.coalesce(F.forall(column, entry), F.lit(False)))
    commonest = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == F.lit(commonest.length if commonest else 0))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
