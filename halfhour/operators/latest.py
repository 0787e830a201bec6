"""Latest-value resolution: keep the newest whole row per key.

Revisable series arrive as many snapshots of the same key. ``latest_rows`` keeps, per key, the row that is
greatest in ``order`` (newest ``ingested_at`` by default) and breaks ties on the remaining columns, NULL
lowest, so the answer never depends on input order and replaying a snapshot changes nothing.

It is a ``max(struct(order..., rest...))`` aggregate rather than a ``row_number()`` window. The aggregate runs
a partial step on the map side, so each task ships at most one row per key to the shuffle: a key polled
thousands of times (a hot day re-fetched over and over) costs one row per task, never one task holding the
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("ingested_at",),
    ties: Sequence[str] | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Newest row per ``keys``.

    ``order`` columns decide which row is newest (greatest first); ``ties`` (default: every other column, in
    the frame's order) settle equal ``order`` values, NULL lowest. With ``as_of``, only rows whose first
    ``order`` column is at or before it are considered: the table as it was known at that instant.
    Output columns are the input's, in the input's order.
    """
    keys = list(keys)
    order = list(order)
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c not in order]
    ties = list(ties)
    rest = [c for c in df.columns if c not in keys and c not in order and c not in ties]
    if as_of is not None:
        df = df.where(F.col(order[0]) <= as_of)
    packed = F.struct(*[F.col(c) for c in order + ties + rest])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col(k) for k in keys], *[F.col("_latest").getField(c).alias(c) for c in order + ties + rest]).select(
        *df.columns
    )


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
) -> DataFrame:
    """Per key, ``value`` of the earliest and of the latest row by ``order`` (ties: the greater value)."""
    first = F.min(F.struct(F.col(order), (-F.col(value)).alias("neg"), F.col(value).alias("v")))
    last = F.max(F.struct(F.col(order), F.col(value).alias("v")))
    return df.groupBy(*keys).agg(first.getField("v").alias("first_value"), last.getField("v").alias("last_value"))
