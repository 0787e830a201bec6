"""Looking up what was known at an instant.

A join on ``right.at <= left.at`` would pair every instant with all rows before it. Here both sides are put in one
order of time instead, and each instant takes the greatest row so far. Time is cut into hours: within an hour
with a running maximum, across hours through one summary row for each, so no key's whole history meets in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.functions.clock import hour_bucket
from halfhour.operators.sequences import join_same


def greatest_as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], left_at: str, right_at: str, value: Column, name: str) -> DataFrame:
    """``left`` with ``name``: the greatest ``value`` of the ``right`` rows of the same ``keys`` with ``right_at <= left_at``.

    ``value`` is usually a struct. Led by the time, it makes this the usual as-of join, whose remaining fields break
    ties; led by something else, it finds the furthest row known by then. NULL keys match each other. An instant with
    nothing before it, or a NULL one, gets NULL.
    """
    keys = list(keys)
    known = right.where(F.col(right_at).isNotNull()).groupBy(*keys, F.col(right_at).alias("_at")).agg(F.max(value).alias("_value"))
    kind = known.schema["_value"].dataType
    asked = left.select(*keys, F.col(left_at).alias("_at"), F.lit(None).cast(kind).alias("_value"), F.struct("*").alias("_left"))
    both = known.withColumn("_left", F.lit(None).cast(asked.schema["_left"].dataType)).unionByName(asked).withColumn("_hour", hour_bucket(F.col("_at")))
    # Rows of the same instant come first: they are known at it.
    so_far = Window.partitionBy(*keys, "_hour").orderBy("_at", F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_within", F.max("_value").over(so_far)).where(F.col("_left").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*keys, "_hour").agg(F.max("_value").alias("_most")).withColumn("_before", F.max("_most").over(earlier)).drop("_most")
    found = join_same(within, hours, [*keys, "_hour"])
    # An earlier hour may hold a greater value, if values aren't led by the time.
    best = F.when(F.col("_at").isNotNull(), F.greatest("_within", "_before"))
    return found.select("_left.*", best.alias(name))
