"""Distinct counts that add up: one small sketch per endpoint and landing date, merged for any period.

Counts of distinct payloads can't be summed over dates, as a response stored on two dates would count twice. Their HyperLogLog sketches
can be merged, so the responses themselves are read once, on the date they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of a sketch, as a power of two: a relative standard error of about 0.8% in up to 16 kB.
PRECISION = 14


def daily_sketches(raw: DataFrame) -> DataFrame:
    """``source, endpoint, landed_on, responses, sketch``: the stored responses of each UTC date and a sketch of their payloads."""
    return raw.groupBy("source", "endpoint", F.to_date("ingested_at").alias("landed_on")).agg(
        F.count("*").alias("responses"), F.hll_sketch_agg("payload", PRECISION).alias("sketch")
    )


def merged(sketches: DataFrame, *period: str) -> DataFrame:
    """Responses and estimated distinct payloads per endpoint and value of the ``period`` columns."""
    return sketches.groupBy("source", "endpoint", *period).agg(
        F.sum("responses").alias("responses"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_payloads")
    )


def trailing(sketches: DataFrame, days: int) -> DataFrame:
    """:func:`merged` over the ``days`` dates up to each date on which something landed, as ``landed_on``."""
    dates = sketches.select("source", "endpoint", "landed_on")
    reached = F.explode(F.sequence("landed_on", F.date_add("landed_on", days - 1)))
    counted = sketches.withColumn("landed_on", reached).join(dates, ["source", "endpoint", "landed_on"], "left_semi")
    return merged(counted, "landed_on")
