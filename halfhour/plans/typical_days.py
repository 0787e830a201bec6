"""Real days that together stand best for all days of demand, wind and solar, as planning studies need them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["national_demand", "embedded_wind_generation", "embedded_solar_generation"]
PERIODS = 48


def profiles(days: np.ndarray) -> np.ndarray:
    """One row per day from values by day, half-hour and measure: each in standard deviations of its measure.

    A measure that never changes tells days apart by nothing and is left out.
    """
    changing = np.ptp(days, axis=(0, 1)) > 0
    return (days[..., changing] / days[..., changing].std(axis=(0, 1))).reshape(len(days), -1)


def choose(apart: np.ndarray, count: int) -> np.ndarray:
    """Positions, in order, of the ``count`` items to which the others are nearest in sum (k-medoids).

    ``apart`` holds all distances. Items are added one by one, each the best addition, and then exchanged, the best exchange first,
    until none lowers the sum.
    """
    if len(apart) <= count:
        return np.arange(len(apart))
    chosen: list[int] = []
    nearest = np.full(len(apart), np.inf)
    for _ in range(count):
        sums = np.minimum(nearest[:, None], apart).sum(0)
        sums[chosen] = np.inf
        chosen.append(int(np.argmin(sums)))
        nearest = np.minimum(nearest, apart[:, chosen[-1]])
    total = nearest.sum()
    while True:
        best = (total * (1 - 1e-9), None, None)
        for place in range(count):
            others = apart[:, chosen[:place] + chosen[place + 1 :]].min(1, initial=np.inf)
            sums = np.minimum(others[:, None], apart).sum(0)
            if sums.min() < best[0]:
                best = (sums.min(), place, int(np.argmin(sums)))
        total, place, item = best
        if place is None:
            return np.sort(chosen)
        chosen[place] = item


def typical_days(settled: DataFrame, count: int = 12) -> DataFrame:
    """Per complete UTC day, the nearest of ``count`` typical days and the distance to it: ``settlement_date, typical_date, distance``.

    A day is complete if all its half-hours have all :data:`MEASURES`. Spark reduces the feed to one row for each day. There are as
    many as the calendar has, however much is stored, so one task compares them.
    """
    values = F.array(*[F.col(name).cast("double") for name in MEASURES])
    complete = (
        settled.where(" and ".join(f"{name} is not null" for name in ["settlement_date", *MEASURES]))
        .groupBy("settlement_date")
        .agg(F.sort_array(F.collect_list(F.struct("start_time", values.alias("values")))).alias("day"))
        .where(F.size("day") == PERIODS)
        .select("settlement_date", F.flatten("day.values").alias("day"), F.lit(1).alias("series"))
    )

    def nearest(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("settlement_date", ignore_index=True)
        found = profiles(np.stack(days["day"]).reshape(len(days), PERIODS, len(MEASURES)))
        apart = np.stack([np.sqrt(((found - one) ** 2).sum(1)) for one in found])
        typical = choose(apart, count)
        place = apart[:, typical].argmin(1)
        return pd.DataFrame(
            {
                "settlement_date": days["settlement_date"],
                "typical_date": days["settlement_date"].to_numpy()[typical[place]],
                "distance": apart[np.arange(len(days)), typical[place]],
            }
        )

    return complete.groupBy("series").applyInPandas(nearest, "settlement_date date, typical_date date, distance double")
