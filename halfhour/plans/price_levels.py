"""When the general level of imbalance prices changed for good.

The dates are divided into stretches with a mean each, so that the squared distances from the means plus a price for
every change are least. Before that, each date is drawn to within three noise widths of the median around it, so a spike of a
day or two can't pay for a change.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Dates whose median stands for the level around a date; an odd number.
AROUND = 7
# What a change costs, in squared noise widths. Chance alone gains that much less than once in thousands of dates.
CHANGE = 30.0


def levels(values: np.ndarray) -> np.ndarray:
    """The number, from 1, of the level that each of the values in order belongs to.

    The division is the best of all, found by extending the best divisions of shorter series. That takes the square of
    the number of values in steps, which is nothing for the dates of some decades.
    """
    size = len(values)
    if not size or not np.ptp(values):
        return np.ones(size, np.int32)
    centred = values - np.median(values)
    half = AROUND // 2
    around = np.median(np.lib.stride_tricks.sliding_window_view(np.pad(centred, half, mode="reflect" if size > half else "edge"), AROUND), axis=1)
    # The noise width from the changes between neighbours, which levels and spikes hardly touch.
    noise = max(np.median(np.abs(np.diff(centred))) / 0.954, 1e-6 * np.ptp(values))
    drawn = np.clip(centred, around - 3 * noise, around + 3 * noise) / noise

    sums, squares = np.r_[0, np.cumsum(drawn)], np.r_[0, np.cumsum(drawn**2)]
    best, start = np.zeros(size + 1), np.zeros(size + 1, int)
    best[0] = -CHANGE
    for end in range(1, size + 1):
        count = end - np.arange(end)
        apart = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / count
        total = best[:end] + np.maximum(apart, 0) + CHANGE
        start[end] = np.argmin(total)
        best[end] = total[start[end]]
    changes, end = np.zeros(size, np.int32), size
    while end:
        end = start[end]
        changes[end] = 1
    return np.cumsum(changes, dtype=np.int32)


def price_level_shifts(latest_imbalance: DataFrame) -> DataFrame:
    """Per UTC date with a price: its mean, and the number and mean of the price level it belongs to.

    Spark reduces the prices to a mean for each date. That series is as long as the calendar, so one task divides it.
    """
    priced = latest_imbalance.where("system_buy_price is not null and settlement_date is not null")
    daily = priced.groupBy("settlement_date").agg(F.avg(F.col("system_buy_price").cast("double")).alias("mean_price"))

    def divided(dates: pd.DataFrame) -> pd.DataFrame:
        dates = dates.sort_values("settlement_date")
        return dates.drop(columns="series").assign(level_no=levels(dates["mean_price"].to_numpy()))

    found = daily.withColumn("series", F.lit(1)).groupBy("series").applyInPandas(divided, "settlement_date date, mean_price double, level_no int")
    return found.withColumn("level_price", F.avg("mean_price").over(Window.partitionBy("level_no")))
