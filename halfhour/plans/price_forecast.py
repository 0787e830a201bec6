"""Forecasting each day's imbalance prices from the days before it.

A half-hour's price is explained by the time of day and of year, by the prices of the same half-hour on earlier
days, and by how high prices were lately. Prices have rare, huge spikes, so the linear model minimises absolute
errors: least squares repeated with each row weighed by the inverse of its last error.

Everything a forecast uses was known when its UTC day began. There is one row per half-hour of the calendar, so
the windows, one per half-hour of the day or over one row per date, stay small however many responses are stored.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.functions import clock

# Days that "lately" may mean.
RECENT_DAYS = (1, 7, 28)
REWEIGHTED_FITS = 12
MICROS_PER_DAY = 86_400_000_000
KNOWN_COLUMNS = ["start_time", "actual", "naive"]


def _waves(name: str, turn: Column, count: int) -> list[Column]:
    """A daily or yearly shape as ``count`` pairs of sine and cosine; ``turn`` runs from 0 to 1."""
    angle = turn * 2 * math.pi
    return [wave(angle * k).alias(f"{name}_{wave.__name__}{k}") for k in range(1, count + 1) for wave in (F.sin, F.cos)]


def describe_prices(imbalance: DataFrame) -> DataFrame:
    """Per half-hour with a price: ``start_time, actual``, ``naive`` (the price seven days earlier) and what a
    forecast made as its day began may use.

    ``imbalance`` holds the newest known row per half-hour. A value that no earlier day gives is NULL.
    """
    day = F.unix_date(clock.utc_date(F.col("start_time")))
    prices = imbalance.where("system_buy_price is not null").select(
        "start_time",
        F.col("system_buy_price").alias("actual"),
        day.alias("day"),
        F.pmod(clock.epoch_micros(F.col("start_time")), F.lit(MICROS_PER_DAY)).alias("time_of_day"),
    )
    same_time = Window.partitionBy("time_of_day").orderBy("day")
    days = Window.orderBy("day")
    levels = prices.groupBy("day").agg(F.median(F.col("actual").cast("double")).alias("level"))
    levels = levels.select("day", *[F.avg("level").over(days.rangeBetween(-n, -1)).alias(f"level_{n}") for n in RECENT_DAYS])
    earlier = prices.select(
        "*",
        F.max("actual").over(same_time.rangeBetween(-7, -7)).alias("naive"),
        F.max("actual").over(same_time.rangeBetween(-1, -1)).cast("double").alias("day_before"),
        F.avg(F.col("actual").cast("double")).over(same_time.rangeBetween(-7, -1)).alias("same_time_7"),
    )
    return earlier.join(levels, "day").select(
        *KNOWN_COLUMNS,
        "day_before",
        F.col("naive").cast("double").alias("week_before"),
        "same_time_7",
        *[f"level_{n}" for n in RECENT_DAYS],
        F.when(F.dayofweek("start_time").isin(1, 7), 1.0).otherwise(0.0).alias("weekend"),
        *_waves("day", F.col("time_of_day") / MICROS_PER_DAY, 3),
        *_waves("year", F.dayofyear("start_time") / 365.25, 1),
    )


def forecast_prices(described: DataFrame, first: Column) -> DataFrame:
    """``start_time, actual, naive, predicted`` for half-hours from ``first`` on, learned from those before it.

    ``described`` comes from :func:`describe_prices`; it is read once per fit, so it should be a stored table.
    ``predicted`` is NULL only where there is nothing to learn from.
    """
    past = F.col("start_time") < first
    usual = described.where(past).agg(F.median(F.col("actual").cast("double"))).first()[0]
    if usual is None:
        return described.where(~past).select(*KNOWN_COLUMNS, F.lit(None).cast("double").alias("predicted"))
    # What is missing is taken from the next wider view of earlier prices, at last from the usual price.
    levels = [f"level_{n}" for n in RECENT_DAYS]
    wider = {name: F.coalesce(*levels[at:], F.lit(usual)) for at, name in enumerate(levels)}
    wider["same_time_7"] = F.coalesce("same_time_7", wider["level_7"])
    wider |= {name: F.coalesce(name, wider["same_time_7"]) for name in ("day_before", "week_before")}
    inputs = [name for name in described.columns if name not in KNOWN_COLUMNS]
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(described.withColumns(wider))
    learned = rows.where(past).select("features", F.col("actual").cast("double").alias("label"))

    fit = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight", predictionCol="predicted")
    model = fit.fit(learned.withColumn("weight", F.lit(1.0)))
    for _ in range(REWEIGHTED_FITS):
        error = F.abs(F.col("label") - F.col("predicted"))
        model = fit.fit(model.transform(learned).select("features", "label", (1 / F.greatest(error, F.lit(1.0))).alias("weight")))
    return model.transform(rows.where(~past)).select(*KNOWN_COLUMNS, "predicted")


def forecast_errors(forecasts: DataFrame, described: DataFrame, first: Column) -> DataFrame:
    """One row: mean absolute errors of the forecast, of the price a week before and of the mean price before ``first``,
    over the half-hours that have all three."""
    mean = described.where(F.col("start_time") < first).agg(F.avg(F.col("actual").cast("double"))).first()[0]
    guesses = {"forecast": F.col("predicted"), "week_before": F.col("naive").cast("double"), "mean_price": F.lit(mean).cast("double")}
    errors = [F.avg(F.abs(guess - F.col("actual").cast("double"))).alias(f"{name}_mae") for name, guess in guesses.items()]
    return forecasts.where("naive is not null and predicted is not null").agg(F.count("*").alias("n"), *errors)
