"""Price forecasts beat simple guesses and use nothing that wasn't known when their day began."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from halfhour import jobs
from halfhour.functions import clock
from halfhour.plans import price_forecast


def forecasts(imbalance, first):
    described = price_forecast.describe_prices(imbalance).cache()
    return {r.start_time: r for r in price_forecast.forecast_prices(described, clock.utc_literal(first)).collect()}


def test_better_than_simple_guesses(spark, data_root):
    rows = jobs.day_ahead_price_forecast(spark, str(data_root / "sf0.1"))
    errors = spark.table("price_forecast_errors").first()
    assert errors.n >= 1000 and errors.forecast_mae < min(errors.week_before_mae, errors.mean_price_mae)
    assert rows.where("predicted is null").count() == 0


def test_only_earlier_days_count(spark):
    # Made-up prices: a daily shape that repeats every week, with a gap.
    start, first = dt.datetime(2025, 10, 1), dt.datetime(2025, 12, 1)
    times = [start + dt.timedelta(minutes=30 * n) for n in range(48 * 75) if n // 48 != 64]
    prices = spark.createDataFrame([(t, 50.0 + t.hour + 7 * t.weekday()) for t in times], "start_time timestamp_ntz, p double")
    imbalance = prices.select("start_time", F.col("p").cast("decimal(18,6)").alias("system_buy_price"))
    got = forecasts(imbalance, first)
    assert len(got) == sum(t >= first for t in times)
    assert sum(abs(r.predicted - float(r.actual)) for r in got.values()) / len(got) < 3
    assert all(r.naive == got[t - dt.timedelta(7)].actual for t, r in got.items() if t - dt.timedelta(7) in got)

    today = dt.datetime(2025, 12, 10)
    changed = F.when(F.col("start_time") >= F.lit(str(today)).cast("timestamp_ntz"), F.lit(999)).otherwise(F.col("system_buy_price"))
    again = forecasts(imbalance.withColumn("system_buy_price", changed.cast("decimal(18,6)")), first)
    for time, row in got.items():
        if time < today + dt.timedelta(1):
            assert again[time].predicted == pytest.approx(row.predicted, rel=1e-6)


def test_nothing_to_learn_from(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 1, 2), 5)], "start_time timestamp_ntz, p int")
    got = forecasts(row.select("start_time", F.col("p").cast("decimal(18,6)").alias("system_buy_price")), dt.datetime(2026, 1, 1))
    assert [r.predicted for r in got.values()] == [None]
    assert forecasts(row.limit(0).selectExpr("start_time", "cast(p as decimal(18,6)) system_buy_price"), dt.datetime(2026, 1, 1)) == {}
