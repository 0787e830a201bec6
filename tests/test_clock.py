"""Clock conversions, in two session zones: local settlement periods to UTC and UTC period numbers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from halfhour.functions import clock

D = dt.datetime

# (London date, London period, UTC start, UTC period) across winter, summer and both clock changes.
VECTORS = [
    ("2025-12-01", 1, D(2025, 12, 1, 0, 0), 1),
    ("2025-12-01", 48, D(2025, 12, 1, 23, 30), 48),
    ("2025-07-01", 1, D(2025, 6, 30, 23, 0), 47),
    ("2025-07-01", 2, D(2025, 6, 30, 23, 30), 48),
    ("2025-07-01", 3, D(2025, 7, 1, 0, 0), 1),
    ("2025-03-30", 1, D(2025, 3, 30, 0, 0), 1),
    ("2025-03-30", 3, D(2025, 3, 30, 1, 0), 3),
    ("2025-03-30", 5, D(2025, 3, 30, 2, 0), 5),
    ("2025-03-30", 46, D(2025, 3, 30, 22, 30), 46),
    ("2025-10-26", 1, D(2025, 10, 25, 23, 0), 47),
    ("2025-10-26", 3, D(2025, 10, 26, 0, 0), 1),
    ("2025-10-26", 5, D(2025, 10, 26, 1, 0), 3),
    ("2025-10-26", 50, D(2025, 10, 26, 23, 30), 48),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/New_York"])
def test_local_period_to_utc(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(d, p) for d, p, _, _ in VECTORS], "d string, p int")
        start = clock.local_period_start(F.to_date("d"), F.col("p"))
        got = df.select(start.alias("s"), clock.utc_period(start).alias("n")).collect()
        assert [(r.s, r.n) for r in got] == [(s, n) for _, _, s, n in VECTORS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_all_48_periods_of_a_day(spark):
    df = spark.range(48).select(clock.plus_minutes(F.lit("2025-03-09 00:00:00").cast("timestamp_ntz"), (F.col("id") * 30).cast("int")).alias("t"))
    got = [r.p for r in df.select(clock.utc_period(F.col("t")).alias("p")).collect()]
    assert got == list(range(1, 49))


def test_instants_with_and_without_seconds(spark):
    df = spark.createDataFrame([("2025-07-01T00:30Z",), ("2025-07-01T00:30:00Z",), ("2025-07-01T01:30:00+01:00",), ("junk",)], "s string")
    got = [r.t for r in df.select(clock.parse_instant(F.col("s")).alias("t")).collect()]
    assert got == [D(2025, 7, 1, 0, 30)] * 3 + [None]


def test_epoch_micros_is_exact_across_a_session_clock_change(spark):
    df = spark.createDataFrame([("2025-03-09 01:30:00", "2025-03-09 02:30:00")], "a string, b string")
    row = df.select(clock.minutes_between(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m")).first()
    assert row.m == 60


def test_local_periods_are_one_to_one_and_contiguous(spark):
    # Every London day of 2024-2026, every period it has: starts are distinct and exactly 30 minutes apart.
    days = spark.range(0, 3 * 366).select(F.date_add(F.lit("2024-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    days = days.where(F.col("d") < F.lit("2027-01-01").cast("date"))
    span = clock.epoch_micros(clock.local_midnight(F.date_add("d", 1))) - clock.epoch_micros(clock.local_midnight(F.col("d")))
    periods = days.withColumn("n", (span / 1_800_000_000).cast("int")).select("d", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("p"))
    starts = periods.select(clock.epoch_micros(clock.local_period_start(F.col("d"), F.col("p"))).alias("t"))
    stats = starts.agg(F.count("t").alias("rows"), F.count_distinct("t").alias("distinct"), F.min("t").alias("lo"), F.max("t").alias("hi")).first()
    assert stats.rows == stats.distinct
    assert (stats.hi - stats.lo) // 1_800_000_000 + 1 == stats.rows
    counts = {r.n for r in periods.select("n").distinct().collect()}
    assert counts == {46, 48, 50}
