"""As-of lookups and range differences against plain loops, on rows made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from halfhour.operators.asof import greatest_as_of

START = dt.datetime(2025, 3, 1)


def at(minutes):
    return None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_as_of_matches_a_nested_loop(spark):
    pick = random.Random(1)
    keys = [None, "a", "b", "empty"]
    rows = [(pick.choice(keys[:3]), pick.choice([None, *range(0, 900, 7)]), pick.randrange(5), pick.choice([None, 1, 2])) for _ in range(400)]
    asked = [(n, pick.choice(keys), pick.choice([None, -5, *range(0, 1500, 7)])) for n in range(300)]
    left = spark.createDataFrame([(n, key, at(minute)) for n, key, minute in asked], "n int, key string, at timestamp_ntz")
    right = spark.createDataFrame([(key, at(minute), rank, value) for key, minute, rank, value in rows], "key string, seen timestamp_ntz, rank int, value int")

    def known(key, minute, order):
        found = [row for row in rows if row[0] == key and minute is not None and row[1] is not None and row[1] <= minute]
        return max((order(row) for row in found), default=None)

    orders = {
        "latest": (F.struct("seen", "rank"), lambda row: (at(row[1]), row[2])),
        "greatest": (F.struct("rank", "seen"), lambda row: (row[2], at(row[1]))),
    }
    for value, order in orders.values():
        got = greatest_as_of(left, right, ["key"], "at", "seen", value, "found").collect()
        assert {row.n: row.found and tuple(row.found) for row in got} == {n: known(key, minute, order) for n, key, minute in asked}
