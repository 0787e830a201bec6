"""Typical days: planted kinds of day are found, and no exchange of one day betters the choice."""

import datetime as dt

import numpy as np

from halfhour.plans.typical_days import PERIODS, choose, profiles, typical_days


def test_no_exchange_is_better():
    random = np.random.default_rng(4)
    for size, count in [(1, 3), (3, 3), (40, 1), (60, 5)]:
        points = random.normal(size=(size, 3))
        apart = np.linalg.norm(points[:, None] - points, axis=2)
        chosen = choose(apart, count).tolist()
        assert len(set(chosen)) == min(size, count)
        total = apart[:, chosen].min(1).sum()
        for place in range(len(chosen)):
            for item in set(range(size)) - set(chosen):
                assert apart[:, chosen[:place] + [item] + chosen[place + 1 :]].min(1).sum() >= total * (1 - 1e-6)


def test_equal_items_are_chosen_once_each():
    assert len(set(choose(np.zeros((5, 5)), 3).tolist())) == 3


def test_constant_measures_are_left_out():
    days = np.dstack([np.arange(96.0).reshape(2, PERIODS), np.full((2, PERIODS), 0.1)])
    assert profiles(days).shape == (2, PERIODS) and np.isclose(profiles(days).std(), 1)


def test_kinds_of_day(spark):
    # Made-up demand of two kinds of day; the last day lacks its last half-hour.
    start = dt.datetime(2025, 1, 1)
    rows = [
        (start + dt.timedelta(days=day, minutes=30 * n), (start + dt.timedelta(days=day)).date(), 100.0 * (day % 2) + n + day / 10, 5.0, 0.0)
        for day in range(7)
        for n in range(PERIODS)
    ][:-1]
    schema = "start_time timestamp_ntz, settlement_date date, national_demand double, embedded_wind_generation double, embedded_solar_generation double"
    settled = spark.createDataFrame(rows, schema)
    got = {r.settlement_date.day: (r.typical_date.day, r.distance) for r in typical_days(settled, count=2).collect()}
    assert {day: typical for day, (typical, _) in got.items()} == {1: 3, 2: 4, 3: 3, 4: 4, 5: 3, 6: 4}
    assert got[3][1] == got[4][1] == 0 < got[1][1]
    assert typical_days(settled.limit(0)).count() == 0
