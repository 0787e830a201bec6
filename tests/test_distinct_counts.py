"""Merged daily sketches count each payload once, whatever the period."""

import datetime as dt

from halfhour.plans import distinct_counts


def test_counts_over_any_period(spark):
    # Made-up responses: each date brings 200 payloads, half of them known from the date before.
    rows = [("s", "e", dt.datetime(2025, 1, day, 12), f"payload {100 * day + n}") for day in (1, 2, 3, 9) for n in range(200)]
    raw = spark.createDataFrame(rows * 2, "source string, endpoint string, ingested_at timestamp_ntz, payload string")
    sketches = distinct_counts.daily_sketches(raw)
    (whole,) = distinct_counts.merged(sketches).collect()
    assert whole.responses == 1600 and abs(whole.distinct_payloads - 600) <= 12
    got = {r.landed_on.day: (r.responses, r.distinct_payloads) for r in distinct_counts.trailing(sketches, days=2).collect()}
    assert {day: n for day, (n, _) in got.items()} == {1: 400, 2: 800, 3: 800, 9: 400}
    for day, distinct in {1: 200, 2: 300, 3: 300, 9: 200}.items():
        assert abs(got[day][1] - distinct) <= 6
