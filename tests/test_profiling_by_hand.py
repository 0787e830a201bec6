"""Feed profiling on a few made-up rows, with expected values worked out by hand."""

import datetime as dt

from halfhour.plans import profiling

DAY = dt.datetime(2024, 1, 1)


def at(hours, day=0):
    return DAY + dt.timedelta(days=day, hours=hours)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_coverage_gaps(spark):
    values = [(at(1), 5), (at(1.5), None), (at(2), 7), (at(3.5), None)]
    national = spark.createDataFrame(values, "start_time timestamp_ntz, intensity_forecast int")
    want = [(at(0), at(1), 2), (at(1.5), at(2), 1), (at(2.5), at(4), 3)]
    assert rows(profiling.coverage_gaps(national), "gap_start") == want


def test_revisions(spark):
    # One half-hour: a value, the same again, another nine days later, then the first once more.
    seen = [(at(0), at(1), 10), (at(0), at(2), 10), (at(0), at(0.5, 9), 20), (at(0), at(0.5, 10), 10), (at(1), at(2), 3)]
    staged = spark.createDataFrame(seen, "start_time timestamp_ntz, ingested_at timestamp_ntz, price int")
    history = profiling.revision_history(staged, ["price"])
    got = history.select("start_time", "version_no", "known_from", "known_to", "copies", "price")
    assert rows(got, "start_time", "version_no") == [
        (at(0), 1, at(1), at(0.5, 9), 2, 10),
        (at(0), 2, at(0.5, 9), at(0.5, 10), 1, 20),
        (at(0), 3, at(0.5, 10), None, 1, 10),
        (at(1), 1, at(2), None, 1, 3),
    ]
    assert rows(profiling.late_revisions(history), "month") == [(DAY.date(), 2, 1, 1, 10.0)]


def test_publication_latency(spark):
    seen = [(at(0), at(0.5), at(1), None), (at(0), at(0.5), at(1.5), 1), (at(0), at(0.5), at(9), 2), (at(1), at(1.5), at(3.5), 1)]
    staged = spark.createDataFrame(seen, "start_time timestamp_ntz, end_time timestamp_ntz, ingested_at timestamp_ntz, price int")
    # First values came 60 and 120 minutes after their half-hours ended.
    assert rows(profiling.publication_latency({("m", "price"): staged}), "model") == [("m", "price", 2, 90.0, 114.0, 120.0)]


def test_run_audit(spark):
    lines = ["2024-01-01T00:00:00+00:00,neso,ok,1.0,", "2024-01-01T00:30:00+00:00,neso,error,3.0,timed out, twice", "2024-01-01T02:00:00+00:00,neso,ok,2.0,", "2024-01-01T02:3"]
    parsed = profiling.parse_run_log(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r.error for r in parsed.where("status = 'error'").collect()] == ["timed out, twice"]
    got = profiling.run_audit(parsed.where("parsed")).collect()
    assert len(got) == 1
    assert tuple(got[0])[:4] == ("neso", 3, 1, 2.0) and abs(got[0].p95_s - 2.9) < 1e-9
    assert tuple(got[0])[5:] == (3.0, 5400.0, at(0), at(2))


def test_stale_feed_runs(spark):
    payloads = "aabbbabb"
    raw = [("s", "e", n, at(n), p) for n, p in enumerate(payloads)]
    raw = spark.createDataFrame(raw, "source string, endpoint string, raw_id long, ingested_at timestamp_ntz, payload string")
    assert rows(profiling.stale_feed_runs(raw), "first_at") == [("s", "e", at(2), at(4), 3)]


def test_missing_history_spans(spark):
    covered = [("s", "e", at(0, day).date()) for day in (2, 2, 3, 7)]
    got = profiling.missing_history_spans(spark.createDataFrame(covered, "source string, endpoint string, settlement_date date"))
    assert [tuple(r)[2:4] for r in got.collect() if r[2].day == 1] == [(dt.date(2024, 1, 1), dt.date(2024, 1, 2))]
    assert got.count() == 2
