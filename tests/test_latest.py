"""Latest-value resolution does not depend on row order, copies or replays, and breaks ties on every column."""

import datetime as dt
import random

from halfhour.operators.latest import latest_rows

D = dt.datetime


def _rows(seed=3):
    rnd = random.Random(seed)
    out = []
    for _ in range(400):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randrange(20)}"
        at = D(2025, 1, 1) + dt.timedelta(hours=rnd.randrange(30))
        out.append((key, at, rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"])))
    return out


SCHEMA = "k string, ingested_at timestamp_ntz, v int, s string"


def _brute(rows):
    best = {}
    for r in rows:
        # Newest first, then the remaining columns, NULL lowest.
        rank = (r[1], (r[2] is not None, r[2] or 0), (r[3] is not None, r[3] or ""))
        if r[0] not in best or rank > best[r[0]][0]:
            best[r[0]] = (rank, r)
    return sorted(v[1] for v in best.values())


def test_matches_plain_computation_whatever_the_order(spark):
    rows = _rows()
    want = _brute(rows)
    for seed in (1, 2):
        shuffled = rows + rows[: len(rows) // 3]  # replayed copies
        random.Random(seed).shuffle(shuffled)
        got = latest_rows(spark.createDataFrame(shuffled, SCHEMA).repartition(5), ["k"]).collect()
        assert sorted(tuple(r) for r in got) == want


def test_as_of_ignores_later_rows(spark):
    rows = [("a", D(2025, 1, 1), 1, None), ("a", D(2025, 1, 3), 2, None), ("b", D(2025, 1, 5), 3, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    from pyspark.sql import functions as F

    got = latest_rows(df, ["k"], as_of=F.lit("2025-01-02").cast("timestamp_ntz")).collect()
    assert [tuple(r) for r in got] == [("a", D(2025, 1, 1), 1, None)]
