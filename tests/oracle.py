"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from halfhour.plans.sql import reference_sql

TABLES = [
    "ci_raw",
    "elexon_raw",
    "neso_raw",
    "probe_log",
    "endpoint_catalogue",
    "endpoint_addresses",
    "backfill_spans",
    "refresh_runs",
]


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC zone, so any reliance on the session zone shows up.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of(spark_df):
    return [tuple(_norm(v) for v in r) for r in spark_df.collect()]


def assert_matches(spark_df, name: str, folder: Path, rel: float = 1e-9, order_matters: bool = False):
    """The Spark result equals reference query ``name``: same columns in order, same multiset of rows."""
    con = duck(folder)
    rel_ = con.sql(reference_sql(name))
    want_cols = [c.lower() for c in rel_.columns]
    want = [tuple(_norm(v) for v in r) for r in rel_.fetchall()]
    got_cols = [c.lower() for c in spark_df.columns]
    assert got_cols == want_cols, f"{name}: columns {got_cols} != {want_cols}"
    got = rows_of(spark_df)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference has {len(want)}"
    if not order_matters:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        same = len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w))
        assert same, f"{name}: row {i} differs\n spark:     {g}\n reference: {w}"
