"""Approximate queries stay within their stated error on the real tables."""

import duckdb
import pytest

from halfhour import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_payloads_within_five_percent(spark, data_root, folder):
    path = data_root / folder
    got = {(r.source, r.endpoint, r.month): (r.responses, r.approx_distinct) for r in jobs.distinct_payloads_approx(spark, str(path)).collect()}
    con = duckdb.connect()
    exact = con.sql(
        f"""
        SELECT source, endpoint, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month,
               count(*) AS n, count(DISTINCT payload) AS k
        FROM (SELECT 'carbon_intensity' AS source, endpoint, ingested_at, payload FROM '{path}/ci_raw.parquet'
              UNION ALL SELECT 'elexon', endpoint, ingested_at, payload FROM '{path}/elexon_raw.parquet'
              UNION ALL SELECT 'neso', 'demand', ingested_at, payload FROM '{path}/neso_raw.parquet')
        GROUP BY 1, 2, 3
        """
    ).fetchall()
    assert len(exact) == len(got)
    for source, endpoint, month, n, k in exact:
        responses, approx = got[(source, endpoint, month)]
        assert responses == n
        assert abs(approx - k) <= 0.05 * k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_quantiles_within_rank_bound(spark, data_root, folder):
    path = str(data_root / folder)
    prices = {}
    for r in jobs.latest_imbalance(spark, path).where("system_buy_price IS NOT NULL").collect():
        prices.setdefault(r.start_time.date().replace(day=1), []).append(float(r.system_buy_price))
    for row in jobs.imbalance_price_quantiles_approx(spark, path).collect():
        values = sorted(prices[row.month])
        n = len(values)
        assert row.n == n
        for q, got in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert got in values
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
