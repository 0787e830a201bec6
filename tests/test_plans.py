"""Physical plans have the shape the library relies on at scale."""

import datetime as dt

from halfhour import jobs
from halfhour.sources import raw as raw_store
from halfhour.sources.tables import all_logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_endpoint_filter_and_has_no_python(spark, data_root):
    plan = _plan(jobs.stg_elexon_imbalance(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(endpoint), EqualTo(endpoint,imbalance)]" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_value_combines_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.latest_imbalance(spark, str(data_root / "sf0.01")))
    exchange = plan.index("Exchange hashpartitioning(start_time")
    assert plan.index("partial_max", exchange) > exchange


def test_no_python_in_marts(spark, data_root):
    folder = str(data_root / "sf0.01")
    for job in (jobs.monthly_summary, jobs.import_share, jobs.coverage_gaps, jobs.revision_history, jobs.quality_report):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_raw_store_scans_prune_folders(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    raw_store.land_snapshots(all_logs(spark, str(data_root / "sf0.001")), store)
    since = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    df = raw_store.read_store(spark, store, source="elexon", endpoint="market-index", since=since)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(source" in plan
    assert df.where("ingested_at < '2026-01-01'").count() == 0
