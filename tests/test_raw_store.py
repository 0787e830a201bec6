"""Landing responses in the raw store and staging from it gives what staging the logs gives."""

import datetime as dt

from halfhour import jobs
from halfhour.plans import staging
from halfhour.sources import raw as raw_store
from halfhour.sources.tables import all_logs


def test_land_twice_then_stage(spark, data_root, tmp_path):
    folder = str(data_root / "odd")
    store = str(tmp_path / "store")
    logs = all_logs(spark, folder)
    first = raw_store.land_snapshots(logs, store)
    second = raw_store.land_snapshots(logs, store)
    n = logs.count()
    # Each run returns exactly what it landed; the store only grows.
    assert first.count() == n and second.count() == n
    assert raw_store.read_store(spark, store).count() == 2 * n
    once = raw_store.read_store(spark, store).where(f"landing_run = '{first.first().landing_run}'")
    for model in ("stg_ci_national", "stg_elexon_imbalance", "stg_neso"):
        want = getattr(jobs, model)(spark, folder)
        got = staging.stage(model, once).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, model


def test_incremental_scan_of_the_store(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    store = str(tmp_path / "store")
    raw_store.land_snapshots(all_logs(spark, folder), store)
    since = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    got = raw_store.read_store(spark, store, source="elexon", endpoint="market-index", since=since).count()
    assert got == jobs.raw_scan_since(spark, folder).count()
