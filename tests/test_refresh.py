"""The maintained star fact equals a full rebuild, however the responses are dealt out over runs."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from halfhour import jobs
from halfhour.plans import maintained, refresh, staging
from halfhour.sources.tables import all_logs
from tests.fixtures import BAD_PAYLOADS, RESPONSES, write_folder


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Hand-written responses, and the fact of the dates around them."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(staging, "half_hour_spine", partial(staging.half_hour_spine, first="2025-06-30 00:00:00", last="2025-07-03 23:30:00"))
        folder = str(write_folder(spark, tmp_path_factory.mktemp("responses"), RESPONSES + BAD_PAYLOADS))
        yield all_logs(spark, folder).cache(), jobs.half_hour_fact(spark, folder).cache()


def files(folder):
    return {path: path.stat().st_mtime_ns for path in (folder / "fact").rglob("*.parquet")}


def test_late_and_repeated_responses(spark, whole, tmp_path):
    raw, rebuilt = whole
    folder = str(tmp_path)
    # Nothing has landed at first. Then the newest half lands before the older one.
    assert refresh.refresh_half_hour_fact(spark, raw.limit(0), folder).where("intensity_forecast is not null").count() == 0
    middle = raw.approxQuantile("raw_id", [0.5], 0.01)[0]
    refresh.refresh_half_hour_fact(spark, raw.where(F.col("raw_id") > middle), folder)
    assert same(refresh.refresh_half_hour_fact(spark, raw, folder), rebuilt)

    before = files(tmp_path)
    refresh.refresh_half_hour_fact(spark, raw, folder)
    assert files(tmp_path) == before

    again = raw.where("endpoint = 'imbalance'").orderBy("raw_id").limit(1).withColumn("raw_id", F.col("raw_id") + 10**9)
    dates = staging.stage("stg_elexon_imbalance", again).select("settlement_date").distinct().count()
    assert same(refresh.refresh_half_hour_fact(spark, raw.union(again), folder), rebuilt)
    rewritten = {path.parent for path, _ in set(files(tmp_path).items()) ^ set(before.items())}
    assert len(rewritten) == dates == 1


@pytest.mark.parametrize("breaks_at", ["merge", "fact"])
def test_a_run_that_broke_off_is_finished_by_the_next(spark, whole, tmp_path, monkeypatch, breaks_at):
    raw, rebuilt = whole
    folder, calls = str(tmp_path), []
    refresh.refresh_half_hour_fact(spark, raw.where("raw_id % 3 = 0"), folder)

    def broken(original, after):
        def call(*args):
            calls.append(args)
            if len(calls) > after:
                raise RuntimeError("stopped by the test")
            return original(*args)

        return call

    with monkeypatch.context() as patch:
        if breaks_at == "merge":
            patch.setattr(maintained, "_merge", broken(maintained._merge, 2))
        else:
            patch.setattr(refresh, "_record", broken(refresh._record, 1))
        with pytest.raises(RuntimeError):
            refresh.refresh_half_hour_fact(spark, raw.where("raw_id % 3 < 2"), folder)
    # More has landed since; the next run finishes the old one first, the one after takes the rest.
    refresh.refresh_half_hour_fact(spark, raw, folder)
    assert same(refresh.refresh_half_hour_fact(spark, raw, folder), rebuilt)


def test_other_dates_are_not_read(spark, whole, tmp_path):
    raw, _ = whole
    refresh.refresh_half_hour_fact(spark, raw, str(tmp_path))
    plan = refresh.fact_of_dates(spark, str(tmp_path), [dt.date(2025, 7, 1)])._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in plan.splitlines() if "PartitionFilters: " in line]
    assert len(filters) == len(refresh.INPUTS) and all("2025-07-01" in text or "20270" in text for text in filters)
