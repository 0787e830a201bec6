"""Streaming pipelines end equal to the batch jobs when responses land late, out of order, across restarts."""

import pytest
from pyspark.sql import functions as F

from halfhour import jobs
from halfhour.plans import publish, revisions, staging
from halfhour.sources.raw import raw_frame
from halfhour.streaming import pipelines
from tests.fixtures import BAD_PAYLOADS, RESPONSES, write_folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("stream-src"), RESPONSES + BAD_PAYLOADS)


def _land_in_reverse(spark, folder, table, landing, batches=2):
    """Appends the log to ``landing`` newest responses first, one batch per call of the yielded step."""
    log = spark.read.parquet(str(folder / f"{table}.parquet"))
    rows = log.orderBy(F.desc("ingested_at")).collect()
    size = max(1, -(-len(rows) // batches))
    for k in range(0, len(rows), size):
        spark.createDataFrame(rows[k : k + size], log.schema).write.mode("append").parquet(landing)
        yield


@pytest.mark.parametrize(
    "table,source,log,columns",
    [
        ("latest_national_intensity", "carbon_intensity", "ci_raw", revisions.LATEST_NATIONAL_COLUMNS),
        ("latest_imbalance", "elexon", "elexon_raw", revisions.LATEST_IMBALANCE_COLUMNS),
        ("settled_demand", "neso", "neso_raw", revisions.SETTLED_COLUMNS),
        ("market_price", "elexon", "elexon_raw", ["start_time", "market_price", "total_volume", "providers"]),
        ("latest_regional_intensity", "carbon_intensity", "ci_raw", revisions.LATEST_REGIONAL_COLUMNS),
        ("latest_demand_forecast", "elexon", "elexon_raw", revisions.LATEST_FORECAST_COLUMNS),
        ("latest_demand_outturn", "elexon", "elexon_raw", revisions.LATEST_OUTTURN_COLUMNS),
    ],
)
def test_latest_tables_equal_batch(spark, folder, tmp_path, table, source, log, columns):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    for _ in _land_in_reverse(spark, folder, log, landing):
        path = pipelines.stream_latest(spark, landing, source, table, work)
    # A restart with nothing new changes nothing.
    path = pipelines.stream_latest(spark, landing, source, table, work)
    got = pipelines.read_latest(spark, table, path).select(*columns)
    assert _same(got, getattr(jobs, table)(spark, str(folder)).select(*columns))


def test_staging_stream_equals_batch(spark, folder, tmp_path):
    landing, out, cps = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for _ in _land_in_reverse(spark, folder, "ci_raw", landing):
        paths = pipelines.stream_staging(spark, landing, "carbon_intensity", out, cps)
    paths = pipelines.stream_staging(spark, landing, "carbon_intensity", out, cps)
    for model, path in paths.items():
        want = getattr(jobs, model)(spark, str(folder))
        assert _same(spark.read.parquet(path).select(*want.columns), want)


def test_validation_stream_labels_each_response_once(spark, folder, tmp_path):
    landing, out, cps = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")
    for _ in _land_in_reverse(spark, folder, "elexon_raw", landing):
        pipelines.stream_validate(spark, {"elexon": landing}, out, cps)
    got = pipelines.stream_validate(spark, {"elexon": landing}, out, cps)
    want = jobs.validate_payloads(spark, str(folder)).where("source = 'elexon'")
    assert _same(got.select(*want.columns), want)


@pytest.mark.parametrize("rows", ["none of its endpoint", "none"])
def test_streams_without_rows_end_like_batch_jobs(spark, folder, tmp_path, rows):
    log = spark.read.parquet(str(folder / "elexon_raw.parquet")).where("endpoint != 'market-index'" if rows != "none" else "false")
    landing = str(tmp_path / "landing")
    log.write.parquet(landing)
    path = pipelines.stream_latest(spark, landing, "elexon", "market_price", str(tmp_path / "price"))
    assert pipelines.read_latest(spark, "market_price", path).count() == 0
    paths = pipelines.stream_staging(spark, landing, "elexon", str(tmp_path / "out"), str(tmp_path / "cp"))
    staged = publish.read_published(spark, paths)
    assert staged["stg_elexon_market_index"].count() == 0
    raw = raw_frame(log, "elexon")
    assert all(_same(table, staging.stage(model, raw)) for model, table in staged.items())
    labelled = pipelines.stream_validate(spark, {"elexon": landing}, str(tmp_path / "labels"), str(tmp_path / "labels-cp"))
    assert labelled.count() == log.count()
