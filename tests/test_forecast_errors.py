"""Forecast errors from streams: equal to the batch result after restarts, with closed half-hours forgotten.
The responses are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from halfhour.plans import staging
from halfhour.sources.raw import raw_frame
from halfhour.streaming.accuracy import forecast_errors, stream_forecast_errors

FIRST = dt.datetime(2025, 3, 28, tzinfo=dt.timezone.utc)  # the clocks change two days later
DAYS = 8


def day_of_responses(day):
    """One forecast publication and two polls of the outturn, the second with one value revised."""
    midnight = FIRST + dt.timedelta(days=day)
    starts = [f"{midnight + dt.timedelta(minutes=30 * n):%Y-%m-%dT%H:%MZ}" for n in range(48)]
    published = f"{midnight - dt.timedelta(hours=1):%Y-%m-%dT%H:%MZ}"
    forecast = [{"publishTime": published, "startTime": at, "boundary": "N", "demand": 30000 + n} for n, at in enumerate(starts)]
    outturn = [{"publishTime": at, "startTime": at, "initialDemandOutturn": 29000 + day if n else None} for n, at in enumerate(starts)]
    revised = [*outturn[:5], {**outturn[5], "initialDemandOutturn": 28000}, *outturn[6:]]
    landed = [("demand-forecast", 0, forecast), ("demand-outturn", 24, outturn), ("demand-outturn", 25, revised), ("demand-forecast", 25, forecast)]
    return [(day * 10 + n, midnight + dt.timedelta(hours=h), name, json.dumps({"data": data})) for n, (name, h, data) in enumerate(landed)]


def test_streamed_errors_equal_the_batch_result(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "state")
    schema = "id long, ingested_at timestamp, endpoint string, payload string"
    spark.createDataFrame([], schema).write.parquet(landing)
    assert stream_forecast_errors(spark, landing, folder).count() == 0
    for days in ([0, 1, 2], [3, 4, 5], [6, 7]):
        spark.createDataFrame([row for day in days for row in day_of_responses(day)], schema).coalesce(1).write.mode("append").parquet(landing)
        found = stream_forecast_errors(spark, landing, folder)
    assert stream_forecast_errors(spark, landing, folder).count() == found.count()

    raw = raw_frame(spark.read.schema(schema).parquet(landing), "elexon")
    batch = forecast_errors(staging.stg_elexon_demand_forecast(raw), staging.stg_elexon_demand_outturn(raw))
    assert batch.count() == DAYS * 47 and batch.where("national_demand = 28000").count() == DAYS
    # The newest half-hour starts at 23:30 on the last day; those of three days before it and earlier are closed.
    last = FIRST + dt.timedelta(days=DAYS - 3, minutes=-30)
    closed = batch.where(F.col("start_time") <= F.lit(f"{last:%Y-%m-%d %H:%M}").cast("timestamp_ntz"))
    assert found.count() == closed.count() == (DAYS - 3) * 47
    assert found.exceptAll(closed).count() == 0

    # Open half-hours are all that is remembered: one forecast and one outturn each.
    operators = spark.read.format("state-metadata").load(f"{folder}/checkpoint").where("operatorName = 'stateStoreSave'")
    kept = [spark.read.format("statestore").option("operatorId", row.operatorId).load(f"{folder}/checkpoint").count() for row in operators.select("operatorId").distinct().collect()]
    assert kept == [3 * 48, 3 * 48]
