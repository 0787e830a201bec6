"""Scoring demand forecasts as the demand itself becomes known.

Forecasts and outturns are two streams of one landing folder. Both are polled again and again, so each side first keeps
the newest value of a half-hour. Once a half-hour lies far enough back for both feeds, it closes: its newest forecasts are
joined with its newest outturn, the errors are stored, and both sides forget it. What is remembered is thus a few days
of half-hours, however long the streams run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.functions.clock import epoch_micros
from halfhour.plans import publish, revisions, staging
from halfhour.streaming.pipelines import raw_stream, run_to_end

ERROR_COLUMNS = ["start_time", "publish_time", "forecast_lead", "national_demand_forecast", "national_demand", "error"]
# The watermark column: a half-hour's start as an instant, whatever the session's time zone.
CLOSES = "closes_by"


def forecast_errors(forecasts: DataFrame, outturn: DataFrame, wait: str = "3 days") -> DataFrame:
    """Each publication's forecast of a half-hour beside its outturn; ``error`` is forecast minus outturn.

    Takes staging rows, streamed or not. On streams a half-hour closes when both feeds have delivered one that starts
    ``wait`` later; values that land after that are left out. Half-hours without an outturn give no rows.
    """
    start = F.timestamp_micros(epoch_micros(F.col("start_time")))

    def closing(rows: DataFrame) -> DataFrame:
        return rows.where("start_time is not null").withColumn(CLOSES, start).withWatermark(CLOSES, wait)

    forecast = closing(forecasts).select(CLOSES, *revisions.LATEST_FORECAST_COLUMNS)
    actual = closing(outturn).select(CLOSES, *revisions.LATEST_OUTTURN_COLUMNS)
    newest = revisions.latest_rows(forecast, [CLOSES, "start_time", "publish_time"])
    known = revisions.latest_rows(actual, [CLOSES, "start_time"]).select(CLOSES, "national_demand")
    error = F.col("national_demand_forecast") - F.col("national_demand")
    return newest.join(known, CLOSES).where("national_demand is not null").withColumn("error", error).select(*ERROR_COLUMNS)


def stream_forecast_errors(
    spark: SparkSession, landing: str, folder: str, wait: str = "3 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Takes in what has landed since the last call, and returns :func:`forecast_errors` of all half-hours closed so far.

    The errors and the stream's progress are kept under ``folder``. Every pair is stored once, also after a restart.
    """

    def staged(model: str) -> DataFrame:
        return staging.STAGING[model](raw_stream(spark, landing, "elexon", max_files_per_trigger))

    errors = forecast_errors(staged("stg_elexon_demand_forecast"), staged("stg_elexon_demand_outturn"), wait)
    writer = errors.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
    run_to_end(writer.trigger(availableNow=True).start(f"{folder}/errors"))
    nothing = [publish.no_rows(spark, f"stg_elexon_demand_{side}") for side in ("forecast", "outturn")]
    return publish.read_stored(spark, f"{folder}/errors", forecast_errors(*nothing, wait))
