"""Runnable jobs: each takes a Spark session and a data folder and returns its result as a DataFrame.

A data folder holds the input tables as ``<name>.parquet`` (see :mod:`halfhour.sources.tables`). Each job reads
the whole tables it needs and composes the library's plans; nothing is collected to the driver. Given a
:class:`halfhour.sources.tables.StagedFolder`, jobs start from its stored staging tables instead of the logs. Jobs that
store tables write them under the session's shared work folder (:mod:`halfhour.session`) and return what
they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.functions import clock
from halfhour.operators import checks, intervals
from halfhour.operators.latest import latest_rows
from halfhour.plans import (
    contracts,
    distinct_counts,
    lineage,
    marts,
    price_forecast,
    price_levels,
    profiling,
    publish,
    requests,
    revisions,
    staging,
    typical_days as day_types,
)
from halfhour.session import fresh_dir
from halfhour.sources import archive
from halfhour.sources import raw as raw_store
from halfhour.sources.tables import StagedFolder, all_logs, read_table, source_log

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------------------------- staging


def _stage(spark: SparkSession, folder: str, model: str) -> DataFrame:
    if isinstance(folder, StagedFolder):
        return publish.read_published(spark, {model: f"{folder.staging}/{model}"})[model]
    source, _ = staging.MODEL_ENDPOINTS[model]
    return staging.STAGING[model](source_log(spark, folder, source))


def stg_ci_national(spark: SparkSession, folder: str) -> DataFrame:
    """National carbon intensity, one typed row per half-hour per stored response."""
    return _stage(spark, folder, "stg_ci_national")


def stg_ci_national_generation(spark: SparkSession, folder: str) -> DataFrame:
    """National generation mix, one row per fuel, half-hour and response."""
    return _stage(spark, folder, "stg_ci_national_generation")


def stg_ci_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Regional intensity forecasts, one row per region, half-hour and response."""
    return _stage(spark, folder, "stg_ci_regional")


def stg_ci_regional_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Regional generation mixes, one row per fuel, region, half-hour and response."""
    return _stage(spark, folder, "stg_ci_regional_generation")


def stg_elexon_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """System imbalance prices and volume, one row per half-hour per response."""
    return _stage(spark, folder, "stg_elexon_imbalance")


def stg_elexon_market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Market index price and volume per provider, half-hour and response."""
    return _stage(spark, folder, "stg_elexon_market_index")


def stg_elexon_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecasts per half-hour, publication and response, with the lead time."""
    return _stage(spark, folder, "stg_elexon_demand_forecast")


def stg_elexon_demand_outturn(spark: SparkSession, folder: str) -> DataFrame:
    """Initial demand outturn, one row per half-hour per response."""
    return _stage(spark, folder, "stg_elexon_demand_outturn")


def stg_neso(spark: SparkSession, folder: str) -> DataFrame:
    """Demand and interconnector feed moved from London periods onto the UTC half-hour timeline."""
    return _stage(spark, folder, "stg_neso")


# ------------------------------------------------------------------------------------------- revisions


def latest_national_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known national carbon intensity row per half-hour."""
    return revisions.latest_national_intensity(stg_ci_national(spark, folder))


# Point in time used by latest_national_as_of.
NATIONAL_AS_OF = dt.datetime(2025, 6, 1, 0, 0, 0)


def latest_national_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """National carbon intensity per half-hour as it was known at 2025-06-01 00:00 UTC."""
    as_of = clock.utc_literal(NATIONAL_AS_OF)
    return revisions.latest_national_intensity(stg_ci_national(spark, folder), as_of=as_of)


def latest_regional_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known regional forecast per region and half-hour."""
    return revisions.latest_regional_intensity(stg_ci_regional(spark, folder))


def latest_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known imbalance prices and volume per half-hour."""
    return revisions.latest_imbalance(stg_elexon_imbalance(spark, folder))


def latest_demand_outturn(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known initial demand outturn per half-hour."""
    return revisions.latest_demand_outturn(stg_elexon_demand_outturn(spark, folder))


def latest_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known value of every demand forecast publication."""
    return revisions.latest_demand_forecast(stg_elexon_demand_forecast(spark, folder))


def settled_demand(spark: SparkSession, folder: str) -> DataFrame:
    """One demand and interconnector row per half-hour, settled figures preferred."""
    return revisions.settled_demand(stg_neso(spark, folder))


def market_price(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted market index price per half-hour."""
    return revisions.market_price(stg_elexon_market_index(spark, folder))


def generation_share_national(spark: SparkSession, folder: str) -> DataFrame:
    """Renewable share of national generation per half-hour."""
    return revisions.generation_share(stg_ci_national_generation(spark, folder))


def generation_share_regional(spark: SparkSession, folder: str) -> DataFrame:
    """Renewable share of generation per region and half-hour."""
    return revisions.generation_share(stg_ci_regional_generation(spark, folder), by=["region_id"])


# ----------------------------------------------------------------------------------------------- marts


def half_hour_fact_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The half-hour star fact as a plan (not stored)."""
    return marts.half_hour_fact(
        staging.half_hour_spine(spark),
        latest_national_intensity(spark, folder),
        latest_imbalance(spark, folder),
        market_price(spark, folder),
        latest_demand_outturn(spark, folder),
        settled_demand(spark, folder),
        generation_share_national(spark, folder),
    )


def carbon_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, how accurate the national carbon forecast was once actuals landed."""
    return marts.carbon_forecast_accuracy(latest_national_intensity(spark, folder))


def demand_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecast error against the latest outturn, by lead-time bucket."""
    return marts.demand_forecast_accuracy(latest_demand_forecast(spark, folder), latest_demand_outturn(spark, folder))


def demand_forecast_accuracy_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Demand forecast error per UTC settlement period and lead-time bucket."""
    forecasts = latest_demand_forecast(spark, folder).where(F.col("national_demand_forecast").isNotNull())
    return marts.demand_forecast_accuracy(forecasts, latest_demand_outturn(spark, folder), by=["settlement_period"])


def forecast_at_lead(spark: SparkSession, folder: str) -> DataFrame:
    """The demand forecast for each half-hour as it stood 30 min, 2 h, 12 h and 24 h before the start."""
    return marts.forecast_at_lead(latest_demand_forecast(spark, folder))


def greenest_cheapest(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, the greenest and the cheapest half-hour and whether they coincide."""
    return marts.greenest_cheapest(latest_national_intensity(spark, folder), market_price(spark, folder))


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean intensity and market price per UTC settlement period, ranked."""
    return marts.daily_profile(latest_national_intensity(spark, folder), market_price(spark, folder))


def imbalance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, correlation and slope of the imbalance price against demand and renewables."""
    return marts.imbalance_drivers(half_hour_fact_frame(spark, folder))


def import_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, gross and net imports against national demand."""
    return marts.import_share(settled_demand(spark, folder))


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly, yearly and overall means in one roll-up."""
    return marts.monthly_summary(half_hour_fact_frame(spark, folder))


def rolling_day_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean carbon intensity at every half-hour."""
    return marts.rolling_day_intensity(latest_national_intensity(spark, folder))


def greenest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, the greenest three-hour block."""
    return marts.greenest_windows(latest_national_intensity(spark, folder))


def regional_greenest(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, the regions with the lowest and highest mean forecast intensity."""
    return marts.regional_greenest(latest_regional_intensity(spark, folder))


def negative_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, negative imbalance prices and the renewable share around them."""
    return marts.negative_price_periods(half_hour_fact_frame(spark, folder))


def price_by_renewable_band(spark: SparkSession, folder: str) -> DataFrame:
    """Imbalance price and demand by renewable-share band."""
    return marts.price_by_renewable_band(half_hour_fact_frame(spark, folder))


def imbalance_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares model of the imbalance price on demand and renewable share."""
    return marts.imbalance_price_model(half_hour_fact_frame(spark, folder))


# Forecasts are made for the half-hours from here on, by a model of those before.
FORECAST_FROM = dt.datetime(2026, 1, 1, 0, 0, 0)


def day_ahead_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Imbalance prices from 2026 on as forecast when each UTC day began, beside the actual and the week-old price.

    The mean absolute errors of the forecast and of two simple guesses go to the log and to the view
    ``price_forecast_errors``.
    """
    described = price_forecast.describe_prices(latest_imbalance(spark, folder))
    path = fresh_dir(spark, "price-history")
    publish.write_table(described, path)
    described = spark.read.schema(described.schema).parquet(path)
    first = clock.utc_literal(FORECAST_FROM)
    forecasts = price_forecast.forecast_prices(described, first)
    errors = price_forecast.forecast_errors(forecasts, described, first)
    errors.createOrReplaceTempView("price_forecast_errors")
    log.info("mean absolute errors of price forecasts: %s", errors.first().asDict())
    return forecasts


def top_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest imbalance price half-hours of each month."""
    return marts.top_price_spikes(latest_imbalance(spark, folder))


def imbalance_price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate monthly percentiles of the imbalance price."""
    return marts.imbalance_price_quantiles_approx(latest_imbalance(spark, folder))


def interconnector_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Energy imported and exported per interconnector and month."""
    return marts.interconnector_monthly(settled_demand(spark, folder))


def embedded_generation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily embedded wind and solar energy."""
    return marts.embedded_generation_daily(settled_demand(spark, folder))


def regional_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fuel share per region and month from the newest known mixes."""
    stg = stg_ci_regional_generation(spark, folder)
    keys = ["start_time", "region_id", "fuel"]
    latest = latest_rows(stg.select(*keys, "ingested_at", "fuel_perc"), keys, ties=["fuel_perc"])
    return marts.regional_mix_monthly(latest)


def import_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty settled half-hours with the largest net import share of demand."""
    return marts.import_peaks(settled_demand(spark, folder))


def outturn_vs_settled_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly reconciliation of two publishers' national demand."""
    return marts.outturn_vs_settled_demand(latest_demand_outturn(spark, folder), settled_demand(spark, folder))


# ---------------------------------------------------------------------------------------- data checks


def _staged(spark: SparkSession, folder: str, models=None) -> dict[str, DataFrame]:
    return {m: _stage(spark, folder, m) for m in (models or staging.MODELS)}


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of every staging table."""
    return contracts.null_profile(_staged(spark, folder))


def grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated grain keys per staging table."""
    return contracts.grain_duplicates(_staged(spark, folder))


def accepted_values_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct out-of-list values for each declared enumeration, the spine included."""
    models = _staged(spark, folder, [m for m in staging.MODELS if contracts.CONTRACTS[m].accepted])
    models[publish.SPINE_TABLE] = staging.half_hour_spine(spark)
    return contracts.accepted_values_check(models)


def accepted_range_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows outside the declared numeric ranges in the staging tables."""
    return contracts.accepted_range_check(_staged(spark, folder)).select(
        "model", "column_name", "lo", "hi", "failures", "status"
    )


def at_least_one_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fails any staging table with no non-NULL ingested_at."""
    return contracts.at_least_one_check(_staged(spark, folder))


# Range-check failures above this count are errors; fewer only warn.
RANGE_ERROR_ABOVE = 100


def check_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Range-check failures graded: warn on any, error above the limit."""
    report = accepted_range_check(spark, folder)
    return checks.check_threshold(report, RANGE_ERROR_ABOVE).select("model", "column_name", "failures", "grade")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 126 declared checks on the staging models and the spine, graded pass, warn or error."""
    models = _staged(spark, folder)
    models[publish.SPINE_TABLE] = staging.half_hour_spine(spark)
    return contracts.quality_report(models)


def unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values that occur more than once in the raw ids, the spine and the marts' half-hours."""
    spine = staging.half_hour_spine(spark)
    by_half_hour = {
        "latest_national_intensity": latest_national_intensity(spark, folder),
        "latest_imbalance": latest_imbalance(spark, folder),
        "latest_demand_outturn": latest_demand_outturn(spark, folder),
        "settled_demand": settled_demand(spark, folder),
        "market_price": market_price(spark, folder),
        "half_hour_fact": half_hour_fact_frame(spark, folder),
    }
    return contracts.unique_check(
        [(log, "id", read_table(spark, folder, log)) for log in raw_store.LOGS.values()]
        + [(publish.SPINE_TABLE, column, spine) for column in ("start_time", "end_time")]
        + [(model, "start_time", table) for model, table in by_half_hour.items()]
    )


# ------------------------------------------------------------------------------------- sources & sinks


def validate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Labels every stored response ok, malformed, wrong shape or empty.

    They are stored by label: the ok ones are what staging reads next, the others stay behind as the quarantine.
    """
    return _validated(spark, folder).select(*publish.VALIDATION_COLUMNS)


def _validated(spark: SparkSession, folder: str) -> DataFrame:
    return publish.write_validation(publish.label_payloads(all_logs(spark, folder)), fresh_dir(spark, "validation"))


def _published_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    accepted = publish.ok_only(_validated(spark, folder))
    return publish.read_published(spark, publish.publish_staging(spark, accepted, fresh_dir(spark, "staging")))


def publish_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the nine staging tables and the spine, exposes them by name, and reports their row counts.

    Only responses that pass validation are staged.
    """
    return publish.row_counts(_published_staging(spark, folder))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Stores fifteen marts built from the stored staging tables, exposes them by name, and reports their row counts."""
    return publish.row_counts(publish.publish_marts(spark, _published_staging(spark, folder), fresh_dir(spark, "marts")))


def archive_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the logs with each distinct payload stored once, checks that they can be restored, and lists the payloads."""
    logs, path = all_logs(spark, folder), fresh_dir(spark, "archive")
    archived = archive.archive(logs, path)
    archive.check(logs, path)
    return archive.payload_summary(archived)


def land_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Appends every stored response of the three logs to a partitioned raw store, and returns what landed."""
    landed = raw_store.land_snapshots(all_logs(spark, folder), fresh_dir(spark, "raw-store"))
    return landed.select("source", "endpoint", "raw_id", "ingested_at", "ingest_date", "payload")


# Endpoint and landing instant read by raw_scan_since.
SCAN_ENDPOINT = "market-index"
SCAN_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def raw_scan_since(spark: SparkSession, folder: str) -> DataFrame:
    """Market-index responses landed on or after 2026-01-01 UTC, unparsed."""
    log = read_table(spark, folder, "elexon_raw")
    return raw_store.scan_since(log, SCAN_ENDPOINT, SCAN_SINCE)


# ------------------------------------------------------------------------------------ request planning

# Longest request a publisher accepts when chunking a London-day span, in minutes (14 days).
SPAN_CHUNK_MINUTES = 14 * 24 * 60


def _spans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "backfill_spans")


def _set_aside_reversed(spans: DataFrame) -> None:
    """Stores reversed spans with the reason and exposes them as the view ``rejected_spans``."""
    spark = spans.sparkSession
    rejected = intervals.reversed_ranges(spans, "first_date", "last_date").withColumn("reason", F.lit("last_date is before first_date"))
    path = fresh_dir(spark, "rejected-spans")
    rejected.write.parquet(path)
    spark.read.schema(rejected.schema).parquet(path).createOrReplaceTempView("rejected_spans")


def split_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested span's London range cut into 14-day chunks; reversed spans are set aside as rejected."""
    spans = _spans(spark, folder)
    _set_aside_reversed(spans)
    ranged = intervals.local_day_span(spans.where(F.col("first_date") <= F.col("last_date")), "first_date", "last_date")
    chunks = intervals.split_ranges(ranged.select("span_id", "utc_start", "utc_end"), "utc_start", "utc_end", SPAN_CHUNK_MINUTES)
    return chunks.select("span_id", "chunk_no", "chunk_start", "chunk_end")


def expand_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per date of each requested span; reversed spans are set aside as rejected."""
    spans = _spans(spark, folder)
    _set_aside_reversed(spans)
    return intervals.expand_dates(spans.select("span_id", "first_date", "last_date"), "first_date", "last_date").select(
        "span_id", "day"
    )


def local_day_span(spark: SparkSession, folder: str) -> DataFrame:
    """Each span of London dates as its UTC instant range and length in hours."""
    spans = _spans(spark, folder).where(F.col("first_date") <= F.col("last_date"))
    ranged = intervals.local_day_span(spans, "first_date", "last_date")
    hours = ((clock.epoch_micros(F.col("utc_end")) - clock.epoch_micros(F.col("utc_start"))) / 3_600_000_000).cast("int")
    return ranged.select("span_id", "utc_start", "utc_end", hours.alias("hours"))


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every history request for the requested spans, per endpoint, within each publisher's limits."""
    return requests.backfill_requests(_spans(spark, folder), read_table(spark, folder, "endpoint_catalogue"))


def revision_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each scheduler tick's requests: latest windows and revision sweeps."""
    return requests.revision_requests(
        read_table(spark, folder, "refresh_runs"), read_table(spark, folder, "endpoint_catalogue")
    )


def remaining_backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The history requests that the requested spans still need, given what is stored."""
    catalogue = read_table(spark, folder, "endpoint_catalogue")
    return requests.remaining_backfill_requests(_spans(spark, folder), catalogue, _endpoint_rows(spark, folder, "start_time"))


def request_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The full address of every planned backfill and refresh request."""
    backfill, refresh = backfill_requests(spark, folder), revision_requests(spark, folder)
    planned = backfill.select(F.lit("backfill").alias("origin"), F.col("span_id").alias("origin_id"), *requests.REQUEST_COLUMNS, "year").unionByName(
        refresh.select(F.lit("refresh").alias("origin"), F.col("run_id").alias("origin_id"), *requests.REQUEST_COLUMNS), allowMissingColumns=True
    )
    addressed = requests.request_addresses(planned, read_table(spark, folder, "endpoint_addresses"))
    return addressed.select("origin", "origin_id", "source", "endpoint", "request_no", "url")


# ------------------------------------------------------------------------------------------- profiling


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive half-hours where the national carbon forecast is missing or NULL."""
    return profiling.coverage_gaps(latest_national_intensity(spark, folder))


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Imbalance values per half-hour collapsed into versions with when each was current."""
    return profiling.revision_history(stg_elexon_imbalance(spark, folder))


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, revised imbalance half-hours and those revised more than seven days late."""
    return profiling.late_revisions(revision_history(spark, folder))


def revision_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how far imbalance prices moved between the first and the last version of each half-hour."""
    return profiling.revision_magnitude(revision_history(spark, folder))


def publication_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delay from a half-hour's end to its first published value, for three measures."""
    return profiling.publication_latency(
        {
            ("stg_ci_national", "intensity_actual"): stg_ci_national(spark, folder),
            ("stg_elexon_imbalance", "system_buy_price"): stg_elexon_imbalance(spark, folder),
            ("stg_elexon_demand_outturn", "national_demand"): stg_elexon_demand_outturn(spark, folder),
        }
    )


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, the poller's runs, errors, durations and longest pause; unparsable lines set aside."""
    lines = read_table(spark, folder, "probe_log").select("line").distinct()
    parsed = profiling.parse_run_log(lines)
    parsed.where(~F.col("parsed")).select("line").write.parquet(fresh_dir(spark, "run-log-rejects"))
    return profiling.run_audit(parsed.where(F.col("parsed")))


def stale_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more consecutive identical responses of one endpoint."""
    return profiling.stale_feed_runs(all_logs(spark, folder))


def duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint, responses, distinct payloads, double-landed copies and bytes."""
    return profiling.duplicate_responses(all_logs(spark, folder))


def distinct_payloads_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and month, responses and an estimate of distinct payloads."""
    return profiling.distinct_payloads_approx(all_logs(spark, folder))


def forecast_revision_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how far national carbon forecasts moved between first and last known value."""
    return profiling.forecast_revision_drift(stg_ci_national(spark, folder))


def _endpoint_rows(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return staging.endpoint_rows(all_logs(spark, folder), *cols)


def endpoint_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint, the last response stored and the oldest and newest half-hour delivered."""
    return profiling.endpoint_freshness(all_logs(spark, folder), _endpoint_rows(spark, folder, "start_time"))


def missing_history_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of whole UTC dates with no staged data per endpoint, to be fetched again."""
    return profiling.missing_history_spans(_endpoint_rows(spark, folder, "settlement_date"))


def backfill_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested history span and endpoint, the half-hours stored and the first one missing."""
    ranges = requests.requested_ranges(_spans(spark, folder), read_table(spark, folder, "endpoint_catalogue"))
    return profiling.backfill_completeness(ranges, _endpoint_rows(spark, folder, "start_time"))


def payload_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type each endpoint has ever delivered, with its first and last sighting."""
    return profiling.payload_fields(all_logs(spark, folder))


def local_day_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """London-clock days of the demand feed without exactly their 46, 48 or 50 periods."""
    return profiling.local_day_completeness(source_log(spark, folder, "neso"))


def half_hour_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The half-hour star fact, stored partitioned by settlement date and read back."""
    path = fresh_dir(spark, "half-hour-fact")
    # One row per half-hour: each date holds 48 rows, so a hash repartition by date cannot skew.
    publish.write_table(half_hour_fact_frame(spark, folder), path, partition_by="settlement_date", rows_per_value_bounded=True)
    return spark.read.parquet(path).select(*marts.FACT_COLUMNS)


# --------------------------------------------------------------------------------- further questions


def fuel_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean national generation share per fuel, from the newest known mixes."""
    stg = stg_ci_national_generation(spark, folder)
    keys = ["start_time", "fuel"]
    latest = latest_rows(stg.select(*keys, "ingested_at", "fuel_perc"), keys, ties=["fuel_perc"])
    return marts.fuel_mix_daily(latest)


def imbalance_direction_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, imbalance prices when the system was short, long or balanced."""
    return marts.imbalance_direction_prices(latest_imbalance(spark, folder))


def interconnector_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean settled flow per interconnector and UTC settlement period."""
    return marts.interconnector_profile(settled_demand(spark, folder))


def regional_forecast_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and region, how far regional carbon forecasts moved between first and last known value."""
    return profiling.regional_forecast_drift(stg_ci_regional(spark, folder))


def embedded_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, error of the embedded wind and solar forecasts against the settled figures."""
    return marts.embedded_forecast_accuracy(stg_neso(spark, folder))


def price_spread_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, the lowest and highest imbalance price and their spread."""
    return marts.price_spread_daily(latest_imbalance(spark, folder))


def known_at_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What the newest known intensity, price and demand were at each scheduler tick, unaware of anything later."""
    values = {"intensity_actual": stg_ci_national, "system_buy_price": stg_elexon_imbalance, "national_demand": stg_elexon_demand_outturn}
    staged = {name: model(spark, folder) for name, model in values.items()}
    return marts.known_at(read_table(spark, folder, "refresh_runs"), staged)


def forecast_at_price_creation(spark: SparkSession, folder: str) -> DataFrame:
    """The demand forecast for each half-hour that was public when its imbalance price was created."""
    return marts.forecast_at_price_creation(latest_imbalance(spark, folder), latest_demand_forecast(spark, folder))


def price_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date, the mean imbalance price and the price level it belongs to."""
    return price_levels.price_level_shifts(latest_imbalance(spark, folder))


def typical_days(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve real days that best stand for all days of demand, wind and solar, and the nearest of them for each day."""
    return day_types.typical_days(settled_demand(spark, folder))


def value_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The stored response that supplied each half-hour's newest values."""
    return lineage.value_lineage(lambda source: source_log(spark, folder, source))


def distinct_payloads_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and landing date, estimated distinct payloads of the last 28 days, from one stored sketch a day."""
    path = fresh_dir(spark, "payload-sketches")
    distinct_counts.daily_sketches(all_logs(spark, folder)).write.parquet(path)
    return distinct_counts.trailing(spark.read.parquet(path), days=28)
