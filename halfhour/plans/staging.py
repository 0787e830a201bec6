"""The nine staging models: publisher JSON unpacked onto one UTC half-hour timeline.

Each model is a pure function of a raw frame (see :mod:`halfhour.sources.raw`): keep one endpoint's responses,
parse each payload once, explode its record arrays (an inner explode, so empty or absent arrays drop their
parent), cast the fields and derive the settlement columns. The plan is ``Scan -> Filter -> Project ->
Generate -> Project`` with no shuffle, so it scales with the number of input files.

Nothing is deduplicated: every stored response contributes its rows, repeated responses included. Revisions
are resolved later by :mod:`halfhour.plans.revisions`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.functions import clock
from halfhour.functions.payloads import (
    array_of,
    as_decimal,
    as_int,
    decimals,
    record_array,
    record_array_or_object,
    text_struct,
)

# Payload element shapes: measured values as exact decimals, other leaves as text.
_INTENSITY = text_struct("forecast", "actual", "index")
_MIX = array_of(text_struct("fuel", *decimals("perc")))
NATIONAL_RECORD = text_struct("from", "to", ("intensity", _INTENSITY))
GENERATION_RECORD = text_struct("from", "to", ("generationmix", _MIX))
REGION = text_struct(
    "regionid", "dnoregion", "shortname", ("intensity", text_struct("forecast", "index")), ("generationmix", _MIX)
)
REGIONAL_RECORD = text_struct("from", "to", ("regions", array_of(REGION)))
IMBALANCE_RECORD = text_struct(
    "startTime", "createdDateTime", *decimals("systemBuyPrice", "systemSellPrice", "netImbalanceVolume")
)
MARKET_INDEX_RECORD = text_struct("startTime", "dataProvider", *decimals("price", "volume"))
DEMAND_FORECAST_RECORD = text_struct("publishTime", "startTime", "boundary", *decimals("demand"))
DEMAND_OUTTURN_RECORD = text_struct(
    "publishTime", "startTime", *decimals("initialDemandOutturn", "initialTransmissionSystemDemandOutturn")
)

# NESO measures: payload key and output column, in output order.
NESO_DEMANDS = [
    ("ND", "national_demand"),
    ("TSD", "transmission_system_demand"),
    ("ENGLAND_WALES_DEMAND", "england_wales_demand"),
]
NESO_EMBEDDED = [
    ("EMBEDDED_WIND_GENERATION", "embedded_wind_generation"),
    ("EMBEDDED_SOLAR_GENERATION", "embedded_solar_generation"),
]
NESO_FLOWS = [
    ("IFA_FLOW", "ifa_flow"),
    ("IFA2_FLOW", "ifa2_flow"),
    ("ELECLINK_FLOW", "eleclink_flow"),
    ("NSL_FLOW", "nsl_flow"),
    ("VIKING_FLOW", "viking_flow"),
    ("BRITNED_FLOW", "britned_flow"),
    ("NEMO_FLOW", "nemo_flow"),
    ("MOYLE_FLOW", "moyle_flow"),
    ("EAST_WEST_FLOW", "east_west_flow"),
    ("GREENLINK_FLOW", "greenlink_flow"),
]
NESO_TRANSFER = [("SCOTTISH_TRANSFER", "scottish_transfer")]
NESO_MEASURES = NESO_DEMANDS + NESO_EMBEDDED + NESO_FLOWS + NESO_TRANSFER
FLOW_COLUMNS = [c for _, c in NESO_FLOWS]
NESO_RECORD = text_struct(
    "SETTLEMENT_DATE", "SETTLEMENT_PERIOD", "FORECAST_ACTUAL_INDICATOR", *decimals(*[k for k, _ in NESO_MEASURES])
)

# Which endpoint each model reads, and the source that publishes it.
MODEL_ENDPOINTS = {
    "stg_ci_national": ("carbon_intensity", "national"),
    "stg_ci_national_generation": ("carbon_intensity", "generation"),
    "stg_ci_regional": ("carbon_intensity", "regional"),
    "stg_ci_regional_generation": ("carbon_intensity", "regional"),
    "stg_elexon_imbalance": ("elexon", "imbalance"),
    "stg_elexon_market_index": ("elexon", "market-index"),
    "stg_elexon_demand_forecast": ("elexon", "demand-forecast"),
    "stg_elexon_demand_outturn": ("elexon", "demand-outturn"),
    "stg_neso": ("neso", "demand"),
}
MODELS = list(MODEL_ENDPOINTS)

# Grain of each model: the columns that identify one row of one response.
GRAINS = {
    "stg_ci_national": ["ingested_at", "start_time"],
    "stg_ci_national_generation": ["ingested_at", "start_time", "fuel"],
    "stg_ci_regional": ["ingested_at", "start_time", "region_id"],
    "stg_ci_regional_generation": ["ingested_at", "start_time", "region_id", "fuel"],
    "stg_elexon_imbalance": ["ingested_at", "start_time"],
    "stg_elexon_market_index": ["ingested_at", "start_time", "data_provider"],
    "stg_elexon_demand_forecast": ["ingested_at", "start_time", "publish_time"],
    "stg_elexon_demand_outturn": ["ingested_at", "start_time"],
    "stg_neso": ["ingested_at", "start_time"],
}


def _endpoint(raw: DataFrame, endpoint: str) -> DataFrame:
    return raw.where(F.col("endpoint") == F.lit(endpoint))


def _explode(df: DataFrame, records, alias: str = "r") -> DataFrame:
    return df.select("ingested_at", F.explode(records).alias(alias))


PERIOD_COLUMNS = ["start_time", "end_time", "settlement_date", "settlement_period"]


def _ci_period(start_text: str, end_text: str) -> list:
    start = clock.parse_instant(F.col(start_text))
    return [
        start.alias("start_time"),
        clock.parse_instant(F.col(end_text)).alias("end_time"),
        clock.utc_date(start).alias("settlement_date"),
        clock.utc_period(start).alias("settlement_period"),
    ]


def _elexon_period(start_text: str) -> list:
    start = clock.parse_instant(F.col(start_text))
    return [start.alias("start_time"), *clock.settlement_columns(start)]


def stg_ci_national(raw: DataFrame) -> DataFrame:
    """National carbon intensity: one row per ``data[]`` element per response; ``actual`` is often NULL."""
    r = _explode(_endpoint(raw, "national"), record_array(F.col("payload"), ["data"], NATIONAL_RECORD))
    return r.select(
        "ingested_at",
        *_ci_period("r.from", "r.to"),
        F.col("r.intensity.index").alias("intensity_index"),
        as_int(F.col("r.intensity.forecast")).alias("intensity_forecast"),
        as_int(F.col("r.intensity.actual")).alias("intensity_actual"),
    )


def stg_ci_national_generation(raw: DataFrame) -> DataFrame:
    """National generation mix: ``data`` is one object (latest poll) or an array (ranged poll); one row per fuel."""
    r = _explode(
        _endpoint(raw, "generation"), record_array_or_object(F.col("payload"), "data", GENERATION_RECORD)
    )
    g = r.select("ingested_at", *_ci_period("r.from", "r.to"), F.explode("r.generationmix").alias("g"))
    return g.select(
        "ingested_at",
        *PERIOD_COLUMNS,
        F.col("g.fuel").alias("fuel"),
        as_decimal(F.col("g.perc")).alias("fuel_perc"),
    )


def regional_regions(raw: DataFrame) -> DataFrame:
    """Regional responses exploded to one row per region per half-hour (shared by the two regional models)."""
    r = _explode(_endpoint(raw, "regional"), record_array(F.col("payload"), ["data"], REGIONAL_RECORD))
    return r.select("ingested_at", *_ci_period("r.from", "r.to"), F.explode("r.regions").alias("g"))


def stg_ci_regional(raw: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Regional intensity forecast: one row per region per ``data[]`` element; regions with no mix stay."""
    g = regional_regions(raw) if regions is None else regions
    return g.select(
        "ingested_at",
        *PERIOD_COLUMNS,
        as_int(F.col("g.regionid")).alias("region_id"),
        F.col("g.dnoregion").alias("region_name"),
        F.col("g.shortname").alias("region_shortname"),
        F.col("g.intensity.index").alias("intensity_index"),
        as_int(F.col("g.intensity.forecast")).alias("intensity_forecast"),
    )


def stg_ci_regional_generation(raw: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Regional generation mix: one row per fuel per region; a region with an empty mix gives none."""
    g = regional_regions(raw) if regions is None else regions
    m = g.select("ingested_at", *PERIOD_COLUMNS, as_int(F.col("g.regionid")).alias("region_id"), F.explode("g.generationmix").alias("m"))
    return m.select(
        "ingested_at",
        *PERIOD_COLUMNS,
        "region_id",
        F.col("m.fuel").alias("fuel"),
        as_decimal(F.col("m.perc")).alias("fuel_perc"),
    )


def stg_elexon_imbalance(raw: DataFrame) -> DataFrame:
    """System prices and net imbalance volume per half-hour; the publisher's local date and period are ignored."""
    r = _explode(_endpoint(raw, "imbalance"), record_array(F.col("payload"), ["data"], IMBALANCE_RECORD))
    return r.select(
        "ingested_at",
        *_elexon_period("r.startTime"),
        clock.parse_instant(F.col("r.createdDateTime")).alias("created_datetime"),
        as_decimal(F.col("r.systemBuyPrice")).alias("system_buy_price"),
        as_decimal(F.col("r.systemSellPrice")).alias("system_sell_price"),
        as_decimal(F.col("r.netImbalanceVolume")).alias("net_imbalance_volume"),
    )


def stg_elexon_market_index(raw: DataFrame) -> DataFrame:
    """Market index price and volume per provider and half-hour; zero placeholders are kept."""
    r = _explode(_endpoint(raw, "market-index"), record_array(F.col("payload"), ["data"], MARKET_INDEX_RECORD))
    return r.select(
        "ingested_at",
        *_elexon_period("r.startTime"),
        F.col("r.dataProvider").alias("data_provider"),
        as_decimal(F.col("r.price")).alias("price"),
        as_decimal(F.col("r.volume")).alias("volume"),
    )


def stg_elexon_demand_forecast(raw: DataFrame) -> DataFrame:
    """Demand forecast publications: one row per forecast half-hour and publication, with its signed lead."""
    r = _explode(
        _endpoint(raw, "demand-forecast"), record_array(F.col("payload"), ["data"], DEMAND_FORECAST_RECORD)
    )
    start = clock.parse_instant(F.col("r.startTime"))
    published = clock.parse_instant(F.col("r.publishTime"))
    return r.select(
        "ingested_at",
        start.alias("start_time"),
        published.alias("publish_time"),
        clock.forecast_lead(start, published).alias("forecast_lead"),
        *clock.settlement_columns(start),
        F.col("r.boundary").alias("boundary"),
        as_decimal(F.col("r.demand")).alias("national_demand_forecast"),
    )


def stg_elexon_demand_outturn(raw: DataFrame) -> DataFrame:
    """Initial national and transmission demand outturn per half-hour."""
    r = _explode(
        _endpoint(raw, "demand-outturn"), record_array(F.col("payload"), ["data"], DEMAND_OUTTURN_RECORD)
    )
    start = clock.parse_instant(F.col("r.startTime"))
    return r.select(
        "ingested_at",
        start.alias("start_time"),
        clock.parse_instant(F.col("r.publishTime")).alias("publish_time"),
        *clock.settlement_columns(start),
        as_decimal(F.col("r.initialDemandOutturn")).alias("national_demand"),
        as_decimal(F.col("r.initialTransmissionSystemDemandOutturn")).alias("transmission_system_demand"),
    )


def neso_records(raw: DataFrame) -> DataFrame:
    """NESO records with their London date and period, before conversion to UTC."""
    r = _explode(_endpoint(raw, "demand"), record_array(F.col("payload"), ["result", "records"], NESO_RECORD))
    return r.select(
        "ingested_at",
        F.try_to_date(F.substring("r.SETTLEMENT_DATE", 1, 10), "yyyy-MM-dd").alias("local_date"),
        as_int(F.col("r.SETTLEMENT_PERIOD")).alias("local_period"),
        "r",
    )


def stg_neso(raw: DataFrame) -> DataFrame:
    """Demand, embedded generation and interconnector flows, moved from London date and period to UTC.

    The start is the UTC instant of the London midnight opening the date plus (period-1)*30 elapsed minutes,
    which is right on 46- and 50-period days.
    """
    r = neso_records(raw)
    start = clock.local_period_start(F.col("local_date"), F.col("local_period"))
    return r.select(
        "ingested_at",
        start.alias("start_time"),
        *clock.settlement_columns(start),
        F.col("r.FORECAST_ACTUAL_INDICATOR").alias("forecast_actual_indicator"),
        *[as_decimal(F.col(f"r.{key}")).alias(name) for key, name in NESO_MEASURES],
    )


STAGING = {
    "stg_ci_national": stg_ci_national,
    "stg_ci_national_generation": stg_ci_national_generation,
    "stg_ci_regional": stg_ci_regional,
    "stg_ci_regional_generation": stg_ci_regional_generation,
    "stg_elexon_imbalance": stg_elexon_imbalance,
    "stg_elexon_market_index": stg_elexon_market_index,
    "stg_elexon_demand_forecast": stg_elexon_demand_forecast,
    "stg_elexon_demand_outturn": stg_elexon_demand_outturn,
    "stg_neso": stg_neso,
}


def stage(model: str, raw: DataFrame) -> DataFrame:
    """Build staging model ``model`` from a raw frame holding (at least) its source's responses."""
    source, _ = MODEL_ENDPOINTS[model]
    return STAGING[model](raw.where(F.col("source") == F.lit(source)))


# The staging model that shows what each endpoint delivered.
ENDPOINT_MODELS = {
    ("carbon_intensity", "national"): "stg_ci_national",
    ("carbon_intensity", "generation"): "stg_ci_national_generation",
    ("carbon_intensity", "regional"): "stg_ci_regional",
    ("elexon", "imbalance"): "stg_elexon_imbalance",
    ("elexon", "market-index"): "stg_elexon_market_index",
    ("elexon", "demand-forecast"): "stg_elexon_demand_forecast",
    ("elexon", "demand-outturn"): "stg_elexon_demand_outturn",
    ("neso", "demand"): "stg_neso",
}


def endpoint_rows(raw: DataFrame, *cols: str) -> DataFrame:
    """Columns of every endpoint's staged rows, with ``source`` and ``endpoint``."""
    parts = [stage(model, raw).select(F.lit(source).alias("source"), F.lit(endpoint).alias("endpoint"), *cols) for (source, endpoint), model in ENDPOINT_MODELS.items()]
    return reduce(DataFrame.unionByName, parts)


# First and last half-hour of the settlement spine, UTC.
SPINE_FIRST = "2024-01-01 00:00:00"
SPINE_LAST = "2027-12-31 23:30:00"


def half_hour_spine(spark: SparkSession, first: str = SPINE_FIRST, last: str = SPINE_LAST) -> DataFrame:
    """Every half-hour from ``first`` to ``last`` inclusive (UTC), with the settlement columns.

    Built from ``spark.range`` so it is generated in parallel and never read from storage.
    """
    span = dt.datetime.fromisoformat(last) - dt.datetime.fromisoformat(first)
    n = int(span.total_seconds() // (clock.PERIOD_MINUTES * 60)) + 1
    first_ts = F.lit(first).cast("timestamp_ntz")
    start = clock.plus_minutes(first_ts, (F.col("id") * clock.PERIOD_MINUTES).cast("int"))
    return spark.range(0, n, 1, n // 8192 + 1).select(
        start.alias("start_time"), *clock.settlement_columns(start)
    )
