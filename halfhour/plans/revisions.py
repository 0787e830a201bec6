"""Revision resolution: one current row per half-hour from the many stored snapshots of it.

Each function takes a staging frame (see :mod:`halfhour.plans.staging`) and returns the resolved table. They
all reduce with :func:`halfhour.operators.latest.latest_rows`, a map-side-combined aggregate, so the
shuffle carries at most one row per key per task however often a half-hour was re-fetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhour.operators.latest import latest_rows
from halfhour.plans.staging import FLOW_COLUMNS

PERIOD = ["start_time", "end_time", "settlement_date", "settlement_period"]

LATEST_NATIONAL_COLUMNS = PERIOD + ["intensity_index", "intensity_forecast", "intensity_actual", "ingested_at"]
LATEST_REGIONAL_COLUMNS = PERIOD + [
    "region_id",
    "region_name",
    "region_shortname",
    "intensity_index",
    "intensity_forecast",
    "ingested_at",
]
LATEST_IMBALANCE_COLUMNS = PERIOD + [
    "created_datetime",
    "system_buy_price",
    "system_sell_price",
    "net_imbalance_volume",
    "ingested_at",
]
LATEST_OUTTURN_COLUMNS = PERIOD + ["publish_time", "national_demand", "transmission_system_demand", "ingested_at"]
LATEST_FORECAST_COLUMNS = PERIOD + [
    "publish_time",
    "forecast_lead",
    "boundary",
    "national_demand_forecast",
    "ingested_at",
]
SETTLED_COLUMNS = PERIOD + [
    "forecast_actual_indicator",
    "national_demand",
    "transmission_system_demand",
    "england_wales_demand",
    "embedded_wind_generation",
    "embedded_solar_generation",
    *FLOW_COLUMNS,
    "scottish_transfer",
    "ingested_at",
]
# Columns blanked on a forecast ('F') row: its demands and flows are zero placeholders.
FORECAST_PLACEHOLDERS = [
    "national_demand",
    "transmission_system_demand",
    "england_wales_demand",
    *FLOW_COLUMNS,
    "scottish_transfer",
]

# Fuels counted as renewable by default.
RENEWABLE_FUELS = ("wind", "solar", "hydro")


def latest_national_intensity(stg_national: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Newest whole national intensity row per half-hour, optionally as known at ``as_of``.

    A newer snapshot wins even when it has a NULL actual an older one had.
    """
    return latest_rows(stg_national.select(*LATEST_NATIONAL_COLUMNS), ["start_time"], as_of=as_of)


def latest_regional_intensity(stg_regional: DataFrame) -> DataFrame:
    """Newest regional forecast row per region and half-hour; names kept as written, NULLs included."""
    return latest_rows(stg_regional.select(*LATEST_REGIONAL_COLUMNS), ["start_time", "region_id"])


def latest_imbalance(stg_imbalance: DataFrame) -> DataFrame:
    """Newest imbalance price row per half-hour, by landing time whatever its creation time."""
    return latest_rows(stg_imbalance.select(*LATEST_IMBALANCE_COLUMNS), ["start_time"])


def latest_demand_outturn(stg_outturn: DataFrame) -> DataFrame:
    """Newest initial demand outturn row per half-hour."""
    return latest_rows(stg_outturn.select(*LATEST_OUTTURN_COLUMNS), ["start_time"])


def latest_demand_forecast(stg_forecast: DataFrame) -> DataFrame:
    """Newest value of every forecast publication: one row per half-hour and publication time."""
    return latest_rows(stg_forecast.select(*LATEST_FORECAST_COLUMNS), ["start_time", "publish_time"])


def is_settled(indicator: Column) -> Column:
    """Settled rows carry 'A', or no flag at all (yearly history)."""
    return indicator.isNull() | (indicator == F.lit("A"))


def settled_demand(stg_neso: DataFrame) -> DataFrame:
    """One demand and interconnector row per half-hour, settled figures first.

    The newest settled row wins if any exists, else the newest row. On a chosen forecast row the demands,
    flows and transfer are zero placeholders and become NULL; embedded wind and solar keep their values.
    """
    ranked = stg_neso.select(*SETTLED_COLUMNS, is_settled(F.col("forecast_actual_indicator")).alias("_settled"))
    best = latest_rows(ranked, ["start_time"], order=["_settled", "ingested_at"])
    settled = F.col("_settled")
    return best.select(
        *[
            F.when(settled, F.col(c)).alias(c) if c in FORECAST_PLACEHOLDERS else F.col(c)
            for c in SETTLED_COLUMNS
        ]
    )


def latest_market_index(stg_market_index: DataFrame) -> DataFrame:
    """Newest row per half-hour and provider (ties: greater price, then volume)."""
    cols = ["start_time", "data_provider", "ingested_at", "price", "volume"]
    return latest_rows(stg_market_index.select(*cols), ["start_time", "data_provider"], ties=["price", "volume"])


def market_price(stg_market_index: DataFrame) -> DataFrame:
    """Volume-weighted market price per half-hour from each provider's newest row.

    Zero-volume placeholders carry no weight; the price is NULL when the volume sum is 0 or NULL.
    """
    latest = latest_market_index(stg_market_index)
    total = F.sum("volume")
    weighted = F.sum(F.col("price") * F.col("volume"))
    return latest.groupBy("start_time").agg(
        (weighted.cast("double") / F.when(total != 0, total).cast("double")).alias("market_price"),
        total.cast("double").alias("total_volume"),
        F.count(F.lit(1)).cast("int").alias("providers"),
    )


def latest_generation_mix(stg_generation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Newest share of each fuel per half-hour (and ``by``); ties: the greater share."""
    keys = ["start_time", *by]
    return latest_rows(stg_generation.select(*keys, "fuel", "ingested_at", "fuel_perc"), keys + ["fuel"], ties=["fuel_perc"])


def generation_share(
    stg_generation: DataFrame,
    by: Sequence[str] = (),
    fuels: Sequence[str] = RENEWABLE_FUELS,
) -> DataFrame:
    """Summed share of ``fuels`` per half-hour (and ``by``), from the newest known row of each fuel.

    Percentages are summed as published, not rescaled. ``fuels`` match exactly, case included.
    """
    keys = ["start_time", *by]
    latest = latest_generation_mix(stg_generation, by)
    renewable = F.when(F.col("fuel").isin(list(fuels)), F.col("fuel_perc")).otherwise(F.lit(0))
    return latest.groupBy(*keys).agg(
        F.coalesce(F.sum(renewable), F.lit(0)).cast("double").alias("renewable_perc"),
        F.sum("fuel_perc").cast("double").alias("total_perc"),
        F.count(F.lit(1)).cast("int").alias("fuel_count"),
    )
