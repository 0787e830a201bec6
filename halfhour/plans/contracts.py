"""Declared data contracts of the staging models and the spine, and the reports that check them.

Each model declares: a grain that must be unique, a column that must hold at least one value, columns that
must not be NULL (some only warn), inclusive numeric ranges and accepted values. There are 126 checks in
all, 14 of them warn-only. A check fails with a count; ``pass`` at zero, otherwise its severity.

The full report checks each model in one pass: a ``groupBy`` on its grain carries every row rule as a
counter, and a global aggregate sums them (enumerations add one aggregate). Results are unpivoted into rows,
so the cost does not grow with the number of columns checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhour.operators.checks import (
    count_where,
    distinct_outside,
    duplicate_groups,
    null_counts,
    pass_or_error,
    range_failure,
)
from halfhour.plans.staging import GRAINS, MODELS

INTENSITY_INDEX_VALUES = ["very low", "low", "moderate", "high", "very high"]
MARKET_PROVIDERS = ["N2EXMIDP", "APXMIDP"]
FORECAST_ACTUAL_VALUES = ["A", "F"]
SPINE_PERIODS = list(range(1, 49))
PERIOD_RANGE = (1, 48)
PERCENT_RANGE = (0, 100)
# Highest plausible carbon intensity in gCO2/kWh: coal's emission factor.
INTENSITY_RANGE = (0, 937)


@dataclass(frozen=True)
class ModelContract:
    grain: list[str] | None = None
    unique: list[str] = field(default_factory=list)
    at_least_one: str | None = None
    not_null: list[str] = field(default_factory=list)
    warn_if_null: list[str] = field(default_factory=list)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    accepted: dict[str, list] = field(default_factory=dict)


_PERIOD_COLS = ["start_time", "end_time", "settlement_date", "settlement_period"]

# The declared checks, model by model.
CONTRACTS: dict[str, ModelContract] = {
    "dim_settlement_period": ModelContract(
        unique=["start_time", "end_time"],
        not_null=_PERIOD_COLS,
        accepted={"settlement_period": SPINE_PERIODS},
    ),
    "stg_ci_regional_generation": ModelContract(
        grain=GRAINS["stg_ci_regional_generation"],
        at_least_one="ingested_at",
        not_null=["ingested_at", *_PERIOD_COLS, "region_id", "fuel", "fuel_perc"],
        ranges={"settlement_period": PERIOD_RANGE, "fuel_perc": PERCENT_RANGE},
    ),
    "stg_ci_regional": ModelContract(
        grain=GRAINS["stg_ci_regional"],
        at_least_one="ingested_at",
        not_null=["ingested_at", *_PERIOD_COLS, "region_id", "intensity_index", "intensity_forecast"],
        warn_if_null=["region_name", "region_shortname"],
        ranges={"settlement_period": PERIOD_RANGE, "intensity_forecast": INTENSITY_RANGE},
        accepted={"intensity_index": INTENSITY_INDEX_VALUES},
    ),
    "stg_ci_national_generation": ModelContract(
        grain=GRAINS["stg_ci_national_generation"],
        at_least_one="ingested_at",
        not_null=["ingested_at", *_PERIOD_COLS, "fuel", "fuel_perc"],
        ranges={"settlement_period": PERIOD_RANGE, "fuel_perc": PERCENT_RANGE},
    ),
    "stg_ci_national": ModelContract(
        grain=GRAINS["stg_ci_national"],
        at_least_one="ingested_at",
        not_null=["ingested_at", *_PERIOD_COLS, "intensity_index"],
        warn_if_null=["intensity_forecast"],
        ranges={
            "settlement_period": PERIOD_RANGE,
            "intensity_forecast": INTENSITY_RANGE,
            "intensity_actual": INTENSITY_RANGE,
        },
        accepted={"intensity_index": INTENSITY_INDEX_VALUES},
    ),
    "stg_elexon_imbalance": ModelContract(
        grain=GRAINS["stg_elexon_imbalance"],
        at_least_one="ingested_at",
        not_null=[
            "ingested_at",
            "start_time",
            "created_datetime",
            "settlement_date",
            "settlement_period",
            "system_buy_price",
            "system_sell_price",
            "net_imbalance_volume",
        ],
        ranges={"settlement_period": PERIOD_RANGE},
    ),
    "stg_elexon_market_index": ModelContract(
        grain=GRAINS["stg_elexon_market_index"],
        at_least_one="ingested_at",
        not_null=["ingested_at", "start_time", "settlement_date", "settlement_period", "data_provider", "price", "volume"],
        ranges={"settlement_period": PERIOD_RANGE},
        accepted={"data_provider": MARKET_PROVIDERS},
    ),
    "stg_elexon_demand_forecast": ModelContract(
        grain=GRAINS["stg_elexon_demand_forecast"],
        at_least_one="ingested_at",
        not_null=[
            "ingested_at",
            "start_time",
            "publish_time",
            "settlement_date",
            "settlement_period",
            "boundary",
            "national_demand_forecast",
        ],
        ranges={"settlement_period": PERIOD_RANGE},
    ),
    "stg_elexon_demand_outturn": ModelContract(
        grain=GRAINS["stg_elexon_demand_outturn"],
        at_least_one="ingested_at",
        not_null=[
            "ingested_at",
            "start_time",
            "publish_time",
            "settlement_date",
            "settlement_period",
            "national_demand",
            "transmission_system_demand",
        ],
        ranges={"settlement_period": PERIOD_RANGE},
    ),
    "stg_neso": ModelContract(
        grain=GRAINS["stg_neso"],
        at_least_one="ingested_at",
        not_null=[
            "ingested_at",
            *_PERIOD_COLS,
            "forecast_actual_indicator",
            "national_demand",
            "transmission_system_demand",
            "england_wales_demand",
            "embedded_wind_generation",
            "embedded_solar_generation",
        ],
        warn_if_null=[
            "ifa_flow",
            "ifa2_flow",
            "eleclink_flow",
            "nsl_flow",
            "viking_flow",
            "britned_flow",
            "nemo_flow",
            "moyle_flow",
            "east_west_flow",
            "greenlink_flow",
            "scottish_transfer",
        ],
        ranges={"settlement_period": PERIOD_RANGE},
        accepted={"forecast_actual_indicator": FORECAST_ACTUAL_VALUES},
    ),
}

REPORT_COLUMNS = ["model", "check_name", "column_name", "failures", "severity", "status"]


def _rows(model: str, one_row: DataFrame, specs: list[tuple[str, str | None, Column, str]]) -> DataFrame:
    """Unpivots a one-row aggregate into ``model, check_name, column_name, failures, severity`` rows."""
    entries = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.lit(col).cast("string").alias("column_name"),
            failures.cast("long").alias("failures"),
            F.lit(severity).alias("severity"),
        )
        for check, col, failures, severity in specs
    ]
    return one_row.select(F.lit(model).alias("model"), F.explode(F.array(*entries)).alias("e")).select(
        "model", "e.*"
    )


def model_checks(model: str, df: DataFrame, contract: ModelContract) -> DataFrame:
    """All declared checks of one model, in as few passes over it as possible.

    With a grain, one ``groupBy`` on it carries every row rule as a per-group counter and a second, global
    aggregate adds them up, so NULL counts, range failures, at-least-one and duplicate grain groups all come
    from one pass (combined map-side). Enumerations need the values themselves and take one more aggregate.
    The spine's single-column keys each take their own ``groupBy``.
    """
    rules: list[tuple[str, Column, str, str, str]] = []
    for i, c in enumerate(contract.not_null):
        rules.append((f"nn{i}", F.col(c).isNull(), "not_null", c, "error"))
    for i, c in enumerate(contract.warn_if_null):
        rules.append((f"wn{i}", F.col(c).isNull(), "not_null", c, "warn"))
    for i, (c, (lo, hi)) in enumerate(contract.ranges.items()):
        rules.append((f"rg{i}", range_failure(c, lo, hi), "accepted_range", c, "error"))
    specs: list[tuple[str, str | None, Column, str]] = []
    if contract.grain:
        groups = df.groupBy(*contract.grain).agg(
            F.count(F.lit(1)).alias("_n"), *[count_where(cond).alias(a) for a, cond, *_ in rules]
        )
        alo = contract.at_least_one
        one = groups.agg(
            F.coalesce(F.sum(F.when(F.col(alo).isNotNull(), F.col("_n"))), F.lit(0)).alias("alo") if alo else F.lit(1).alias("alo"),
            count_where(F.col("_n") > 1).alias("dup"),
            *[F.coalesce(F.sum(a), F.lit(0)).alias(a) for a, *_ in rules],
        )
        specs.append(("unique_combination", ",".join(contract.grain), F.col("dup"), "error"))
    else:
        one = df.agg(F.lit(1).alias("alo"), *[count_where(cond).alias(a) for a, cond, *_ in rules])
    if contract.at_least_one:
        specs.append(("at_least_one", contract.at_least_one, F.when(F.col("alo") == 0, 1).otherwise(0), "error"))
    specs += [(check, col, F.col(a), severity) for a, _, check, col, severity in rules]
    parts = [_rows(model, one, specs)]
    if contract.accepted:
        enums = df.agg(*[distinct_outside(F.col(c), v).alias(f"av{i}") for i, (c, v) in enumerate(contract.accepted.items())])
        parts.append(
            _rows(model, enums, [("accepted_values", c, F.col(f"av{i}"), "error") for i, c in enumerate(contract.accepted)])
        )
    for c in contract.unique:
        parts.append(_rows(model, duplicate_groups(df.where(F.col(c).isNotNull()), [c]), [("unique", c, F.col("groups"), "error")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared check of every model given, graded pass, warn or error.

    ``models`` maps model names (the nine staging models and ``dim_settlement_period``) to their tables.
    """
    parts = [model_checks(name, df, CONTRACTS[name]) for name, df in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return out.withColumn("status", status).select(*REPORT_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(models: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every model, with the model's row count; empty models give zeros."""
    parts = []
    for name, df in models.items():
        one = null_counts(df)
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.col("rows"), F.col(f"nulls_{c}").alias("nulls"))
            for c in df.columns
        ]
        parts.append(one.select(F.lit(name).alias("model"), F.explode(F.array(*entries)).alias("e")).select("model", "e.*"))
    return _union(parts)


def grain_duplicates(models: Mapping[str, DataFrame]) -> DataFrame:
    """Per model, grain values held by more than one row, and how many rows they cover."""
    parts = []
    for name, df in models.items():
        dup = duplicate_groups(df, GRAINS[name])
        parts.append(dup.select(F.lit(name).alias("model"), "groups", "rows_in_groups", pass_or_error(F.col("groups")).alias("status")))
    return _union(parts)


def accepted_values_check(models: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct out-of-list values per declared enumeration; text compared exactly, NULL passes."""
    parts = []
    for name, df in models.items():
        for col, values in CONTRACTS[name].accepted.items():
            one = df.agg(distinct_outside(F.col(col), values).alias("failures"))
            parts.append(
                one.select(
                    F.lit(name).alias("model"),
                    F.lit(col).alias("column_name"),
                    "failures",
                    pass_or_error(F.col("failures")).alias("status"),
                )
            )
    return _union(parts)


def accepted_range_check(models: Mapping[str, DataFrame]) -> DataFrame:
    """Rows outside each declared inclusive range; one fused aggregate per model."""
    parts = []
    for name, df in models.items():
        ranges = CONTRACTS[name].ranges
        if not ranges:
            continue
        one = df.agg(*[count_where(range_failure(c, lo, hi)).alias(f"f{i}") for i, (c, (lo, hi)) in enumerate(ranges.items())])
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(float(lo)).alias("lo"),
                F.lit(float(hi)).alias("hi"),
                F.col(f"f{i}").alias("failures"),
            )
            for i, (c, (lo, hi)) in enumerate(ranges.items())
        ]
        parts.append(one.select(F.lit(name).alias("model"), F.explode(F.array(*entries)).alias("e")).select("model", "e.*"))
    out = _union(parts)
    return out.withColumn("status", pass_or_error(F.col("failures")))


def at_least_one_check(models: Mapping[str, DataFrame]) -> DataFrame:
    """Per model, rows with a non-NULL ``ingested_at``; an emptied model is an error."""
    parts = []
    for name, df in models.items():
        one = df.agg(F.count("ingested_at").alias("non_null"))
        parts.append(
            one.select(
                F.lit(name).alias("model"),
                "non_null",
                F.when(F.col("non_null") > 0, "pass").otherwise("error").alias("status"),
            )
        )
    return _union(parts)


STAGING_MODELS = MODELS


def unique_check(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Per ``(model, column, table)``: rows, distinct values and values held by more than one row; NULL never fails."""
    parts = []
    for model, name, table in columns:
        values = table.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        failures = F.count_if(F.col("value").isNotNull() & (F.col("n") > 1))
        parts.append(
            values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("value").alias("distinct_values"), failures.alias("failures")).select(
                F.lit(model).alias("model"), F.lit(name).alias("column_name"), "*", pass_or_error(F.col("failures")).alias("status")
            )
        )
    return reduce(DataFrame.unionByName, parts)
