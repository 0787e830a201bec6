"""Analytical marts: the half-hour star fact and the questions asked of it.

Inputs are the resolved tables of :mod:`halfhour.plans.revisions`, each with at most one row per half-hour (or
per half-hour and region / publication). Their size is bounded by the calendar, not by how many snapshots were
stored, so joins between them are equi-joins that adaptive execution turns into broadcasts once it has seen
their real size, and falls back to shuffled joins beyond the threshold.

Windows that need neighbouring half-hours (trailing 24 hours, three-hour blocks) are partitioned by date.
Rows near a date boundary are copied into the neighbouring date's partition, so no window ever spans the
whole timeline in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.functions import clock
from halfhour.functions.clock import as_utc_wall
from halfhour.operators.asof import greatest_as_of
from halfhour.operators.latest import latest_rows
from halfhour.operators.stats import correlation_and_slope, error_metrics
from halfhour.plans.revisions import is_settled
from halfhour.plans.staging import FLOW_COLUMNS

FACT_COLUMNS = [
    "start_time",
    "end_time",
    "settlement_date",
    "settlement_period",
    "intensity_forecast",
    "intensity_actual",
    "system_buy_price",
    "system_sell_price",
    "net_imbalance_volume",
    "market_price",
    "outturn_demand",
    "national_demand",
    "embedded_wind_generation",
    "embedded_solar_generation",
    "net_import",
    "renewable_perc",
]


def intensity(df: DataFrame) -> Column:
    """Carbon intensity of a half-hour: the actual once measured, else the forecast."""
    return F.coalesce(F.col("intensity_actual"), F.col("intensity_forecast"))


def net_import(flows: Sequence[str] = FLOW_COLUMNS) -> Column:
    """Sum of the interconnector flows, a NULL flow counting 0 (positive = import)."""
    total = F.lit(0)
    for c in flows:
        total = total + F.coalesce(F.col(c), F.lit(0))
    return total


def gross_import(flows: Sequence[str] = FLOW_COLUMNS) -> Column:
    total = F.lit(0)
    for c in flows:
        total = total + F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))
    return total


def gross_export(flows: Sequence[str] = FLOW_COLUMNS) -> Column:
    total = F.lit(0)
    for c in flows:
        total = total + F.greatest(-F.coalesce(F.col(c), F.lit(0)), F.lit(0))
    return total


def half_hour_fact(
    spine: DataFrame,
    national: DataFrame,
    imbalance: DataFrame,
    price: DataFrame,
    outturn: DataFrame,
    settled: DataFrame,
    generation: DataFrame,
) -> DataFrame:
    """One row per spine half-hour with every source's resolved measures side by side; gaps stay NULL.

    Every input has at most one row per ``start_time``, so each left join keeps the spine's row count.
    """
    fact = spine.select("start_time", "end_time", "settlement_date", "settlement_period")
    sides = [
        national.select("start_time", "intensity_forecast", "intensity_actual"),
        imbalance.select("start_time", "system_buy_price", "system_sell_price", "net_imbalance_volume"),
        price.select("start_time", "market_price"),
        outturn.select("start_time", F.col("national_demand").alias("outturn_demand")),
        settled.select(
            "start_time",
            "national_demand",
            "embedded_wind_generation",
            "embedded_solar_generation",
            F.when(F.col("national_demand").isNotNull(), net_import())
            .cast("decimal(18,6)")
            .alias("net_import"),
        ),
        generation.select("start_time", "renewable_perc"),
    ]
    for side in sides:
        fact = fact.join(side, on="start_time", how="left")
    return fact.select(*FACT_COLUMNS)


def carbon_forecast_accuracy(national: DataFrame, by: Sequence[str | Column] = ("settlement_date",)) -> DataFrame:
    """n, bias, MAE, RMSE and MAPE of forecast minus actual over half-hours that have both, per ``by``
    (the UTC date by default; pass ``settlement_period`` for the error by time of day)."""
    pairs = national.where(F.col("intensity_forecast").isNotNull() & F.col("intensity_actual").isNotNull())
    return pairs.groupBy(*by).agg(*error_metrics(F.col("intensity_forecast"), F.col("intensity_actual")))


# Lead-time bucket edges in minutes; the last bucket is open-ended.
LEAD_EDGES = (0, 60, 240, 720, 1440)


def demand_forecast_accuracy(
    forecasts: DataFrame, outturn: DataFrame, lead_edges: Sequence[int] = LEAD_EDGES, by: Sequence[str] = ()
) -> DataFrame:
    """Forecast error against the latest outturn, per lead-time bucket and the forecast's ``by`` columns; negative
    leads are left out."""
    actual = outturn.where(F.col("national_demand").isNotNull()).select(
        "start_time", F.col("national_demand").alias("actual")
    )
    pairs = forecasts.join(actual, on="start_time", how="inner")
    # The stored lead is an aggregate output, so filtering on it cannot be pushed below the resolution step.
    lead = clock.interval_minutes(F.col("forecast_lead"))
    edges = list(lead_edges)
    lo = F.lit(None).cast("int")
    hi = F.lit(None).cast("int")
    for i in reversed(range(len(edges))):
        upper = edges[i + 1] if i + 1 < len(edges) else None
        cond = lead >= edges[i] if upper is None else (lead >= edges[i]) & (lead < upper)
        lo = F.when(cond, F.lit(edges[i])).otherwise(lo)
        hi = F.when(cond, F.lit(upper).cast("int")).otherwise(hi)
    bucketed = pairs.select(
        *by, lo.alias("lead_from_min"), hi.alias("lead_to_min"), "national_demand_forecast", "actual"
    ).where(F.col("lead_from_min").isNotNull())
    return bucketed.groupBy(*by, "lead_from_min", "lead_to_min").agg(
        *error_metrics(F.col("national_demand_forecast"), F.col("actual"))
    )


# Lead times, in minutes, at which forecasts are looked up.
FORECAST_LEADS = (30, 120, 720, 1440)


def forecast_at_lead(forecasts: DataFrame, leads: Sequence[int] = FORECAST_LEADS) -> DataFrame:
    """As-of lookup: per half-hour and lead, the newest publication at least ``lead`` minutes before the start.

    Each forecast row is fanned out over the (few) leads it qualifies for, then the newest publication per
    ``(start_time, lead)`` is kept with a map-side-combined aggregate; there is no range join.
    """
    fanned = forecasts.select(
        "start_time",
        "publish_time",
        "national_demand_forecast",
        F.explode(F.array(*[F.lit(int(x)) for x in leads])).alias("lead_min"),
    ).where(F.col("publish_time") <= clock.plus_minutes(F.col("start_time"), -F.col("lead_min")))
    best = fanned.groupBy("start_time", "lead_min").agg(
        F.max(F.struct("publish_time", "national_demand_forecast")).alias("b")
    )
    return best.select(
        "start_time",
        F.col("lead_min").cast("int"),
        F.col("b.publish_time").alias("publish_time"),
        F.col("b.national_demand_forecast").alias("national_demand_forecast"),
    )


def greenest_cheapest(national: DataFrame, price: DataFrame) -> DataFrame:
    """Per UTC date: the lowest-intensity and the cheapest half-hour (earliest on ties) and whether they match."""
    g = national.select(
        F.col("settlement_date").alias("d"),
        intensity(national).alias("iv"),
        F.lit(None).cast("double").alias("pv"),
        "start_time",
    )
    p = price.select(
        clock.utc_date(F.col("start_time")).alias("d"),
        F.lit(None).cast("int").alias("iv"),
        F.col("market_price").alias("pv"),
        "start_time",
    )
    both = g.unionByName(p).where(F.col("iv").isNotNull() | F.col("pv").isNotNull())
    agg = both.groupBy("d").agg(
        F.min(F.when(F.col("iv").isNotNull(), F.struct("iv", "start_time"))).alias("g"),
        F.min(F.when(F.col("pv").isNotNull(), F.struct("pv", "start_time"))).alias("c"),
    )
    return agg.select(
        F.col("d").alias("settlement_date"),
        F.col("g.start_time").alias("greenest_start"),
        F.col("g.iv").alias("greenest_intensity"),
        F.col("c.start_time").alias("cheapest_start"),
        F.col("c.pv").alias("cheapest_price"),
        (F.col("g.start_time") == F.col("c.start_time")).alias("same_period"),
    )


def _rank_low(col: str) -> Column:
    w = Window.orderBy(F.asc_nulls_last(col))
    return F.when(F.col(col).isNotNull(), F.rank().over(w)).cast("int")


def daily_profile(national: DataFrame, price: DataFrame) -> DataFrame:
    """The typical UTC day: mean intensity and market price per period 1-48, each ranked low to high.

    The ranking window sees one row per period (48 rows), whatever the input size.
    """
    g = national.select(
        "settlement_period", intensity(national).alias("iv"), F.lit(None).cast("double").alias("pv")
    )
    p = price.select(
        clock.utc_period(F.col("start_time")).alias("settlement_period"),
        F.lit(None).cast("int").alias("iv"),
        F.col("market_price").alias("pv"),
    )
    per = (
        g.unionByName(p)
        .groupBy("settlement_period")
        .agg(
            F.count("iv").alias("n_intensity"),
            F.avg("iv").alias("mean_intensity"),
            F.count("pv").alias("n_price"),
            F.avg("pv").alias("mean_price"),
        )
        .where((F.col("n_intensity") > 0) | (F.col("n_price") > 0))
    )
    return per.select(
        "settlement_period",
        "n_intensity",
        "mean_intensity",
        _rank_low("mean_intensity").alias("intensity_rank"),
        "n_price",
        "mean_price",
        _rank_low("mean_price").alias("price_rank"),
    )


def imbalance_drivers(fact: DataFrame, by: Sequence[str | Column] | None = None) -> DataFrame:
    """Correlation and least-squares slope of the system buy price on demand and on renewables, per month
    (or per ``by``)."""
    y = F.col("system_buy_price")
    rows = fact.where(y.isNotNull()).withColumn("month", clock.month_start(F.col("settlement_date")))
    return rows.groupBy(*(by or ["month"])).agg(
        *correlation_and_slope(y, F.col("outturn_demand"), "demand"),
        *correlation_and_slope(y, F.col("renewable_perc"), "renewables"),
    )


def import_share(settled: DataFrame, by: Sequence[str | Column] | None = None) -> DataFrame:
    """Gross and net interconnector imports against national demand over settled half-hours, per month (or
    per ``by``).

    ``scottish_transfer`` is internal and excluded; a NULL link counts as 0.
    """
    rows = settled.where(is_settled(F.col("forecast_actual_indicator")) & F.col("national_demand").isNotNull())
    per = rows.groupBy(*(by or [clock.month_start(F.col("settlement_date")).alias("month")])).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum(gross_import()).cast("double").alias("gross_import"),
        F.sum(gross_export()).cast("double").alias("gross_export"),
        F.sum("national_demand").cast("double").alias("demand"),
    )
    demand = F.when(F.col("demand") != 0, F.col("demand"))
    net = F.col("gross_import") - F.col("gross_export")
    keys = [c for c in per.columns if c not in ("n_periods", "gross_import", "gross_export", "demand")]
    return per.select(
        *keys,
        "n_periods",
        "gross_import",
        "gross_export",
        net.alias("net_import"),
        "demand",
        (F.col("gross_import") / demand).alias("import_share"),
        (net / demand).alias("net_import_share"),
        (1 - net / demand).alias("domestic_share"),
    )


def monthly_summary(fact: DataFrame) -> DataFrame:
    """Monthly, yearly and overall means of intensity, prices and outturn demand, as one roll-up."""
    rows = fact.select(
        F.year("settlement_date").alias("year"),
        F.month("settlement_date").alias("month"),
        intensity(fact).alias("iv"),
        "market_price",
        "system_buy_price",
        "outturn_demand",
    )
    agg = rows.rollup("year", "month").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("periods"),
        F.avg("iv").alias("mean_intensity"),
        F.avg("market_price").alias("mean_market_price"),
        F.avg(F.col("system_buy_price").cast("double")).alias("mean_buy_price"),
        F.avg(F.col("outturn_demand").cast("double")).alias("mean_outturn_demand"),
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "year").otherwise("all")
    return agg.select(
        level.alias("level"),
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "periods",
        "mean_intensity",
        "mean_market_price",
        "mean_buy_price",
        "mean_outturn_demand",
    )


def _replicate_to_neighbour_dates(df: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Copies each row into the partitions of its own date and of ``date + k`` for each ``k`` in ``offsets``."""
    return df.withColumn(
        "_part", F.explode(F.array(*[F.date_add(F.col("settlement_date"), k) for k in [0, *offsets]]))
    )


def rolling_day_intensity(national: DataFrame) -> DataFrame:
    """Trailing 24-hour mean intensity at every half-hour: rows in (t - 24h, t] with a value.

    The window is by time, not by row count. Each row is copied into the next date's partition as well, so a
    date-partitioned window sees the whole trailing day.
    """
    rows = national.select("start_time", "settlement_date", intensity(national).alias("iv"))
    parted = _replicate_to_neighbour_dates(rows, [1]).withColumn("_t", clock.epoch_micros(F.col("start_time")))
    day = 24 * 3600 * 1_000_000
    w = Window.partitionBy("_part").orderBy("_t").rangeBetween(-(day - 1), 0)
    out = parted.select(
        "start_time",
        "settlement_date",
        "_part",
        F.count("iv").over(w).cast("int").alias("n"),
        F.avg("iv").over(w).alias("mean_24h"),
    )
    return out.where(F.col("_part") == F.col("settlement_date")).select("start_time", "n", "mean_24h")


# Length of the block searched by greenest_windows, in half-hours.
WINDOW_PERIODS = 6


def greenest_windows(national: DataFrame, periods: int = WINDOW_PERIODS) -> DataFrame:
    """Per UTC date, the block of ``periods`` consecutive half-hours starting that date with the lowest mean.

    Every half-hour of a block must be present with a value; blocks may run into the next date. Earliest
    block wins ties.
    """
    rows = national.select("start_time", "settlement_date", intensity(national).alias("iv")).where(
        F.col("iv").isNotNull()
    )
    parted = _replicate_to_neighbour_dates(rows, [-1]).withColumn("_t", clock.epoch_micros(F.col("start_time")))
    span = (periods - 1) * clock.PERIOD_MINUTES * 60 * 1_000_000
    w = Window.partitionBy("_part").orderBy("_t").rangeBetween(0, span)
    blocks = parted.select(
        "start_time",
        "settlement_date",
        "_part",
        F.count("iv").over(w).alias("k"),
        F.avg("iv").over(w).alias("mean_intensity"),
        F.max("iv").over(w).alias("max_intensity"),
    ).where((F.col("_part") == F.col("settlement_date")) & (F.col("k") == periods))
    best = blocks.groupBy("settlement_date").agg(
        F.min(F.struct("mean_intensity", "start_time", "max_intensity")).alias("b")
    )
    return best.select(
        "settlement_date",
        F.col("b.start_time").alias("window_start"),
        F.col("b.mean_intensity").alias("mean_intensity"),
        F.col("b.max_intensity").cast("int").alias("max_intensity"),
    )


def regional_greenest(regional: DataFrame) -> DataFrame:
    """Per UTC date, the regions with the lowest and highest mean forecast intensity (lowest id on ties)."""
    per_region = (
        regional.where(F.col("intensity_forecast").isNotNull())
        .groupBy("settlement_date", "region_id")
        .agg(F.avg("intensity_forecast").alias("m"))
    )
    agg = per_region.groupBy("settlement_date").agg(
        F.min(F.struct("m", "region_id")).alias("lo"),
        F.max(F.struct(F.col("m"), (-F.col("region_id")).alias("neg"), F.col("region_id"))).alias("hi"),
        F.count(F.lit(1)).cast("int").alias("regions"),
    )
    return agg.select(
        "settlement_date",
        F.col("lo.region_id").alias("greenest_region"),
        F.col("lo.m").alias("greenest_mean"),
        F.col("hi.region_id").alias("dirtiest_region"),
        F.col("hi.m").alias("dirtiest_mean"),
        "regions",
    )


def negative_price_periods(fact: DataFrame) -> DataFrame:
    """Per month: how often the system buy price went negative, and the renewable share then versus otherwise."""
    y = F.col("system_buy_price")
    rows = fact.where(y.isNotNull())
    neg = y < 0
    return rows.groupBy(clock.month_start(F.col("settlement_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count(F.when(neg, 1)).alias("n_negative"),
        F.avg(F.when(neg, F.col("renewable_perc"))).alias("mean_renewables_negative"),
        F.avg(F.when(~neg, F.col("renewable_perc"))).alias("mean_renewables_other"),
        F.min(y).cast("double").alias("min_price"),
    )


def price_by_renewable_band(fact: DataFrame, width: int = 10) -> DataFrame:
    """Mean imbalance price, share of negative prices and mean demand per renewable-share band."""
    rows = fact.where(F.col("system_buy_price").isNotNull() & F.col("renewable_perc").isNotNull())
    band = (F.floor(F.col("renewable_perc") / width) * width).cast("int")
    agg = rows.groupBy(band.alias("band_from")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.col("system_buy_price").cast("double")).alias("mean_price"),
        F.avg(F.when(F.col("system_buy_price") < 0, 1.0).otherwise(0.0)).alias("negative_share"),
        F.avg(F.col("outturn_demand").cast("double")).alias("mean_demand"),
    )
    return agg.select(
        "band_from",
        (F.col("band_from") + width).cast("int").alias("band_to"),
        "periods",
        "mean_price",
        "negative_share",
        "mean_demand",
    )


def imbalance_price_model(fact: DataFrame) -> DataFrame:
    """Least-squares fit of the system buy price on outturn demand and renewable share, as one row.

    Solved from the centred second moments (numerically stable population covariances); every output but
    ``n`` is NULL when the fit is not unique (fewer than 3 rows, collinear inputs) or the price is constant.
    """
    y = F.col("system_buy_price").cast("double")
    x1 = F.col("outturn_demand").cast("double")
    x2 = F.col("renewable_perc").cast("double")
    rows = fact.where(y.isNotNull() & x1.isNotNull() & x2.isNotNull()).select(
        y.alias("y"), x1.alias("x1"), x2.alias("x2")
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("s11"),
        F.covar_pop("x2", "x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"),
        F.covar_pop("y", "y").alias("syy"),
    )
    s11, s22, s12 = F.col("s11"), F.col("s22"), F.col("s12")
    s1y, s2y, syy = F.col("s1y"), F.col("s2y"), F.col("syy")
    det = s11 * s22 - s12 * s12
    ok = (F.col("n") >= 3) & (syy > 0) & (s11 > 0) & (s22 > 0) & (det > F.lit(1e-12) * s11 * s22)
    b1 = (s1y * s22 - s2y * s12) / det
    b2 = (s2y * s11 - s1y * s12) / det
    intercept = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    r2 = (b1 * s1y + b2 * s2y) / syy
    return m.select(
        "n",
        F.when(ok, intercept).alias("intercept"),
        F.when(ok, b1).alias("coef_demand"),
        F.when(ok, b2).alias("coef_renewables"),
        F.when(ok, r2).alias("r2"),
    )


def top_price_spikes(imbalance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest system buy price half-hours of each month (ties: earlier first), ranked.

    ``row_number() <= k`` lets Spark cut each task's rows to ``k`` per month before the shuffle.
    """
    rows = imbalance.where(F.col("system_buy_price").isNotNull()).withColumn(
        "month", clock.month_start(F.col("start_time"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("system_buy_price"), F.asc("start_time"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "month", F.col("rank").cast("int"), "start_time", "system_buy_price", "net_imbalance_volume"
    )


# Percentiles reported by imbalance_price_quantiles_approx.
PRICE_QUANTILES = (0.05, 0.5, 0.95)


def imbalance_price_quantiles_approx(imbalance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the system buy price per month, with an exact count.

    ``percentile_approx`` keeps a bounded quantile summary per group (relative rank error ``1/accuracy``) and
    merges summaries map-side, so its cost does not grow with the group; answers are actual input values.
    """
    rows = imbalance.where(F.col("system_buy_price").isNotNull())
    q = F.percentile_approx(F.col("system_buy_price").cast("double"), list(PRICE_QUANTILES), accuracy)
    agg = rows.groupBy(clock.month_start(F.col("start_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("month", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def interconnector_monthly(settled: DataFrame) -> DataFrame:
    """Energy (MWh = MW * 0.5 h) imported and exported over each link per month, from settled half-hours."""
    rows = settled.where(is_settled(F.col("forecast_actual_indicator"))).select(
        clock.month_start(F.col("start_time")).alias("month"), *FLOW_COLUMNS
    )
    long = rows.unpivot("month", FLOW_COLUMNS, "link", "flow").where(F.col("flow").isNotNull())
    flow = F.col("flow").cast("double")
    agg = long.groupBy("link", "month").agg(
        F.count(F.lit(1)).alias("periods"),
        (F.sum(F.greatest(flow, F.lit(0.0))) * 0.5).alias("import_mwh"),
        (F.sum(F.greatest(-flow, F.lit(0.0))) * 0.5).alias("export_mwh"),
    )
    return agg.select(
        "link", "month", "periods", "import_mwh", "export_mwh", (F.col("import_mwh") - F.col("export_mwh")).alias("net_mwh")
    )


def embedded_generation_daily(settled: DataFrame) -> DataFrame:
    """Daily embedded wind and solar energy (MWh) per UTC date, forecast rows included."""
    return settled.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("periods"),
        (F.sum(F.col("embedded_wind_generation").cast("double")) * 0.5).alias("wind_mwh"),
        (F.sum(F.col("embedded_solar_generation").cast("double")) * 0.5).alias("solar_mwh"),
        F.count(F.when(F.col("forecast_actual_indicator") == "F", 1)).alias("forecast_periods"),
    )


def regional_mix_monthly(latest_mix: DataFrame) -> DataFrame:
    """Mean share of each fuel in each region per month, from the newest row per half-hour, region and fuel."""
    return latest_mix.groupBy(
        "region_id", "fuel", clock.month_start(F.col("start_time")).alias("month")
    ).agg(F.count(F.lit(1)).alias("periods"), F.avg(F.col("fuel_perc").cast("double")).alias("mean_perc"))


def import_peaks(settled: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` settled half-hours where net imports met the largest share of national demand.

    ``orderBy().limit()`` plans as a per-task top-k merged once, never a full sort.
    """
    rows = settled.where(
        is_settled(F.col("forecast_actual_indicator"))
        & F.col("national_demand").isNotNull()
        & (F.col("national_demand") != 0)
    ).select(
        "start_time",
        net_import().cast("double").alias("net_import"),
        F.col("national_demand").cast("double").alias("national_demand"),
    )
    rows = rows.withColumn("share", F.col("net_import") / F.col("national_demand"))
    top = rows.orderBy(F.desc("share"), F.asc("start_time")).limit(k)
    w = Window.orderBy(F.desc("share"), F.asc("start_time"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "start_time", "net_import", "national_demand", "share")


def outturn_vs_settled_demand(outturn: DataFrame, settled: DataFrame) -> DataFrame:
    """Per month: how far the two publishers' national demand figures differ on the same half-hours."""
    o = outturn.where(F.col("national_demand").isNotNull()).select(
        "start_time", F.col("national_demand").alias("o")
    )
    s = settled.where(
        is_settled(F.col("forecast_actual_indicator")) & F.col("national_demand").isNotNull()
    ).select("start_time", F.col("national_demand").alias("s"))
    diff = (F.col("o") - F.col("s")).cast("double")
    pairs = o.join(s, on="start_time", how="inner").select(
        clock.month_start(F.col("start_time")).alias("month"), diff.alias("diff")
    )
    return pairs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("diff").alias("mean_diff"),
        F.avg(F.abs("diff")).alias("mean_abs_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )


def fuel_mix_daily(latest_mix: DataFrame) -> DataFrame:
    """Per UTC date and fuel: half-hours with a share and the mean share, from the newest known national mix."""
    return latest_mix.groupBy(clock.utc_date(F.col("start_time")).alias("settlement_date"), "fuel").agg(
        F.count("fuel_perc").alias("periods"), F.avg(F.col("fuel_perc").cast("double")).alias("mean_perc")
    )


def imbalance_direction_prices(imbalance: DataFrame) -> DataFrame:
    """Per month and direction of the system imbalance, the number of half-hours and the mean prices.

    ``short`` when the net imbalance volume is positive (the system needed energy), ``long`` when negative,
    ``balanced`` at zero.
    """
    niv = F.col("net_imbalance_volume")
    direction = F.when(niv > 0, "short").when(niv < 0, "long").otherwise("balanced")
    rows = imbalance.where(niv.isNotNull())
    return rows.groupBy(clock.month_start(F.col("start_time")).alias("month"), direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.col("system_buy_price").cast("double")).alias("mean_buy_price"),
        F.avg(F.col("system_sell_price").cast("double")).alias("mean_sell_price"),
        F.avg(niv.cast("double")).alias("mean_volume"),
    )


def interconnector_profile(settled: DataFrame) -> DataFrame:
    """The typical day of each link: mean settled flow (MW, import positive) per UTC settlement period."""
    rows = settled.where(is_settled(F.col("forecast_actual_indicator"))).select("settlement_period", *FLOW_COLUMNS)
    long = rows.unpivot("settlement_period", FLOW_COLUMNS, "link", "flow").where(F.col("flow").isNotNull())
    return long.groupBy("link", "settlement_period").agg(
        F.count(F.lit(1)).alias("periods"), F.avg(F.col("flow").cast("double")).alias("mean_flow")
    )


def embedded_forecast_accuracy(stg_neso: DataFrame) -> DataFrame:
    """Per month: how far the demand feed's embedded wind and solar forecasts were from the settled figures.

    Per half-hour, the forecast is the newest 'F' row and the outcome the newest settled row ('A' or no flag);
    half-hours with both are compared. Error is forecast minus outcome, in MW.
    """
    flag = F.col("forecast_actual_indicator")
    cols = ["start_time", "ingested_at", "embedded_wind_generation", "embedded_solar_generation"]
    forecast = latest_rows(stg_neso.where(flag == "F").select(*cols), ["start_time"])
    settled = latest_rows(stg_neso.where(is_settled(flag)).select(*cols), ["start_time"])
    pairs = forecast.alias("f").join(settled.alias("a"), on="start_time", how="inner")
    wind = error_metrics(F.col("f.embedded_wind_generation"), F.col("a.embedded_wind_generation"))
    solar = error_metrics(F.col("f.embedded_solar_generation"), F.col("a.embedded_solar_generation"))
    return pairs.groupBy(clock.month_start(F.col("start_time")).alias("month")).agg(
        wind[0].alias("n_wind"),
        wind[1].alias("wind_bias"),
        wind[2].alias("wind_mae"),
        solar[0].alias("n_solar"),
        solar[1].alias("solar_bias"),
        solar[2].alias("solar_mae"),
    )


def price_spread_daily(imbalance: DataFrame) -> DataFrame:
    """Per UTC date: lowest and highest system buy price and their spread, the value of shifting energy in time."""
    rows = imbalance.where(F.col("system_buy_price").isNotNull())
    p = F.col("system_buy_price").cast("double")
    return rows.groupBy("settlement_date").agg(
        F.count(F.lit(1)).alias("periods"),
        F.min(p).alias("min_price"),
        F.max(p).alias("max_price"),
        (F.max(p) - F.min(p)).alias("spread"),
    )


def known_at(runs: DataFrame, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per run and measure, the newest half-hour known at the run's ``as_of``, its value then, and its age in minutes.

    ``staged`` maps each measure, a column, to the staging table that has it. A response counts from its landing on, so later
    revisions and backfills never change a run's rows. All three are NULL where nothing was known.
    """
    ticks = runs.select("run_id", as_utc_wall(runs, "as_of").alias("as_of"))
    asked = ticks.withColumn("measure", F.explode(F.array(*[F.lit(name) for name in staged])))
    values = [
        table.select(F.lit(name).alias("measure"), "ingested_at", "start_time", F.col(name).cast("decimal(18,6)").alias("value")) for name, table in staged.items()
    ]
    known = reduce(DataFrame.unionByName, values).where("start_time is not null and value is not null")
    found = greatest_as_of(asked, known, ["measure"], "as_of", "ingested_at", F.struct("start_time", "ingested_at", "value"), "known")
    age = clock.minutes_between(clock.period_end(F.col("known.start_time")), F.col("as_of"))
    return found.select("run_id", "measure", "as_of", "known.start_time", "known.value", age.alias("age_min"))


def forecast_at_price_creation(imbalance: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per half-hour with a price, the last demand forecast published by the time the price was created; NULL if none was."""
    priced = imbalance.where("start_time is not null").select("start_time", "created_datetime", "system_buy_price")
    latest = F.struct("publish_time", "national_demand_forecast")
    found = greatest_as_of(priced, forecasts, ["start_time"], "created_datetime", "publish_time", latest, "known")
    return found.select(*priced.columns, "known.publish_time", "known.national_demand_forecast")
