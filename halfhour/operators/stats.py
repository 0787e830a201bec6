"""Aggregate statistics written as plain aggregate expressions, so they combine map-side before a shuffle.

Correlation and slope use the ``regr_*`` sums with ``try_divide``: a constant input gives NULL instead of the
division-by-zero error ``corr`` raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_metrics(forecast: Column, actual: Column) -> list[Column]:
    """``n, bias, mae, rmse, mape`` of ``forecast - actual`` over rows where both are non-NULL.

    MAPE is a fraction, over rows with a non-zero actual, NULL if there are none.
    """
    f = forecast.cast("double")
    a = actual.cast("double")
    both = f.isNotNull() & a.isNotNull()
    e = F.when(both, f - a)
    return [
        F.count(e).alias("n"),
        F.avg(e).alias("bias"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(both & (a != 0), F.abs(e) / F.abs(a))).alias("mape"),
    ]


def pair_filter(y: Column, x: Column) -> Column:
    return y.isNotNull() & x.isNotNull()


def correlation_and_slope(y: Column, x: Column, suffix: str) -> list[Column]:
    """``n_<suffix>, corr_<suffix>, slope_<suffix>`` of ``y`` on ``x`` over rows where both are non-NULL.

    Correlation and slope are NULL with fewer than two pairs or when either variance is zero.
    """
    yd = y.cast("double")
    xd = x.cast("double")
    n = F.regr_count(yd, xd)
    sxx = F.regr_sxx(yd, xd)
    syy = F.regr_syy(yd, xd)
    sxy = F.regr_sxy(yd, xd)
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return [
        n.alias(f"n_{suffix}"),
        F.when(ok, F.try_divide(sxy, F.sqrt(sxx * syy))).alias(f"corr_{suffix}"),
        F.when(ok, F.try_divide(sxy, sxx)).alias(f"slope_{suffix}"),
    ]


def exact_percentile(value: Column, q: float) -> Column:
    """Percentile by linear interpolation between order statistics at rank ``q*(n-1)``."""
    return F.percentile(value.cast("double"), F.lit(q))
