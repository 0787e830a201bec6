"""Data checks as aggregates: each returns failure counts, never the failing rows themselves.

Row-level rules (NULLs, values out of range, at-least-one) are fused into a single global aggregate per table,
so a table is read once however many columns are checked. Key uniqueness needs a ``groupBy`` on the key and
enumerations a distinct count; both aggregate map-side before the shuffle.

Failure units differ by rule, as in the checks they mirror: rows (not-null, range), distinct values
(accepted values), key groups (unique combination) or the whole table (at least one).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null_failure(col: str) -> Column:
    return F.col(col).isNull()


def range_failure(col: str, lo: float, hi: float) -> Column:
    """Outside the inclusive bounds; NULL passes."""
    c = F.col(col)
    return c.isNotNull() & ((c < F.lit(lo)) | (c > F.lit(hi)))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows`` and ``nulls_<c>`` for every column (0 and 0 on an empty table)."""
    cols = list(columns or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), *[count_where(F.col(c).isNull()).alias(f"nulls_{c}") for c in cols]
    )


def duplicate_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``groups`` (distinct key values held by more than one row, NULLs grouping together) and
    ``rows_in_groups``."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    dup = F.col("_n") > 1
    return counts.agg(
        count_where(dup).alias("groups"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).alias("rows_in_groups"),
    )


def distinct_outside(col: Column, values: Sequence) -> Column:
    """Number of distinct non-NULL values of ``col`` not in ``values`` (exact comparison)."""
    return F.count_distinct(F.when(~col.isin(list(values)), col))


@dataclass(frozen=True)
class Graded:
    """Grades a failure count: pass at 0; warn up to ``error_above``; error beyond it.

    ``error_above=None`` errors on any failure, ``warn_only`` never errors.
    """

    error_above: int | None = None
    warn_only: bool = False

    def grade(self, failures: Column) -> Column:
        if self.warn_only:
            return F.when(failures == 0, "pass").otherwise("warn")
        if self.error_above is None:
            return F.when(failures == 0, "pass").otherwise("error")
        return (
            F.when(failures == 0, "pass").when(failures <= F.lit(self.error_above), "warn").otherwise("error")
        )


def pass_or_error(failures: Column) -> Column:
    return Graded().grade(failures)


def check_threshold(report: DataFrame, error_above: int, failures: str = "failures") -> DataFrame:
    """Adds ``grade``: 'pass' at 0 failures, 'warn' up to ``error_above``, 'error' above it."""
    return report.withColumn("grade", Graded(error_above=error_above).grade(F.col(failures)))
