"""Which stored response supplied the newest value of every half-hour, for audits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfhour.operators.latest import latest_rows
from halfhour.plans import revisions, staging

# Per resolved table: the staging model below it, its columns, and which of its rows counts as newest.
TRACED = {
    "latest_national_intensity": ("stg_ci_national", revisions.LATEST_NATIONAL_COLUMNS, ["ingested_at"]),
    "latest_imbalance": ("stg_elexon_imbalance", revisions.LATEST_IMBALANCE_COLUMNS, ["ingested_at"]),
    "latest_demand_outturn": ("stg_elexon_demand_outturn", revisions.LATEST_OUTTURN_COLUMNS, ["ingested_at"]),
    "settled_demand": ("stg_neso", revisions.SETTLED_COLUMNS, ["settled", "ingested_at"]),
}


def staged_with_ids(model: str, raw: DataFrame) -> DataFrame:
    """Staging model ``model`` with ``raw_id``, the stored response that each row comes from."""
    # Staging hands the landing time through untouched, so the response's id can travel with it.
    landed = F.struct("ingested_at", "raw_id").alias("ingested_at")
    staged = staging.STAGING[model](raw.select("source", "endpoint", landed, "payload"))
    return staged.withColumn("raw_id", F.col("ingested_at.raw_id")).withColumn("ingested_at", F.col("ingested_at.ingested_at"))


def supplying_responses(staged: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``start_time, ingested_at, raw_id, responses``: the response behind each half-hour's newest row.

    Rows are ranked as in :func:`halfhour.operators.latest.latest_rows`. Of several responses with the kept row, the one with the least
    id counts. ``responses`` is the number of stored responses that list the half-hour. Rows without a start are left out.
    """
    rows = staged.where("start_time is not null").select("start_time", "raw_id", *order, *[c for c in columns if c != "start_time" and c not in order])
    # One row per response first: a response may list a half-hour twice, and a half-hour fetched over and over spreads out.
    listed = latest_rows(rows, ["start_time", "raw_id"], order=order)
    ranked = F.struct(*[c for c in rows.columns if c not in ("start_time", "raw_id")], (-F.col("raw_id")).alias("least_id"))
    kept = listed.groupBy("start_time").agg(F.max(ranked).alias("kept"), F.count("*").alias("responses"))
    return kept.select("start_time", "kept.ingested_at", (-F.col("kept.least_id")).alias("raw_id"), "responses")


def value_lineage(log_of: Callable[[str], DataFrame]) -> DataFrame:
    """:func:`supplying_responses` of all tables in :data:`TRACED`, with the table's name as ``model``.

    ``log_of`` gives the response log of a source. Ids are unique within a log only.
    """
    parts = []
    for name, (model, columns, order) in TRACED.items():
        staged = staged_with_ids(model, log_of(staging.MODEL_ENDPOINTS[model][0]))
        if "settled" in order:
            staged = staged.withColumn("settled", revisions.is_settled(F.col("forecast_actual_indicator")))
        parts.append(supplying_responses(staged, columns, order).select(F.lit(name).alias("model"), "*"))
    first, *others = parts
    for part in others:
        first = first.union(part)
    return first
