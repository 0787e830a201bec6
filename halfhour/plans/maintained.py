"""Latest-value tables that are kept up to date by merging new responses into the stored rows.

A table is partitioned by settlement date, and a merge reads and rewrites only the dates that the new rows touch.
:mod:`halfhour.streaming.pipelines` merges micro-batches, :mod:`halfhour.plans.refresh` the responses of a batch run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.operators.latest import latest_rows
from halfhour.plans import revisions


def spread(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt by ``column`` over as many tasks as a shuffle has.

    For writing a small table with a folder for each value: the files are what takes the time. Without a number of
    tasks, adaptive execution would see few bytes and let one task write all of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # Nothing stored yet, or only batches without rows; a damaged table must not pass for a new one.
        if error.getCondition() in {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}:
            return None
        raise


@dataclass(frozen=True)
class LatestTable:
    """How one latest-value table is kept: what it stages, how it resolves, what it publishes.

    ``resolve`` must be idempotent and order-free (a max over rows), so that merging a batch into the
    stored state and merging it again give the same state. ``publish`` turns state rows into the table
    readers see; ``columns`` is the state's column order.
    """

    model: str
    resolve: Callable[[DataFrame], DataFrame]
    columns: list[str]
    publish: Callable[[DataFrame], DataFrame] | None = None


def _settled_state(stg: DataFrame) -> DataFrame:
    ranked = stg.select(*revisions.SETTLED_COLUMNS).withColumn(
        "_settled", revisions.is_settled(F.col("forecast_actual_indicator"))
    )
    return latest_rows(ranked, ["start_time"], order=["_settled", "ingested_at"]).drop("_settled")


def _settled_publish(state: DataFrame) -> DataFrame:
    return revisions.settled_demand(state.select(*revisions.SETTLED_COLUMNS))


def _market_state(stg: DataFrame) -> DataFrame:
    return revisions.latest_market_index(stg).withColumn("settlement_date", F.to_date("start_time"))


def _mix_state(stg: DataFrame) -> DataFrame:
    return revisions.latest_generation_mix(stg).withColumn("settlement_date", F.to_date("start_time"))


def _market_publish(state: DataFrame) -> DataFrame:
    return revisions.market_price(state).withColumn("settlement_date", F.to_date("start_time"))


LATEST_TABLES = {
    "latest_imbalance": LatestTable(
        "stg_elexon_imbalance", revisions.latest_imbalance, revisions.LATEST_IMBALANCE_COLUMNS
    ),
    "latest_national_intensity": LatestTable(
        "stg_ci_national", revisions.latest_national_intensity, revisions.LATEST_NATIONAL_COLUMNS
    ),
    "latest_regional_intensity": LatestTable(
        "stg_ci_regional", revisions.latest_regional_intensity, revisions.LATEST_REGIONAL_COLUMNS
    ),
    "latest_demand_outturn": LatestTable(
        "stg_elexon_demand_outturn", revisions.latest_demand_outturn, revisions.LATEST_OUTTURN_COLUMNS
    ),
    "latest_demand_forecast": LatestTable(
        "stg_elexon_demand_forecast", revisions.latest_demand_forecast, revisions.LATEST_FORECAST_COLUMNS
    ),
    "settled_demand": LatestTable("stg_neso", _settled_state, revisions.SETTLED_COLUMNS, _settled_publish),
    "generation_mix": LatestTable(
        "stg_ci_national_generation",
        _mix_state,
        ["start_time", "fuel", "ingested_at", "fuel_perc", "settlement_date"],
    ),
    "market_price": LatestTable(
        "stg_elexon_market_index",
        _market_state,
        ["start_time", "data_provider", "ingested_at", "price", "volume", "settlement_date"],
        _market_publish,
    ),
}


def merge_batch(spark: SparkSession, batch: DataFrame, spec: LatestTable, state_path: str, out_path: str, scratch: str, batch_id: int) -> None:
    """Merges one micro-batch of staged rows into a latest-value table, rewriting only the dates it touches.

    The batch is resolved once and kept for the two uses below (the dates it touches, which prune the read
    of the stored state, and the merge itself). A batch that is replayed after
    its merged rows were complete writes those again: the stored dates may be half replaced by then.
    """
    merged_path, done_path = f"{scratch}/batch={batch_id}", f"{scratch}/done={batch_id}"
    if read_table_or_none(spark, done_path) is None:
        _merge(spark, batch, spec, state_path, merged_path)
        spark.range(1).write.mode("overwrite").parquet(done_path)
    merged = spark.read.parquet(merged_path)
    writer = spread(merged, "settlement_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("settlement_date")
    writer.parquet(state_path)
    if spec.publish is not None:
        published = spec.publish(spark.read.parquet(merged_path))
        spread(published, "settlement_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "settlement_date"
        ).parquet(out_path)


def _merge(spark: SparkSession, batch: DataFrame, spec: LatestTable, state_path: str, merged_path: str) -> None:
    batch_latest = spec.resolve(batch).persist()
    resolved = batch_latest
    current = read_table_or_none(spark, state_path)
    if current is not None:
        # As many as the calendar has, at most. Named one by one, they leave the other dates' folders unread.
        touched = [row.settlement_date for row in batch_latest.select("settlement_date").distinct().collect()]
        prior = current.where(F.col("settlement_date").isin(touched)).select(*spec.columns)
        resolved = spec.resolve(prior.unionByName(batch_latest.select(*spec.columns)))
    resolved.select(*spec.columns).write.mode("overwrite").parquet(merged_path)
    batch_latest.unpersist()
