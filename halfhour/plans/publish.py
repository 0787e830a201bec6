"""Storing what the pipeline produces: validated responses, quarantine, staging tables and the spine.

All writes go under a folder the caller passes (jobs pass one under the shared work folder), as Parquet,
so downstream queries read only the columns and dates they need.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from halfhour.functions.payloads import is_json, value_at
from halfhour.plans import marts, revisions, staging
from halfhour.plans.maintained import spread

# Where each endpoint keeps its record array, as keys from the payload root.
RECORD_PATHS = {"neso": ["result", "records"]}
DEFAULT_RECORD_PATH = ["data"]
# Endpoints whose payload may hold one record object instead of an array.
SINGLE_OBJECT_ENDPOINTS = ["generation"]

VALIDATION_COLUMNS = ["source", "raw_id", "endpoint", "ingested_at", "status", "n_records"]


def _label(payload: Column, path: list[str], single_object_ok: Column) -> tuple[Column, Column]:
    """``(status, n_records)`` of one payload given where its record array lives."""
    n = F.size(value_at(payload, path, ArrayType(StringType())))
    # The usual payload is settled by that one parse; only one without a record array is looked at again.
    single = single_object_ok & value_at(payload, path, StructType([StructField("_probe", StringType())])).isNotNull()
    status = (
        F.when(n > 0, "ok").when(n == 0, "empty").when(~is_json(payload), "malformed").when(single, "ok").otherwise("wrong_shape")
    )
    return status, F.when(n >= 0, n).when(single, F.lit(1)).cast("int")


def label_payloads(raw: DataFrame) -> DataFrame:
    """The raw frame with ``status`` (ok, malformed, wrong_shape, empty) and ``n_records`` per response.

    Each response is labelled on its own (repeated responses independently), in a narrow projection with no
    shuffle. Keys are case-sensitive.
    """
    neso = F.col("source") == F.lit("neso")
    single_ok = F.col("endpoint").isin(SINGLE_OBJECT_ENDPOINTS) & ~neso
    s_default, n_default = _label(F.col("payload"), DEFAULT_RECORD_PATH, single_ok)
    s_neso, n_neso = _label(F.col("payload"), RECORD_PATHS["neso"], F.lit(False))
    return raw.withColumn("status", F.when(neso, s_neso).otherwise(s_default)).withColumn(
        "n_records", F.when(neso, n_neso).otherwise(n_default)
    )


def write_validation(labelled: DataFrame, path: str) -> DataFrame:
    """Writes every response with its label as one table, in one pass over the payloads, and returns it as read back.

    The table is partitioned by status, source and endpoint: the ``ok`` folder is what staging reads, one endpoint at
    a time, and the others are the quarantine.
    """
    stored = labelled.select(*VALIDATION_COLUMNS, "payload")
    stored.write.mode("errorifexists").partitionBy("status", "source", "endpoint").parquet(path)
    return labelled.sparkSession.read.schema(stored.schema).parquet(path).select(stored.columns)


def ok_only(labelled: DataFrame) -> DataFrame:
    """The responses that may go on to staging."""
    return labelled.where(F.col("status") == "ok")


def write_table(df: DataFrame, path: str, partition_by: str | None = None, rows_per_value_bounded: bool = False) -> None:
    """Writes ``df`` as Parquet, optionally partitioned by one column.

    By default the rows are rebalanced on the partition column: adaptive execution sizes the write tasks from
    the real data and splits a value holding a large share of the rows (a date re-fetched over and over)
    across several tasks. When every value is known to hold a bounded number of rows (a fact table with 48
    half-hours per date), :func:`maintained.spread` is used instead, which keeps small tables from being written
    by a single task.
    """
    if partition_by and rows_per_value_bounded:
        spread(df, partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    elif partition_by:
        df.hint("rebalance", partition_by).write.mode("errorifexists").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)


SPINE_TABLE = "dim_settlement_period"


def publish_staging(spark: SparkSession, raw: DataFrame, folder: str) -> dict[str, str]:
    """Builds and stores the nine staging tables (partitioned by settlement date) and the spine.

    The ten writes are independent Spark jobs and are submitted together, so small tables do not wait on
    each other. Returns the path of each stored table, keyed by model name, and registers each as a temporary
    view under that name so it can be queried with SQL.
    """
    paths = {model: f"{folder}/{model}" for model in staging.MODELS}
    paths[SPINE_TABLE] = f"{folder}/{SPINE_TABLE}"

    def write(model: str) -> None:
        if model == SPINE_TABLE:
            write_table(staging.half_hour_spine(spark), paths[model])
        else:
            write_table(staging.stage(model, raw), paths[model], partition_by="settlement_date")

    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        for done in [pool.submit(write, m) for m in paths]:
            done.result()
    for model, path in paths.items():
        _stored(spark, model, path).createOrReplaceTempView(model)
    return paths


def read_published(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The stored tables, with columns in model order (partition columns move back into place)."""
    return {model: _stored(spark, model, path) for model, path in paths.items()}


def no_rows(spark: SparkSession, model: str) -> DataFrame:
    """Staging model ``model`` without any response."""
    empty = spark.createDataFrame([], "source string, endpoint string, raw_id bigint, ingested_at timestamp_ntz, payload string")
    return staging.stage(model, empty)


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A stored table, read with the schema of ``like``: a table without rows may have no file, or not even a folder."""
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


def _stored(spark: SparkSession, model: str, path: str) -> DataFrame:
    return read_stored(spark, path, no_rows(spark, model)) if model in staging.MODELS else spark.read.parquet(path)


# Marts in the order they are built: each step reads the staging tables and the marts stored by the steps before it.
MART_STEPS: list[dict[str, Callable[[Mapping[str, DataFrame]], DataFrame]]] = [
    {
        "latest_national_intensity": lambda t: revisions.latest_national_intensity(t["stg_ci_national"]),
        "latest_regional_intensity": lambda t: revisions.latest_regional_intensity(t["stg_ci_regional"]),
        "latest_imbalance": lambda t: revisions.latest_imbalance(t["stg_elexon_imbalance"]),
        "latest_demand_outturn": lambda t: revisions.latest_demand_outturn(t["stg_elexon_demand_outturn"]),
        "latest_demand_forecast": lambda t: revisions.latest_demand_forecast(t["stg_elexon_demand_forecast"]),
        "settled_demand": lambda t: revisions.settled_demand(t["stg_neso"]),
        "market_price": lambda t: revisions.market_price(t["stg_elexon_market_index"]),
        "generation_share_national": lambda t: revisions.generation_share(t["stg_ci_national_generation"]),
        "generation_share_regional": lambda t: revisions.generation_share(t["stg_ci_regional_generation"], by=["region_id"]),
    },
    {
        "half_hour_fact": lambda t: marts.half_hour_fact(
            t[SPINE_TABLE],
            t["latest_national_intensity"],
            t["latest_imbalance"],
            t["market_price"],
            t["latest_demand_outturn"],
            t["settled_demand"],
            t["generation_share_national"],
        ),
        "greenest_cheapest": lambda t: marts.greenest_cheapest(t["latest_national_intensity"], t["market_price"]),
        "carbon_forecast_accuracy": lambda t: marts.carbon_forecast_accuracy(t["latest_national_intensity"]),
        "demand_forecast_accuracy": lambda t: marts.demand_forecast_accuracy(t["latest_demand_forecast"], t["latest_demand_outturn"]),
        "import_share": lambda t: marts.import_share(t["settled_demand"]),
    },
    {"imbalance_drivers": lambda t: marts.imbalance_drivers(t["half_hour_fact"])},
]


def publish_marts(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Builds the marts from stored staging tables and the spine (``tables``, by name) and stores each under ``folder``.

    Returns the stored marts by name and registers each as a temporary view under that name. A mart without rows is
    stored with its columns.
    """
    known, stored = dict(tables), {}

    def write(name: str, build: Callable[[Mapping[str, DataFrame]], DataFrame]) -> DataFrame:
        mart = build(known)
        write_table(mart, f"{folder}/{name}")
        return spark.read.schema(mart.schema).parquet(f"{folder}/{name}")

    for step in MART_STEPS:
        with ThreadPoolExecutor(max_workers=len(step)) as pool:
            done = {name: pool.submit(write, name, build) for name, build in step.items()}
            stored |= {name: mart.result() for name, mart in done.items()}
        known |= stored
    for name, mart in stored.items():
        mart.createOrReplaceTempView(name)
    return stored


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``model, row_count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(m).alias("model"), "row_count") for m, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
