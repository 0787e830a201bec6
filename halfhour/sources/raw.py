"""Raw response logs: reading them, landing them in an append-only store, and incremental scans.

The three publisher logs hold one row per stored HTTP response (``id, ingested_at, endpoint, payload``; the
NESO log has no endpoint). Everything downstream works on one *raw frame* shape::

    source STRING, endpoint STRING, raw_id BIGINT, ingested_at TIMESTAMP_NTZ (UTC), payload STRING

The payload stays text at rest and is parsed only by the staging models, once per response.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from halfhour.functions.clock import as_utc_wall, utc_literal

# Publisher name and the file name of its response log.
LOGS = {"carbon_intensity": "ci_raw", "elexon": "elexon_raw", "neso": "neso_raw"}
# The NESO log has a single feed; it is labelled with this endpoint name.
NESO_ENDPOINT = "demand"

# Fixed schema of the landed raw store. Partition columns come last, as Spark reads them back.
STORE_SCHEMA = StructType(
    [
        StructField("raw_id", LongType()),
        StructField("ingested_at", TimestampNTZType()),
        StructField("payload", StringType()),
        StructField("landing_run", StringType()),
        StructField("source", StringType()),
        StructField("endpoint", StringType()),
        StructField("ingest_date", DateType()),
    ]
)
STORE_PARTITIONS = ["source", "endpoint", "ingest_date"]

# Parquet is read by the batch, of up to 4,096 rows of one row group, and responses reach several MB each. These options
# keep what a row group unpacks to near 100 MB: sizes are checked after every row, equal responses aren't folded into a
# dictionary, and Snappy packs at most 21 to 1. Statistics would keep whole responses in memory until a file is closed.
RESPONSE_FILES = {
    "compression": "snappy",
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.enable.dictionary#payload": "false",
    "parquet.column.statistics.enabled#payload": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def raw_frame(log: DataFrame, source: str) -> DataFrame:
    """A publisher log (``id, ingested_at, [endpoint,] payload``) in the common raw-frame shape."""
    endpoint = F.col("endpoint") if "endpoint" in log.columns else F.lit(NESO_ENDPOINT)
    return log.select(
        F.lit(source).alias("source"),
        endpoint.alias("endpoint"),
        F.col("id").cast("bigint").alias("raw_id"),
        as_utc_wall(log, "ingested_at").alias("ingested_at"),
        F.col("payload"),
    )


def read_log(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read one publisher's response log from Parquet as a raw frame."""
    return raw_frame(spark.read.parquet(path), source)


def read_logs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read several logs (``{source: path}``) into one raw frame."""
    frames = [read_log(spark, path, source) for source, path in paths.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_since(
    log: DataFrame,
    endpoint: str | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """One endpoint's responses landed at or after ``since``, unparsed (``raw_id, ingested_at, payload``).

    Both filters are applied to the stored columns before anything else, so Parquet skips row groups by
    their statistics (and a partitioned store prunes whole folders). ``since`` must be timezone-aware.
    """
    df = log
    if endpoint is not None:
        df = df.where(F.col("endpoint") == F.lit(endpoint))
    if since is not None:
        if since.tzinfo is None:
            raise ValueError("since must be timezone-aware")
        ts_type = df.schema["ingested_at"].dataType.simpleString()
        bound = utc_literal(since) if ts_type == "timestamp_ntz" else F.lit(since)
        df = df.where(F.col("ingested_at") >= bound)
    id_col = "raw_id" if "raw_id" in df.columns else "id"
    return df.select(
        F.col(id_col).alias("raw_id"),
        as_utc_wall(df, "ingested_at").alias("ingested_at"),
        F.col("payload"),
    )


def land_snapshots(raw: DataFrame, store: str, run_label: str | None = None) -> DataFrame:
    """Append a raw frame to the raw store, untouched, and return exactly the rows this run landed.

    The store is Parquet partitioned by ``source, endpoint, ingest_date`` (the UTC date of ``ingested_at``) so
    staging and incremental scans prune to the folders they need. Rows are only ever appended: a second run
    over the same input adds a second copy and never rewrites a landed file. Each run tags its rows with a
    label so that what it landed can be read back. The write is rebalanced on the partition columns so each
    folder gets a few large files, while adaptive execution splits a hot day across several tasks.
    """
    label = run_label or uuid.uuid4().hex
    out = raw.select(
        "raw_id",
        "ingested_at",
        "payload",
        F.lit(label).alias("landing_run"),
        "source",
        "endpoint",
        F.to_date("ingested_at").alias("ingest_date"),
    )
    (
        out.hint("rebalance", *STORE_PARTITIONS)
        .write.mode("append")
        .options(**RESPONSE_FILES)
        .partitionBy(*STORE_PARTITIONS)
        .parquet(store)
    )
    return read_store(raw.sparkSession, store).where(F.col("landing_run") == F.lit(label))


def read_store(
    spark: SparkSession,
    store: str,
    source: str | None = None,
    endpoint: str | None = None,
    since: dt.datetime | None = None,
) -> DataFrame:
    """Read the raw store with its fixed schema (no inference), pruned by source, endpoint and landing date."""
    df = spark.read.schema(STORE_SCHEMA).parquet(store)
    if source is not None:
        df = df.where(F.col("source") == F.lit(source))
    if endpoint is not None:
        df = df.where(F.col("endpoint") == F.lit(endpoint))
    if since is not None:
        utc = since.astimezone(dt.timezone.utc)
        df = df.where(F.col("ingest_date") >= F.lit(utc.date())).where(F.col("ingested_at") >= utc_literal(utc))
    return df.select("source", "endpoint", "raw_id", "ingested_at", "ingest_date", "payload", "landing_run")
