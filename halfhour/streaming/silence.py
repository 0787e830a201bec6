"""Noticing endpoints that stop delivering.

What is kept of each endpoint is when it delivered: runs of responses without a pause longer than its limit. Runs can be
merged in any order, so late and repeated responses, restarts and any division into batches end in the same runs.
The pauses between runs are past silences, and an endpoint whose last run ended too long ago is silent now.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfhour.functions.clock import epoch_micros, hour_bucket
from halfhour.operators.intervals import merged_runs
from halfhour.plans.maintained import read_table_or_none
from halfhour.streaming.pipelines import raw_stream, run_to_end

log = logging.getLogger(__name__)

# Three fetch intervals: the demand feed is polled twice a day, everything else every half-hour.
LIMIT_HOURS = {"neso": 36.0}
DEFAULT_LIMIT_HOURS = 1.5
KEYS = ["source", "endpoint"]
RUNS = "source string, endpoint string, first_at timestamp_ntz, last_at timestamp_ntz"


def _limit() -> Column:
    limit = F.lit(DEFAULT_LIMIT_HOURS)
    for source, hours in LIMIT_HOURS.items():
        limit = F.when(F.col("source") == source, F.lit(hours)).otherwise(limit)
    return (limit * 3_600_000_000).cast("long")


def delivery_runs(raw: DataFrame) -> DataFrame:
    """``source, endpoint, first_at, last_at`` of each run of responses; responses of one hour always belong together."""
    hourly = raw.where("ingested_at is not null").groupBy(*KEYS, hour_bucket(F.col("ingested_at")).alias("hour"))
    return merge(hourly.agg(F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")).drop("hour"))


def merge(runs: DataFrame) -> DataFrame:
    return merged_runs(runs, KEYS, "first_at", "last_at", _limit())


def silences(runs: DataFrame) -> DataFrame:
    """Every silence longer than its endpoint's limit: ``resumed_at`` is NULL for those that last until now.

    "Now" is when any endpoint delivered last. Exactly the limit is no silence.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("first_at")
    # There are as many runs as silences, so one task can look at all of them.
    after = runs.withColumn("resumed_at", F.lead("first_at").over(in_order)).withColumn("now", F.max("last_at").over(Window.partitionBy()))
    hours = (epoch_micros(F.coalesce("resumed_at", "now")) - epoch_micros(F.col("last_at"))) / F.lit(3_600_000_000.0)
    silent = after.withColumn("silent_hours", hours).where(F.col("silent_hours") * 3_600_000_000 > _limit())
    return silent.select(*KEYS, F.col("last_at").alias("silent_from"), "resumed_at", "silent_hours")


def stream_silences(spark: SparkSession, landings: dict[str, str], folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Takes in the responses landed since the last call, and returns all :func:`silences`; those that last go to the log.

    Each publisher's runs are written anew for every micro-batch, from the batch before, so repeating one changes nothing.
    """
    queries = []
    for source, landing in landings.items():

        def each(batch: DataFrame, batch_id: int, source: str = source) -> None:
            before = read_table_or_none(spark, f"{folder}/runs/{source}/{batch_id - 1}")
            runs = delivery_runs(batch)
            merged = runs if before is None else merge(runs.unionByName(before))
            merged.coalesce(1).write.mode("overwrite").parquet(f"{folder}/runs/{source}/{batch_id}")
            spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("append").parquet(f"{folder}/batches/{source}")

        stream = raw_stream(spark, landing, source, max_files_per_trigger).writeStream.foreachBatch(each)
        queries.append(stream.option("checkpointLocation", f"{folder}/checkpoints/{source}").trigger(availableNow=True).start())
    for query in queries:
        run_to_end(query)
    runs = spark.createDataFrame([], RUNS)
    for source in landings:
        batches = read_table_or_none(spark, f"{folder}/batches/{source}")
        if batches is not None:
            last = batches.agg(F.max("batch")).first()[0]
            runs = runs.union(spark.read.schema(RUNS).parquet(f"{folder}/runs/{source}/{last}"))
    found = silences(runs)
    # One row for each endpoint, at most.
    for alert in found.where("resumed_at is null").collect():
        log.warning("%s %s has been silent for %.1f hours, since %s", alert.source, alert.endpoint, alert.silent_hours, alert.silent_from)
    return found
