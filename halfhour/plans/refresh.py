"""Keeping the stored star fact up to date without rebuilding it.

A run takes the responses that no earlier run has used, merges them into the latest-value tables, and rewrites the
fact's dates that they touch. Which responses were used is remembered one by one, not by a high-water mark: a backfill may land
long after newer responses, and must still count.

Everything lies in one folder:

* ``fact``: the star fact, by settlement date;
* ``state/<table>``: newest known rows of each input, by settlement date;
* ``used/run=N``: the responses of each run, written before it uses them;
* ``merged``: each run's merged rows, from which it rewrites the state;
* ``listed`` and ``finished``: the runs that got so far.

A run that broke off is finished by the next one, with the responses it had listed. Merging keeps the newest row
whatever the order, so doing a part of it again changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.plans import marts, publish, revisions, staging
from halfhour.plans.maintained import LATEST_TABLES, merge_batch, read_table_or_none, spread

# What the fact is made of, in the order of marts.half_hour_fact.
INPUTS = ["latest_national_intensity", "latest_imbalance", "market_price", "latest_demand_outturn", "settled_demand", "generation_mix"]
# From stored newest rows to what the fact takes, where that isn't the same.
MEASURES = {"market_price": revisions.market_price, "settled_demand": revisions.settled_demand, "generation_mix": revisions.generation_share}


def _reached(spark: SparkSession, path: str) -> int:
    """The last run recorded under ``path``, -1 if there is none."""
    runs = read_table_or_none(spark, path)
    last = runs.agg(F.max("run")).first()[0] if runs is not None else None
    return -1 if last is None else last


def _record(spark: SparkSession, path: str, run: int) -> None:
    spark.range(1).select(F.lit(run).cast("long").alias("run")).write.mode("append").parquet(path)


def unused(raw: DataFrame, used: DataFrame | None) -> DataFrame:
    """``source, endpoint, raw_id`` of the responses to parse; reads no payload."""
    endpoints = {staging.MODEL_ENDPOINTS[LATEST_TABLES[name].model] for name in INPUTS}
    feeds = reduce(lambda a, b: a | b, [(F.col("source") == s) & (F.col("endpoint") == e) for s, e in sorted(endpoints)])
    ids = raw.where(feeds).select("source", "endpoint", "raw_id")
    return ids if used is None else ids.join(used, ["source", "raw_id"], "left_anti")


def only(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """The rows of ``raw`` listed in ``responses``.

    Ids grow as responses land, so the least and greatest listed id of each source let the scan skip what landed
    before: Parquet keeps both for every row group.
    """
    ends = responses.groupBy("source").agg(F.min("raw_id").alias("first"), F.max("raw_id").alias("last")).collect()
    ranges = [(F.col("source") == r.source) & F.col("raw_id").between(r.first, r.last) for r in ends]
    return raw.where(reduce(lambda a, b: a | b, ranges, F.lit(False))).join(responses, ["source", "raw_id"], "left_semi")


def fact_of_dates(spark: SparkSession, folder: str, dates: list | None) -> DataFrame:
    """The fact's rows of ``dates`` (all, if None) from the stored newest rows; other dates' folders aren't read."""

    def some(table: DataFrame) -> DataFrame:
        return table if dates is None else table.where(F.col("settlement_date").isin(dates))

    def measures(name: str) -> DataFrame:
        spec = LATEST_TABLES[name]
        like = spec.resolve(publish.no_rows(spark, spec.model)).select(*spec.columns)
        return MEASURES.get(name, lambda rows: rows)(some(publish.read_stored(spark, f"{folder}/state/{name}", like)))

    return marts.half_hour_fact(some(staging.half_hour_spine(spark)), *map(measures, INPUTS))


def refresh_half_hour_fact(spark: SparkSession, raw: DataFrame, folder: str) -> DataFrame:
    """Brings the fact under ``folder`` up to date with the responses in ``raw``, and returns it.

    The first run creates it. A response that is stored twice counts twice and changes nothing by that; payloads that
    don't parse give no rows. ``raw`` holds every response so far or only new ones. Only one run may work on a folder at a time.
    """
    run = _reached(spark, f"{folder}/finished") + 1
    listed = f"{folder}/used/run={run}"
    resumed = _reached(spark, f"{folder}/listed") == run
    if not resumed:
        used = read_table_or_none(spark, f"{folder}/used")
        earlier = None if used is None else used.where(F.col("run") < run).select("source", "raw_id")
        unused(raw, earlier).write.mode("overwrite").parquet(listed)
    responses = spark.read.schema("source string, endpoint string, raw_id long").parquet(listed)
    stored = run > 0
    if responses.isEmpty() and stored:
        return read_fact(spark, folder)
    if not resumed:
        _record(spark, f"{folder}/listed", run)

    new = only(raw, responses)
    feeds = {(row.source, row.endpoint) for row in responses.select("source", "endpoint").distinct().collect()}
    touched = [name for name in INPUTS if staging.MODEL_ENDPOINTS[LATEST_TABLES[name].model] in feeds]

    def merge(name: str) -> None:
        spec, state = replace(LATEST_TABLES[name], publish=None), f"{folder}/state/{name}"
        merge_batch(spark, staging.stage(spec.model, new), spec, state, state, f"{folder}/merged/{name}", run)

    # The tables don't depend on each other, and small merges leave most of a cluster idle.
    with ThreadPoolExecutor(max_workers=len(INPUTS)) as pool:
        list(pool.map(merge, touched))

    dates = None
    if stored:
        merged = [spark.read.parquet(f"{folder}/merged/{name}/batch={run}").select("settlement_date") for name in touched]
        dates = [row.settlement_date for row in reduce(DataFrame.union, merged).distinct().collect()]
    fact = spread(fact_of_dates(spark, folder, dates), "settlement_date")
    fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("settlement_date").parquet(f"{folder}/fact")
    _record(spark, f"{folder}/finished", run)
    return read_fact(spark, folder)


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/fact").select(*marts.FACT_COLUMNS)
