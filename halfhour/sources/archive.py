"""An archive of the response logs that holds each distinct payload once.

Feeds are stored again and again without a change, so most payloads are copies. The archive keeps ``payloads`` (one
row for each distinct payload of an endpoint) and ``responses`` (one row for each stored response, with its payload's
checksum). Together they give back every log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSES = "source string, endpoint string, raw_id long, ingested_at timestamp_ntz, payload_sha256 string, bytes long"
PAYLOADS = "payload_sha256 string, payload string, source string, endpoint string"
PAYLOAD_KEY = ["source", "endpoint", "payload_sha256"]


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A part of the archive; appending nothing creates its folder."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived response with the checksum and size of its payload."""
    return spark.read.schema(RESPONSES).parquet(f"{folder}/responses")


def archive(raw: DataFrame, folder: str) -> DataFrame:
    """Adds the responses of ``raw`` that the archive doesn't have yet, and returns all its :func:`responses`.

    Payloads aren't shuffled: checksums decide which response brings each new payload, and only those are read again.
    Payloads are written before the responses that need them. A run that broke off is simply repeated.
    """
    spark = raw.sparkSession
    known, held = _stored(spark, f"{folder}/responses", RESPONSES), _stored(spark, f"{folder}/payloads", PAYLOADS)
    listed = raw.join(known.select("source", "raw_id"), ["source", "raw_id"], "left_anti").select(
        "source", "endpoint", "raw_id", "ingested_at", F.sha2("payload", 256).alias("payload_sha256"), F.octet_length("payload").cast("long").alias("bytes")
    )
    bringing = listed.where("payload_sha256 is not null").groupBy(*PAYLOAD_KEY).agg(F.min("raw_id").alias("raw_id"))
    bringing = bringing.join(held.select(*PAYLOAD_KEY), PAYLOAD_KEY, "left_anti")
    new = raw.select("source", "raw_id", "payload").join(bringing, ["source", "raw_id"]).select("payload_sha256", "payload", "source", "endpoint")
    new.write.mode("append").parquet(f"{folder}/payloads")
    listed.write.mode("append").parquet(f"{folder}/responses")
    return responses(spark, folder)


def restore(spark: SparkSession, folder: str) -> DataFrame:
    """The archived logs as a raw frame, row for row."""
    payloads = spark.read.schema(PAYLOADS).parquet(f"{folder}/payloads")
    return responses(spark, folder).join(payloads, PAYLOAD_KEY, "left").select("source", "endpoint", "raw_id", "ingested_at", "payload")


def check(raw: DataFrame, folder: str) -> None:
    """Raises an error unless the archive gives back exactly ``raw``. Compares checksums of the payloads as restored."""

    def rows(frame: DataFrame) -> DataFrame:
        return frame.select("source", "endpoint", "raw_id", "ingested_at", F.sha2("payload", 256).alias("payload_sha256"))

    counted = rows(raw).withColumn("n", F.lit(1)).union(rows(restore(raw.sparkSession, folder)).withColumn("n", F.lit(-1)))
    different = counted.groupBy(*counted.columns[:-1]).agg(F.sum("n").alias("n")).where("n != 0").count()
    if different:
        raise RuntimeError(f"the archive differs from the logs in {different} responses")


def payload_summary(responses: DataFrame) -> DataFrame:
    """Per distinct payload, its size, how often it was stored, and when first and last."""
    return responses.groupBy(*PAYLOAD_KEY).agg(
        F.first("bytes").alias("bytes"), F.count("*").alias("responses"), F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at")
    )
