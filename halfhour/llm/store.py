"""Keeping intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from halfhour.session import fresh_dir

# Characters that separate words, as a regular expression class: space, \t, \n, \v, \f and \r.
SPACES = r"\x20\x09-\x0D"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under the shared work folder and returns it as read back.

    Later steps then start from files every executor can reach: a lost executor costs no recomputation of what
    led to the table, and joins know its size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like :func:`saved`, with the rows of one ``key`` in one bucket: grouping by it needs no shuffle.

    The table gets a name of its own in the session's catalogue; its files lie in the shared work folder.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.option("compression", "zstd").option("path", fresh_dir(spark, name))
    writer.bucketBy(buckets, key).saveAsTable(table)
    return spark.table(table)
