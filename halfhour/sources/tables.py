"""Locating the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``: the three response logs
(``ci_raw``, ``elexon_raw``, ``neso_raw``), the poller's run log ``probe_log``, and the request-planning tables
``endpoint_catalogue``, ``endpoint_addresses``, ``backfill_spans`` and ``refresh_runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfhour.sources.raw import LOGS, read_log, read_logs


class StagedFolder(str):
    """A data folder whose staging tables have been stored: jobs read them instead of parsing the logs.

    It is the folder's path as a string, so it goes wherever a data folder does. ``staging`` is where
    :func:`halfhour.plans.publish.publish_staging` stored the tables. They are as new as that run.
    """

    staging: str

    def __new__(cls, path: str, staging: str) -> StagedFolder:
        folder = super().__new__(cls, path)
        folder.staging = staging
        return folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_log(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """One publisher's response log as a raw frame."""
    return read_log(spark, table_path(folder, LOGS[source]), source)


def all_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The three response logs as one raw frame."""
    return read_logs(spark, {source: table_path(folder, table) for source, table in LOGS.items()})
