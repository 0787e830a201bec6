"""Structured Streaming versions of staging, latest-value resolution and payload validation.

Responses land as Parquet files in a landing folder (one folder per publisher log, the log's own columns).
Each pipeline reads that folder as a stream and runs with ``trigger(availableNow=True)``: every start
processes whatever landed since the last one and stops, so a scheduler can run it after each poll. Progress
lives in a checkpoint folder; restarting from the same checkpoint resumes where the last run stopped.

* Staging appends to Parquet file sinks, partitioned by settlement date. The file sink commits each
  micro-batch through its metadata log, so a replayed batch is never written twice.
* Latest-value tables keep their state in the table itself, with no watermark: a revision or backfill may be
  months late and must still win when it is newer. Each micro-batch resolves its own rows, reads back only
  the settlement dates it touches (partition pruning on the stored table), resolves again and overwrites just
  those dates. Resolution is a max over rows, so replaying a batch after a failure gives the same table.
  The merged rows are first written to a per-batch scratch folder, and the table is overwritten from there,
  never from a plan that still reads the partitions being replaced.
* Validation stores each response once, by its label, under per-batch folders that are overwritten on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from halfhour.plans import publish, staging
from halfhour.plans.maintained import LATEST_TABLES, merge_batch
from halfhour.sources.raw import raw_frame

_LOG_FIELDS = [
    StructField("id", LongType()),
    StructField("ingested_at", TimestampType()),
    StructField("endpoint", StringType()),
    StructField("payload", StringType()),
]


def log_schema(source: str) -> StructType:
    """Schema of a publisher log's files; the NESO log has no endpoint column."""
    fields = [f for f in _LOG_FIELDS if not (source == "neso" and f.name == "endpoint")]
    return StructType(fields)


def raw_stream(spark: SparkSession, landing: str, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A publisher's landing folder as a streaming raw frame (fixed schema, no inference)."""
    reader = spark.readStream.schema(log_schema(source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return raw_frame(reader.parquet(landing), source)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_staging(
    spark: SparkSession, landing: str, source: str, out: str, checkpoints: str, max_files_per_trigger: int | None = None
) -> dict[str, str]:
    """Stages newly landed responses of one publisher into its staging tables (append, by settlement date).

    One file-sink query per model, each with its own checkpoint, all using the batch staging functions
    unchanged. Returns the table path of each model.
    """
    paths = {}
    queries = []
    for model, (src, _) in staging.MODEL_ENDPOINTS.items():
        if src != source:
            continue
        rows = staging.STAGING[model](raw_stream(spark, landing, source, max_files_per_trigger))
        path = f"{out}/{model}"
        q = (
            rows.writeStream.format("parquet")
            .partitionBy("settlement_date")
            .option("checkpointLocation", f"{checkpoints}/{model}")
            .trigger(availableNow=True)
            .start(path)
        )
        queries.append(q)
        paths[model] = path
    for q in queries:
        run_to_end(q)
    return paths


def stream_latest(
    spark: SparkSession,
    landing: str,
    source: str,
    table: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Keeps latest-value table ``table`` current from a publisher's landing folder; returns the table path.

    State, published table, scratch and checkpoint live under ``folder``. When the table publishes its state
    unchanged the two are the same files.
    """
    spec = LATEST_TABLES[table]
    state_path = f"{folder}/state"
    out_path = f"{folder}/table" if spec.publish is not None else state_path
    staged = staging.STAGING[spec.model](raw_stream(spark, landing, source, max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, spec, state_path, out_path, f"{folder}/scratch", batch_id)

    q = (
        staged.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return out_path


def read_latest(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Latest-value table ``table`` as :func:`stream_latest` keeps it under ``path``; empty if nothing has arrived yet."""
    spec = LATEST_TABLES[table]
    state = spec.resolve(publish.no_rows(spark, spec.model)).select(*spec.columns)
    return publish.read_stored(spark, path, spec.publish(state) if spec.publish is not None else state)


def stream_validate(spark: SparkSession, landings: dict[str, str], path: str, checkpoints: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Labels every response as it lands and stores it once, by label, in one table; returns the table.

    The table has the layout of :func:`halfhour.plans.publish.write_validation`, within a folder for each micro-batch:
    ``ok`` responses are what staging reads, the others are the quarantine. A batch that is replayed overwrites its own
    folder, so every response is labelled exactly once.
    """
    queries = []
    for source, landing in landings.items():

        def each(batch: DataFrame, batch_id: int, source: str = source) -> None:
            labelled = publish.label_payloads(batch).select(*publish.VALIDATION_COLUMNS, "payload", F.lit(f"{source}-{batch_id}").alias("batch"))
            writer = labelled.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("batch", "status", "source", "endpoint").parquet(path)

        q = (
            raw_stream(spark, landing, source, max_files_per_trigger)
            .writeStream.foreachBatch(each)
            .option("checkpointLocation", f"{checkpoints}/{source}")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        run_to_end(q)
    nothing = spark.createDataFrame([], "source string, endpoint string, raw_id bigint, ingested_at timestamp_ntz, payload string")
    return publish.read_stored(spark, path, publish.label_payloads(nothing).select(*publish.VALIDATION_COLUMNS, "payload"))
