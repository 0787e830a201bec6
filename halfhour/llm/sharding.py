"""Shuffling a corpus into shards, in two passes.

The first pass scatters whole records by a seeded hash into buckets small enough for a task's memory. The second
shuffles each bucket (Fisher-Yates) and writes it. Buckets laid end to end are one random order of the corpus. It is
dealt into a few lanes, which are laid end to end in turn and cut into shards whose row counts differ by one at most.
Copies of a document fall into one bucket, and the lanes take them to different shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

# Text of one bucket, which a task of the second pass holds at a time, and how many buckets it takes in turn at most.
BUCKET_BYTES, TASK_BUCKETS = 32 << 20, 16
LANES = 16


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one bucket at a time, from batches sorted by bucket."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)], cuts[1:]):
            if held and end > start and held[0]["bucket"][0].as_py() != buckets[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _shuffler(shards: int, rows: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shuffled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_bucket(batches):
            # One row holds no record but the number of rows in earlier buckets.
            starts = table["start"].to_numpy()
            (first,) = np.flatnonzero(~np.isnan(starts))
            # Rows arrive in any order; starting from the hash order makes a repeated task give the same result.
            order = np.argsort(table["position"].to_numpy(), kind="stable")
            members = order[order != first]
            np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(members)
            at = int(starts[first]) + np.arange(len(members))
            lane = at % LANES
            at = lane * (rows // LANES) + np.minimum(lane, rows % LANES) + at // LANES
            shard = at * shards // rows
            slot = at - -(-shard * rows // shards)
            for start in range(0, len(members), 2000):
                run = slice(start, start + 2000)
                yield from pa.table(
                    {
                        "record": table["record"].take(pa.array(members[run])),
                        "slot": pa.array(slot[run], pa.int64()),
                        "shard": pa.array(shard[run], pa.int32()),
                    }
                ).to_batches()

    return shuffled


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 11, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes the documents under ``path``, a new folder, as Parquet with one folder per shard, and returns them as read back.

    Adds ``slot``, the place within the shard, from 0 without gaps, and ``shard``, from 0; columns of these names
    in ``docs`` are replaced. Nulls and empty texts are records like any other, repeated rows stay repeated, and an
    empty table gives an empty one. Rows are placed by ``doc_id`` and ``text``, so those without an id scatter too.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    buckets = total.bytes // bucket_bytes + 1
    position = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed = docs.select(F.struct("*").alias("record"), position.alias("position"), F.pmod(position, F.lit(buckets)).alias("bucket"))
    # One row per bucket, that is per bucket_bytes of text; it travels to its bucket like a record.
    starts = keyed.groupBy("bucket").count().selectExpr("bucket", "double(sum(count) over (order by bucket) - count) as start")
    headed = keyed.withColumn("start", F.lit(None).cast("double")).unionByName(starts, allowMissingColumns=True)
    # Small corpora use all of the cluster's tasks, large ones a task for every few buckets.
    tasks = min(buckets, max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-buckets // TASK_BUCKETS)))
    scattered = headed.repartitionById(tasks, F.floor(F.col("bucket") * tasks / buckets).cast("int")).sortWithinPartitions("bucket")
    schema = StructType([StructField("record", keyed.schema["record"].dataType), StructField("slot", LongType()), StructField("shard", IntegerType())])
    shuffled = scattered.mapInArrow(_shuffler(shards, total.rows, seed), schema).select("record.*", "slot", "shard")
    shuffled.write.partitionBy("shard").parquet(path)
    return spark.read.schema(shuffled.schema).parquet(path)
