"""Exact duplicates, found by Bloom filtering in two passes over the texts' hashes.

The first pass sets two bits per text in a filter of fixed size and keeps the bits that more than one text has
set. The second pass looks every text up: one whose bits are not both there is certainly unique and passes
straight through; only the others are shuffled by hash and grouped. False hits of the filter form groups of one,
so its size affects how much is shuffled, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhour.llm.store import SPACES, saved

# The filter has this many 64-bit words (2**21: 16 MB of bits), which bounds what is broadcast at any input size.
FILTER_WORDS = 1 << 21


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACES}]+", " ")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays of all whose normalised texts are equal.

    Returns ``doc_id, keep_id`` (the smallest ``doc_id`` of the equal texts), ``group_size, kept, text_sha256``.
    Null texts equal empty ones. Other columns of ``docs`` are ignored; an empty table gives an empty result. A
    repeated ``doc_id`` counts once per row.
    """
    hashes = saved(docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256")), "text-hashes")
    first_bit = F.expr("cast(shiftright(h, 21) & 63 as int)")
    # An odd step from 1 to 63 gives a second bit other than the first.
    second_bit = F.expr("cast((shiftright(h, 21) + 2 * (shiftright(h, 27) & 31) + 1) & 63 as int)")
    placed = hashes.withColumn("h", F.xxhash64("text_sha256")).select(
        "doc_id",
        "text_sha256",
        F.expr(f"h & {FILTER_WORDS - 1}L").alias("word"),
        F.array(first_bit, second_bit).alias("bits"),
    )
    repeated_bits = placed.select("word", F.explode("bits").alias("bit")).groupBy("word", "bit").count().where("count > 1")
    bloom = repeated_bits.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("repeated"))
    probed = placed.join(F.broadcast(bloom), "word", "left").select(
        "doc_id",
        "text_sha256",
        F.expr(
            "coalesce((shiftright(repeated, bits[0]) & shiftright(repeated, bits[1]) & 1L) = 1L, false)"
        ).alias("suspect"),
    )
    suspects = probed.where("suspect").drop("suspect")
    groups = saved(
        suspects.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "text-groups",
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    unique = probed.where("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    grouped = suspects.join(groups, "text_sha256")
    return unique.unionByName(grouped).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(columns)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. Rows without a ``doc_id`` stay too."""
    return docs.join(mark_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")
