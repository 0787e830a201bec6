"""Mixing sources to target weights.

Every source gets a budget of words from its weight. Its documents are put in the random order of a seeded hash,
their sizes are summed up along that order, and the order is cut exactly where the budget ends: whole documents
before the cut, a part of the one on it. A budget above the source's size repeats the source in whole epochs first.

The running sums are made in two steps, so no source has to fit one task: hash ranges of about
``ROWS_PER_RANGE`` documents are summed, and each document then adds up only its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.llm.store import SPACES, saved

ROWS_PER_RANGE = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Each source's budget: ``source, source_no, source_rows, source_size, target``.

    Sources in code point order, null last, take the weights in turn and share ``share`` times all words by them.
    No source gets more than ``epochs`` times its size; what it can't take goes to the others by weight. So a
    source gets ``min(epochs * size, level * weight)``, with one level for all. Sources are few, so windows over
    all of them are cheap.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("source_rows"), F.sum("size").alias("source_size"))
    numbered = totals.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    weighed = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(epochs))
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fullness.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward),
    )
    # The first source that the level left for it and the rest doesn't fill sets the level of all.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(by_fullness.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.coalesce(F.least("most", level * F.col("weight")), F.col("most"))
    return levels.select("source", "source_no", "source_rows", "source_size", target.alias("target"))


def _position(seed: int) -> Column:
    """A row's place in its source's random order. Rows without an id, or with a shared one, scatter by their texts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns ``doc_id, source, size, source_size, target, taken, position``: words of the text, of its source, the
    source's budget, the words taken, repeats counted, and the row's place in the source's random order. Null and blank
    texts have no words and are never taken; null is a source like any other. Only rows alike in source, id and text tie,
    so reruns agree. Other columns are ignored.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACES}]+")).cast("long")
    sizes = saved(docs.select("doc_id", "source", words.alias("size"), _position(seed).alias("position")), "document-sizes")
    targets = saved(source_targets(sizes, weights, share, epochs), "source-targets")

    ranges = F.ceil(F.col("source_rows") / ROWS_PER_RANGE)
    placed = (
        sizes.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("d.*", "source_no", "source_size", "target", F.floor(F.col("position") / 2.0**63 * ranges).alias("range"))
    )
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("source_no", "range")
        .agg(F.sum("size").alias("range_size"))
        .select("source_no", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    )
    within = Window.partitionBy("source_no", "range").orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.join(starts, ["source_no", "range"]).withColumn(
        "start", F.col("range_start") + F.sum("size").over(within) - F.col("size")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("start")))
    taken = (whole * F.col("size") + part).cast("long").alias("taken")
    return summed.select("doc_id", "source", "size", "source_size", "target", taken, "position")


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """The mixture itself: documents as often as it takes them, with the columns of ``docs``.

    A document at its source's cut is shortened there, after a whole word. Rows alike in source, id and text are taken
    alike; all others, those without a ``doc_id`` included, by themselves. Takes the settings of :func:`mix`.
    """
    row = ["doc_id", "source", "position"]
    shares = mix(docs, seed=seed, **settings).where("taken > 0").groupBy(row).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    pieces = F.split("record.text", f"(?<=[^{SPACES}])(?=[{SPACES}])")
    text = F.when(left >= F.col("size"), F.col("record.text")).otherwise(F.array_join(F.slice(pieces, 1, left.cast("int")), ""))
    records = docs.select("doc_id", "source", _position(seed).alias("position"), F.struct("*").alias("record"))
    same_row = [records[name].eqNullSafe(shares[name]) for name in row]
    repeated = records.join(shares, same_row).select("record", "size", "taken", F.explode(copies).alias("copy"))
    return repeated.select(F.col("record").withField("text", text).alias("record")).select("record.*")
