"""Filtering pages by address: listed rules first, a character language model for the rest.

Addresses that a rule decides are the examples. Two Markov models, one of the allowed and one of the blocked
examples, give each character its probability after the two before it, falling back smoothly on one and none. An
address is judged by the difference of its log-likelihoods per character, against the threshold that best parts
held-out examples.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfhour.llm.store import CAPITALS

# What the models tell apart. The first character marks the start, the last stands for all others.
SYMBOLS = "^abcdefghijklmnopqrstuvwxyz0./-_?"
SIZE = len(SYMBOLS)
# A context's own counts weigh against this many imagined ones from the next shorter context.
SMOOTHING = 4.0
# Threshold candidates lie this far apart, in natural log units per character.
STEP = 0.01


class Rule(NamedTuple):
    """``pattern`` is a host, its subdomains included, then ``/`` and the start of a path."""

    pattern: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path of an address; both empty for null or without ``://``."""
    parts = r"(?s)://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Pattern and verdict of the longest rule that fits, as a struct, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        name, _, start = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def symbol_codes(host: Column, path: Column) -> Column:
    """The address as numbers of :data:`SYMBOLS` after two start marks; capitals count as small, all digits as one."""
    plain = F.translate(F.concat(host, path), CAPITALS + "123456789", CAPITALS.lower() + "0" * 9)
    known = F.regexp_replace(plain, r"[^a-z0./\-_]", "?")
    return F.transform(F.split(F.concat(F.lit("^^"), known), ""), lambda c: F.position(c, F.lit(SYMBOLS)) - 1)


def log_ratios(examples: DataFrame) -> DataFrame:
    """One row with one array: for every three symbols, how much likelier the last is in allowed addresses.

    ``examples`` has ``codes`` and ``allowed`` (1 or 0). The table is complete (:data:`SIZE` cubed entries), so its
    size doesn't depend on the input.
    """
    code = lambda back: F.col("codes")[F.col("at") - back]
    counts = (
        examples.where(F.size("codes") > 2)
        .select("codes", "allowed", F.explode(F.sequence(F.lit(2), F.size("codes") - 1)).alias("at"))
        .groupBy(((code(2) * SIZE + code(1)) * SIZE + code(0)).cast("long").alias("id"))
        .agg(F.sum("allowed").alias("yes"), F.sum(1 - F.col("allowed")).alias("no"))
    )
    grid = examples.sparkSession.range(SIZE**3).join(counts, "id", "left").fillna(0, ["yes", "no"])
    grid = grid.selectExpr("id", "yes", "no", f"id div {SIZE} as before", f"id div {SIZE} % {SIZE} as last", f"id % {SIZE} as next")

    def likelihood(count: str) -> Column:
        total = lambda *keys: F.sum(count).over(Window.partitionBy(*keys))
        chance = (total("next") + 1.0) / (total() + float(SIZE))
        chance = (total("last", "next") + SMOOTHING * chance) / (total("last") + SMOOTHING)
        return (F.col(count) + SMOOTHING * chance) / (total("before") + SMOOTHING)

    ratios = grid.select(F.struct("id", F.log(likelihood("yes") / likelihood("no")).alias("ratio")).alias("entry"))
    return ratios.agg(F.transform(F.array_sort(F.collect_list("entry")), lambda e: e["ratio"]).alias("ratios"))


def evidence(codes: Column, ratios: Column) -> Column:
    """Mean log-likelihood difference per character; above 0 speaks for allowing. No characters: 0."""
    term = lambda at: ratios[((codes[at - 2] * SIZE + codes[at - 1]) * SIZE + codes[at]).cast("int")]
    added = F.aggregate(F.sequence(F.lit(2), F.size(codes) - 1), F.lit(0.0), lambda acc, at: acc + term(at))
    return F.when(F.size(codes) > 2, added / (F.size(codes) - 2)).otherwise(0.0)


def best_threshold(scored: DataFrame) -> DataFrame:
    """One value: the ``score`` that parts allowed from blocked examples with the fewest errors, classes weighed alike."""
    bins = scored.groupBy(F.floor(F.col("score") / STEP).alias("bin")).agg(
        F.sum("allowed").alias("yes"), F.sum(1 - F.col("allowed")).alias("no")
    )
    everything, below = Window.partitionBy(), Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    share = lambda count: F.coalesce(F.sum(count).over(below) / F.sum(count).over(everything), F.lit(0.0))
    return bins.select("bin", (share("no") - share("yes")).alias("gain")).agg(F.max_by("bin", F.struct("gain", -F.abs("bin"))) * STEP)


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every page; ``score`` is the models' evidence for allowing.

    ``rule`` is null where none fits; there the models decide. Null and broken addresses have no characters and
    score 0. Without examples of both kinds nothing can be learned and such pages are allowed. Other columns are
    ignored; repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    found = split.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "codes", symbol_codes(F.col("host"), F.col("path"))
    )
    examples = found.where("found is not null").select(
        "codes",
        (F.col("found.verdict") == "allow").cast("int").alias("allowed"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0).alias("held_out"),
    )
    # A fixed number of values, so they fit any query as a constant.
    learned = log_ratios(examples.where("not held_out")).first().ratios
    ratios = F.split(F.lit(",".join(map(repr, learned))), ",").cast("array<double>")
    scored = examples.where("held_out").select("allowed", evidence(F.col("codes"), ratios).alias("score"))
    threshold = best_threshold(scored).first()[0] or 0.0
    judged = found.withColumn("score", evidence(F.col("codes"), ratios))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    verdict = F.coalesce("found.verdict", by_model)
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
