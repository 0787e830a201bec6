"""Formatting conversations for training, in windows of a token budget.

A conversation too long for one training example is cut between turns. Running totals of the turns' tokens decide
where: they divide the conversation into cells of half the room that its system turn leaves, and a window takes the
turns that start in one cell. In front of them it repeats the system turn and as much of the turns before as fits
the rest, up to a limit. Every assistant turn is a target once: where a turn is repeated, the loss leaves it out.

Texts can't be mistaken for the template's marks. A mark inside a text gets a backslash after its first character,
and one with backslashes there gets one more, so :func:`plain` restores every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from halfhour.llm.store import saved

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# What follows the first character of a mark: this template's (all start with "<|") and those of other common ones.
REST_OF_MARK = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
# Counted for each turn: its three marks and its role.
TOKENS_OF_MARKS = 4
# Turns that a task sorts and adds up, about.
TURNS_PER_TASK = 50_000


def safe(text: Column) -> Column:
    """``text`` without any mark in it."""
    return F.regexp_replace(text, rf"([<\[])(\\*){REST_OF_MARK}", r"$1\\$2")


def plain(text: Column) -> Column:
    """The text that :func:`safe` got."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){REST_OF_MARK}", "$1$2")


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


def _numbered(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to sorted turns their tokens and, counted within the task, their place and the tokens before them."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, place, before = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.array([len(_tokenizer(path).encode(text, add_special_tokens=False)) for text in batch["text"].to_pylist()]) + TOKENS_OF_MARKS
            conversation = batch["conv_id"].dictionary_encode("encode").indices.to_numpy()
            first = np.flatnonzero(np.r_[True, conversation[1:] != conversation[:-1]])
            run = np.searchsorted(first, np.arange(len(tokens)), "right") - 1
            sums = np.cumsum(tokens) - tokens
            places, befores = np.arange(len(tokens)) - first[run], sums - sums[first][run]
            if last is not None and last == batch["conv_id"][0]:
                places[run == 0] += place
                befores[run == 0] += before
            last, place, before = batch["conv_id"][-1], places[-1] + 1, befores[-1] + tokens[-1]
            yield pa.record_batch(
                [*(batch[name] for name in ("conv_id", "role", "text")), *map(pa.array, (tokens, places, befores)), pa.repeat(pa.scalar(part, pa.int32()), len(tokens))],
                ["conv_id", "role", "text", "tokens", "place", "before", "part"],
            )

    return number


def _running_totals(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Each turn with its ``place`` in its conversation, from 0, the tokens ``before`` it, and the conversation's ``system`` turn.

    Turns are sorted over all tasks. Each task adds up its own, and a conversation's totals go on from one task's part
    to the next, so a conversation may be of any length. A system turn only counts if it comes first. Its own tokens aren't
    in ``before``: every window has to hold it anyway.
    """
    order = ["conv_id", "turn", "role", "text"]
    in_order = turns.repartitionByRange(turns.count() // TURNS_PER_TASK + 1, *order).sortWithinPartitions(*order)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, role string, text string, tokens long, place long, before long, part int"
    placed = saved(in_order.select(*order).mapInArrow(_numbered(tokenizer), schema), "turns")

    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.when(F.col("place") == 0, F.struct("role", "text", "tokens"))
    parts = placed.groupBy("conv_id", "part").agg(F.count("*").alias("turns"), F.sum("tokens").alias("sum"), F.max(first).alias("first"))
    opening = F.first("first").over(whole)
    totals = parts.select(
        F.struct("conv_id").alias("conversation"),  # a null in a struct joins with its like
        "part",
        F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("places_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("tokens_before"),
        F.sum("sum").over(whole).alias("all_tokens"),
        F.when(opening["role"] == "system", opening).alias("system"),
    )
    fixed = F.coalesce("system.tokens", F.lit(0))
    return (
        placed.withColumn("conversation", F.struct("conv_id"))
        .join(totals, ["conversation", "part"])
        .withColumn("place", F.col("place") + F.col("places_before"))
        .withColumn("is_system", (F.col("place") == 0) & F.col("system").isNotNull())
        .withColumn("before", F.when(F.col("is_system"), F.lit(0)).otherwise(F.col("before") + F.col("tokens_before") - fixed))
        .withColumn("tokens", F.when(F.col("is_system"), F.lit(0)).otherwise(F.col("tokens")))
        .withColumn("all_tokens", F.col("all_tokens") - fixed)
        .drop("conv_id", "part", "places_before", "tokens_before")
    )


def _spans(placed: DataFrame) -> DataFrame:
    """The windows: ``first`` to ``last`` place of their new turns, the tokens ``ahead`` of these, and ``fresh``, theirs."""
    turn = F.struct("place", "before", "tokens")
    cells = placed.groupBy("conversation", "cell").agg(
        F.min(turn).alias("first"), F.max(turn).alias("last"), F.first("room").alias("room"), F.first("system").alias("system")
    )
    ahead, end = F.col("first.before"), F.col("last.before") + F.col("last.tokens")

    def span(first: Column, last: Column, ahead: Column, end: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), ahead.alias("ahead"), (end - ahead).alias("fresh"))

    # Only a cell's last turn can reach out of it. Where that takes more than the room, the turn gets a window of its own.
    whole = span(F.col("first.place"), F.col("last.place"), ahead, end)
    others = span(F.col("first.place"), F.col("last.place") - 1, ahead, F.col("last.before"))
    alone = span(F.col("last.place"), F.col("last.place"), F.col("last.before"), end)
    too_long = (end - ahead > F.col("room")) & (F.col("last.before") > ahead)
    return cells.select("conversation", "cell", "room", "system", F.inline(F.when(too_long, F.array(others, alone)).otherwise(F.array(whole))))


def windows(turns: DataFrame, budget: int = 4096, history: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Training examples from ``turns`` (``conv_id, turn, role, text``), which may come in any order.

    Returns ``conv_id``, ``window`` (the place of its first new turn, so it grows along the conversation), ``formatted``,
    ``repeated`` (how many turns at its start an earlier window has already), ``loss`` (``start``, from 0, and ``length`` of
    each target in ``formatted``, in code points) and ``tokens``. Every turn is new in exactly one window. A window is
    over ``budget`` only where a single turn and the system turn are. ``tokenizer`` is a file for the ``tokenizers`` library
    that executors can read, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.

    A null role or text counts as empty. Turns of one number are ordered by role and text, null numbers come first, and
    repeated rows are turns of their own. Rows without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    filled = turns.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    room = F.greatest(F.lit(budget) - F.coalesce("system.tokens", F.lit(0)), F.lit(2))
    width = F.when(F.col("all_tokens") <= F.col("room"), F.col("room") + 1).otherwise(F.floor(F.col("room") / 2))
    placed = _running_totals(filled, tokenizer).withColumn("room", room).withColumn("width", width)
    placed = placed.withColumn("cell", F.floor(F.col("before") / F.col("width")))
    spans = _spans(placed)

    head = F.concat(F.lit(START), safe(F.col("role")), F.lit(MIDDLE))
    piece = F.concat(head, safe(F.col("text")), F.lit(END))
    limit = F.least(F.lit(history), F.col("width"))
    # A turn that starts near its cell's end may be history in the next one.
    near_end = ((F.col("cell") + 1) * F.col("width") - F.col("before") <= limit) & ~F.col("is_system")
    cells = F.when(near_end, F.array("cell", F.col("cell") + 1)).otherwise(F.array("cell"))
    offered = placed.select(
        "conversation",
        F.explode(cells).alias("cell"),
        "place",
        "before",
        "is_system",
        limit.alias("limit"),
        F.struct("place", piece.alias("piece"), F.char_length(head).alias("head"), F.char_length(safe(F.col("text"))).alias("body"), (F.col("role") == "assistant").alias("target")).alias("shown"),
    )
    is_new = F.col("place").between(F.col("first"), F.col("last"))
    is_history = (F.col("place") < F.col("first")) & ~F.col("is_system")
    is_history &= F.col("ahead") - F.col("before") <= F.least("limit", F.col("room") - F.col("fresh"))
    shown = offered.join(spans, ["conversation", "cell"]).where(is_new | is_history)

    system = F.first("system")
    grouped = shown.groupBy("conversation", F.col("first").alias("window")).agg(
        F.array_sort(F.collect_list("shown")).alias("shown"),
        F.count_if(~is_new).alias("history"),
        (F.max("fresh") + F.max(F.when(~is_new, F.col("ahead") - F.col("before")).otherwise(0)) + F.coalesce(system["tokens"], F.lit(0))).alias("tokens"),
        F.when(F.col("first") > 0, F.concat(F.lit(START + "system" + MIDDLE), safe(system["text"]), F.lit(END))).alias("again"),
    )
    opening = F.coalesce("again", F.lit(""))

    def mask(done: Column, turn: Column) -> Column:
        target = turn["target"] & (turn["place"] >= F.col("window"))
        span = F.struct((done["at"] + turn["head"]).alias("start"), turn["body"].alias("length"))
        spans = F.when(target, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct((done["at"] + F.char_length(turn["piece"])).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.char_length(opening).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return grouped.select(
        "conversation.conv_id",
        "window",
        F.concat(opening, F.array_join(F.transform("shown", lambda turn: turn["piece"]), "")).alias("formatted"),
        (F.col("history") + F.col("again").isNotNull().cast("int")).cast("int").alias("repeated"),
        F.aggregate("shown", nothing, mask)["spans"].alias("loss"),
        "tokens",
    )


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The new turns of a window, as an array of ``role`` and ``text``, exactly as they were before formatting."""
    pieces = F.split(formatted, re.escape(END))
    new = F.slice(pieces, repeated + 1, F.size(pieces) - 1 - repeated)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, MIDDLE, 1)
        text = F.substring(piece, F.char_length(role) + len(MIDDLE) + 1, F.char_length(piece))
        return F.struct(plain(F.substring(role, len(START) + 1, F.char_length(role))).alias("role"), plain(text).alias("text"))

    return F.transform(new, turn)


def read_targets(formatted: Column, loss: Column) -> Column:
    """The texts that a window is trained on, as they were before formatting."""
    return F.transform(loss, lambda span: plain(F.substring(formatted, span["start"] + 1, span["length"])))
