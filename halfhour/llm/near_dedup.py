"""Near-duplicate documents: MinHash bands, Bayesian verification in batches, exact confirmation.

Documents are linked when their sets of word shingles are similar enough (Jaccard). Documents with equal sets count
as one from the start. The others' MinHash signatures are cut into bands; documents that agree on a band share a
bucket and are candidates. A candidate pair's signatures are compared batch by batch, and the pair is dropped once
the similarity it would need has become too improbable; what is left is confirmed on the full sets.

No bucket is expanded into all its pairs:

1. Every document of a bucket is compared with one of them, the pivot. That joins most of a large group.
2. Where a bucket still holds several components, the largest one hosts the others' documents as guests, and every
   guest is compared with all of the host's documents and all other guests. This is done in blocks of bounded size,
   so no link is lost and no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhour.llm.shingles import mix, shingle_sets, slices
from halfhour.llm.store import saved

SIMILARITY = 0.8
# A pair at the threshold shares no band with probability (1 - 0.8**6)**32, below 1 in 10,000.
BAND_ROWS, BANDS = 6, 32
BATCH = 32
# A pair is dropped when the probability that it is similar enough falls below this after any batch. Over all batches
# that loses 0.005% of the pairs at the threshold, and fewer above it.
MISS = 0.00001
# Documents compared with each other in one go.
BLOCK_GUESTS, BLOCK_MEMBERS = 256, 512

_random = np.random.default_rng(7)
_MASKS = _random.integers(0, 2**32, BAND_ROWS * BANDS, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**32, BAND_ROWS * BANDS, dtype=np.uint32) | np.uint32(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one column per set; no set may be empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])][:-1]
    out = np.empty((len(_MASKS), len(sets)), np.uint32)
    for k, (mask, factor) in enumerate(zip(_MASKS, _FACTORS)):
        hashed = (values ^ mask) * factor
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        out[k] = np.minimum.reduceat(hashed, starts)
    return out


def least_matches(similarity: float, miss: float) -> list[int]:
    """After each batch, how many signature bytes must have matched for a pair to stay.

    With any similarity equally likely beforehand, fewer matches leave less than ``miss`` probability that it is at
    least ``similarity``. Bytes also match by chance, once in 256.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    match = grid + (1 - grid) / 256
    least = []
    for seen in range(BATCH, len(_MASKS) + 1, BATCH):
        matches = np.arange(seen + 1)[:, None]
        likelihood = matches * np.log(match) + (seen - matches) * np.log(1 - match)
        posterior = np.exp(likelihood - likelihood.max(1, keepdims=True))
        similar = posterior[:, grid >= similarity].sum(1) / posterior.sum(1)
        least.append(int(np.argmax(similar >= miss)))
    return least


def _sketch(width: int):
    """Per text: size of its shingle set, 128 bits that stand for the set, and its bands; nulls without words."""

    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for part in slices(texts):
                sets = shingle_sets(part, width)
                full = [s for s in sets if len(s)]
                if full:
                    values = signatures(full).astype(np.uint64)
                    bands = np.full((BANDS, len(full)), 0, np.uint64)
                    for row in range(BAND_ROWS):
                        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[row::BAND_ROWS])
                    bands = (bands + np.arange(BANDS, dtype=np.uint64)[:, None]).view(np.int64).T
                found = 0
                for s in sets:
                    if len(s):
                        scrambled = mix(s)
                        key = scrambled.sum().tobytes() + np.bitwise_xor.reduce(mix(scrambled)).tobytes()
                        rows.append((len(s), key, bands[found]))
                        found += 1
                    else:
                        rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])

    return sketch


def _profile(width: int):
    """Per text with words: one byte of each MinHash value, and the whole shingle set."""

    @F.pandas_udf("signature binary, shingles binary")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for part in slices(texts):
                sets = shingle_sets(part, width)
                short = signatures(sets).astype(np.uint8).T
                rows += [(bytes(signature), s.tobytes()) for signature, s in zip(short, sets)]
            yield pd.DataFrame(rows, columns=["signature", "shingles"])

    return profile


def _similar(guest: tuple, members: list[tuple], similarity: float, least: list[int]) -> Iterator[int]:
    """Members that are similar enough to the guest: one position for each component other than its own."""
    at = np.array([n for n, member in enumerate(members) if member[1] != guest[1]], int)
    if not len(at):
        return
    own = np.frombuffer(guest[2], np.uint8)
    equal = np.frombuffer(b"".join([members[n][2] for n in at]), np.uint8).reshape(len(at), -1) == own
    matched = np.zeros(len(at), int)
    for batch, enough in enumerate(least):
        matched = matched + equal[:, batch * BATCH : (batch + 1) * BATCH].sum(1)
        stay = matched >= enough
        at, equal, matched = at[stay], equal[stay], matched[stay]
    if not len(at):
        return
    mine = np.frombuffer(guest[3], np.uint64)
    sizes = np.array([len(members[n][3]) // 8 for n in at])
    theirs = np.frombuffer(b"".join([members[n][3] for n in at]), np.uint64)
    shared = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
    common = np.add.reduceat(shared.astype(int), np.r_[0, np.cumsum(sizes)][:-1])
    # A tolerance for the threshold's rounding: both sides are far from each other otherwise.
    linked = at[common >= similarity * (len(mine) + sizes - common) - 1e-9]
    yield from {members[n][1]: n for n in linked}.values()


def confirm(groups: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` between components: those of each group's guests and of its members that are similar enough.

    ``groups`` has ``host`` (the group), ``doc_id``, ``component`` and ``guest``; ``profiles`` the documents' signatures and sets.
    Large groups are cut into blocks of guests and of members, and every block of one meets every block of the other.
    """
    groups = saved(groups, "groups")
    counts = saved(
        groups.groupBy("host").agg(
            F.ceil(F.count_if("guest") / BLOCK_GUESTS).alias("guest_blocks"),
            F.ceil(F.count_if(~F.col("guest")) / BLOCK_MEMBERS).alias("member_blocks"),
        ),
        "group-sizes",
    )
    place = F.xxhash64("doc_id")
    own = F.pmod(place, F.when(F.col("guest"), F.col("guest_blocks")).otherwise(F.col("member_blocks")))
    others = F.when(F.col("guest"), F.col("member_blocks")).otherwise(F.col("guest_blocks"))
    blocks = (
        groups.join(counts, "host")
        .where("guest_blocks > 0 and member_blocks > 0")
        .select("host", "doc_id", "component", "guest", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), others - 1)).alias("other"))
        .select(
            "doc_id",
            "component",
            "guest",
            F.xxhash64("host", F.when(F.col("guest"), F.col("own")).otherwise(F.col("other")), F.when(F.col("guest"), F.col("other")).otherwise(F.col("own"))).alias("block"),
        )
    )
    least = least_matches(similarity, MISS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come block by block, guests first, so only a block's guests are held.
        block, guests = None, []
        for batch in batches:
            links = []
            rows = list(zip(batch["doc_id"], batch["component"], batch["signature"], batch["shingles"]))
            keys, is_guest = batch["block"].to_numpy(), batch["guest"].to_numpy()
            bounds = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)] if len(keys) else []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if keys[start] != block:
                    block, guests = keys[start], []
                members_from = start + int(is_guest[start:end].sum())
                guests += rows[start:members_from]
                members = rows[members_from:end]
                for guest in guests:
                    links += [(guest[1], members[n][1]) for n in _similar(guest, members, similarity, least)]
            yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return (
        blocks.join(profiles, "doc_id")
        .repartition("block")
        .sortWithinPartitions("block", F.desc("guest"))
        .mapInPandas(compare, "a long, b long")
    )


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component`` of every document in ``links`` (``a, b``): the smallest id it is connected with.

    Documents have a random order. Each round every document joins the first of its neighbours and itself, and only the
    links between different groups go on. Whatever the ids, that leaves about half of a chain's groups, so the number of
    rounds grows with the logarithm of a component's width. A star takes two rounds, as its first document stays first.
    """
    edges = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while True:
        near = edges.select(F.explode(F.array("a", "b")).alias("id"), F.array("a", "b").alias("both")).select("id", F.explode("both").alias("near"))
        first = F.min(F.struct(F.xxhash64("near").alias("order"), "near"))
        joined = saved(near.groupBy("id").agg(first.alias("first")).select("id", "first.near"), "joined")
        if found is None:
            found = joined.select(F.col("id").alias("doc_id"), F.col("near").alias("component"))
        else:
            moved = found.join(joined, F.col("component") == F.col("id"), "left")
            found = saved(moved.select("doc_id", F.coalesce("near", "component").alias("component")), "found")
        low, high = (joined.select(F.col("id").alias(end), F.col("near").alias(f"{end}_near")) for end in ("a", "b"))
        between = edges.join(low, "a").join(high, "b").where("a_near != b_near")
        edges = saved(between.select(F.least("a_near", "b_near").alias("a"), F.greatest("a_near", "b_near").alias("b")).distinct(), "links")
        if not edges.limit(1).count():
            smallest = found.groupBy("component").agg(F.min("doc_id").alias("smallest"))
            return found.join(smallest, "component").select("doc_id", F.col("smallest").alias("component"))


def near_copies(docs: DataFrame, width: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Shingles are runs of ``width`` words; a text with fewer words is one shingle, one without words has none and is
    linked with nothing. ``component_id`` is the smallest ``doc_id`` reachable over links, and that document is kept.
    Null texts count as empty; other columns are ignored. Rows that share a ``doc_id`` count as one document with
    several texts; a row without one is linked with nothing.
    """
    sketches = saved(docs.select("doc_id", _sketch(width)("text").alias("s")).select("doc_id", "s.*"), "sketches")
    # One document stands for all with the same set.
    classes = saved(
        sketches.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")),
        "shingle-sets",
    )
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    # Four random orders, one for each quarter of the buckets, choose the pivots: large groups get several.
    priority = F.xxhash64("doc_id", F.pmod("band", F.lit(4)))
    pivots = saved(
        banded.groupBy("band").agg(F.min_by("doc_id", priority).alias("pivot"), F.count("*").alias("n")).where("n > 1"), "pivots"
    )
    buckets = saved(banded.join(pivots, "band"), "buckets")
    shared = buckets.select("doc_id").distinct()
    profiles = saved(
        docs.select("doc_id", "text").join(shared, "doc_id", "left_semi").select("doc_id", _profile(width)("text").alias("p")).select("doc_id", "p.*"),
        "profiles",
    )

    def member(host: str, doc: str, component: str, guest: bool) -> list[Column]:
        return [F.col(host).alias("host"), F.col(doc).alias("doc_id"), F.col(component).alias("component"), F.lit(guest).alias("guest")]

    compared = buckets.where("doc_id != pivot").select("pivot", "doc_id").distinct()
    stars = compared.select(member("pivot", "doc_id", "doc_id", False)).union(compared.select("pivot").distinct().select(member("pivot", "pivot", "pivot", True)))
    links = saved(confirm(stars, profiles, similarity), "star-links")

    found = components(links)
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    placed = saved(
        shared.join(found, "doc_id", "left").join(sizes, "component", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.coalesce("size", F.lit(1)).alias("size")),
        "placed",
    )
    in_buckets = buckets.where("n > 2").select("band", "doc_id").join(placed, "doc_id")
    hosts = saved(
        in_buckets.groupBy("band")
        .agg(F.max(F.struct("size", "component")).alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .select("band", F.col("largest.component").alias("host")),
        "hosts",
    )
    guests = saved(in_buckets.join(hosts, "band").where("component != host").select("host", "doc_id", "component").distinct(), "guests")
    hosted = placed.join(guests.select("host").distinct(), F.col("component") == F.col("host"))
    rest = (
        guests.select(member("host", "doc_id", "component", True))
        .union(guests.select(member("host", "doc_id", "component", False)))
        .union(hosted.select(member("host", "doc_id", "component", False)))
    )
    merged = components(saved(confirm(rest, profiles, similarity), "other-links")).toDF("component", "component_id")
    found = placed.join(merged, "component", "left").select("doc_id", F.coalesce("component_id", "component").alias("component_id"))
    groups = saved(
        classes.select("set_key", "doc_id").join(found, "doc_id", "left").select("set_key", F.coalesce("component_id", "doc_id").alias("component_id")),
        "components",
    )
    result = sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that are kept, one of each group, with all their columns. Rows without a ``doc_id`` stay too."""
    return docs.join(near_copies(docs, width, similarity).where("not kept").select("doc_id"), "doc_id", "left_anti")
