"""A training corpus from raw documents: filtered, deduplicated, decontaminated, mixed and sharded.

Each stage takes (spark, docs, folder) and returns a DataFrame; its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfhour.llm import decontamination, language_id, mixing, near_dedup, sharding
from halfhour.llm.store import saved
from halfhour.session import fresh_dir
from halfhour.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told: no text, no letter, or no language clearly ahead."""
    return language_id.drop_unknown(docs, *language_id.train(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: 80% of five-word shingles in common."""
    return near_dedup.drop_near_copies(docs, width=5)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark items make up a twentieth or more, and cuts items' passages from the others.

    A passage is cut from the length of a window on. Shorter ones are whole items of a few words, which any text may use.
    """
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"), longest=decontamination.WINDOW - 1)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source what its weight grants, repeating documents where that is more than it has."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the corpus shuffled into shards of equal row counts."""
    return sharding.write_shards(docs, fresh_dir(spark, "corpus"))


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the sharded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
