"""Runnable jobs over a data folder's ``documents``, ``pages`` and ``benchmark`` tables.

Each takes a Spark session and the folder, applies one operator of this package to the whole table, and returns
one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfhour.llm import context_tree, decontamination, exact_dedup, language_id, main_text, mixing, near_dedup, sharding, url_filter, warc
from halfhour.session import fresh_dir
from halfhour.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_copies(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources by weight takes."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents shuffled into 16 shards of equal row counts and lists where each went."""
    written = sharding.write_shards(read_table(spark, folder, "documents"), fresh_dir(spark, "shards"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = language_id.held_out(2, 4)
    model = language_id.train(docs.where(~held_out))
    predicted = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), *model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_items(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        "found.n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page into web archives, repeated payloads once, and lists the records read back from them."""
    path = fresh_dir(spark, "archives")
    written = warc.write_archives(warc.mark_revisits(read_table(spark, folder, "pages")), path)
    return warc.read_archives(written, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by their sets of word pairs."""
    return near_dedup.near_copies(read_table(spark, folder, "documents"), width=2)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a language model learned from four fifths of them."""
    return context_tree.score(read_table(spark, folder, "documents"), language_id.held_out(1, 5))
