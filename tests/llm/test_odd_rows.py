"""Every text-corpus operator and pipeline stage on odd rows: nulls in each column, empty and very long texts,
repeated rows, column names that clash with the operators' own, and tables without rows.

All texts, pages and addresses here are made up for the tests.
"""

from collections import Counter

import pytest

import corpus_pipeline
from halfhour.llm import context_tree, decontamination, exact_dedup, language_id, main_text, mixing, near_dedup, sharding, url_filter, warc

# Names that operators give to columns of their own.
CLASHES = "size taken found kept component_id score lang_pred position bucket record word bits _copy _size _taken _predicted host rule".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHES)
BIG = 2**60 + 1
LONG = " ".join(f"river{n} stone{n % 97}" for n in range(90_000))
CLEAN = "the old mill by the river was closed for a long winter and nobody came to see it until the first warm days of the year"
ITEM = "which of these seven metals melts in a warm hand and was named after the country where its finder was born"

ROWS = [
    (1, CLEAN, "en", "web"),
    (1, CLEAN, "en", "web"),
    (2, CLEAN, None, None),
    (3, None, "en", "web"),
    (4, "", None, "web"),
    (5, " \t\n", "en", None),
    (6, LONG, "en", "books"),
    (7, "42 %% 17", None, ""),
    (None, "a row that nobody gave an id but that has words all the same", "en", "web"),
    (BIG, ITEM, "en", "web"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, None, *CLASHES) for row in ROWS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    items = spark.createDataFrame([("a", ITEM), (None, None), ("b", "")], "item_id string, text string")
    items.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


EVERY = Counter(row[0] for row in ROWS)
STAYING = {
    "language identification": Counter({1: 2, 2: 1, 6: 1, None: 1, BIG: 1}),
    # Rows with one id share its fate; what has no words or no id is a copy of nothing.
    "near-duplicate removal": EVERY - Counter({2: 1}),
    "benchmark decontamination": EVERY - Counter({BIG: 1}),
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages(spark, docs, folder, name, stage):
    got = stage(spark, docs, folder)
    assert got.columns[: len(docs.columns)] == docs.columns
    rows = got.select(CLASHES).distinct().collect()
    assert [tuple(row) for row in rows] == [tuple(CLASHES)]
    if name in STAYING:
        assert ids(got) == STAYING[name]
        assert got.select("text").exceptAll(docs.select("text")).count() == 0
    elif name == "sharding":
        assert ids(got) == EVERY
    else:
        assert set(ids(got)) <= {1, 2, 6, 7, BIG, None}
    empty = stage(spark, docs.limit(0), folder)
    assert empty.columns == got.columns and empty.count() == 0


def test_benchmark_passages_are_cut_from_long_documents(spark, folder):
    window = " ".join(ITEM.split()[:13])
    docs = spark.createDataFrame([(1, f"{LONG} {ITEM}. {CLEAN}"), (2, f"{LONG} {window}"), (3, CLEAN)], "doc_id long, text string")
    got = {row.doc_id: row.text for row in corpus_pipeline.without_benchmarks(spark, docs, folder).collect()}
    assert got == {1: f"{LONG} . {CLEAN}", 2: f"{LONG} ", 3: CLEAN}


def test_repeated_rows_are_mixed_alike(spark, docs):
    twice = docs.where("doc_id = 1")
    assert ids(mixing.mixed_documents(twice, share=2.0)) == {1: 4}


def test_rows_without_or_with_shared_ids_are_mixed_by_themselves(spark):
    rows = [(None, f"row {n} " + "word " * (n % 5), "web") for n in range(40)] + [(7, "one two", "web"), (7, "three", None), (None, None, "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    twice = mixing.mixed_documents(docs, share=2.0)
    assert Counter(twice.collect()) == Counter({row: 2 for row in docs.where("text is not null").collect()})
    once = mixing.mixed_documents(docs, share=0.5, weights=[1])
    taken = mixing.mix(docs, share=0.5, weights=[1]).groupBy().sum("taken").first()[0]
    assert sum(len(row.text.split()) for row in once.collect()) == taken > 0


def test_one_row_for_each_document(spark, docs):
    items = spark.createDataFrame([], "item_id string, text string")
    results = {
        "languages": lambda d: language_id.identify(d, *language_id.train(d)),
        "copies": exact_dedup.mark_copies,
        "mixture": mixing.mix,
        "near copies": near_dedup.near_copies,
        "scores": lambda d: context_tree.score(d, language_id.held_out(1, 5)),
        "items": lambda d: decontamination.find_items(d, items),
    }
    for name, operator in results.items():
        assert (name, ids(operator(docs))) == (name, EVERY)
        assert (name, operator(docs.limit(0)).count()) == (name, 0)


def test_pages(spark, tmp_path):
    page = "<p>" + "a paragraph that is long enough to be the main text of its page. " * 40 + "</p>"
    rows = [(1, None, None), (BIG, "http://h/a", page), (BIG + 1, "http://h/b", page), (None, "", ""), (2, "http://h/" + "x" * 100_000, "<p>" * 50_000), (2, "://", page + "!")]
    pages = spark.createDataFrame([(*row, *CLASHES) for row in rows], "page_id long, url string, html string, " + ", ".join(f"{c} string" for c in CLASHES))
    want = Counter(row[0] for row in rows)

    def archived(table):
        path = str(tmp_path / f"archives{table.count()}")
        return warc.read_archives(warc.write_archives(warc.mark_revisits(table), path), path)

    for operator in (archived, main_text.extract, lambda t: url_filter.judge(t, [url_filter.Rule("h/", "allow")])):
        assert Counter(r.page_id for r in operator(pages).collect()) == want
        assert operator(pages.limit(0)).count() == 0
    assert {r.page_id: r.refers_to for r in archived(pages.where("page_id > 2")).collect()} == {BIG: BIG + 1, BIG + 1: None}
