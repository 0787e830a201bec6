"""Each text-corpus operator against a plain version on small tables with odd rows.

All texts, pages and addresses here are made up for the tests.
"""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest

from halfhour.llm import context_tree, decontamination, exact_dedup, language_id, main_text, mixing, near_dedup, sharding, url_filter, warc

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def table(spark, texts, langs=(None,), sources=("a",)):
    rows = [(n, t, langs[n % len(langs)], sources[n % len(sources)], "extra") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=3)) for _ in range(n)]


def test_exact_copies(spark):
    texts = ["a  b", "a b", None, "", "a\tb", "A b", " a b", "a\u00a0b", "x" * 50_000] + ["same"] * 40
    got = {r.doc_id: r for r in exact_dedup.mark_copies(table(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for n, text in enumerate(plain):
        keep, size, sha = plain.index(text), plain.count(text), hashlib.sha256(text.encode()).hexdigest()
        assert (got[n].keep_id, got[n].group_size, got[n].kept, got[n].text_sha256) == (keep, size, keep == n, sha)
    assert exact_dedup.mark_copies(table(spark, []) if texts is None else table(spark, texts).limit(0)).count() == 0


def test_mixture_meets_every_budget(spark):
    texts = [" ".join(["w"] * (n % 7)) or None for n in range(300)]
    docs = table(spark, texts, sources=("b", "a", None, "a", "a"))
    rows = mixing.mix(docs).collect()
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in ("a", "b", None)}
    for source, target in {r.source: r.target for r in rows}.items():
        taken = sum(r.taken for r in rows if r.source == source)
        assert abs(taken - target) <= 1 and target <= 2 * sizes[source]
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)


def test_shards_are_a_permutation(spark, tmp_path):
    docs = table(spark, [None, "", *(f"text {n}" for n in range(98))])
    got = sharding.write_shards(docs, str(tmp_path / "shards"), shards=7, bucket_bytes=100).collect()
    assert sorted(r.doc_id for r in got) == list(range(100))
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) and len(v) in (14, 15) for v in slots.values())


def test_copies_scatter_over_the_shards(spark, tmp_path):
    docs = table(spark, [f"text {n}" for n in range(2000)])
    got = sharding.write_shards(docs.union(docs), str(tmp_path / "shards"), bucket_bytes=2000).select("doc_id", "shard").collect()
    places = {}
    for row in got:
        places.setdefault(row.doc_id, []).append(row.shard)
    assert len(places) == 2000 and {len(p) for p in places.values()} == {2}
    # By chance one pair in 16 shares a shard: 125, with a standard deviation of 11.
    assert 70 < sum(a == b for a, b in places.values()) < 180


def test_rows_without_ids_scatter(spark, tmp_path):
    docs = table(spark, [f"text {n}" for n in range(500)]).withColumn("doc_id", language_id.F.lit(None).cast("long"))
    first, again = (
        sorted((r.shard, r.slot, r.text) for r in sharding.write_shards(docs, str(tmp_path / name), shards=3, bucket_bytes=500).collect())
        for name in ("first", "again")
    )
    assert first == again and len({text for *_, text in first}) == 500


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds = []
    saved = near_dedup.saved
    monkeypatch.setattr(near_dedup, "saved", lambda df, name: (rounds.append(name), saved(df, name))[1])
    links = spark.range(5, 1005).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(3, 2), (2, 3), (1, 3)], "a long, b long"))
    got = {r.doc_id: r.component for r in near_dedup.components(links).collect()}
    assert got == {1: 1, 2: 1, 3: 1} | {n: 5 for n in range(5, 1006)}
    assert rounds.count("joined") <= 15
    rounds.clear()
    star = spark.range(1, 3001).where("id != 1500").selectExpr("id as a", "1500L as b")
    assert {r.component for r in near_dedup.components(star).collect()} == {1}
    assert rounds.count("joined") <= 3


def test_near_copies_match_all_pairs(spark):
    base = words(1, 60)
    texts = [" ".join(base)] * 3 + [None, "", "one", "ONE", "one two"]
    for n in range(60):
        rng, copy = random.Random(n), list(base)
        for _ in range(n % 9):
            copy[rng.randrange(60)] = f"new{n}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(n, 40)) for n in range(100, 120)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:])) or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(table(spark, texts), width=2).collect()}
    assert got == {n: (len(s), group[n]) for n, s in enumerate(sets)}


def test_few_pairs_at_the_threshold_are_dropped_early():
    match = 0.8 + 0.2 / 256
    batch = [math.comb(near_dedup.BATCH, k) * match**k * (1 - match) ** (near_dedup.BATCH - k) for k in range(near_dedup.BATCH + 1)]
    staying = {0: 1.0}  # probability by number of matches
    for enough in near_dedup.least_matches(0.8, near_dedup.MISS):
        after = Counter()
        for (matches, p), (more, q) in itertools.product(staying.items(), enumerate(batch)):
            after[matches + more] += p * q
        staying = {matches: p for matches, p in after.items() if matches >= enough}
    assert 1 - sum(staying.values()) < 0.0001


def test_automaton_matches_every_window():
    rng = random.Random(3)
    for _ in range(500):
        items = [(str(n), rng.choices([b"a", b"b", b"c"], k=rng.randrange(8))) for n in range(3)]
        doc, hit, names = rng.choices([b"a", b"b", b"c"], k=12), set(), set()
        for name, item in items:
            size = min(3, len(item))
            for start, at in itertools.product(range(len(item) - size + 1) if size else [], range(len(doc) - size + 1)):
                if doc[at : at + size] == item[start : start + size]:
                    hit |= set(range(at, at + size))
                    names.add(name)
        spans, found = decontamination.ItemAutomaton(items, 3).scan(doc)
        assert {n for a, b in spans for n in range(a, b)} == hit and found == names


def test_contaminated_documents_go(spark):
    item = " ".join(words(5, 20))
    items = spark.createDataFrame([(1, item), (2, None), (3, "only three words")], "item_id int, text string")
    clean = " ".join(words(6, 400))
    docs = table(spark, [clean, f"{clean} {item.upper()}!", item[:47], None, f"{words(7, 9)} Only, three - WORDS"])
    assert {r.doc_id for r in decontamination.decontaminate(docs, items).collect()} == {0, 1, 2, 3}
    for blocks in (1, 1000):  # one automaton for each item, or one for all
        found = decontamination.find_items(docs, items, longest=10, block_words=blocks).orderBy("doc_id").collect()
        assert [r.found["items"] for r in found] == [[], ["1"], [], [], ["3"]]
    assert found[1].found.cleaned == f"{clean} !"


def test_languages(spark):
    texts = [" ".join(words(n, 30, ("abcde", "vwxyz")[n % 2])) for n in range(60)] + [None, "", "12 %%"]
    docs = table(spark, texts, langs=("one", "two"))
    got = [r.lang_pred for r in language_id.identify(docs, *language_id.train(docs.where("doc_id < 40"))).orderBy("doc_id").collect()]
    assert got == ["one", "two"] * 30 + ["und"] * 3
    assert {r.lang_pred for r in language_id.identify(docs, *language_id.train(docs.limit(0))).collect()} == {"und"}


def test_url_rules_and_model(spark):
    urls = [None, "no scheme", "HTTP://A.Example.NET", "http://x.net/en/1?q#f", "http://a.example.net/en/2", "http://notnet/", "s://h?/x"]
    urls += [f"http://{w}.good.org/news/{w}" for w in words(1, 40)] + [f"http://{w}.bad.org/spam/{w}" for w in words(2, 40)]
    urls += ["http://new.com/news/abc", "http://new.com/spam/abc"]
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("good.org/", "allow"), ("bad.org/", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge(pages, [url_filter.Rule(*r) for r in rules]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got[:7]] == [
        ("", "", None), ("", "", None), ("a.example.net", "", None), ("x.net", "/en/1", "net/"),
        ("a.example.net", "/en/2", "example.net/en/"), ("notnet", "/", None), ("h", "", None),
    ]
    assert [r.verdict for r in got[-2:]] == ["allow", "block"]


def test_main_text():
    page = """<html><head><title>T</title><script>a("<p>x</p>")</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a><li><a>More</a></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
    <article><h1>A  title</h1><p>First <b>par</b>t &amp; more.<p>Second&nbsp;one.</article>
    <section id="comments"><p>I disagree with all of this.</p></section><form>Name</form><footer>&copy; 2020</footer><di"""
    assert main_text.main_texts([page, None, ""]) == ["A title First part & more. Second one.", "", ""]


@pytest.mark.parametrize("heading", ["h1", "h2"])
@pytest.mark.parametrize(
    "wrapper",
    [
        '<form id="aspnetForm">{}</form>',
        '<div class="content-sidebar-wrap">{}</div>',
        '<div class="has-sidebar"><article class="post comments-open">{}</article></div>',
        '<form><div class="sidebar-right"><main class="no-sidebar">{}</main></div></form>',
    ],
)
def test_main_text_in_wrappers(wrapper, heading):
    article = f"<{heading}>A title</{heading}>" + "<p>The old mill by the river was closed for a long winter.</p>" * 12
    around = "<section class='comments'>" + "<p>I disagree with all of this, and at some length.</p>" * 40 + "</section>"
    around += "<div class='related'><article><p>Another story that is told on a page of its own, in many more words.</p></article></div>"
    page = "<body><nav><a>Home</a></nav>" + wrapper.format(article + around) + "<footer>2020</footer>"
    assert main_text.main_texts([page]) == ["A title" + " The old mill by the river was closed for a long winter." * 12]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 300
    html = [long, long, "short", "short", None, "", long + "x", "\r\n\r\n"]
    pages = spark.createDataFrame([(n, f"http://h/{n}", h) for n, h in enumerate(html)], "page_id long, url string, html string")
    written = warc.write_archives(warc.mark_revisits(pages), str(tmp_path))
    got = {r.page_id: r for r in warc.read_archives(written, str(tmp_path)).collect()}
    for n, text in enumerate(html):
        payload = (text or "").encode()
        assert (got[n].payload_bytes, got[n].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[n].record_type, got[n].refers_to, got[n].html) == (("revisit", 1, None) if n == 0 else ("response", None, text or ""))


def test_damaged_archives_are_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(n, "http://h/", f"page {n}", None) for n in range(3)], "page_id long, url string, html string, refers_to long")
    written = warc.write_archives(pages.coalesce(1), str(tmp_path))
    file = tmp_path / written.first().archive
    whole = file.read_bytes()
    second = whole.index(b"\x1f\x8b\x08", 1)
    for end in (second, second + 12, len(whole) - 1):  # at a record's end, just after it, and within the last
        file.write_bytes(whole[:end])
        with pytest.raises(Exception, match="holds 1 records, not 3|ends within a record"):
            warc.read_archives(written, str(tmp_path)).collect()
    file.write_bytes(whole)
    assert warc.read_archives(written, str(tmp_path)).count() == 3


def test_rows_with_one_page_id_keep_their_payloads(spark):
    first, second, only = ("<p>a</p>" * 300, "<p>b</p>" * 300, "<p>c</p>" * 300)
    rows = [(1, first), (1, second), (1, only), (2, first), (3, second)]
    marked = warc.mark_revisits(spark.createDataFrame([(n, "http://h/", html) for n, html in rows], "page_id long, url string, html string"))
    assert marked.columns == ["page_id", "url", "html", "refers_to"]
    got = sorted((r.page_id, r.html, r.refers_to) for r in marked.collect())
    assert got == [(1, first, 2), (1, second, 3), (1, only, None), (2, first, None), (3, second, None)]


def plain_targets(sizes, weights, share, epochs):
    """Budgets by weight; whoever would get more than ``epochs`` times its size stops there, and the rest share again."""
    weight = {source: weights[n % len(weights)] for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_sources, targets = share * sum(sizes.values()), set(sizes), {}
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > epochs * sizes[s]}
        targets |= {s: epochs * sizes[s] if full else level * weight[s] for s in full or open_sources}
        left -= sum(epochs * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    return targets


@pytest.mark.parametrize("words_of", [{"a": 40, "b": 40, "c": 40, None: 40}, {"B": 3, "a": 90, "é": 200, "z": 7, None: 55}, {"a": 5, "b": 500}, {"a": 9}])
def test_mixture_targets(spark, words_of):
    # Documents of one to four words, so that cuts fall within some.
    rows = [(source, "word " * min(4, n - at)) for source, n in words_of.items() for at in range(0, n, 4)]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], "doc_id long, source string, text string")
    want = plain_targets(words_of, (5, 2, 1), 1.5, 2.0)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and all(r.target == pytest.approx(want[r.source]) and 0 <= r.taken <= 2 * r.size for r in got)
    for source, target in want.items():
        assert abs(sum(r.taken for r in got if r.source == source) - target) <= 0.5


def test_text_scores_prefer_familiar_texts(spark):
    texts = [" ".join(words(n, 50, "abcd")) for n in range(80)] + [" ".join(words(5, 50, "wxyz")), None]
    got = context_tree.score(table(spark, texts), language_id.F.col("doc_id") >= 70).orderBy("doc_id").collect()
    assert len(got) == 82 and got[81].n_tokens == 1 and {r.train_tokens for r in got} == {70 * 51}
    assert got[80].score < 2 * min(r.score for r in got[70:80])
    # Four letters at random cost log10(4) each; spaces are certain.
    assert sum(r.score for r in got[70:80]) / 10 > -150 * 0.603 * 1.1
