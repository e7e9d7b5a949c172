"""The training text operators on small rows, against brute-force versions and stated laws."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, drop_toxic, run
from sluice.llm.boilerplate_lines import without_boilerplate
from sluice.llm import components as grouping
from sluice.llm.components import components
from sluice.llm.decontamination import benchmark_hits, fold_words
from sluice.llm.embedding_links import embedding_links
from sluice.llm.language_model import score_texts
from sluice.llm.mixture import Mixture, permuted, targets
from sluice.llm.near_duplicates import _meetings, dart_signatures, near_duplicates
from sluice.llm.repeated_passages import without_repeats
from sluice.llm.shards import assign_shards
from sluice.llm.toxicity import train
from sluice.llm.url_examples import labelled_urls
from sluice.llm.url_filter import Rule, judge_urls
from sluice.llm.url_filter import train as train_urls

WORDS = "oak elm ash fir yew bay box fig nut pear plum lime sloe holly larch alder aspen birch cedar hazel".split()
SCHEMA = "doc_id long, text string, source string, size int, extra string"


def frame(spark, texts):
    """Documents with a clashing column name and an extra one."""
    return spark.createDataFrame([(i, t, s, 0, None) for i, t, s in texts], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.randint(30, 80)) for _ in range(40)]
    rows = list(base)
    for text in base[:12]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        rows += [" ".join(words), text]
    rows += [None, "", "   ", "one", "one", base[0] + " " + base[1], "x" * 70_000, prose(rng, 20_000)]
    return [(k, t, None if k % 9 == 0 else f"s{k % 3}") for k, t in enumerate(rows)]


def classes(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randint(0, 120), rng.randint(0, 120)) for _ in range(70)] + [(200 + k, 201 + k) for k in range(30)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: least for i, least in classes({x for link in links for x in link}, links).items() if i != least}


def test_components_stop_when_every_id_hangs_on_the_smallest(spark, monkeypatch):
    computed = []
    monkeypatch.setattr(grouping, "materialize", lambda df: computed.append(df) or df.localCheckpoint())
    links = [(1, k) for k in range(2, 30)] + [(50, 51)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {b: a for a, b in links}
    assert len(computed) == 1


def test_vectors_link_within_labels_of_text(spark):
    rows = [(k, "ab"[k % 2], [1.0, k / 1000, 0.0]) for k in range(6)] + [(9, None, [1.0, 0.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")).collect()}
    assert got == {**{k: (2, k % 2) for k in range(6)}, 9: (0, 9)}


def test_dart_signatures_estimate_weighted_similarity():
    codes = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    weights = np.concatenate([np.full(200, 1.5), np.full(200, 2.5)])
    found = dart_signatures(np.tile(codes, 2), weights, np.repeat([0, 1], 200), 2, 4096)
    assert (found[0] == found[1]).mean() == pytest.approx(0.6, abs=0.04)


def similar_groups(texts):
    """The groups of near duplicates, from comparing all pairs."""
    bags = {}
    for i, t, _ in texts:
        w = (t or "").split()
        bags[i] = Counter(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else Counter()
    links = [(a, b) for a, b in itertools.combinations(bags, 2) if bags[a] and bags[b] and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    return classes(bags, links)


def test_near_duplicates_match_all_pairs(spark, texts):
    got = {r.doc_id: r.class_id for r in near_duplicates(frame(spark, texts)).collect()}
    assert got == similar_groups(texts)


def test_near_duplicates_link_texts_that_are_far_from_the_most_copied_one(spark):
    rng = random.Random(8)
    base = prose(rng, 120).split()
    rows = []
    for family in range(12):
        places = rng.sample(range(120), 6)
        for edits in (1, 1, 4, 5, 6) if family % 2 else (1, 2, 6):
            words = list(base)
            for place in places[:edits]:
                words[place] = f"new{family}"
            rows.append((len(rows), " ".join(words), "s"))
    wanted = similar_groups(rows)
    assert len(set(wanted.values())) > 2
    assert {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows)).collect()} == wanted


def test_near_copies_that_share_many_bands_meet_once(spark):
    near = [(1, doc, key, 9) for doc in range(2, 10) for key in range(101, 109)]
    far = [(20, doc, 200 + doc // 2, 3) for doc in range(22, 42)]
    shared = spark.createDataFrame(near + far, "lead long, doc long, key long, n long")
    compared = shared.groupBy(F.col("lead").alias("a"), F.col("doc").alias("b")).agg(F.sum("n").alias("met"))
    compared = compared.selectExpr("*", "5L as size", "array(b) as difference", "false as linked")
    groups = spark.createDataFrame([], "id long, component long")
    got = sorted((r.lead, r.doc, r.key) for r in _meetings(compared, groups, shared).collect())
    assert got == [(1, doc, 0) for doc in range(2, 10)] + [(lead, doc, key) for lead, doc, key, _ in far]


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((60, 20))
    points = np.vstack([points, points[:20] + 0.05 * rng.standard_normal((20, 20)), points[:5]])
    rows = [(k, [float(x) for x in np.float32(p)], k % 2 if k < 60 else (k - 60) % 20 % 2) for k, p in enumerate(points)]
    odd = [(100, None, 1), (101, [], 1), (102, [0.0] * 20, 1), (103, [float("nan")] * 20, 1), (104, rows[0][1], None), (105, [None] * 20, 0), (106, [1.0], 0), (107, [2.0], 0)]
    links = [(106, 107)]
    for (i, a, p), (j, b, q) in itertools.combinations(rows, 2):
        a, b = np.array(a), np.array(b)
        if p == q and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.98:
            links.append((i, j))
    count = Counter(x for link in links for x in link)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    root = classes([r[0] for r in rows + odd], links)
    assert got == {i: (count[i], root[i]) for i in root}


@pytest.mark.parametrize("most_runs", [1000, 2])
def test_repeats_match_every_window(spark, most_runs):
    rng = random.Random(3)
    passages = [[rng.choice("abcdef") for _ in range(rng.randint(5, 30))] for _ in range(9)]
    rows = [(i, " ".join(w for _ in range(rng.randint(0, 5)) for w in rng.choice(passages))) for i in range(120)] + [(500, None)]
    seen, want = set(), {}
    for i, text in rows:
        words = (text or "").split()
        drop = set()
        for k in range(len(words) - 5):
            window = tuple(words[k : k + 6])
            if window in seen:
                drop.update(range(k, k + 6))
            seen.add(window)
        want[i] = (len(words), len(drop), " ".join(w for k, w in enumerate(words) if k not in drop))
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), window=6, gram=3, most_runs=most_runs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got.collect()} == want


@pytest.mark.parametrize("part_words", [250_000, 3])
def test_benchmark_hits_match_every_window(spark, texts, part_words):
    items = [("a", "Oak1, " + (texts[3][1] or "")), ("b", texts[4][1][:60].upper()), ("c", None), ("d", "..."), ("e", "one"), (None, texts[5][1])]
    got = benchmark_hits(frame(spark, texts), spark.createDataFrame(items, "item_id string, text string"), part_words=part_words)
    got = {r.doc_id: (r.n_words, {k for h in r.hits for k in range(h.begin, h.end)}, list(r["items"])) for r in got.collect()}
    for i, t, _ in texts:
        words, hit, names = fold_words((t or "").encode()), set(), set()
        for name, item in items:
            item = fold_words((item or "").encode())
            size = min(10, len(item))
            windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if item else set()
            at = [k for k in range(len(words) - size + 1) if size and tuple(words[k : k + size]) in windows]
            hit |= {k + j for k in at for j in range(size)}
            names |= {name} if at and name else set()
        assert got[i] == (len(words), hit, sorted(names))


@pytest.mark.parametrize("part_words", [250_000, 3])
def test_benchmark_hits_keep_every_row(spark, part_words):
    docs = frame(spark, [(None, "oak elm ash", "s"), (None, "fig", "s"), (4, "oak elm ash", "s"), (4, "oak elm ash", "s")])
    items = spark.createDataFrame([("a", "oak elm"), ("b", "elm ash"), ("c", "yew bay box fir holly larch")], "item_id string, text string")
    got = benchmark_hits(docs, items, part_words=part_words).collect()
    assert sorted(((r.doc_id, r.n_words, list(r["items"])) for r in got), key=str) == [(4, 3, ["a", "b"])] * 2 + [(None, 1, []), (None, 3, ["a", "b"])]


def test_shards_are_even_gapless_and_repeatable(spark, texts):
    docs = frame(spark, texts * 1 + [(1000 + k, "same text", "s1") for k in range(200)])
    rows = assign_shards(docs, shards=4).collect()
    assert len(rows) == len(texts) + 200 and sorted(map(tuple, rows), key=str) == sorted(map(tuple, assign_shards(docs, shards=4).collect()), key=str)
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r["size"] == len((r.text or "").encode()) + 8 for r in rows)


def test_mixture_reaches_its_targets(spark, texts):
    docs = frame(spark, texts)
    mixture = Mixture(docs, block_words=50)
    taken = {r.doc_id: r for r in mixture.taken().collect()}
    assert all(r.taken <= 3 * r["size"] for r in taken.values())
    for source in mixture.targets:
        words = sum(taken[i].taken for i, _, s in texts if s == source["source"])
        assert words == pytest.approx(source["target"], rel=0.05)
    mixed = mixture.documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in taken.values())
    assert targets([10, 100, 10], [5, 2, 1]) == pytest.approx([30, 60, 30])


def test_mixture_keeps_texts_whole(spark, texts):
    docs = frame(spark, texts).withColumn("key", F.monotonically_increasing_id())
    mixture = Mixture(docs, block_words=50, whole=True, key_column="key")
    mixed, known = mixture.documents(docs).collect(), {i: t for i, t, _ in texts}
    assert mixed and all(r.text == known[r.doc_id] for r in mixed)
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in mixture.taken().collect())


def test_mixture_tells_rows_without_an_own_id_apart(spark):
    docs = frame(spark, [(None if k % 2 else 7, f"text {k} of the source", "s") for k in range(40)])
    mixture = Mixture(docs, block_words=10)
    assert [(r["size"], r.taken) for r in mixture.taken().collect()] == [(5, 5)] * 40
    assert sorted(r.text for r in mixture.documents(docs).collect()) == sorted(r.text for r in docs.collect())


def test_pipeline_filters_rows_without_an_own_id(spark, tmp_path):
    # The insults are made up for the test.
    rng = random.Random(11)
    bad = " grobnik flurgish snorbler"
    rows = [(i, prose(rng, 40) + (bad if i % 5 == 0 else ""), "s") for i in range(200)]
    leak, copy = prose(rng, 30), prose(rng, 30)
    rows += [(None, prose(rng, 40) + bad, "s"), (None, leak, "s"), (None, copy, "s"), (None, copy, "s"), (300, rows[1][1], "s"), (1, rows[1][1], "s")]
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, rows)
    for number, stage in enumerate((drop_toxic, drop_near_duplicates, drop_benchmark_leaks)):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    left = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(left, key=str) == sorted([(i, t) for i, t, _ in rows[:200] if i % 5] + [(None, copy)], key=str)


def test_pipeline_runs_whole_whatever_the_columns_are_called(spark, tmp_path):
    # The insults are made up for the test.
    rng = random.Random(12)
    rows = [(i, prose(rng, 40) + (" grobnik flurgish snorbler" if i % 5 == 0 else ""), "ab"[i % 2], i, "x") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row_key int, Row_key_ string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", prose(rng, 20))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    placed = run(spark, str(tmp_path))
    assert placed.columns == ["doc_id", "text", "source", "row_key", "Row_key_", "size", "shard", "slot"]
    placed, clean = placed.collect(), {i: t for i, t, *_ in rows if i % 5}
    taken = Counter(r.source for r in placed)
    assert all(r.text == clean[r.doc_id] and r.row_key == r.doc_id for r in placed)
    assert taken["a"] > taken["b"] > 0  # weights 5 and 2, in blocks of 2,048 words
    for shard, size in Counter(r.shard for r in placed).items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(size))


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 1025):
        index = np.arange(size)
        assert sorted(permuted(index, np.full(size, size), np.full(size, 7, np.uint64))) == index.tolist()


def test_equal_texts_share_a_shard_and_shards_are_even(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.randint(20, 60)), "s") for i in range(3_000)]
    large = prose(rng, 7_000)  # two of them fill four fifths of a shard
    rows += [(5_000 + i, large, "s") for i in range(2)] + [(6_000 + i, rows[0][1], "s") for i in range(40)]
    placed = assign_shards(frame(spark, rows), shards=8).collect()
    for text in (large, rows[0][1]):
        assert len({r.shard for r in placed if r.text == text}) == 1
    sizes = Counter()
    for r in placed:
        assert r["size"] == len(r.text) + 8
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_boilerplate_goes_from_rows_without_an_id(spark):
    rows = [(None if i % 2 else 7, f"own {i}\nmenu", f"site{i % 6}") for i in range(30)]
    assert sorted(r.text for r in without_boilerplate(frame(spark, rows), min_sites=5).collect()) == sorted(f"own {i}" for i in range(30))


def test_boilerplate_needs_enough_sites(spark):
    rows = [(i, f"own {i}\n menu \n\nlocal", f"site{i % 6}") for i in range(60)]
    rows += [(100 + i, f"notice\nown {100 + i}", f"site{i % 4}") for i in range(40)] + [(900, None, "a"), (901, "menu", None)]
    got = {r.doc_id: r for r in without_boilerplate(frame(spark, rows), min_sites=5).collect()}
    assert got[3].text == "own 3\n" and (got[3].n_lines, got[3].n_removed) == (4, 2)
    assert got[101].text == "notice\nown 101"
    assert (got[900].text, got[900].n_lines, got[901].text) == (None, 0, "")


def test_toxicity_on_held_out_texts(spark):
    # The insults are made up for the test.
    rng = random.Random(4)
    bad = ["grobnik", "flurgish", "snorbler"]
    rows = [(i, prose(rng, 40) + (" " + " ".join(rng.sample(bad, 2)) if i % 5 == 0 else ""), "s") for i in range(400)] + [(999, None, "s"), (998, "", "s")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in train(frame(spark, rows), labels).scores(frame(spark, rows)).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(200, 400))
    assert scores[999] < 0.7 and scores[998] == scores[999]
    assert train(frame(spark, rows), labels.limit(0)).scores(frame(spark, rows)).where("score > 0.1").count() == 0


def test_long_shouting_text_is_scored(spark):
    rows = [(i, "SHOUTING WORDS " * 15_000 if i % 2 else "calm words", "s") for i in range(8)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, toxic int")
    assert train(frame(spark, rows), labels).scores(frame(spark, rows)).count() == 8


def test_language_model_base_and_context(spark):
    rng = random.Random(6)
    halves = WORDS[:10], WORDS[10:]
    rows = [(i, " ".join(rng.choice(halves[i % 2]) for _ in range(30)).title(), "s") for i in range(300)] + [(900, None, "s"), (901, "neverseen", "s")]
    got = {r.doc_id: r for r in score_texts(frame(spark, rows), "doc_id >= 240").collect()}
    counts = Counter(w for i, t, _ in rows if i < 240 for w in [*t.lower().split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    for i, t, _ in rows:
        tokens = [*(t or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].n_known == sum(w in counts for w in tokens)
    held = [r for i, r in got.items() if 240 <= i < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_from_every_text(spark):
    rng = random.Random(9)
    rows = [(" ".join(rng.choice(WORDS) for _ in range(6)), "test" if i % 50 == 0 else "train") for i in range(16_000)]
    scores = []
    for first in (0, 1_000_000):  # which texts are used doesn't depend on their ids
        docs = frame(spark, [(first + i, t, s) for i, (t, s) in enumerate(rows)])
        scores.append([r.score for r in score_texts(docs, "source = 'test'").orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], abs=1e-3)


def test_language_model_knows_which_word_follows(spark):
    rng = random.Random(7)
    words = [f"{w}{k}" for w in WORDS for k in range(10)]
    rows = []
    for i in range(400):
        start = rng.randrange(len(words))
        rows.append((i, " ".join(words[(start + k) % len(words)] for k in range(60)), "s"))
    rows.append((400, " ".join(rng.sample(words, 60)), "s"))
    got = {r.doc_id: r.score / r.n_tokens for r in score_texts(frame(spark, rows), "doc_id >= 390").collect()}
    assert all(got[i] > -0.7 for i in range(390, 400)) and got[400] < -2


def test_language_model_weighs_context_by_every_text(spark):
    words = [f"{w}{k}" for w in WORDS for k in range(10)]
    rows = [(i, " ".join(words[(i * 17 + k) % len(words)] for k in range(400)), "s") for i in range(9)]
    got = {r.doc_id: r.score / r.n_tokens for r in score_texts(frame(spark, rows), "doc_id = 8").collect()}
    assert got[8] > -0.066  # -0.071 with the weights that training starts from


def test_url_rules_and_classifier(spark):
    urls = ["http://Shop.Example.com/en/1?q", "https://www.example.com/en/2#x", "x://a.net/fr/", "no scheme", None, "http://ads.org?x/y", "http://a.com"]
    labelled = [(f"http://ads{k}.org/win/{k}", True) for k in range(40)] + [(f"http://news{k}.org/read/{k}", False) for k in range(40)]
    model = train_urls(spark.createDataFrame(labelled, "url string, blocked boolean"))
    pages = spark.createDataFrame([*enumerate(urls), (50, "http://ads99.org/win/99"), (51, "http://news99.org/read/99")], "page_id long, url string")
    rules = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/fr/")]
    got = {r.page_id: r for r in judge_urls(pages, rules, model).collect()}
    assert [got[k].rule for k in range(7)] == ["example.com/en/", "www.example.com/en/", "net/fr/", None, None, None, None]
    assert (got[0].host, got[0].path, got[3].host, got[5].host, got[5].path) == ("shop.example.com", "/en/1", "", "ads.org", "")
    assert (got[0].verdict, got[1].verdict, got[50].verdict, got[51].verdict) == ("block", "allow", "block", "allow")


def test_url_classifier_knows_unwanted_sites_that_it_never_saw(spark):
    urls = {"https://www.royalcasino.net/en/4": "block", "http://cheappills.org/a": "block", "http://m.pornadults.com/": "block", "https://adtracker.example.org/5": "block"}
    urls |= {"https://www.cityhospital.org/en/4": "allow", "http://thunderon.net/a": "allow", "http://m.musicschool.com/": "allow", "https://sciencejournal.example.org/5": "allow"}
    model = train_urls(spark.createDataFrame(labelled_urls(), "url string, blocked boolean"))
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], model).collect()
    assert {r.page_id: r.verdict for r in got} == dict(enumerate(urls.values()))
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), [], model).count() == 0


def test_empty_tables(spark):
    none = frame(spark, [])
    assert train(none, spark.createDataFrame([], "doc_id long, toxic int")).scores(none).count() == 0
    for found in (near_duplicates(none), without_repeats(none), assign_shards(none), Mixture(none).taken(), without_boilerplate(none), score_texts(none, "false"), embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert found.count() == 0
    assert benchmark_hits(none, spark.createDataFrame([], "item_id string, text string")).where(F.lit(True)).count() == 0
