"""Ranked search against scoring every pair of item and document."""

import math
import random
import re
from collections import Counter

import numpy as np

from sluice.llm.ranked_search import Search, item_tree, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{k}" for k in range(60)] + ["Éclair", "straße", "中文", "OAK"]
ITEMS = "item_id string, text string, rank int, doc_id int"
DOCS = "doc_id long, text string, score int, item int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def all_scores(docs, items):
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, spread = sum(sum(b.values()) for _, b in bags), Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        found = []
        for doc, bag in bags:
            length = 25 + 75 * sum(bag.values()) * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * spread[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * length))
                for t in terms(text) if bag[t]
            )
            if score:
                found.append((-score, doc is None, doc))
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:10])]
    return sorted(out, key=str)


def test_ranks_match_scores_of_all_pairs(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice(WORDS[: rng.choice([8, 64])]) + rng.choice(["", ".", ","]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 50))) for k in range(700)]
    docs += [(1000 + k, docs[5][1]) for k in range(40)] + [(5, docs[5][1]), (None, docs[5][1]), (2000, None), (2001, ""), (2002, "?!"), (2003, text(30_000))]
    items = [(f"i{k}", text(rng.randint(1, 30))) for k in range(50)] + [("copy", docs[5][1]), ("none", None), ("empty", " "), ("unknown", "zzz"), ("i0", "oak")]
    rows = spark.createDataFrame([(*i, 0, 0) for i in items + items[:3]], ITEMS)
    found = ranked_documents(spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS).repartition(5), rows)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = all_scores(docs, items)
    assert sorted((tuple(r) for r in found.collect()), key=str) == want
    # Items in many parts find the same.
    monkeypatch.setattr("sluice.llm.ranked_search.PART_BYTES", 1_000)
    assert sorted((tuple(r) for r in ranked_documents(spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS), rows).collect()), key=str) == want


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "oak", 0, 0)], DOCS), spark.createDataFrame([("a", "oak", 0, 0)], ITEMS)
    assert ranked_documents(docs.limit(0), items).collect() == []
    assert ranked_documents(docs, items.limit(0)).collect() == []


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(3)
    topics = rng.integers(0, 40, 4_000)
    values = np.zeros((4_000, 400), np.float32)
    for k, topic in enumerate(topics):
        values[k, topic * 10 + rng.integers(0, 10, 5)] = rng.integers(1, 1_000, 5)
    vectors = [(np.arange(t * 10, t * 10 + 10), np.full(10, 3.0)) for t in range(40)]
    search = Search(item_tree(vectors, np.ones(400)), np.zeros(40, np.int64))
    order = np.argsort(topics, kind="stable")
    search.add(order, values[order])
    assert search.compared < 0.3 * 40 * 4_000
    for t in range(40):
        scores = values @ np.bincount(vectors[t][0], vectors[t][1], 400)
        assert list(search.best[t][1]) == list(np.lexsort((np.arange(4_000), -scores))[:10])
