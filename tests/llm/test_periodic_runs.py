"""Periodic runs against a version that tries every period at every word."""

import random

import numpy as np

from sluice.llm.periodic_runs import compress, find_runs, periodic_runs


def runs_of(words):
    """Start, length and smallest period of all runs."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = [rng.choice("abc") for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        part = [rng.choice("abcd") for _ in range(rng.randint(1, 9))]
        words += part * rng.randint(2, 9) + part[: rng.randint(0, len(part))] + [rng.choice("abcd") for _ in range(rng.randint(0, 5))]
    return words


def test_runs_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(repetitive(rng)) for _ in range(400)]
    texts += [None, "", " \n ", "a", "a a a a a", "a a a a a a", "ab " * 30_000, " ".join(str(k % 700) for k in range(3_000)), "x" * 100_000]
    rows = [(k, t, 0, "other") for k, t in enumerate(texts)] + [(None, "b b b b b b b", 0, None), (3, texts[3], 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, doc string")
    got = periodic_runs(docs).collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted(k for k, *_ in rows if k is not None)
    for r in got:
        words = ("b b b b b b b" if r.doc_id is None else texts[r.doc_id] or "").split()
        want = runs_of(words)
        assert [tuple(x) for x in r.runs] == want and r.n_words == len(words)
        drop = {k for start, length, period in want for k in range(start + period, start + length)}
        assert r.text == " ".join(w for k, w in enumerate(words) if k not in drop)


def test_no_texts_give_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_grammar_spells_the_texts_and_repeats_no_pair():
    rng = random.Random(7)
    words = np.array([rng.randrange(4) for _ in range(3_000)])
    grammar = compress(words, np.zeros(len(words), np.int64))

    def spelled(symbol):
        if symbol < grammar.first_rule:
            return [symbol]
        rule = symbol - grammar.first_rule
        return spelled(grammar.left[rule]) + spelled(grammar.right[rule])

    assert [w for s in grammar.symbols for w in spelled(s)] == words.tolist()
    pairs = list(zip(grammar.symbols, grammar.symbols[1:]))
    assert len(pairs) == len(set(pairs)) and len(grammar.symbols) < len(words) / 2
    assert all(len(x) == 0 for x in find_runs(np.zeros(0, np.uint64), np.zeros(0, np.int64)))
