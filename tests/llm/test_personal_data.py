"""Personal data: the usual notations against plain patterns, the random field against brute force and on held-out lines.

All addresses and numbers are invented.
"""

import itertools
import random
import re

import numpy as np
import pytest

from sluice.llm.personal_data import KINDS, LABELS, PLACES, _ALLOWED, _features, Chain, find_personal_data, read_tokens, train, usual_spans
from sluice.llm.personal_data_lines import labelled_lines

LINES = "text string, spans array<struct<kind: string, start: int, end: int>>"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = "0246813579"
    return sum(int(d) if k % 2 == 0 else int(doubled[int(d)]) for k, d in enumerate(digits[::-1])) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


@pytest.fixture(scope="module")
def chain(spark):
    return train(spark.createDataFrame(labelled_lines(), LINES))


def test_usual_spans_match_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1290@@..-+ ( )%_\n") for _ in range(rng.randint(0, 40)))
        assert [(KINDS[kind], start, end) for kind, start, end in usual_spans(text)] == plain_spans(text)
    for text in ("@" * 100_000, "a" * 100_000, "1" * 100_000, "+1" + "." * 100_000, "1." * 50_000):
        assert usual_spans(text) == [] or text.startswith("1.")


def test_decoding_finds_the_likeliest_labels():
    rng = np.random.default_rng(5)
    chain = Chain(rng.normal(size=(PLACES, LABELS)), rng.normal(size=(LABELS, LABELS)))
    shapes = [[9, 40, 7], [12], [3, 3, 80, 6]]
    for row, labels in zip(shapes, chain.decode(shapes), strict=True):
        scores = chain.weights[_features(np.array([row]))[0]].sum(axis=1)
        value = lambda path: _ALLOWED[0, path[0]] + sum(scores[k, y] for k, y in enumerate(path)) + sum((chain.steps + _ALLOWED)[a, b] for a, b in itertools.pairwise(path))
        assert tuple(labels) == max(itertools.product(range(LABELS), repeat=len(row)), key=value)


def test_unusual_notations_are_added_and_usual_ones_stay(spark, chain):
    lines = {
        "reor nd (310) 555-4510 ntinwh ea": "(310) 555-4510",
        "thing 521-555-6210 eron": "521-555-6210",
        "ask uma.23 (at) post.example.com oroues": "uma.23 (at) post.example.com",
        "é +1 (605) 555-9305 4111111111111111 on": "+1 (605) 555-9305|4111111111111111",
        "é ann@example.com or +1 (605) 555-9305": "ann@example.com|+1 (605) 555-9305",
        "in 1999 there were 12 of 300, at 10:30": "",
        'token = "5e51a4499e3950eabef3742d6cf40b27b4e61a74a"': "",
        "the and of it is": "",
    }
    texts = [*lines, None, "", "word " * 50_000 + "call 743-555-3824 now"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)] + [(None, texts[0], 0)], "doc_id long, text string, spans int")
    found = {r.doc_id: r.spans for r in find_personal_data(docs, chain).collect()}
    assert len(found) == len(texts) + 1
    for k, text in enumerate(texts):
        got = sorted((s.start, s.end) for s in found[k])
        want = lines[text] if text in lines else "743-555-3824" if text else ""
        assert "|".join(text[a:b] for a, b in got) == want
        assert [(s.kind, s.start, s.end) for s in found[k] if s.usual] == plain_spans(text or "")
    assert [tuple(s) for s in found[None]] == [tuple(s) for s in found[0]]


def test_addresses_without_digits_or_common_marks_are_found(spark, chain):
    texts = {
        "please ask ann at example.org about it": "ann at example.org",
        "write to uma(at)post.example.com please": "uma(at)post.example.com",
        "contact bob [AT] mail.example.net today": "bob [AT] mail.example.net",
        "nothing. nothing. At home.\nnothing. " * 200: "",
        "word " * 700 + "mail ann AT example DOT org now" + " word" * 700: "ann AT example DOT org",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs, chain).collect()}
    for k, (text, want) in enumerate(texts.items()):
        assert "|".join(text[s.start : s.end] for s in found[k]) == want


def test_tokens_are_runs_of_digits_and_letters_and_single_marks():
    rng = random.Random(3)
    texts = ["".join(rng.choice("aAt do\u00b2\u0663\u00e9\u00c9K_ 0\uff191.@\n ") for _ in range(rng.randint(0, 30))) for _ in range(3_000)]
    edges = np.append(0, np.cumsum([len(t) for t in texts]))
    tokens = read_tokens("".join(texts), edges)
    want = [(e + m.start(), e + m.end()) for t, e in zip(texts, edges) for m in re.finditer(r"[0-9]+|[^\W\d_]+|\S", t)]
    assert list(zip(tokens.start, tokens.end, strict=True)) == want


def test_phones_without_their_country_code_are_found_in_documents(spark, sf001, chain):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("text like '%+1 (%'")
    full = {r.doc_id: sum(s.kind == "phone" for s in r.spans) for r in find_personal_data(docs, chain).collect()}
    short = docs.selectExpr("doc_id", "replace(text, '+1 (', '(') as text")
    found = {r.doc_id: sum(s.kind == "phone" for s in r.spans) for r in find_personal_data(short, chain).collect()}
    assert sum(full.values()) > 10
    assert sum(min(found[k], n) for k, n in full.items()) >= 0.9 * sum(full.values())


def test_without_labelled_lines_only_usual_notations_are_found(spark):
    chain = train(spark.createDataFrame([(None, None)], LINES))
    docs = spark.createDataFrame([(1, "ann@example.com, bob (at) example.com")], "doc_id long, text string")
    assert [(s.start, s.end) for s in find_personal_data(docs, chain).first().spans] == [(0, 15)]
    assert find_personal_data(docs.limit(0), chain).collect() == []
