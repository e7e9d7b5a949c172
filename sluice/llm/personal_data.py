"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the usual notations.  A linear-chain conditional random
field finds those that people write differently, such as "ann (at) example dot
org" or a phone number without its country code.  It labels small tokens (runs
of digits, words, single marks) by their shapes and those of their neighbours,
is trained from a small table of labelled lines, and decodes every token of
every text, many pieces of text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import mix, text_bytes, text_slices

KINDS = ["email", "ip", "card", "phone"]
#: Labelled lines used for training at most.
MAX_LABELLED = 5_000
#: Longer texts are decoded in pieces of so many tokens, each with so many more on both sides.
PIECE, MARGIN = 500, 50
#: Tokens decoded at once, padding included.
TOKENS = 1 << 17
PLACES = 1 << 14
LABELS = 1 + 2 * len(KINDS)  # outside; then for each kind its first token and its others

Span = tuple[int, int, int]  # number of the kind, start and end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Words that the model knows as such; all others are known by their shape.
CUES = "at dot com org net edu info mail email contact write reach phone call tel telephone mobile fax ring ext text card visa credit debit paid ip host server address ping order invoice id no page year version token key price total room".split()
#: What an e-mail address can look like when its marks are set apart or spelled out.
_SPELLED = re.compile(r"""[\w%+-]+(?:DOT[\w%+-]+)*(?:\s*@\s*|\s+at\s+|\s*[(\[{<]\s*at\s*[)\]}>]\s*)[\w-]+(?:DOT[\w-]+)+""".replace("DOT", r"(?:\.|\s+dot\s+|\s*[(\[{<]\s*dot\s*[)\]}>]\s*)"), re.IGNORECASE)
SPACE, DIGIT, LETTER, MARK = range(4)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    turned = [int(d) for d in reversed(digits)]
    return (sum(turned[::2]) + sum(sum(divmod(2 * d, 10)) for d in turned[1::2])) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """Whether the numbers, or the marks of an address, in ``text`` can be of that kind."""
    digits = "".join(re.findall("[0-9]", text))
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "email":
        return _SPELLED.fullmatch(text) is not None
    return 9 <= len(digits) <= 15


def usual_spans(text: str) -> list[Span]:
    """Spans in the usual notations, by kind and start; those of one kind don't overlap."""
    emails, ips, cards, done, at = [], [], [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            emails.append((0, start, done))
        at = text.find("@", done)
    for number in _NUMBERS.finditer(text):
        for spans, kind, pattern in ((ips, 1, _IP), (cards, 2, _CARD)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text, *number.span()) if holds(KINDS[kind], m.group())]
    phones = [(3, *m.span()) for m in _PHONE.finditer(text) if holds("phone", m.group())]
    return emails + ips + cards + phones


def _character(c: str) -> tuple[int, int, bool, bool]:
    """What a character is, its lower-case form (1 unless that is ASCII), and whether it is a letter proper and upper-case."""
    lower = c.lower()
    kind = SPACE if c.isspace() else DIGIT if c in "0123456789" else LETTER if c.isalnum() and not c.isdecimal() else MARK
    return kind, ord(lower) if lower.isascii() else 1, c.isalpha(), c.isupper()


@lru_cache(maxsize=1)
def _ascii() -> np.ndarray:
    return np.array([_character(chr(k)) for k in range(128)], np.uint8)


@lru_cache(maxsize=1)
def _cues() -> tuple[np.ndarray, np.ndarray]:
    """The cue words as sorted numbers, seven bits a letter, and the place of each in the list."""
    return np.unique([sum(ord(c) << 7 * k for k, c in enumerate(word)) for word in CUES], return_index=True)


@dataclass(frozen=True)
class Tokens:
    """Runs of digits, words and single marks: a number for the shape of each, and its place in characters."""

    shape: np.ndarray
    start: np.ndarray
    end: np.ndarray


def read_tokens(text: str, edges: np.ndarray) -> Tokens:
    """Tokens of several texts in one string; ``edges`` has the start of each and the end of the last."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    about = _ascii()[np.minimum(points, 127)]
    wide = np.flatnonzero(points > 127)
    if len(wide):
        others, which = np.unique(points[wide], return_inverse=True)
        about[wide] = np.array([_character(chr(c)) for c in others], np.uint8)[which]
    kind, lower, alpha, upper = np.ascontiguousarray(about.T)
    edge = np.zeros(len(points) + 1, bool)
    edge[edges] = True
    cut = edge.copy()
    cut[1:-1] |= (kind[1:] != kind[:-1]) | (kind[1:] == MARK)
    start, end = np.flatnonzero((kind != SPACE) & cut[:-1]), np.flatnonzero((kind != SPACE) & cut[1:]) + 1
    size, first = end - start, kind[start]
    shape = 100 + np.minimum(points[start], 128).astype(np.int64)
    shape[first == DIGIT] = np.minimum(size[first == DIGIT], 20)
    words = np.flatnonzero((first == LETTER) & (alpha[start] > 0))
    shape[words] = 30 + np.minimum(size[words], 3) + 4 * upper[start[words]].astype(np.int64)
    cues, place = _cues()
    words = words[size[words] <= max(map(len, CUES))]
    number = np.zeros(len(words), np.int64)
    for k in range(max(map(len, CUES))):
        letters = lower[np.minimum(start[words] + k, len(lower) - 1)].astype(np.int64)
        number |= np.where(size[words] > k, letters, 0) << 7 * k
    near = np.minimum(np.searchsorted(cues, number), len(cues) - 1)
    known = cues[near] == number
    shape[words[known]] = 300 + place[near[known]]
    return Tokens(2 * shape + ((kind[start - 1] == SPACE) & ~edge[start]), start, end)


def _features(shapes: np.ndarray) -> np.ndarray:
    """Places in the weight table of each token's features; ``shapes`` has a row for each stretch, 0 where it has ended."""
    x = np.pad(shapes.astype(np.uint64), ((0, 0), (3, 3)))
    wide = shapes.shape[1]
    around = [x[:, 3 + k : 3 + k + wide] for k in range(-3, 4)]
    shift = np.uint64(10)
    pairs = [a << shift | b for a, b in pairwise(around[1:6])]
    triples = [around[k] << shift << shift | around[k + 1] << shift | around[k + 2] for k in (1, 2, 3)]
    every = [*around[1:6], *pairs, *triples, triples[0] << shift | around[0], triples[2] << shift | around[6]]
    return np.stack([mix(f * np.uint64(32) + np.uint64(k + 1)) & np.uint64(PLACES - 1) for k, f in enumerate(every)], axis=2).astype(np.int64)


#: A kind's later tokens follow only its own.
_ALLOWED = np.array([[0.0 if b == 0 or b % 2 or a in (b, b - 1) else -1e4 for b in range(LABELS)] for a in range(LABELS)])


def _sum_log(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _padded(rows: Sequence[Sequence[int]]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), np.int64)
    for k, row in enumerate(rows):
        out[k, : len(row)] = row
    return out


@dataclass
class Chain:
    """The random field: a weight for each feature and label, and for each pair of labels that follow one another."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, shapes: Sequence[Sequence[int]]) -> list[np.ndarray]:
        """The likeliest labels of each stretch (Viterbi)."""
        table = _padded(shapes)
        scores = np.zeros((*table.shape, LABELS), np.float32)
        weights, features = self.weights.astype(np.float32), _features(table)
        for k in range(features.shape[2]):
            scores += weights.take(features[:, :, k], axis=0)
        # By token, label and stretch, so that each step works on long rows.
        best, real = np.ascontiguousarray(scores.transpose(1, 2, 0)), np.ascontiguousarray(table.T > 0)
        steps = (self.steps + _ALLOWED).astype(np.float32)
        best[0] += _ALLOWED[0][:, None]
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + steps[:, :, None]).max(axis=0)
            if not real[t].all():
                best[t] = np.where(real[t], best[t], best[t - 1])
        labels = np.zeros(real.shape, np.int8)
        labels[-1] = last = best[-1].argmax(axis=0)
        for t in reversed(range(1, len(best))):
            last = np.where(real[t], (best[t - 1] + steps[:, last]).argmax(axis=0), last)
            labels[t - 1] = last
        return [labels[: len(s), k] for k, s in enumerate(shapes)]


def fit(shapes: list[list[int]], labels: list[list[int]], rounds: int = 150, rate: float = 0.3, ridge: float = 0.02) -> Chain:
    """Maximum likelihood with a ridge penalty, by full gradients with a step size per weight (AdaGrad)."""
    table, gold = _padded(shapes), _padded(labels)
    real, features = table > 0, _features(table)
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(*table.shape, -1)
    wide = table.shape[1]
    target = np.eye(LABELS)[gold] * real[:, :, None]
    follows = np.einsum("bti,btj->ij", target[:, :-1], target[:, 1:])
    weights, steps = np.zeros((len(used), LABELS)), np.zeros((LABELS, LABELS))
    seen, seen_steps = np.full(weights.shape, 1e-6), np.full(steps.shape, 1e-6)
    for _ in range(rounds):
        scores = weights[features].sum(axis=2)
        moves = steps + _ALLOWED
        ahead, behind = np.zeros(scores.shape), np.zeros(scores.shape)
        ahead[:, 0] = scores[:, 0] + _ALLOWED[0]
        for t in range(1, wide):
            ahead[:, t] = np.where(real[:, t, None], _sum_log(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t], ahead[:, t - 1])
        for t in reversed(range(wide - 1)):
            behind[:, t] = np.where(real[:, t + 1, None], _sum_log(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        whole = _sum_log(ahead[:, -1], 1)[:, None, None]
        chance = np.exp(ahead + behind - whole) * real[:, :, None]
        pairs = ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[:, None]
        pairs = (np.exp(np.minimum(pairs, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        step = ridge * weights
        error = (chance - target).reshape(-1, LABELS)
        for k in range(features.shape[2]):
            for label in range(LABELS):
                step[:, label] += np.bincount(features[:, :, k].ravel(), error[:, label], len(used))
        seen += step * step
        weights -= rate * step / np.sqrt(seen)
        step = ridge * steps + pairs - follows
        seen_steps += step * step
        steps -= rate * step / np.sqrt(seen_steps)
    every = np.zeros((PLACES, LABELS))
    every[used] = weights
    return Chain(every, steps)


def train(labelled: DataFrame, text_column: str = "text", spans_column: str = "spans", most: int = MAX_LABELLED) -> Chain:
    """Learn from texts with their spans (``kind``, ``start`` and ``end`` in characters).

    At most ``most`` texts are used, which bounds what reaches the driver; null
    texts are ignored and null spans mean none.  Without any text nothing is
    ever found beyond the usual notations.
    """
    shapes, labels = [], []
    for r in labelled.select(F.col(text_column).alias("text"), F.col(spans_column).alias("spans")).where("text is not null").limit(most).collect():
        tokens = read_tokens(r["text"], np.array([0, len(r["text"])]))
        if len(tokens.shape):
            shapes.append(tokens.shape)
            labels.append([0] * len(tokens.shape))
            for span in r["spans"] or ():
                inside = [k for k, (a, b) in enumerate(zip(tokens.start, tokens.end, strict=True)) if a >= span["start"] and b <= span["end"]]
                for k in inside:
                    labels[-1][k] = 1 + 2 * KINDS.index(span["kind"]) + (k > inside[0])
    return fit(shapes, labels) if shapes else Chain(np.zeros((PLACES, LABELS)), np.zeros((LABELS, LABELS)))


def added_spans(chain: Chain, text: str, edges: np.ndarray) -> list[list[Span]]:
    """What the chain finds in each of the texts that ``text`` joins at ``edges`` and can be of its kind."""
    tokens = read_tokens(text, edges)
    first = np.searchsorted(tokens.start, edges)
    pieces = [(k, at, min(at + PIECE, b)) for k, (a, b) in enumerate(pairwise(first.tolist())) for at in range(a, b, PIECE)]
    reach = [(max(a - MARGIN, first[k]), min(b + MARGIN, first[k + 1])) for k, a, b in pieces]
    order = sorted(range(len(pieces)), key=lambda p: reach[p][1] - reach[p][0])
    found: list[list[Span]] = [[] for _ in edges[1:]]
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and (end + 1 - at) * (reach[order[end]][1] - reach[order[end]][0]) <= TOKENS:
            end += 1
        some = order[at:end]
        at = end
        for p, labels in zip(some, chain.decode([tokens.shape[slice(*reach[p])] for p in some]), strict=True):
            (owner, begin, stop), low = pieces[p], reach[p][0]
            for one in np.flatnonzero(labels[begin - low : stop - low] % 2) + begin - low:
                last = one
                while last + 1 < len(labels) and labels[last + 1] == labels[one] + 1:
                    last += 1
                kind, a, b = int(labels[one]) // 2, int(tokens.start[low + one]), int(tokens.end[low + last])
                if holds(KINDS[kind], text[a:b]):
                    found[owner].append((kind, a - int(edges[owner]), b - int(edges[owner])))
    return found


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())]))


def _find(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            text = data.tobytes().decode()
            edges = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
            spans = []
            for (a, b), added in zip(pairwise(edges.tolist()), added_spans(shared.value, text, edges), strict=True):
                usual = usual_spans(text[a:b])
                free = [s for s in added if all(s[2] <= start or s[1] >= end for _, start, end in usual)]
                spans.append([(*s, True) for s in usual] + [(*s, False) for s in free])
            rows = [[dict(zip(("kind", "start", "end", "usual"), (KINDS[s[0]], *s[1:]), strict=True)) for s in sorted(row)] for row in spans]
            yield pa.record_batch([part.column("doc"), pa.array(rows, _SPANS)], ["doc", "spans"])


def find_personal_data(docs: DataFrame, chain: Chain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the id and ``spans``: ``kind``, ``start``, ``end`` (characters,
    end excluded) and ``usual`` (found by a fixed pattern), ordered by kind
    (email, ip, card, phone) and start, one row per input row.  What the random
    field finds is added where it overlaps no usual span and its numbers can be
    of that kind.  Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    texts = docs.select(F.col(id_column).alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    found = texts.mapInArrow(lambda b: _find(shared, b), f"doc {kind}, spans array<struct<kind: string, start: long, end: long, usual: boolean>>")
    return found.withColumnRenamed("doc", id_column)
