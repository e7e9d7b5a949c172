"""Periodic runs: stretches of a text in which the same words repeat back to back.

Each text is compressed by Re-Pair: the pair of neighbouring symbols that
occurs most often becomes a new symbol, until no pair occurs twice.  Pairs that
are more frequent than both their neighbours don't compete, so they are
replaced in the same pass.  What is left of a text is halved until single
symbols remain, which makes one tree of it.

Every run crosses the inner boundary of the lowest tree node that holds it
whole.  So the runs at a boundary are computed once for each symbol, in the
first place where the symbol stands, and copied to all its other places; runs
that lie inside a longer one of the same period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import mix, split_words, text_bytes, text_slices

#: A run repeats its period so many times, and has so many words, at least.
MIN_REPEATS, MIN_WORDS = 4, 6
#: Periods tried at once.
BLOCK = 1 << 21

_BASE = np.uint64(0x9FB21C651E98DF25)
_STEP = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class Nodes:
    """Stretches of the text with an inner boundary: words ``start`` to ``mid - 1`` and ``mid`` to ``end - 1``."""

    start: np.ndarray
    mid: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class Grammar:
    """Symbols from ``first_rule`` on stand for a pair of earlier ones; ``passes`` tells how many existed after each pass."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    place: np.ndarray
    size: np.ndarray
    passes: list[int]
    symbols: np.ndarray
    places: np.ndarray
    texts: np.ndarray


def compress(words: np.ndarray, owner: np.ndarray) -> Grammar:
    """Re-Pair over several texts at once; ``words`` are numbers from 0, different in different texts."""
    kinds = int(words.max(initial=-1)) + 1
    most = 2 * len(words) + kinds + 1  # each new symbol shortens the sequence
    symbols, place = words.astype(np.int64), np.arange(len(words))
    left, right, first, passes = [], [], [], [kinds]
    live = np.append(owner[1:] == owner[:-1], False)[: len(words)]
    while live.any():
        at = np.flatnonzero(live)
        pair = symbols[at] * most + symbols[at + 1]
        order = np.argsort(pair, kind="stable")
        edge = np.flatnonzero(np.diff(pair[order], prepend=-1))
        counts = np.diff(np.append(edge, len(at)))
        times = np.empty(len(at), np.int64)
        times[order] = np.repeat(counts, counts)
        often = times > 1
        live[at[~often]] = False
        at, pair, times = at[often], pair[often], times[often]
        if not len(at):
            break
        near = np.diff(at) == 1
        same = near & (pair[1:] == pair[:-1])
        later = near & ((times[1:] > times[:-1]) | ((times[1:] == times[:-1]) & (pair[1:] > pair[:-1])))
        # Of equal pairs that overlap, as in "a a a a", every other one is taken.
        chain = np.flatnonzero(np.append(True, ~same))
        step = np.arange(len(at)) - np.repeat(chain, np.diff(np.append(chain, len(at))))
        take = (step % 2 == 0) & ~np.append(later, False) & ~np.append(False, near & ~later & ~same)

        at = at[take]
        new, seen, number = np.unique(pair[take], return_index=True, return_inverse=True)
        left.append(new // most)
        right.append(new % most)
        first.append(place[at[seen]])
        symbols[at] = passes[-1] + number
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, place, live = symbols[keep], place[keep], live[keep]
        # Only pairs that were frequent, or hold a new symbol, can be frequent now.
        fresh = symbols >= passes[-1]
        passes.append(passes[-1] + len(new))
        live |= fresh
        live[:-1] |= fresh[1:]
        live &= np.append(owner[place[1:]] == owner[place[:-1]], False)

    left, right, first = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right, first))
    size = np.ones(passes[-1], np.int64)
    for low, high in zip(passes, passes[1:]):
        size[low:high] = size[left[low - kinds : high - kinds]] + size[right[low - kinds : high - kinds]]
    return Grammar(kinds, left, right, first, size, passes, symbols, place, owner[place])


def halves(grammar: Grammar, words: int) -> Iterator[Nodes]:
    """The nodes above the symbols that are left of each text."""
    ends = np.append(grammar.places, words)
    cuts = np.flatnonzero(np.diff(grammar.texts, prepend=-1, append=-1))
    low, high = cuts[:-1], cuts[1:]
    while len(low):
        use = (high - low > 1) & (ends[high] - ends[low] >= MIN_WORDS)
        low, high = low[use], high[use]
        mid = (low + high) // 2
        yield Nodes(ends[low], ends[mid], ends[high])
        low, high = np.concatenate([low, mid]), np.concatenate([mid, high])


class Matcher:
    """Compares stretches of the word sequence by hashes of their beginnings."""

    def __init__(self, codes: np.ndarray):
        self.power = np.full(len(codes) + 1, _BASE, np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.power[:-1], out=self.sums[1:])
        self.codes = codes

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` and from ``b`` are the same; ``b`` is not before ``a``."""
        return (self.sums[a + length] - self.sums[a]) * self.power[b - a] == self.sums[b + length] - self.sums[b]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on (or before them) are the same, up to ``most``."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(int(most.max(initial=0)).bit_length())):
            fits = np.flatnonzero(found + (1 << k) <= most)
            shift = -found[fits] - (1 << k) if back else found[fits]
            found[fits[self.equal(a[fits] + shift, b[fits] + shift, 1 << k)]] += 1 << k
        return found


def runs_at(matcher: Matcher, nodes: Nodes) -> tuple[np.ndarray, ...]:
    """Node, start, end and period of the runs inside the nodes that have two whole periods beside the boundary.

    A run of four periods that crosses the boundary has two on one of its sides.
    """
    found = []
    whole = (nodes.end - nodes.start) // MIN_REPEATS
    for right in (True, False):
        side = nodes.end - nodes.mid if right else nodes.mid - nodes.start
        ends = np.cumsum(np.minimum(side // 2, whole))
        for begin in range(0, int(ends[-1]) if len(ends) else 0, BLOCK):
            number = np.arange(begin, min(begin + BLOCK, int(ends[-1])))
            node = np.searchsorted(ends, number, side="right")
            period = number - np.append(0, ends)[node] + 1
            at = nodes.mid[node] if right else nodes.mid[node] - 1
            use = matcher.codes[at] == matcher.codes[at + period if right else at - period]
            node, period = node[use], period[use]
            a = nodes.mid[node] - (0 if right else 2 * period)
            use = matcher.equal(a, a + period, period)
            node, period, a = node[use], period[use], a[use]
            start = a - matcher.common(a, a + period, a - nodes.start[node], back=True)
            end = a + period + matcher.common(a, a + period, nodes.end[node] - a - period)
            use = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
            found.append((node[use], start[use], end[use], period[use]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def spread(grammar: Grammar, matcher: Matcher) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, end and period of the runs at the boundaries of symbols, in every place where the symbols stand."""
    base = grammar.first_rule
    if base == len(grammar.size):
        return
    size, place = grammar.size, grammar.place
    long = np.flatnonzero(size[base:] >= MIN_WORDS)
    node, start, end, period = runs_at(matcher, Nodes(place[long], (place + size[grammar.left])[long], (place + size[base:])[long]))
    order = np.argsort(node, kind="stable")
    rule, start, end, period = long[node[order]], start[order], end[order], period[order]
    start, end = start - place[rule], end - place[rule]
    count = np.bincount(rule, minlength=len(place))
    first = np.cumsum(count) - count

    busy = np.append(np.zeros(base, dtype=bool), count > 0)
    for low, high in zip(grammar.passes, grammar.passes[1:]):
        busy[low:high] |= busy[grammar.left[low - base : high - base]] | busy[grammar.right[low - base : high - base]]
    symbol, at = grammar.symbols, grammar.places
    while True:
        use = busy[symbol]
        rule, at = symbol[use] - base, at[use]
        if not len(rule):
            return
        times = count[rule]
        which = np.repeat(first[rule] - np.cumsum(times) + times, times) + np.arange(times.sum())
        yield np.repeat(at, times) + start[which], np.repeat(at, times) + end[which], period[which]
        symbol = np.concatenate([grammar.left[rule], grammar.right[rule]])
        at = np.concatenate([at, at + size[grammar.left[rule]]])


def find_runs(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of all runs, ordered by start and period.

    ``codes`` are hashes of the words of several texts, ``owner`` the text of
    each; words are counted across the texts.
    """
    codes = mix(codes + owner.astype(np.uint64) * _STEP)
    grammar = compress(np.unique(codes, return_inverse=True)[1], owner)
    matcher = Matcher(codes)
    found = [runs_at(matcher, nodes)[1:] for nodes in halves(grammar, len(codes))]
    found += spread(grammar, matcher)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(x) for x in zip(*found, strict=True))
    # Within a period, drop what lies inside an earlier or longer run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + period * (len(codes) + 1)
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])[: len(reach)]
    start, end, period = start[whole], end[whole], period[whole]
    # A stretch also repeats with the multiples of its smallest period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    least = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[: len(start)]
    start, end, period = start[least], end[least], period[least]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _find(columns: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(*text_bytes(part.column("text")))
            start, end, period = find_runs(words.hash, words.owner)
            drop = np.cumsum(np.bincount(start + period, minlength=len(words.hash) + 1) - np.bincount(end, minlength=len(words.hash) + 1)) > 0
            texts = []
            for text, low, high in zip(part.column("text"), words.first, words.first[1:]):
                kept = (text.as_py() or b"").split()
                if drop[low:high].any():
                    kept = [kept[k] for k in np.flatnonzero(~drop[low:high])]
                texts.append(b" ".join(kept))
            ends = np.searchsorted(start, words.first).astype(np.int32)
            fields = [pa.array(start - np.repeat(words.first[:-1], np.diff(ends))), pa.array(end - start), pa.array(period)]
            runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))
            yield pa.record_batch([part.column("doc"), pa.array(words.counts), runs, pa.array(texts, pa.binary()).cast(pa.string())], columns)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the runs of every text and leave one period of each.

    A run is a stretch of words that lie one period apart from equal ones, for
    at least four periods and six words, and that can't be extended; its
    period is the smallest possible.  Returns the id, ``n_words``, ``runs``
    (start, length and period in words, ordered by start and period) and
    ``text``: the words outside all runs and those in the first period of
    every run that holds them, joined by single spaces.  There is one row per
    input row, whatever its id; a null text has no words and gives an empty one.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    columns = ["doc", "n_words", "runs", "text"]
    found = texts.mapInArrow(partial(_find, columns), f"doc {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    return found.withColumnRenamed("doc", id_column)
