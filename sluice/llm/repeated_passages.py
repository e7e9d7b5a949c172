"""Removal of passages that already occurred earlier in the corpus.

A window of consecutive words is repeated if the same words start anywhere
earlier.  Keeping every window of the corpus would cost many times its size,
so each window is filed under its anchor: of the short word grams in it, the
one with the lowest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share one, which leaves one *run* of windows per anchor.

Runs with equal words are settled by their hashes.  Where an anchor has
different runs, their words are brought together in shards; each shard streams
them, in corpus order, through a suffix automaton, whose matching statistics
tell how many of the last words occurred before.  Sending every shard's
automaton to all documents would cost shards times documents; sharding both
sides by anchor compares the same text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.texts import Words, mix, split_words, text_bytes, text_slices
from sluice.session import materialize

WINDOW = 20
GRAM = 8
#: An anchor with more different runs than this is split into its single windows.
MOST_RUNS = 1000

_STEP = np.uint64(0xA0761D6478BD642F)
_RUN = "key long, run long, doc long, start int, windows int"


def anchored_runs(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: the anchor's hash, the text, the first window and the number of windows."""
    codes, size = words.hash, len(words.hash) - window + 1
    if size < 1:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    grams = _hashes(codes, np.arange(len(codes) - gram + 1), gram)
    least, place = grams[:size].copy(), np.zeros(size, dtype=np.int16)
    for k in range(1, window - gram + 1):
        lower = grams[k : k + size] < least
        np.copyto(least, grams[k : k + size], where=lower)
        place[lower] = k
    owner = words.owner[:size]
    start = np.flatnonzero(words.first[1:][owner] - np.arange(size) >= window)
    anchor = start + place[start]
    at = np.flatnonzero(np.diff(anchor, prepend=-1))
    return least[start[at]], owner[start[at]], start[at], np.diff(np.append(at, len(start)))


def _hashes(codes: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Hash of the ``length`` words from each ``start``."""
    out, length = np.zeros(len(start), dtype=np.uint64), np.broadcast_to(length, len(start))
    for k in range(int(length.max(initial=0))):
        use = slice(None) if (length > k).all() else np.flatnonzero(length > k)
        out[use] = mix(out[use] * _STEP + codes[start[use] + k])
    return out


def _runs(window: int, gram: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each document.  Of equal runs in a batch only the earliest is passed on; the others get no ``run``."""
    for batch in batches:
        parts = []
        for part in text_slices(batch, "text"):
            words = split_words(*text_bytes(part.column("text")))
            key, owner, start, windows = anchored_runs(words, window, gram)
            run = _hashes(words.hash, start, windows + window - 1)
            parts.append((key, run, part.column("doc").to_numpy()[owner], start - words.first[owner], windows))
        if parts:
            yield _first_of_each(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _first_of_each(key, run, doc, start, windows, *more: pa.Array) -> pa.RecordBatch:
    order = np.lexsort((start, doc, run, key))
    k, r = key[order], run[order]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:]] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
    # A repeated run is settled; it only travels on to its document, by way of any task.
    key = np.where(again, mix(doc.astype(np.uint64) + _STEP), key)
    run = pa.array(run.view(np.int64), mask=again)
    columns = [pa.array(key.view(np.int64)), run, pa.array(doc), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))]
    return pa.record_batch([*columns, *more], ["key", "run", "doc", "start", "windows", *["words"] * len(more)])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs sorted by key, run and place: ``open`` is false for a repeated one, true for a first one whose anchor has others.

    First runs that are alone under their anchor are dropped.  Of the rows
    before a batch, only the last first run is remembered.
    """
    held, held_open, last = None, False, None
    for batch in batches:
        settled = batch.column("run").is_null().to_numpy(zero_copy_only=False)
        key, run = (batch.column(c).fill_null(0).to_numpy() for c in ("key", "run"))
        again = settled.copy()
        live = np.flatnonzero(~settled)
        if len(live):
            k, r = key[live], run[live]
            same = np.zeros(len(live), dtype=bool)
            same[1:] = (k[1:] == k[:-1]) & (r[1:] == r[:-1])
            same[0] = last == (k[0], r[0])
            again[live] = same
            last = (k[-1], r[-1])
        yield _with_state(batch, np.flatnonzero(again), False)
        first = np.flatnonzero(~again)
        if not len(first):
            continue
        k = key[first]
        near = np.zeros(len(first), dtype=bool)
        near[1:] |= k[1:] == k[:-1]
        near[:-1] |= k[1:] == k[:-1]
        if held is not None and held.column("key")[0].as_py() == k[0]:
            near[0] = True
            if not held_open:
                yield _with_state(held, np.zeros(1, dtype=int), True)
        yield _with_state(batch, first[near], True)
        held, held_open = batch.take(pa.array(first[-1:])), bool(near[-1])


def _with_state(batch: pa.RecordBatch, rows: np.ndarray, state: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    return pa.record_batch([*taken.columns, pa.array(np.full(len(rows), state))], [*taken.schema.names, "open"])


def _words_of_runs(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the words of the asked runs; a crowded anchor's windows go out one by one, under their own hash."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = split_words(*text_bytes(part.column("text")))
            asked = part.column("asked")
            owner = np.repeat(np.arange(part.num_rows), np.diff(asked.offsets.to_numpy()))
            key, start, windows, crowded = (x.to_numpy(zero_copy_only=False) for x in asked.flatten().flatten())
            copies = np.where(crowded, windows, 1)
            item = np.repeat(np.arange(len(key)), copies)
            step = np.arange(len(item)) - np.repeat(np.cumsum(copies) - copies, copies)
            start, owner, count = (start[item] + step).astype(np.int64), owner[item], np.where(crowded, 1, windows)[item]
            at, length = start + words.first[owner], count + window - 1
            run = _hashes(words.hash, at, length)
            keys = np.where(crowded[item], run, key[item].view(np.uint64))
            ends = np.concatenate([[0], np.cumsum(length)])
            index = np.arange(ends[-1]) - np.repeat(ends[:-1] - at, length)
            texts = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(words.hash[index].view(np.int64)))
            yield _first_of_each(keys, run, part.column("doc").to_numpy()[owner], start, count, texts)


class SuffixAutomaton:
    """All substrings of the sequences read so far."""

    def __init__(self):
        self.next, self.link, self.length = [{}], [-1], [0]

    def _branch(self, at: int, symbol: int) -> int:
        """The state reached from ``at``, made to stand for nothing longer than one more symbol."""
        to = self.next[at][symbol]
        if self.length[to] == self.length[at] + 1:
            return to
        copy = len(self.next)
        self.next.append(dict(self.next[to]))
        self.link.append(self.link[to])
        self.length.append(self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.next[at].get(symbol) == to:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def read(self, sequence: list[int]) -> Iterator[int]:
        """Add a sequence; for each symbol, yield how many symbols up to it occurred before, ending elsewhere."""
        last = 0
        for symbol in sequence:
            if symbol in self.next[last]:
                last = self._branch(last, symbol)
                yield self.length[last]
                continue
            new = len(self.next)
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            at = last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._branch(at, symbol)
            last = new
            yield self.length[self.link[new]]


def _match(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of words covered by repeated windows, from runs sorted by key and place."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "run", "doc", "start", "windows", "words")), strict=True))
    found = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        seen, shard = set(), SuffixAutomaton()
        for _, run, doc, start, windows, words in group:
            if run is None or run in seen:
                found.append((doc, start, start + windows + window - 1))
                continue
            seen.add(run)
            for k, length in enumerate(shard.read(words)):
                if length >= window:
                    found.append((doc, start + k + 1 - window, start + k + 1))
        if len(found) > 50_000:
            yield _ranges(found)
            found = []
    yield _ranges(found)


def _ranges(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    doc, begin, end = zip(*found, strict=True) if found else ((), (), ())
    return pa.record_batch([pa.array(doc, pa.int64()), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["doc", "begin", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            if ranges.is_valid:
                keep = np.ones(len(words), dtype=bool)
                for r in ranges.as_py():
                    keep[r["begin"] : r["end"]] = False
                words = [words[k] for k in np.flatnonzero(keep)]
            removed.append(sizes[-1] - len(words))
            texts.append(b" ".join(words))
        texts = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.record_batch([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), texts], ["doc", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, gram: int = GRAM, most_runs: int = MOST_RUNS) -> DataFrame:
    """Remove every word covered by ``window`` words that also start earlier in the corpus.

    Earlier means a smaller id, or an earlier place in the same document;
    what is removed elsewhere makes no difference.  Words lie between white
    space and are compared unchanged.  Returns the id (a whole number),
    ``n_words``, ``n_removed`` and ``text``, the remaining words joined by
    single spaces, one row per input row.  A null text has no words and gives
    an empty one.  A document without an id keeps its words and repeats none.
    Rows that share an id count as one document and lose the same places.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    named = texts.where("doc is not null")
    order = ["key", "run", "doc", "start"]
    runs = named.mapInArrow(partial(_runs, window, gram), _RUN).repartition("key").sortWithinPartitions(*order)
    settled = materialize(runs.mapInArrow(_settle, _RUN + ", open boolean"))

    asked = settled.where("open")
    crowded = asked.groupBy("key").agg((F.count("*") > most_runs).alias("crowded"))
    asked = asked.join(crowded, "key").groupBy("doc").agg(F.collect_list(F.struct("key", "start", "windows", "crowded")).alias("asked"))
    shards = named.join(asked, "doc").mapInArrow(partial(_words_of_runs, window), _RUN + ", words array<long>")
    matched = shards.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(partial(_match, window), "doc long, begin int, end int")

    whole = settled.where("not open").select("doc", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + window - 1).alias("end"))
    ranges = whole.union(matched).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    # Both joins with the texts read one shuffle of them.
    ranged = named.join(ranges, "doc", "left").select("doc", "text", "ranges")
    unnamed = texts.where("doc is null").withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    cut = ranged.union(unnamed).mapInArrow(_cut, "doc long, n_words long, n_removed long, text string")
    return cut.withColumnRenamed("doc", id_column)
