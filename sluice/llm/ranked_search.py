"""Ranked search: the documents that fit each item best, found by comparing two trees.

Items and documents are vectors over the terms of the items.  Similar items
form groups, groups form larger ones, and every group holds the largest value
of each coordinate; so do groups of documents.  The product of two groups'
maxima bounds the score of every pair in them, so a pair of groups is skipped
whole when it can't reach the weakest of its items' current tenth scores.
Scores are whole numbers below 2**53, which doubles add up exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.texts import split_words, text_bytes, text_slices
from sluice.session import materialize

MOST = 10
#: Bytes of item texts whose vectors tasks hold at once.
PART_BYTES = 2_000_000
ITEM_FAN, DOC_FAN = 8, 16
#: Coordinates of documents held at once (4 bytes each).
CELLS = 1 << 24
#: Documents searched first, for scores that the others have to reach.
FIRST_DOCS = 20_000

#: Terms are made of digits, letters and everything outside ASCII; A-Z count as a-z.
_GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_NO_DOC = np.iinfo(np.int64).max
_FOUND = "item int, doc long, score long"


def text_terms(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in the column ``text``, repeats included, and the text of each."""
    data, offsets = text_bytes(texts.column("text"))
    words = split_words(_LOWER[data], offsets, _GAPS)
    return words.hash, words.owner


def _counted(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's number of terms, and those of the vocabulary with their occurrences."""
    codes = vocabulary.value
    likely = np.zeros(1 << 20, dtype=bool)
    likely[codes >> np.uint64(44)] = True
    for batch in batches:
        for part in text_slices(batch, "text"):
            terms, owner = text_terms(part)
            size = np.bincount(owner, minlength=part.num_rows)
            use = np.flatnonzero(likely[terms >> np.uint64(44)])
            place = np.minimum(np.searchsorted(codes, terms[use]), len(codes) - 1)
            hit = codes[place] == terms[use]
            pairs, times = np.unique(owner[use[hit]] * len(codes) + place[hit], return_counts=True)
            ends = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * len(codes)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % len(codes), times)]
            yield pa.record_batch([part.column("doc"), pa.array(size), *lists], ["doc", "size", "terms", "times"])


@dataclass
class ItemGroup:
    """Items (their numbers) or smaller groups; ``weights`` has a row for each item, or one of maxima."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    parts: list[ItemGroup] = field(default_factory=list)


def item_tree(vectors: list[tuple[np.ndarray, np.ndarray]], spread: np.ndarray) -> ItemGroup:
    """Group items that share their most widespread terms; a vector is terms (in order) and weights."""
    order = sorted((k for k, v in enumerate(vectors) if len(v[0])), key=lambda k: tuple(vectors[k][0][np.argsort(-spread[vectors[k][0]], kind="stable")[:4]]))
    level = []
    for at in range(0, len(order), ITEM_FAN):
        items = order[at : at + ITEM_FAN]
        terms = np.unique(np.concatenate([vectors[k][0] for k in items]))
        weights = np.zeros((len(items), len(terms)))
        for row, k in enumerate(items):
            weights[row, np.searchsorted(terms, vectors[k][0])] = vectors[k][1]
        level.append(ItemGroup(np.array(items), terms, weights))
    while len(level) > 1:
        above = []
        for at in range(0, len(level), ITEM_FAN):
            parts = level[at : at + ITEM_FAN]
            terms = np.unique(np.concatenate([p.terms for p in parts]))
            weights = np.zeros((1, len(terms)))
            for p in parts:
                place = np.searchsorted(terms, p.terms)
                weights[0, place] = np.maximum(weights[0, place], p.weights.max(axis=0))
            above.append(ItemGroup(np.concatenate([p.items for p in parts]), terms, weights, parts))
        level = above
    return level[0] if level else ItemGroup(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0)))


class Search:
    """The best documents of every item so far; ``least`` are scores that the result reaches in any case."""

    def __init__(self, tree: ItemGroup, least: np.ndarray, most: int = MOST):
        self.tree, self.most, self.compared = tree, most, 0
        self.weakest = np.maximum(least, 1).astype(np.float64)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in least]

    def add(self, docs: np.ndarray, values: np.ndarray) -> None:
        """Search a block of documents; ``values`` has a row for each and a column for each term."""
        levels = [values]
        while len(levels[-1]) > DOC_FAN:
            last = levels[-1]
            levels.append(np.maximum.reduceat(last, np.arange(0, len(last), DOC_FAN), axis=0))
        self._visit(self.tree, len(levels) - 1, np.arange(len(levels[-1])), levels, docs)

    def _visit(self, group: ItemGroup, level: int, rows: np.ndarray, levels: list[np.ndarray], docs: np.ndarray) -> None:
        if group.parts or level:
            bound = levels[level][np.ix_(rows, group.terms)].astype(np.float64) @ group.weights.max(axis=0)
            rows = rows[bound >= self.weakest[group.items].min()]
            if level:
                rows = (rows[:, None] * DOC_FAN + np.arange(DOC_FAN)).ravel()
                rows, level = rows[rows < len(levels[level - 1])], level - 1
            if len(rows):
                for part in group.parts or [group]:
                    self._visit(part, level, rows, levels, docs)
            return
        self.compared += len(rows) * len(group.items)
        scores = levels[0][np.ix_(rows, group.terms)].astype(np.float64) @ group.weights.T
        for k, item in enumerate(group.items):
            good = np.flatnonzero(scores[:, k] >= self.weakest[item])
            if len(good):
                score, doc = (np.concatenate(x) for x in zip(self.best[item], (scores[good, k], docs[rows[good]]), strict=True))
                order = np.lexsort((doc, -score))[: self.most]
                self.best[item] = score[order], doc[order]
                if len(order) == self.most:
                    self.weakest[item] = max(self.weakest[item], score[order[-1]])


def _search(shared, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, least, terms, words, documents = shared.value
    search = Search(tree, least)
    rows = max(DOC_FAN, CELLS // max(1, terms))
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            sizes, lists, times = part.column("size").to_numpy(), part.column("terms"), part.column("times").flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            term = lists.flatten().to_numpy()
            length = 25 + 75 * sizes * documents // words
            values = np.zeros((part.num_rows, terms), np.float32)  # whole numbers up to 10**6
            values[owner, term] = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
            order = np.lexsort((sizes, values.argmax(axis=1)))
            search.add(part.column("doc").fill_null(_NO_DOC).to_numpy()[order], values[order])
    found = [(item, *pair) for item, (score, doc) in enumerate(search.best) for pair in zip(doc, score, strict=True)]
    item, doc, score = zip(*found, strict=True) if found else ((), (), ())
    yield pa.record_batch([pa.array(item, pa.int32()), pa.array(doc, pa.int64()), pa.array(np.array(score, dtype=np.int64))], ["item", "doc", "score"])


def _ranked(found: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", rank).where(F.col("rank") <= MOST)


def ranked_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ten highest-scoring documents of each item, compared with all documents.

    Terms are runs of digits, letters and characters outside ASCII, A-Z
    lower-cased.  A term scores the more, the rarer it is, the more often the
    document has it and the shorter the document is; all is counted in whole
    numbers, so results are exact.  Returns the item's id, ``rank`` (from 1),
    the document's id (a whole number) and ``score``; equal scores are ordered
    by id, those without one last.

    Documents without a common term are left out, so an item may have fewer
    rows, or none if its text is null or has no terms.  Equal rows of ``items``
    count once; rows that share only their id are ranked each by itself.
    Repeated documents rank as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    items = items.select(F.col(item_column).alias("id"), F.encode(item_text_column, "UTF-8").alias("text")).where("text is not null").distinct()
    parts = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    found = None
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == k).orderBy("id", "text").toArrow().combine_chunks()
        ranked = _search_part(texts, rows)
        if ranked is not None:
            ids = spark.createDataFrame(pa.table({"item": pa.array(range(rows.num_rows), pa.int32()), "id": rows.column("id")}))
            ranked = ranked.join(F.broadcast(ids), "item").select("id", "rank", F.when(F.col("doc") != _NO_DOC, F.col("doc")).alias("doc"), "score")
            found = ranked if found is None else found.union(ranked)
    if found is None:
        found = items.select("id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).where("false")
    return found.select(F.col("id").alias(item_column), "rank", F.col("doc").alias(id_column), "score")


def _search_part(texts: DataFrame, items: pa.Table) -> DataFrame | None:
    """Ranks of the documents for items that a task can hold; None if there is nothing to find."""
    context = texts.sparkSession.sparkContext
    batches = items.to_batches()
    terms, owner = text_terms(batches[0]) if batches else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    codes, place = np.unique(terms, return_inverse=True)
    if not len(codes):
        return None
    vocabulary = context.broadcast(codes)
    counted = materialize(texts.mapInArrow(lambda b: _counted(vocabulary, b), "doc long, size long, terms array<int>, times array<int>").where("size > 0"))
    documents, words = counted.agg(F.count("*"), F.sum("size")).first()
    if not documents:
        return None
    spread = np.zeros(len(codes), np.int64)
    seen = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    spread[seen.column("term").to_numpy()] = seen.column("n").to_numpy()
    worth = np.floor(1000 * np.log((2 * documents + 2) / (2 * spread + 1)))

    pairs, times = np.unique(owner * len(codes) + place, return_counts=True)
    ends = np.searchsorted(pairs, np.arange(items.num_rows + 1) * len(codes))
    vectors = [(pairs[a:b] % len(codes), worth[pairs[a:b] % len(codes)] * times[a:b]) for a, b in zip(ends, ends[1:])]
    tree = item_tree(vectors, spread)

    def search(rows: DataFrame, least: np.ndarray) -> DataFrame:
        shared = context.broadcast((tree, least, len(codes), words, documents))
        return _ranked(rows.where("size(terms) > 0").mapInArrow(lambda b: _search(shared, b), _FOUND))

    # What some documents score, the tenth best of all scores too; this only spares comparisons.
    least = np.zeros(items.num_rows, np.int64)
    for r in search(counted.sample(min(0.1, FIRST_DOCS / documents), seed=1), least).where(F.col("rank") == MOST).collect():
        least[r["item"]] = r["score"]
    return search(counted, least)
