"""Mixing of sources to target weights.

Each source's documents are laid end to end in a fixed order and cut into
blocks of one length.  The mix is a row of output shards, each of which draws
its blocks per source from a multinomial distribution over what the targets
still leave to take.  The n-th block that the mix takes from a source is found
through a pseudorandom permutation of the source's block numbers, a new one
for every pass over the source, so no shuffled index is ever stored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.texts import mix
from sluice.session import materialize

BLOCK_WORDS = 2048
OUTPUT_SHARDS = 64
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
ROWS_PER_WINDOW = 50_000
SLOTS_PER_ROW = 100_000

_STEP = np.uint64(0xA0761D6478BD642F)
_TURNS = np.arange(1, 5, dtype=np.uint64) * _STEP


def targets(sizes: Sequence[float], weights: Sequence[float], most: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source getting more than ``most`` times its size.

    What a source can't take goes to the others by weight, until none is above.
    """
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    out, free = np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        share = (sizes.sum() - out[~free].sum()) * weights / weights[free].sum()
        above = free & (share > most * sizes)
        if not above.any():
            out[free] = share[free]
            break
        out[above] = most * sizes[above]
        free &= ~above
    return out.tolist()


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Send each ``index`` below ``size`` to another one, one to one for a given size and key.

    A Feistel network permutes the next even power of two; results that fall
    outside are sent on until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, left, right = half[todo], low[todo], out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(len(_TURNS)):
            left, right = right, left ^ (mix(right + key[todo] + _TURNS[turn]) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draws(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each output shard takes from each source, adding up to the quotas."""
    rng, left = np.random.default_rng(seed), np.array(quotas, dtype=np.int64)
    out = np.zeros((shards, len(left)), dtype=np.int64)
    for k in range(shards):
        want = int(left.sum()) // (shards - k)
        while want > 0:
            got = np.minimum(rng.multinomial(want, left / left.sum()), left)
            out[k] += got
            left -= got
            want -= int(got.sum())
    return out


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The block behind each slot of a run of slots that one output shard takes from one source."""
    for batch in batches:
        for r in batch.to_pylist():
            slot = np.arange(r["first"], r["first"] + r["count"])
            turn = slot // r["blocks"]
            key = mix(turn.astype(np.uint64) * _STEP + np.uint64(r["place"] + 1))
            block = permuted(slot % r["blocks"], np.full(len(slot), r["blocks"]), key)
            words = np.minimum(r["length"], r["wanted"] - slot * r["length"])
            same = [pa.array(np.full(len(slot), r[c], dtype=t)) for c, t in (("place", np.int32), ("shard", np.int32))]
            yield pa.record_batch([*same, *map(pa.array, (block, turn, words))], ["place", "shard", "block", "turn", "words"])


class Mixture:
    """A mix of all documents of ``docs`` by source.

    Sources, in code point order with null last, have the repeated ``weights``
    and share as many words as there are in all; ``targets`` holds one dict per
    source (``source``, ``size``, ``target``), which is the only part that the
    driver sees.  The mix takes no document more than ``MAX_REPEATS`` times.  A
    document without words is never taken, and runs over the same documents
    agree.

    With ``whole`` a drawn block brings the documents that start in it, each
    from its first word to its last; the targets are then met as far as the
    sizes of the documents allow.  Otherwise it brings exactly its own words.

    ``key_column`` holds a number that no other row has.  Without one the rows
    are numbered as they are read, and ``documents`` needs them in the same order.
    """

    def __init__(self, docs: DataFrame, weights: Sequence[float] = WEIGHTS, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 1, whole: bool = False, key_column: str | None = None):
        self._columns, self._whole = (id_column, text_column, source_column), whole
        self._key = F.col(key_column) if key_column else F.monotonically_increasing_id()
        words = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
        self._sized = materialize(docs.select(self._key.alias("key"), F.col(id_column).alias("doc"), F.col(source_column).cast("string").alias("source"), words.alias("n")))
        sources = [r.asDict() for r in self._sized.groupBy("source").agg(F.sum("n").alias("size"), F.count("*").alias("rows")).collect()]
        sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
        shares = targets([r["size"] for r in sources], [weights[k % len(weights)] for k in range(len(sources))])
        for k, (r, share) in enumerate(zip(sources, shares, strict=True)):
            length = max(1, -(-r["size"] // max(1, -(-r["size"] // block_words))))
            r |= {"place": k, "target": share, "length": length, "blocks": -(-r["size"] // length), "wanted": round(share)}
        self.targets = sources
        self._taken = materialize(self._pieces(shards, seed))

    def _frame(self, rows: list[dict], schema: str) -> DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]
        return self._sized.sparkSession.createDataFrame([tuple(r[c] for c in names) for r in rows], schema)

    def _pieces(self, shards: int, seed: int) -> DataFrame:
        """``key``, ``turn``, ``shard`` and the word range that each drawn block takes of each document."""
        quotas = [-(-r["wanted"] // r["length"]) for r in self.targets]
        counts = draws(quotas, shards, seed)
        starts = np.cumsum(counts, axis=0) - counts
        runs = [
            r | {"shard": k, "first": int(starts[k, r["place"]]) + at, "count": min(SLOTS_PER_ROW, int(counts[k, r["place"]]) - at)}
            for k in range(shards) for r in self.targets for at in range(0, int(counts[k, r["place"]]), SLOTS_PER_ROW)
        ]
        runs = self._frame(runs, "place int, shard int, first long, count long, blocks long, length long, wanted long")
        slots = runs.repartition(shards, "shard", "place", "first").mapInArrow(_slots, "place int, shard int, block long, turn long, words long")

        places = self._frame(self.targets, "source string, place int, length long")
        rows = sum(r["rows"] for r in self.targets)
        order = F.xxhash64("doc", F.lit(seed))
        docs = self._sized.join(places, F.col("n").isNotNull() & self._sized.source.eqNullSafe(places.source)).where("n > 0")
        docs = docs.select("key", "doc", "n", "place", "length", order.alias("order"), F.pmod(order, F.lit(rows // ROWS_PER_WINDOW + 1)).alias("window"))
        sums = docs.groupBy("place", "window").agg(F.sum("n").alias("words"))
        earlier = Window.partitionBy("place").orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.select("place", "window", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
        inside = Window.partitionBy("place", "window").orderBy("order", "doc", "n", "key").rowsBetween(Window.unboundedPreceding, -1)
        docs = docs.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(sums, ["place", "window"])
        docs = docs.withColumn("begin", F.col("base") + F.col("inside"))
        if self._whole:
            starts = docs.select("key", "n", "place", F.expr("begin div length").alias("block"))
            return starts.join(slots, ["place", "block"]).select("key", "turn", "shard", F.lit(0).cast("long").alias("low"), F.col("n").alias("high"))
        parts = docs.select("key", "n", "place", "length", "begin", F.explode(F.expr("sequence(begin div length, (begin + n - 1) div length)")).alias("block"))
        low, high = F.greatest(F.lit(0), F.expr("block * length - begin")), F.least("n", F.expr("block * length + words - begin"))
        taken = parts.join(slots, ["place", "block"]).select("key", "turn", "shard", low.alias("low"), high.alias("high"))
        return taken.where("low < high")

    def taken(self) -> DataFrame:
        """Per input row: id, ``size``, ``source_size``, the source's ``target`` and ``taken``, all in words, repeats counted."""
        sums = self._taken.groupBy("key").agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
        places = self._frame(self.targets, "source string, size long, target double")
        rows = self._sized.join(places.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).join(sums, "key", "left")
        return rows.select(
            F.col("doc").alias(self._columns[0]), F.col("n").alias("size"), F.col("size").alias("source_size"), "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """The mix itself: the rows of ``docs``, each as often as it is taken, with the text that is taken.

        A pass that takes a document whole leaves its text as it is; one that
        takes parts keeps their words and the white space after them.
        """
        text_column = self._columns[1]
        parts = self._taken.groupBy("key", "turn").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("parts"), F.sum(F.col("high") - F.col("low")).alias("words"))
        parts = parts.join(self._sized.select("key", "n"), "key").select(F.col("key").alias("_key"), F.when(F.col("words") < F.col("n"), F.col("parts")).alias("_parts"))
        words = F.regexp_extract_all(text_column, F.lit(WORD_AND_SPACE), F.lit(0))
        cut = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(words, p.low.cast("int") + 1, (p.high - p.low).cast("int")))), "")
        joined = docs.withColumn("_row", self._key).join(parts, F.col("_row") == F.col("_key"))
        text = F.when(F.col("_parts").isNull(), F.col(text_column)).otherwise(cut)
        return joined.select(*(text.alias(c) if c == text_column else F.col(c) for c in docs.columns))
