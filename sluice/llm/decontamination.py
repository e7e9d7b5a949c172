"""Detection of benchmark text in documents, by a prefix-filtered containment join.

An item is cut into windows of consecutive words.  A document that contains a
window contains the window's rarest word, so only that word is joined.  Where
it occurs, its place in the window fixes where the window would have to start
and end; inside the document, the words there are compared exactly.

The benchmark is joined in parts of bounded size, each held by every task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import numbered

WINDOW = 10
#: Words of benchmark items that tasks hold at once, about 100 MB.
PART_WORDS = 250_000

#: A-Z become a-z; what is neither a digit, a letter nor outside ASCII becomes a space.
_FOLD = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in _FOLD)

Range = tuple[int, int]


def fold_words(text: bytes | None) -> list[bytes]:
    """Words of digits, letters and all characters outside ASCII, A-Z lower-cased."""
    return (text or b"").translate(_FOLD).split()


class Windows:
    """Windows of benchmark items, found by their rarest word."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], window: int = WINDOW):
        """``counts`` tells how often each word occurs in the documents; windows with an absent word are left out."""
        self.items = items
        self.by_word: dict[bytes, list[tuple[int, int, int, int]]] = defaultdict(list)
        for item, (_, words) in enumerate(items):
            for start in range(max(1, len(words) - window + 1)) if words else ():
                part = words[start : start + window]
                at = min(range(len(part)), key=lambda k: (counts.get(part[k], 0), part[k]))
                if counts.get(part[at], 0):
                    self.by_word[part[at]].append((at, item, start, len(part)))

    def find(self, words: list[bytes]) -> tuple[list[Range], set[str]]:
        """Word ranges of the document that windows cover, merged, and the ids of the items they come from."""
        found, ids, by_word = [], set(), self.by_word
        for place, word in enumerate(words):
            if word in by_word:
                for at, item, start, length in by_word[word]:
                    begin = place - at
                    if begin >= 0 and words[begin : begin + length] == self.items[item][1][start : start + length]:
                        found.append((begin, begin + length))
                        ids.add(self.items[item][0])
        return merged(found), ids - {None}


def merged(ranges: list[Range]) -> list[Range]:
    """Ranges in order, those that overlap or touch joined."""
    out: list[Range] = []
    for begin, end in sorted(ranges):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((begin, end))
    return out


def _count(vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(filter(vocabulary.value.__contains__, fold_words(text.as_py())))
    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _match(windows, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        sizes, hits, items = [], [], []
        for text in batch.column("text"):
            words = fold_words(text.as_py())
            found, ids = windows.value.find(words)
            sizes.append(len(words))
            hits.append([{"begin": b, "end": e} for b, e in found])
            items.append(sorted(ids))
        yield pa.record_batch([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(hits, ranges), pa.array(items, pa.list_(pa.string()))], ["doc", "n_words", "hits", "items"])


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW, part_words: int = PART_WORDS,
) -> DataFrame:
    """Find the words of each document that belong to a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  Returns the id, ``n_words``, ``hits`` (merged ranges of
    covered words, counted from 0, ends excluded) and ``items`` (ids of items
    with a window in the document, as strings in order), one row per input
    row.  Null texts and texts without words have no hits; items without words
    never match; an item without an id is found but not listed.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("doc"), F.encode(text_column, "UTF-8").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.encode(item_text_column, "UTF-8").alias("text")).where("text is not null")
    parts = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (6 * part_words) + 1
    if parts > 1:
        keyed = numbered(texts, "key")
        texts, kind = keyed.select(F.col("key").alias("doc"), "text"), "long"
    found = []
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).distinct().orderBy("item", "text").collect()
        words = [(r["item"], fold_words(bytes(r["text"]))) for r in rows]
        vocabulary = spark.sparkContext.broadcast({w for _, item in words for w in item})
        counts = texts.select("text").mapInArrow(lambda b, v=vocabulary: _count(v, b), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
        windows = Windows(words, {bytes(r["word"]): r["n"] for r in counts.collect()} if words else {}, window)
        shared = spark.sparkContext.broadcast(windows)
        found.append(texts.mapInArrow(lambda b, w=shared: _match(w, b), f"doc {kind}, n_words long, hits array<struct<begin: long, end: long>>, items array<string>"))
    whole = found[0]
    if parts > 1:
        whole = keyed.select("key", "doc").join(_united(found).withColumnRenamed("doc", "key"), "key").drop("key")
    return whole.withColumnRenamed("doc", id_column)


def _united(found: list[DataFrame]) -> DataFrame:
    """Bring together what the parts of the benchmark found in each row; ``doc`` is the row's own number."""
    every = found[0]
    for frame in found[1:]:
        every = every.union(frame)
    grouped = every.groupBy("doc").agg(F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    step = "aggregate(hits, cast(array() as array<struct<begin: bigint, end: bigint>>), (done, x) -> if(size(done) > 0 and x.begin <= element_at(done, -1).end, concat(slice(done, 1, size(done) - 1), array(named_struct('begin', element_at(done, -1).begin, 'end', greatest(element_at(done, -1).end, x.end)))), concat(done, array(x))))"
    return grouped.withColumn("hits", F.expr(step))
