"""Groups of documents with nearly the same text, found by weighted MinHash signatures.

Each document is a set of five-word shingles weighted by how often they
occur.  Signatures come from hashed darts: every (shingle, weight) region
receives the same pseudorandom darts in every document, and the earliest dart
per coordinate is the signature.  Two documents agree in a coordinate with
the probability of their weighted Jaccard similarity, and a signature costs a
fixed number of darts however long the text is.

Signatures are cut into bands; documents that agree in a whole band are
compared exactly.  A band shared by many documents is not expanded into all
pairs: its members are compared with one lead and linked groups are merged.
Members that are still apart are compared with the rest by how each differs
from the lead: what two members differ in is what only one of these two
differences holds, so no text is read again and only links leave the join.
Near copies share many bands, so all that one lead was compared with meet once
where that makes fewer pairs than meeting in every band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.texts import mix, shingles, split_words, text_bytes, text_slices
from sluice.session import materialize

WIDTH = 5
SIMILARITY = 0.8
#: 32 bands of 6 coordinates miss a pair of similarity 0.8 once in 17,000, one of 0.9 practically never.
BANDS, ROWS = 32, 6

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0xA0761D6478BD642F)
_LANE = np.uint64(0xE7037ED1A0B428DB)


def _dart_limits() -> np.ndarray:
    """Steps of the Poisson distribution with mean 1, on the scale of 64-bit hashes."""
    share = np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)])
    return (np.minimum(np.cumsum(share), 1 - 2.0**-50) * 2.0**64).astype(np.uint64)


_LIMITS = _dart_limits()


def weighted_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, weight (number of occurrences) and text, ordered by text."""
    codes, owner = shingles(split_words(data, offsets), width)
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return codes[at], np.diff(np.append(at, len(codes))), owner[at]


def dart_signatures(codes: np.ndarray, weights: np.ndarray, owner: np.ndarray, n: int, size: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets, one row each; a set without elements keeps ``EMPTY`` everywhere.

    ``codes``, ``weights`` (above 0, fractions allowed) and ``owner`` list the
    elements of all sets.  A set of total weight W looks at the darts of rank
    below t/W in its regions, t on average; if a coordinate stays empty, it
    looks twice as far.
    """
    out = np.full((n, size), EMPTY)
    total = np.bincount(owner, weights, n)
    reach = size * (np.log(size) + 4) / np.maximum(total, 1e-300)
    todo = total > 0
    while todo.any():
        use = todo[owner]
        _throw(codes[use], weights[use], owner[use], reach, out)
        todo &= (out == EMPTY).any(axis=1)
        reach = reach * 2
    return out


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the item and the running number within it, for ``counts[i]`` copies of each item."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def _throw(codes: np.ndarray, weights: np.ndarray, owner: np.ndarray, reach: np.ndarray, out: np.ndarray) -> None:
    """Cut the regions into unit boxes of weight and rank, draw each box's darts and keep the earliest."""
    item, cell = _spread(np.ceil(weights).astype(np.int64))
    box, level = _spread(np.ceil(reach[owner[item]]).astype(np.int64))
    item, cell = item[box], cell[box]
    seed = mix(codes[item] + (cell + 1).astype(np.uint64) * _STEP + (level + 1).astype(np.uint64) * _LANE)
    box, number = _spread(np.searchsorted(_LIMITS, seed, side="right"))
    dart = mix(seed[box] + (number + 1).astype(np.uint64) * _STEP)
    item, level = item[box], level[box]
    keep = level + (dart >> np.uint64(16)) * 2.0**-48 < reach[owner[item]]
    if (weights != np.floor(weights)).any():
        keep &= cell[box] + (mix(dart) >> np.uint64(11)) * 2.0**-53 < weights[item]
    dart, item, level = dart[keep], item[keep], level[keep]
    place = ((dart & np.uint64(0xFFFF)) * np.uint64(out.shape[1])) >> np.uint64(16)
    rank = (level.astype(np.uint64) << np.uint64(48)) | (dart >> np.uint64(16))
    np.minimum.at(out.reshape(-1), owner[item] * out.shape[1] + place.astype(np.int64), rank)


def _sign(width: int, bands: int, rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lanes = mix(np.arange(1, bands + 1, dtype=np.uint64) * _LANE)
    for batch in batches:
        # A signature takes as many darts for a short text as for a long one, so rows count too.
        for part in text_slices(batch, "text", limit=1 << 20, rows=256):
            data, offsets = text_bytes(part.column("text"))
            codes, weights, owner = weighted_shingles(data, offsets, width)
            signature = dart_signatures(codes, weights, owner, part.num_rows, bands * rows)
            keys = np.tile(lanes, (part.num_rows, 1))
            for k in range(rows):
                keys = mix(keys * _STEP + signature[:, k::rows])
            filled = np.bincount(owner, minlength=part.num_rows) > 0
            ends = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].view(np.int64).reshape(-1)))
            yield pa.record_batch([*part.select(["doc", "h1", "h2"]).columns, keys], ["doc", "h1", "h2", "keys"])


def _elements(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each text and the text of each; repeats of a shingle count as different elements."""
    codes, weights, owner = weighted_shingles(*text_bytes(column), width)
    item, number = _spread(weights)
    return mix(codes[item] + number.astype(np.uint64) * _STEP), owner[item]


def _differences(width: int, apart: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of texts: elements of the second, elements that only one of them has, and whether they are linked."""
    for batch in batches:
        for part in text_slices(batch, "text_a", "text_b", limit=1 << 20):
            n = part.num_rows
            (codes_a, owner_a), (codes_b, owner_b) = (_elements(part.column(c), width) for c in ("text_a", "text_b"))
            codes, owner = np.concatenate([codes_a, codes_b]), np.concatenate([owner_a, owner_b])
            order = np.lexsort((codes, owner))
            codes, owner = codes[order], owner[order]
            same = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
            single = ~(np.append(same, False) | np.append(False, same)[: len(codes)])
            counts = np.bincount(owner[single], minlength=n)
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            difference = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[single].view(np.int64)))
            linked = counts <= apart * np.bincount(owner, minlength=n) + 1e-9
            size = np.bincount(owner_b, minlength=n).astype(np.int64)
            columns = [*part.select(["a", "b", "met"]).columns, pa.array(size), difference, pa.array(linked)]
            yield pa.record_batch(columns, ["a", "b", "met", "size", "difference", "linked"])


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = WIDTH,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """The group of each document among texts of nearly the same words.

    Returns ``id_column``, ``class_id`` (the smallest id of the group; its own
    for a document that resembles no other) and ``kept`` (true for the one
    document with that id), one row per input row.  Two texts are linked at a
    weighted Jaccard similarity of ``similarity`` or more over shingles of
    ``width`` words split at white space; groups are everything that links
    connect.  A text of fewer words is one shingle.  Null texts and texts
    without words are never linked, a null id neither (``class_id`` is null,
    ``kept`` true).  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    texts = source.where("doc is not null and text is not null")
    hashed = texts.select("doc", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = hashed.groupBy("h1", "h2").agg(F.min("doc").alias("first"))
    signed = hashed.mapInArrow(partial(_sign, width, bands, rows), "doc long, h1 long, h2 long, keys array<long>")
    signed = materialize(
        signed.join(firsts, ["h1", "h2"])
        .withColumn("first", F.when(F.size("keys") > 0, F.col("first")).otherwise(F.col("doc")))
        .select("doc", "first", F.when(F.col("doc") == F.col("first"), F.col("keys")).alias("keys"))
    )
    groups, merged = _groups(texts, signed, width, similarity)
    grouped = signed.select("doc", "first").join(groups.withColumnRenamed("id", "first"), "first", "left")
    grouped = grouped.select("doc", F.coalesce("component", "first").alias("id")).join(merged, "id", "left")
    grouped = grouped.select("doc", F.coalesce("component", "id").alias("class_id"))
    rest = source.where("doc is null or text is null").select("doc", F.col("doc").alias("class_id"))
    return grouped.union(rest).select(
        F.col("doc").alias(id_column), "class_id", F.coalesce(F.col("doc") == F.col("class_id"), F.lit(True)).alias("kept")
    )


def _groups(texts: DataFrame, signed: DataFrame, width: int, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Groups of different texts that are similar and share a band: those that leads connect, and which of these belong together."""
    banded = signed.where("keys is not null").select(F.explode("keys").alias("key"), "doc")
    shared = materialize(banded.join(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    # The text that the others were copied from shares the most bands with them, which makes it the best lead.
    company = shared.groupBy("doc").agg(F.sum("n").alias("company"))
    lead = shared.join(company, "doc").groupBy("key").agg(F.max(F.struct("company", "doc")).alias("x"))
    shared = materialize(shared.join(lead.select("key", F.col("x.doc").alias("lead")), "key").where("doc <> lead"))
    # met: how many documents this one would meet in all the bands that it shares with the lead.
    leads = shared.groupBy(F.col("lead").alias("a"), F.col("doc").alias("b")).agg(F.sum("n").alias("met"))
    involved = leads.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = materialize(texts.join(involved, "doc", "left_semi").dropDuplicates(["doc"]))
    a, b = (texts.select(F.col("doc").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")

    # Two texts of this similarity differ in at most this share of the elements of both.
    apart = (1 - similarity) / (1 + similarity)
    schema = "a long, b long, met long, size long, difference array<long>, linked boolean"
    compared = materialize(leads.join(a, "a").join(b, "b").mapInArrow(partial(_differences, width, apart), schema))
    groups = components(compared.where("linked").select("a", "b"))

    members = _meetings(compared, groups, shared)
    one = members.where("component <> usual").withColumnRenamed("doc", "a")
    other = members.select("lead", "key", *(F.col(c).alias(f"other_{c}") for c in ("doc", "component", "size", "difference")))
    most = f"{apart} * (size + other_size) + 1e-9"
    pairs = one.join(other, ["lead", "key"]).where(
        "component <> other_component and (other_component = usual or a < other_doc)"
        f" and abs(size(difference) - size(other_difference)) <= {most}"
        f" and size(difference) + size(other_difference) - 2 * size(array_intersect(difference, other_difference)) <= {most}"
    )
    return groups, components(pairs.select(F.col("component").alias("a"), F.col("other_component").alias("b")))


def _meetings(compared: DataFrame, groups: DataFrame, shared: DataFrame) -> DataFrame:
    """Where the documents of each lead meet that ``groups`` leaves apart: all at once (key 0), or in each band if that makes fewer pairs."""
    members = compared.select(F.col("a").alias("lead"), F.col("b").alias("id"), "met", "size", "difference")
    members = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).withColumnRenamed("id", "doc")
    mixed = members.groupBy("lead").agg(
        F.mode("component").alias("usual"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        (F.count("*") * F.count("*") <= F.sum("met")).alias("once"),
    )
    members = members.join(mixed.where("low < high").drop("low", "high"), "lead").drop("met")
    # Spark splits the join of a large lead by the tasks that its rows come from, on both sides: into 16 * 16 parts.
    members = materialize(members.repartition("lead", F.expr("pmod(xxhash64(doc), 16)")))
    banded = members.where("not once").join(shared.select("lead", "doc", "key"), ["lead", "doc"])
    return members.where("once").withColumn("key", F.lit(0).cast("long")).unionByName(banded).drop("once")
