"""Near-duplicate vectors, found by a range join over low-dimensional parts of the vectors.

Unit vectors with cosine c lie at squared distance 2 - 2c.  After a rotation
that spreads the variance evenly, each vector is cut into blocks of a few
dimensions.  If two vectors are within the allowed distance, at least one
block must be within its share of it, so the pairs found by range-joining
every block contain all near duplicates; an exact comparison keeps those.

The range join is an equi-join on grid cells: a vector waits in one cell per
block and asks in the few cells that its allowed distance touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.texts import mix
from sluice.session import materialize

COSINE = 0.98
BLOCK = 8
#: Width of a grid cell in allowed distances: wider cells hold more vectors, narrower ones are asked more often.
CELL = 6.0

_STEP = np.uint64(0xA0761D6478BD642F)


@lru_cache(maxsize=8)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a list column, by vector length."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = vectors.offsets.to_numpy()[:-1]
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def _cells(cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows for the range join: each block's coordinates under its home cell and under every cell it asks."""
    for batch in batches:
        labels = mix(batch.column("part").to_numpy().view(np.uint64) + _STEP)
        ids = batch.column("vec").to_numpy()
        for rows, x in _matrices(ids, batch.column("vector")):
            size = x.shape[1]
            # Scaled by the largest component first, so that very small and very large vectors keep their length.
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ _rotation(size)
            for k, dims in enumerate(np.array_split(np.arange(size), -(-size // BLOCK))):
                near = allowed(cosine, len(dims), size)
                part = np.zeros((len(rows), BLOCK), dtype=np.float32)
                part[:, : len(dims)] = x[:, dims]
                reach, width = near * 1.001, near * CELL
                seed = mix(labels[rows] + np.uint64(size * 1_000_003 + k))
                home, row, asked = seed, np.arange(len(rows)), seed
                for d in range(len(dims)):
                    shift = 0.5 * width * ((d + k) % 3)
                    cell, low, high = (
                        np.floor((part[:, d].astype(np.float64) + s + shift) / width).astype(np.int64).view(np.uint64)
                        for s in (0, -reach, reach)
                    )
                    home = mix(home * _STEP + cell)
                    two = low[row] != high[row]
                    asked = np.concatenate([mix(asked * _STEP + low[row]), mix(asked[two] * _STEP + high[row[two]])])
                    row = np.concatenate([row, row[two]])
                at = np.concatenate([np.arange(len(rows)), row])
                yield pa.record_batch(
                    [
                        pa.array(np.concatenate([home, asked]).view(np.int64)),
                        pa.array(np.arange(len(at)) < len(rows)),
                        pa.array(ids[rows][at]),
                        pa.array(np.full(len(at), near * near * 1.002, dtype=np.float32)),
                        *(pa.array(part[at, d]) for d in range(BLOCK)),
                    ],
                    ["cell", "home", "vec", "near", *(f"x{d}" for d in range(BLOCK))],
                )


def allowed(cosine: float, dims: int, size: int) -> float:
    """The distance that a block of ``dims`` out of ``size`` dimensions may have."""
    return float(np.sqrt(max(2 - 2 * cosine, 1e-9) * dims / size))


def _verified(cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, dtype=bool)
        other = dict(_matrices_by_row(batch.column("vector_b")))
        for rows, a in _matrices(batch.column("a"), batch.column("vector_a")):
            b = np.stack([other[r] for r in rows])
            keep[rows] = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1)) >= cosine
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _matrices_by_row(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for rows, x in _matrices(vectors, vectors):
        yield from zip(rows.tolist(), x, strict=True)


def embedding_links(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    part_column: str = "label",
    cosine: float = COSINE,
) -> DataFrame:
    """Link vectors of the same ``part_column`` value whose cosine is ``cosine`` or more.

    Returns, per input row, the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, its own
    without any) and ``kept`` (true where both ids are equal).  The cosine is
    taken in double precision.  A row links with nothing if its id, part or
    vector is null, or if the vector is empty, zero or holds a null, NaN or
    infinite component; vectors of different lengths never link.  Equal
    vectors are compared once and counted as often as they occur.
    """
    part = F.when(F.col(part_column).isNotNull(), F.xxhash64(part_column))  # parts may be of any type
    source = vectors.select(
        F.col(id_column).alias("vec"), part.alias("part"), F.col(vector_column).alias("vector")
    )
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    source = source.withColumn("sound", F.coalesce(sound & F.col("vec").isNotNull() & F.col("part").isNotNull(), F.lit(False)))
    hashed = source.where("sound").select(
        "vec", "part", "vector", F.xxhash64("part", "vector").alias("h1"), F.xxhash64(F.lit(1), "part", "vector").alias("h2")
    )
    equal = hashed.groupBy("h1", "h2").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    members = materialize(hashed.join(equal, ["h1", "h2"]).select("vec", "part", "first", "copies", F.when(F.col("vec") == F.col("first"), F.col("vector")).alias("vector")))
    distinct = members.where("vector is not null").dropDuplicates(["vec"])

    columns = ", ".join(f"x{d} float" for d in range(BLOCK))
    cells = distinct.select("vec", "part", "vector").mapInArrow(partial(_cells, cosine), f"cell long, home boolean, vec long, near float, {columns}")
    cells = materialize(cells)
    waiting = cells.where("home").select("cell", F.col("vec").alias("a"), *(F.col(f"x{d}").alias(f"y{d}") for d in range(BLOCK)))
    asking = cells.where("not home").withColumnRenamed("vec", "b").drop("home")
    apart = " + ".join(f"(x{d} - y{d}) * (x{d} - y{d})" for d in range(BLOCK))
    pairs = waiting.join(asking, "cell").where(f"a < b and {apart} <= near").select("a", "b").distinct()
    left, right = (distinct.select(F.col("vec").alias(x), F.col("vector").alias(f"vector_{x}"), F.col("copies").alias(f"copies_{x}")) for x in "ab")
    whole = pairs.join(left.drop("copies_a"), "a").join(right.drop("copies_b"), "b")
    links = materialize(whole.mapInArrow(partial(_verified, cosine), "a long, b long"))

    copies = distinct.select(F.col("vec").alias("b"), "copies")
    counts = links.union(links.select("b", "a")).join(copies, "b").groupBy("a").agg(F.sum("copies").alias("linked"))
    groups = components(links).withColumnRenamed("id", "a")
    of = members.select("vec", F.col("first").alias("a"), "copies").join(counts, "a", "left").join(groups, "a", "left")
    linked = of.select("vec", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "a").alias("component_id"))
    alone = source.where("not sound").select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component_id"))
    return linked.union(alone).select(
        F.col("vec").alias(id_column), "n_links", "component_id", F.coalesce(F.col("vec") == F.col("component_id"), F.lit(True)).alias("kept")
    )
