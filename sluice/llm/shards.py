"""Sharding of documents so that every shard carries the same bytes, words and rows.

Equal texts form a group that goes to one shard.  Groups are placed by vector
bin packing: from the largest to the smallest, each goes where the dot product
of its load with the shard's remaining capacity is highest.

Only a bounded table of loads is packed on the driver: groups above 1/4096 of
the whole are items of their own, the others are bundled by hash into 8192
items, and only a group larger than a whole shard is cut into pieces, since no
shard could hold it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import materialize

SHARDS = 24
WORD = r"[^\x20\x09-\x0D]+"
OWN_ITEM, BUNDLES, PIECES, SPLIT_ABOVE = 1 / 4096, 8192, 256, 1
ROWS_PER_WINDOW = 100_000
LOADS = ["bytes", "words", "rows"]


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item; ``loads`` has one row per item and one column per kind of load.

    The first kind comes first: an item only goes where it fits, or else where most of it is left.
    """
    loads = loads / np.maximum(loads.sum(axis=0), 1)
    left = np.full((shards, loads.shape[1]), 1 / shards)
    out = np.zeros(len(loads), dtype=np.int64)
    for k in np.argsort(-loads.max(axis=1), kind="stable"):
        fits = left[:, 0] >= loads[k, 0]
        out[k] = np.argmax(np.where(fits, left @ loads[k], -np.inf) if fits.any() else left[:, 0])
        left[out[k]] -= loads[k]
    return out


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 8), ``shard`` and ``slot`` to every document.

    Shards count from 0; ``slot`` numbers the documents of a shard from 0
    without gaps, in the same order on every run.  A null text counts as no
    bytes and no words; null texts form one group, as do empty ones.  A
    group stays in one shard unless it has more than a shard's share of all
    bytes, words or rows.  Columns
    of the input with the names of the new ones are replaced.
    """
    keep = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    text, doc = F.col(text_column), F.xxhash64(F.col(id_column).cast("string"), text_column)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    rows = docs.select(
        F.struct(*keep).alias("row"), size.alias("size"), F.xxhash64(text).alias("group"),
        F.pmod(doc, F.lit(PIECES)).alias("piece"), doc.alias("order"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).alias("words"),
    )
    loads = F.sum("bytes").alias("bytes"), F.sum("words").alias("words"), F.sum("rows").alias("rows")
    pieces = materialize(rows.withColumn("rows", F.lit(1)).withColumnRenamed("size", "bytes").groupBy("group", "piece").agg(*loads))
    whole = [float(x or 1) for x in pieces.agg(*loads).first()]
    groups = pieces.groupBy("group").agg(*loads).withColumn("share", F.greatest(*(F.col(c) / x for c, x in zip(LOADS, whole, strict=True))))
    own = groups.where(F.col("share") >= OWN_ITEM).select("group", (F.col("share") > SPLIT_ABOVE / shards).alias("cut"))
    own = F.broadcast(materialize(own))  # at most 3 * 4096 rows, as their shares add up to 1 for each load

    def item(frame: DataFrame) -> DataFrame:
        """``part`` tells items of a group apart: -1 for a bundle, -2 for a whole group, else the piece."""
        joined = frame.join(own, "group", "left")
        part = F.when(F.col("cut").isNull(), -1).when(F.col("cut"), F.col("piece")).otherwise(-2)
        key = F.when(F.col("cut").isNull(), F.pmod("group", F.lit(BUNDLES))).otherwise(F.col("group"))
        return joined.withColumns({"part": part.cast("int"), "key": key}).drop("cut")

    items = item(pieces).groupBy("key", "part").agg(*loads).orderBy("key", "part").toPandas()
    items["shard"] = pack(items[LOADS].to_numpy(dtype=float), shards).astype("int32")
    spark = docs.sparkSession
    placed = F.broadcast(spark.createDataFrame(items[["key", "part", "shard"]], "key long, part int, shard int"))
    rows = item(rows).join(placed, ["key", "part"])

    windows = int(whole[2] // (shards * ROWS_PER_WINDOW)) + 1
    rows = rows.select("row", "size", "shard", "order", F.pmod(F.shiftright("order", 8), F.lit(windows)).alias("window"))
    counts = rows.groupBy("shard", "window").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("window").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("shard", "window", before.alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "window").orderBy("order")) - 1
    rows = rows.withColumn("number", number).join(starts, ["shard", "window"])
    return rows.select("row.*", "size", "shard", (F.col("start") + F.col("number")).cast("long").alias("slot"))
