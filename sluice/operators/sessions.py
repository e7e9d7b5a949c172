"""Sessions cut by silence, and unbroken runs of rows that meet a condition.

Both are questions about neighbours in time.  Instead of sorting all rows of a
key in one task, time is cut into cells: rows are first reduced or numbered
inside their cell, and only the small table of cells is put in order per key.
A key that holds a third of all rows is so spread over as many tasks as it has
cells, and what crosses the edge of a cell comes out whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_ms


def sessions(df: DataFrame, keys: Sequence[str], event_ms: str, gap_ms: int, kind: str) -> DataFrame:
    """Cut each key's rows into sessions separated by more than ``gap_ms``.

    Returns the keys, ``session_no`` (from 1 by time), ``start_ms``, ``end_ms``,
    ``n`` (rows) and ``n_kinds`` (distinct non-null values of ``kind``).  Rows
    without an event time take no part.

    Cells are ``gap_ms`` long, so no session ends inside one; a session is a
    stretch of cells whose readings lie close enough together.
    """
    cells = (
        df.where(F.col(event_ms).isNotNull())
        .groupBy(*keys, floor_ms(F.col(event_ms), gap_ms).alias("_cell"), kind)
        .agg(F.min(event_ms).alias("_from"), F.max(event_ms).alias("_to"), F.count(F.lit(1)).alias("_n"))
        .groupBy(*keys, "_cell")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"), F.sum("_n").alias("_n"), F.collect_set(kind).alias("_kinds"))
    )
    by_time = Window.partitionBy(*keys).orderBy("_cell")
    silence = F.col("_from") - F.lag("_to").over(by_time)
    opens = F.when(silence <= gap_ms, 0).otherwise(1)
    numbered = cells.withColumn("_opens", opens).withColumn("session_no", F.sum("_opens").over(by_time).cast("long"))
    return numbered.groupBy(*keys, "session_no").agg(
        F.min("_from").alias("start_ms"),
        F.max("_to").alias("end_ms"),
        F.sum("_n").alias("n"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_kinds")))).cast("long").alias("n_kinds"),
    )


def number_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], hit: str, cell: Column, out: str) -> DataFrame:
    """Keep the rows whose ``hit`` is true and number their runs in ``out``.

    Rows of a key that follow one another in ``order`` without a row between
    them that doesn't hit share a number, namely how many such rows come
    before them.  ``order`` must be unique per key, and ``cell`` must never
    decrease along it.
    """
    rows = df.withColumn("_cell", cell).withColumn("_miss", F.when(F.col(hit), 0).otherwise(1))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*keys, "_cell").agg(F.sum("_miss").alias("_misses"))
    cells = cells.select(*keys, "_cell", F.coalesce(F.sum("_misses").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(cells, [*keys, "_cell"])
        .withColumn(out, F.col("_before") + F.sum("_miss").over(inside))
        .where("_miss = 0")
        .drop("_cell", "_miss", "_before")
    )
