"""Time- and count-window aggregations.

All windows are epoch-aligned ``[start, end)`` buckets on an epoch-millisecond
column.  Aggregations use built-in aggregates, so Spark combines partial
results before the shuffle and a hot key does not funnel into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_ms
from sluice.operators.ordering import keyed_position


def window_summary(df: DataFrame, keys: Sequence[str], event_ms: str, size_ms: int) -> DataFrame:
    """Per key and window: ``n``, ``first_ms`` and ``last_ms`` (min and max event time)."""
    start = floor_ms(F.col(event_ms), size_ms)
    return (
        df.groupBy(*keys, start.alias("window_start_ms"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(event_ms).alias("first_ms"),
            F.max(event_ms).alias("last_ms"),
        )
        .select(
            *keys,
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            "n",
            "first_ms",
            "last_ms",
        )
    )


def tumbling_count(df: DataFrame, keys: Sequence[str], time_ms: Column, size_ms: int) -> DataFrame:
    """Rows per key and tumbling window: ``window_start_ms, window_end_ms, *keys, n``."""
    start = floor_ms(time_ms, size_ms)
    return (
        df.groupBy(start.alias("window_start_ms"), *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            *keys,
            "n",
        )
    )


def sliding_count(
    df: DataFrame, keys: Sequence[str], time_ms: Column, size_ms: int, slide_ms: int
) -> DataFrame:
    """Rows per key and sliding window of ``size_ms`` starting every ``slide_ms``.

    Rows are first counted per slide-sized slot, which shrinks the data before
    each slot is fanned out to the ``size_ms / slide_ms`` windows holding it.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_slot = df.groupBy(floor_ms(time_ms, slide_ms).alias("_slot"), *keys).agg(
        F.count(F.lit(1)).alias("_n")
    )
    steps = F.sequence(F.lit(0), F.lit(size_ms // slide_ms - 1))
    fanned = per_slot.select("_slot", *keys, "_n", F.explode(steps).alias("_k")).select(
        (F.col("_slot") - F.col("_k").cast("long") * F.lit(slide_ms)).alias("window_start_ms"),
        *keys,
        "_n",
    )
    return (
        fanned.groupBy("window_start_ms", *keys)
        .agg(F.sum("_n").alias("n"))
        .select(
            "window_start_ms",
            (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
            *keys,
            "n",
        )
    )


def window_max(df: DataFrame, keys: Sequence[str], event_ms: str, size_ms: int, value: str) -> DataFrame:
    """Largest ``value`` and row count per key and window."""
    return df.groupBy(*keys, floor_ms(F.col(event_ms), size_ms).alias("window_start_ms")).agg(
        F.max(value).alias("max_" + value), F.count(F.lit(1)).alias("n")
    )


def window_argmax(
    df: DataFrame,
    keys: Sequence[str],
    event_ms: str,
    size_ms: int,
    score: str,
    seq: str,
    carry: Sequence[str],
) -> DataFrame:
    """The whole top-scoring row per key and window; ties go to the smallest ``seq``.

    ``min_by`` over ``(-score, seq)`` is a partial aggregate, so each task
    keeps only its local winner before the shuffle.
    """
    best = F.min_by(
        F.struct(*[F.col(c) for c in carry]), F.struct((-F.col(score).cast("long")).alias("s"), F.col(seq).alias("q"))
    )
    return (
        df.groupBy(*keys, floor_ms(F.col(event_ms), size_ms).alias("window_start_ms"))
        .agg(best.alias("_best"))
        .select(*keys, "window_start_ms", *[F.col("_best")[c].alias(c) for c in carry])
    )


def window_sum(df: DataFrame, keys: Sequence[str], time_ms: Column, size_ms: int, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key and tumbling window."""
    start = floor_ms(time_ms, size_ms)
    return (
        df.groupBy(start.alias("window_start_ms"), *keys)
        .agg(F.sum(value).alias(out))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def count_window(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Complete groups of ``n`` consecutive rows per key, in ``order``.

    Returns ``*keys, group_no, n, first_<order[0]>, last_<order[0]>``; an
    incomplete tail group is not emitted.  Positions come from
    :func:`keyed_position`, so a hot key is numbered across many tasks.
    """
    lead = order[0]
    pos = keyed_position(df, keys, order, bucket, "_pos")
    return (
        pos.withColumn("group_no", F.floor((F.col("_pos") - 1) / n).cast("long"))
        .groupBy(*keys, "group_no")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(lead).alias("first_" + lead),
            F.max(lead).alias("last_" + lead),
        )
        .where(F.col("n") == n)
    )


def count_trigger(
    df: DataFrame, keys: Sequence[str], event_ms: str, size_ms: int, every: int, seq: str
) -> DataFrame:
    """Fire each key's window on every ``every``-th row (by ``seq``) with the
    cumulative count; the window end fires nothing.

    Returns ``*keys, window_start_ms, fire_<seq>, n``.  The window partition is
    bounded by the window length, so a hot key spreads over its windows.
    """
    rows = df.withColumn("window_start_ms", floor_ms(F.col(event_ms), size_ms))
    w = Window.partitionBy(*keys, "window_start_ms").orderBy(seq)
    return (
        rows.withColumn("n", F.row_number().over(w).cast("long"))
        .where(F.col("n") % every == 0)
        .select(*keys, "window_start_ms", F.col(seq).alias("fire_" + seq), "n")
    )


def window_collect(df: DataFrame, time_ms: Column, size_ms: int, seq: str, cols: Sequence[str]) -> DataFrame:
    """All rows of each tumbling window as one list in ``seq`` order, with its size.

    A window's rows travel to one task, so use it only where windows are
    known to be small; a count or a per-window write needs no list.
    """
    start = floor_ms(time_ms, size_ms)
    return df.groupBy(start.alias("window_start_ms")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(seq), *[F.col(c) for c in cols]))).alias("rows"),
        F.count(F.lit(1)).alias("n"),
    )
