"""Exact watermarks and lateness for event-time windows.

The watermark before a row is the largest event time seen strictly earlier
in arrival order (starting from 0), minus the out-of-order allowance, and is
shared by every key.  A row whose window has already fired is *late*; with
allowed lateness, a row arriving within the grace period *re-fires* the
window instead of being dropped::

    on time   if  wm_before <  end - 1
    re-fires  if  end - 1 <= wm_before < end - 1 + grace
    late      if  wm_before >= end - 1 + grace

Advancing after every row makes results independent of how the input is cut
into batches.  The running maximum uses order buckets
(:mod:`sluice.operators.ordering`), so no single task sorts the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.time import floor_ms
from sluice.operators.ordering import order_buckets, running_max

ON_TIME = "on_time"
REFIRE = "refire"
LATE = "late"


def watermark_trace(
    df: DataFrame,
    event_ms: str,
    order: Sequence[str],
    delay_ms: int,
    order_key: Column | None = None,
    rows_per_bucket: int | None = None,
    stats_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``max_ms`` (running max including this row, at least 0) and
    ``watermark_ms`` (``max_ms - delay_ms``)."""
    bucket = _bucket(stats_from if stats_from is not None else df, order, order_key, rows_per_bucket)
    out = running_max(df, event_ms, order, bucket, "_max_incl", inclusive=True)
    return (
        out.withColumn("max_ms", F.greatest(F.lit(0).cast("long"), F.col("_max_incl")))
        .withColumn("watermark_ms", F.col("max_ms") - F.lit(delay_ms))
        .drop("_max_incl")
    )


def tag_lateness(
    df: DataFrame,
    event_ms: str,
    order: Sequence[str],
    window_ms: int,
    delay_ms: int,
    grace_ms: int = 0,
    order_key: Column | None = None,
    rows_per_bucket: int | None = None,
    prior_max: int | None = None,
    stats_from: DataFrame | None = None,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``wm_before`` and ``status``
    (``on_time``, ``refire`` or ``late``) to every row.

    ``order`` lists the columns giving arrival order (unique together);
    ``order_key`` is a numeric column that never decreases along that order
    (defaults to the first order column) and is used to cut order buckets.
    ``prior_max`` is the largest event time of rows that arrived before
    ``df`` (for example in earlier micro-batches).  ``stats_from`` is a
    cheaper frame holding the same order key (say, the raw table's key
    column) used only to size the order buckets.  ``bucket_col`` names an
    order-bucket column ``df`` already carries (from :func:`order_buckets`),
    in which case no buckets are sized here and the column is consumed.
    """
    if bucket_col is not None:
        bucket = bucket_col
    else:
        bucket = _bucket(stats_from if stats_from is not None else df, order, order_key, rows_per_bucket)
    out = running_max(df, event_ms, order, bucket, "_max_before", inclusive=False)
    start = floor_ms(F.col(event_ms), window_ms)
    floor = F.lit(max(0, prior_max or 0)).cast("long")
    wm = F.greatest(floor, F.col("_max_before")) - F.lit(delay_ms)
    out = (
        out.withColumn("window_start_ms", start)
        .withColumn("window_end_ms", start + F.lit(window_ms))
        .withColumn("wm_before", wm)
        .drop("_max_before")
    )
    close = F.col("window_end_ms") - 1
    status = (
        F.when(F.col("wm_before") < close, F.lit(ON_TIME))
        .when(F.col("wm_before") < close + F.lit(grace_ms), F.lit(REFIRE))
        .otherwise(F.lit(LATE))
    )
    return out.withColumn("status", status)


def _bucket(df, order, order_key, rows_per_bucket):
    key = order_key if order_key is not None else F.col(order[0])
    kwargs = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    return order_buckets(df, key, **kwargs)


def bounded_watermark(df: DataFrame, ts: str, delay: str) -> DataFrame:
    """Spark's native event-time watermark: largest ``ts`` seen minus ``delay``.

    It advances once per micro-batch, so it is the approximate, state-bounding
    counterpart of :func:`tag_lateness` for windowed stream aggregations.
    """
    return df.withWatermark(ts, delay)


def ascending_watermark(df: DataFrame, text_col: str, pattern: str, out: str = "event_time") -> DataFrame:
    """Parse an event time that is expected to ascend; the watermark trails it by 1 ms."""
    return df.withColumn(out, F.try_to_timestamp(F.col(text_col), F.lit(pattern))).withWatermark(out, "1 millisecond")


def ingestion_time(df: DataFrame, clock: Column | None = None, out: str = "ingest_ts") -> DataFrame:
    """Stamp rows with the processing clock (or a supplied arrival column) and
    keep a watermark 1 ms behind it, the basis for processing-time windows."""
    stamped = df.withColumn(out, clock if clock is not None else F.current_timestamp())
    return stamped.withWatermark(out, "1 millisecond") if df.isStreaming else stamped
