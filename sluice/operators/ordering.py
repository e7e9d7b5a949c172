"""Arrival-order computations without a single-partition sort.

Running maxima, positions and predecessors along an order are the natural
way to express watermarks, count windows and change logs, but a window over
the whole feed (or over one hot key) would sort everything in one task.

Instead the order is cut into contiguous *order buckets*.  Per-bucket
summaries form a small table (at most ``max_buckets`` rows per key), whose
prefix over earlier buckets is combined with a window inside each bucket.
Each bucket holds roughly ``rows_per_bucket`` rows, so the work inside a
task stays bounded however large the feed or a single key grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 17
BUCKET = "_order_bucket"


def order_buckets(
    df: DataFrame,
    key: Column,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    bucket_key: Column | None = None,
) -> Column:
    """A bucket number in ``[0, max_buckets)`` that never decreases along the
    numeric ordering key.

    A first pass over ``df`` counts its rows; where they need more than one
    bucket, a second finds the keys that cut them into equal parts of about
    ``rows_per_bucket`` rows, however unevenly the keys are spread.  The
    returned expression buckets ``bucket_key`` (default ``key``); values beyond
    the measured ones go to the first or last bucket, so the bucket count stays
    bounded even when the keys come from a cheaper proxy column.  Equal keys
    always share a bucket, as do null ones.
    """
    rows = df.where(key.isNotNull()).count()
    buckets = min(max_buckets, max(1, math.ceil(rows / max(1, rows_per_bucket))))
    if buckets == 1:
        return F.lit(0).cast("long")
    # Ranks are off by a quarter of a bucket at most.
    shares = [k / buckets for k in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(key.cast("long"), shares, max(10_000, 4 * buckets))).first()[0]
    return _cuts_up_to((key if bucket_key is None else bucket_key).cast("long"), sorted(set(cuts)))


def _cuts_up_to(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by binary search."""
    table = F.array(*[F.lit(c).cast("long") for c in cuts]) if len(cuts) < 100 else F.from_json(F.lit(str(cuts)), "array<bigint>")
    steps = F.array(*[F.lit(1 << k).cast("long") for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(
        steps, F.lit(0).cast("long"),
        lambda found, step: F.when((found + step <= len(cuts)) & (F.get(table, (found + step - 1).cast("int")) <= value), found + step).otherwise(found),
    )


def running_max(
    df: DataFrame,
    value: str,
    order: Sequence[Column | str],
    bucket: Column | str,
    out: str,
    inclusive: bool,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows before this one in ``order``
    (and this row too when ``inclusive``); null when there is none.

    ``bucket`` must come from :func:`order_buckets` on the same order.  The
    per-bucket prefix table has at most ``MAX_BUCKETS`` rows, so it is
    broadcast with a proven size bound.  ``bucket`` may name a bucket column
    ``df`` already has (e.g. after partitioning by it, which the window reuses).
    """
    b = df.withColumnRenamed(bucket, BUCKET) if isinstance(bucket, str) else df.withColumn(BUCKET, bucket)
    prefix_w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = (
        b.groupBy(BUCKET)
        .agg(F.max(value).alias("_bucket_max"))
        .select(BUCKET, F.max("_bucket_max").over(prefix_w).alias("_before_bucket"))
    )
    inner_w = Window.partitionBy(BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        b.join(F.broadcast(prefix), BUCKET)
        .withColumn(out, F.greatest(F.col("_before_bucket"), F.max(value).over(inner_w)))
        .drop(BUCKET, "_before_bucket")
    )


def keyed_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column | str,
    out: str,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row among rows of its key, in ``order``.

    A hot key is spread over its order buckets: bucket counts are prefix-summed
    per key (at most one row per key and bucket) and joined back, then a
    row number inside each (key, bucket) finishes the position.  ``bucket``
    may also name a bucket column ``df`` already has (for example after
    partitioning by key and bucket, which the join and window then reuse).
    """
    b = df.withColumnRenamed(bucket, BUCKET) if isinstance(bucket, str) else df.withColumn(BUCKET, bucket)
    before_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        b.groupBy(*keys, BUCKET)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, BUCKET, F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_offset"))
    )
    inner_w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return (
        b.join(offsets, [*keys, BUCKET])
        .withColumn(out, (F.col("_offset") + F.row_number().over(inner_w)).cast("long"))
        .drop(BUCKET, "_offset")
    )


def keyed_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    out: str,
    monotone: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in ``order``
    (null for a key's first row).

    ``value`` should be non-null (a struct, say) so that "no previous row"
    stays distinguishable.  Inside a bucket this is ``lag``; the first row of a
    bucket takes the last value of the key's nearest earlier non-empty bucket.
    With ``monotone`` (``value`` never decreases along ``order``, e.g. the
    leading order column) that last value is the bucket's maximum, a hash
    aggregate rather than a sort-based ``max_by``.
    """
    b = df.withColumn(BUCKET, bucket).withColumn("_v", value)
    if monotone:
        last = F.max("_v")
    else:
        last = F.max_by("_v", F.struct(*[F.col(o) if isinstance(o, str) else o for o in order]))
    last_in_bucket = b.groupBy(*keys, BUCKET).agg(last.alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last_in_bucket.select(
        *keys, BUCKET, F.lag("_last").over(by_bucket).alias("_carried")
    )
    inner_w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return (
        b.join(carried, [*keys, BUCKET])
        .withColumn(out, F.coalesce(F.lag("_v").over(inner_w), F.col("_carried")))
        .drop(BUCKET, "_v", "_carried")
    )


def keyed_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    weight: str,
    out: str,
) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over rows of the same key strictly before
    this one in ``order`` (0 for the first), with the same bucket scheme as
    :func:`keyed_position`."""
    b = df.withColumn(BUCKET, bucket)
    before_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        b.groupBy(*keys, BUCKET)
        .agg(F.sum(weight).alias("_s"))
        .select(*keys, BUCKET, F.coalesce(F.sum("_s").over(before_w), F.lit(0)).alias("_offset"))
    )
    inner_w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        b.join(offsets, [*keys, BUCKET])
        .withColumn(out, (F.col("_offset") + F.coalesce(F.sum(weight).over(inner_w), F.lit(0))).cast("long"))
        .drop(BUCKET, "_offset")
    )


def text_order_key(c: Column) -> Column:
    """A number that never decreases along binary string order: the first seven
    UTF-8 bytes of the text as a big-endian integer (shorter text padded with 0)."""
    hexed = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 7)), 14, "0")
    return F.conv(hexed, 16, 10).cast("long")
