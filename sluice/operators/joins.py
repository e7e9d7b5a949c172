"""Joins of two feeds per key and event-time window, and lookups.

Both sides are bucketed into the same epoch-aligned window and joined on
``(key, window)``, an equi-join that Spark runs as a shuffled hash or
sort-merge join (or a symmetric hash join on streams).  Window buckets have
many distinct values, so a hot key is still spread over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_ms

DEFAULT_BROADCAST_ROWS = 2_000_000


def with_window(df: DataFrame, event_ms: str, size_ms: int) -> DataFrame:
    """Add ``window_start_ms``, the epoch-aligned window holding ``event_ms``."""
    return df.withColumn("window_start_ms", floor_ms(F.col(event_ms), size_ms))


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two window-tagged sides on ``keys`` plus ``window_start_ms``.

    ``how`` is any Spark join type: ``inner`` pairs every row of a group,
    ``left_anti``/``right``-mirrored anti joins keep unmatched rows, and
    ``full`` gives pairs plus the unmatched rows of both sides.
    """
    return left.join(right, [*keys, "window_start_ms"], how)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_value: str,
    right_value: str,
    left_out: str,
    right_out: str,
) -> DataFrame:
    """Both sides' values per key and window, as sorted lists; either may be empty.

    The sides are tagged and unioned, then grouped once: one shuffle on
    ``(keys, window)`` instead of a join.
    """
    tagged = left.select(*keys, "window_start_ms", F.col(left_value).alias("_l"), F.lit(None).cast(left.schema[left_value].dataType).alias("_r"))
    tagged = tagged.unionByName(
        right.select(*keys, "window_start_ms", F.lit(None).cast(right.schema[right_value].dataType).alias("_l"), F.col(right_value).alias("_r"))
    )
    return tagged.groupBy(*keys, "window_start_ms").agg(
        F.sort_array(F.collect_list("_l")).alias(left_out),
        F.sort_array(F.collect_list("_r")).alias(right_out),
    )


def latest_per_key(df: DataFrame, key: str, seq: str, value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of its row with the highest ``seq`` (nulls kept).

    One ``max_by`` per column over the same unique ``seq`` picks the same row;
    with fixed-width values the aggregate is hash-based and combined per task.
    """
    return df.groupBy(key).agg(*[F.max_by(c, seq).alias(c) for c in value_cols])


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``df`` to a dimension with one row per ``key``; misses are kept.

    The dimension is broadcast only after its row count is checked against
    ``max_broadcast_rows``; a larger dimension takes a shuffled join.
    """
    # Counting stops after one row past the bound, so a large dimension is
    # not scanned in full just to learn that it is large.
    small = dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    side = F.broadcast(dim) if small else dim
    return df.join(side, key, "left")


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str, right_ms: str,
    right_order: Sequence[str], cell_ms: int, out: str = "last",
) -> DataFrame:
    """Give each ``left`` row the ``right`` row of its keys in force at its time, as a struct ``out``.

    That is the one with the largest ``right_ms`` not after ``left_ms``, ties
    going to the largest ``right_order``; ``out`` is null where there is none.
    Times and keys must not be null.

    Both sides are stacked and sorted inside cells of ``cell_ms``, and the last
    ``right`` row of every cell is carried to the next ones, so no pairs are
    made and a hot key is spread over its cells.
    """
    rows = F.struct(*[F.col(c) for c in right.columns])
    nothing = F.lit(None).cast(right.select(rows.alias("r")).schema["r"].dataType)
    kept = F.struct(*[F.col(c) for c in left.columns])
    empty = F.lit(None).cast(left.select(kept.alias("l")).schema["l"].dataType)
    place: list[Column] = [F.col(c).alias(f"_o{k}") for k, c in enumerate(right_order)]
    void = [F.lit(None).cast(right.schema[c].dataType).alias(f"_o{k}") for k, c in enumerate(right_order)]
    both = left.select(*keys, F.col(left_ms).alias("_ms"), F.lit(1).alias("_side"), *void, kept.alias("_left"), nothing.alias("_right"))
    both = both.union(right.select(*keys, F.col(right_ms).alias("_ms"), F.lit(0).alias("_side"), *place, empty.alias("_left"), rows.alias("_right")))
    both = both.withColumn("_cell", floor_ms(F.col("_ms"), cell_ms))

    order = ["_ms", "_side", *(f"_o{k}" for k in range(len(right_order)))]
    lasts = both.where("_side = 0").groupBy(*keys, "_cell").agg(F.max_by("_right", F.struct(*order)).alias("_end"))
    # Cells without a right row need the carried one too.
    cells = both.select(*keys, "_cell").distinct().join(lasts, [*keys, "_cell"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*keys, "_cell", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*keys, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_right", ignorenulls=True).over(inside)).where("_side = 1")
    return found.join(cells, [*keys, "_cell"]).select("_left.*", F.coalesce("_found", "_carried").alias(out))
