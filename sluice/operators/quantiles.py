"""Exact order statistics per key, also for keys that hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordering import ROWS_PER_BUCKET, keyed_prefix_sum, order_buckets
from sluice.session import materialize


def _order_number(value: Column) -> Column:
    """A whole number that never decreases with ``value`` and tells apart values of any size."""
    return (F.signum(value) * F.log1p(F.abs(value) * 1e6) * 1e9).cast("long")


def count_below(df: DataFrame, keys: Sequence[str], value: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per key and distinct value, ``n`` rows with that value and ``below`` rows with a smaller one.

    Equal values are counted before they move, and the distinct ones of a key
    are put in order in as many tasks as they need.  Keys and values must not
    be null.
    """
    counts = materialize(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")))
    return keyed_prefix_sum(counts, keys, [value], order_buckets(counts, _order_number(F.col(value)), rows_per_bucket), "n", "below")


def lower_medians(df: DataFrame, keys: Sequence[str], value: str, out: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per key its number of rows, ``n``, and in ``out`` the smallest value with at least half of them at or below it."""
    counts = count_below(df, keys, value, rows_per_bucket)
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("_all"))
    upper = counts.join(totals, list(keys)).where(2 * (F.col("below") + F.col("n")) >= F.col("_all"))
    return upper.groupBy(*keys, F.col("_all").alias("n")).agg(F.min(value).alias(out))
