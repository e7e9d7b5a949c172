"""Approximate aggregates: distinct counts, quantiles and frequent items.

Distinct counts use HyperLogLog++ and quantiles use Greenwald-Khanna
summaries, both as Spark partial aggregates: each task builds a small sketch,
only sketches cross the shuffle, and memory per group stays bounded however
skewed the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column, rsd: float = DISTINCT_RSD) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd=rsd)


def approx_quantiles(col: str | Column, qs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles; each is an observed value whose rank is
    within ``n / accuracy`` of the exact rank."""
    return F.percentile_approx(col, list(qs), accuracy)


def heavy_hitters(df: DataFrame, col: str, share: float, error: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    Counts are exact (a partial aggregate per task, merged after the shuffle),
    so the result meets any error bound ``error`` >= 0: every item at or above
    the threshold is reported with its true count and nothing below it is.
    The total comes from the same aggregate through a scalar subquery.
    """
    if not 0 <= error <= share:
        raise ValueError("error must lie between 0 and the share")
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total)
