"""Connected groups of linked ids, computed by Spark without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has columns ``a`` and ``b``.  Returns ``id`` and ``component``,
    one row per id that can reach a smaller one.  Links with a null, or from an
    id to itself, are ignored; no links give no rows.

    Every round hangs each id's larger neighbours, then its smaller ones, on
    the smallest neighbour, until every id hangs on the smallest of its group;
    the number of rounds grows with the logarithm of the longest chain.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _settled(edges):
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
        least = ends.groupBy(F.col("x.a").alias("b")).agg(F.min("x.b").alias("m")).select("b", F.least("b", "m").alias("m"))
        large = edges.join(least, "b").select("a", F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _settled(edges: DataFrame) -> bool:
    """Whether every id hangs on one other id at most, and nothing hangs on an id that hangs itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("x"))
    ids = ends.groupBy("x.id").agg(F.sum("x.up").alias("up"), F.min("x.up").alias("low"))
    return ids.where("up > 1 or (up = 1 and low = 0)").agg(F.count("*")).first()[0] == 0
