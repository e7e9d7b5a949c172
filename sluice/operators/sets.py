"""Named sets and scored sets held as ``(set_key, member[, score])`` rows.

A set is the distinct members of its rows; a scored set member's current
score is that of its latest row.  Set algebra maps onto Spark's distinct set
operators (partial aggregation first, then a shuffle on the member).  Top-k
rankings use window limits that Spark applies per task before the shuffle;
full rankings are assembled from order buckets (:func:`ranked`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.ordering import keyed_position, keyed_prefix_sum, order_buckets, text_order_key

MAX_SETS_FOR_PAIRS = 20_000


def members(entries: DataFrame, set_key: str) -> DataFrame:
    """Distinct members of one set."""
    return entries.where(F.col("set_key") == set_key).select("member").distinct()


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Members in both sets."""
    return a.select("member").intersect(b.select("member"))


def set_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct members in either set."""
    return a.select("member").union(b.select("member")).distinct()


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Members of ``a`` that are not in ``b``."""
    return a.select("member").subtract(b.select("member"))


def store_as_set(result: DataFrame, set_key: str) -> DataFrame:
    """Rows that store ``result`` as a new set named ``set_key``."""
    return result.select(F.lit(set_key).alias("set_key"), "member")


def set_cardinality(entries: DataFrame) -> DataFrame:
    """Distinct members per set."""
    return entries.groupBy("set_key").agg(F.count_distinct("member").alias("n_members"))


def set_membership(probes: DataFrame, target: DataFrame) -> DataFrame:
    """Each distinct probe member with ``in_target``."""
    flagged = target.select("member").distinct().withColumn("_in", F.lit(True))
    return probes.select("member").distinct().join(flagged, "member", "left").select(
        "member", F.coalesce(F.col("_in"), F.lit(False)).alias("in_target")
    )


def current_scores(entries: DataFrame) -> DataFrame:
    """``set_key, member, score`` with the score of each member's latest row;
    members whose latest score is null are left out."""
    latest = entries.groupBy("set_key", "member").agg(F.max_by("score", "seq").alias("score"))
    return latest.where(F.col("score").isNotNull())


def top_members(scored: DataFrame, k: int, descending: bool = True) -> DataFrame:
    """The first ``k`` members per set by score (ties by member ascending), with 1-based ``rank``.

    A ``row_number() <= k`` filter lets Spark keep only ``k`` rows per set in
    each task before the shuffle, so a large set never lands whole in one task.
    """
    order = [F.col("score").desc() if descending else F.col("score").asc(), F.col("member").asc()]
    w = Window.partitionBy("set_key").orderBy(*order)
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def ranked(scored: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Exact 1-based ``rank`` of every member within its set, by score then
    member, both descending (binary string order for members).

    The rank is the number of members with a higher score plus the member's
    position among those with the same score.  Both parts use order buckets:
    the first over the per-score counts of each set, the second over members
    of each (set, score) tie group, bucketed by their leading bytes, so neither
    a huge set nor a score value shared by a third of it lands in one task.
    """
    kw = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    member_key = text_order_key(F.col("member"))
    tie_bucket = order_buckets(scored, -member_key, **kw)
    tied = keyed_position(scored, ["set_key", "score"], [F.col("member").desc()], tie_bucket, "_tie")
    counts = scored.groupBy("set_key", "score").agg(F.count(F.lit(1)).alias("_n"))
    score_bucket = order_buckets(counts, -F.col("score"), **kw)
    higher = keyed_prefix_sum(counts, ["set_key"], [F.col("score").desc()], score_bucket, "_n", "_higher")
    return (
        tied.join(higher.select("set_key", "score", "_higher"), ["set_key", "score"])
        .withColumn("rank", (F.col("_higher") + F.col("_tie")).cast("int"))
        .drop("_higher", "_tie")
    )


def pairwise_overlap(entries: DataFrame, max_sets: int = MAX_SETS_FOR_PAIRS) -> DataFrame:
    """Intersection and union sizes for every unordered pair of sets.

    Common members come from a self-join of distinct ``(set, member)`` rows on
    the member; each member contributes only pairs of sets that hold it.  The
    list of pairs itself comes from the per-set sizes, a table of one row per
    set whose row count is checked before it is broadcast.
    """
    distinct = entries.select("set_key", "member").distinct()
    sizes = distinct.groupBy("set_key").agg(F.count(F.lit(1)).alias("n"))
    if sizes.limit(max_sets + 1).count() > max_sets:
        raise ValueError(f"more than {max_sets} sets give too many pairs to list")
    a = distinct.select(F.col("set_key").alias("set_a"), "member")
    b = distinct.select(F.col("set_key").alias("set_b"), "member")
    common = (
        a.join(b, "member")
        .where(F.col("set_a") < F.col("set_b"))
        .groupBy("set_a", "set_b")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    left = sizes.select(F.col("set_key").alias("set_a"), F.col("n").alias("n_a"))
    right = F.broadcast(sizes.select(F.col("set_key").alias("set_b"), F.col("n").alias("n_b")))
    pairs = left.join(right, F.col("set_a") < F.col("set_b"))
    return pairs.join(common, ["set_a", "set_b"], "left").select(
        "set_a",
        "set_b",
        F.coalesce(F.col("n_both"), F.lit(0)).cast("long").alias("n_both"),
        (F.col("n_a") + F.col("n_b") - F.coalesce(F.col("n_both"), F.lit(0))).cast("long").alias("n_either"),
    )
