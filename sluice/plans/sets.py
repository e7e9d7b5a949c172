"""Set queries over ``set_entries`` (``seq, set_key, member, score``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import sets as S
from sluice.sources import read_table

# Sets and parameters the set queries run with by default.
SET_A = "grp:vip"
SET_B = "grp:active"
PROBE_SET = "tag:mobile"
RANGE_SET = "board:weekly"
RANGE_LO, RANGE_HI = 75.0, 100.0
SLICE_SET = "board:daily"
SLICE_START, SLICE_STOP = 0, 9
SCORED_PREFIXES = ("board:", "rank:")
TOP_K = 10


QUERIES = (
    "set_intersection",
    "set_union",
    "set_difference",
    "set_cardinality",
    "set_membership",
    "scored_set_range",
    "scored_set_rank_slice",
    "scored_set_top_members",
    "set_pairwise_overlap",
)


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "set_entries").select("seq", "set_key", "member", "score")


def set_intersection(spark: SparkSession, base: str, a: str = SET_A, b: str = SET_B) -> DataFrame:
    """Members of both sets."""
    e = _entries(spark, base)
    return S.set_intersect(S.members(e, a), S.members(e, b))


def set_union(spark: SparkSession, base: str, a: str = SET_A, b: str = SET_B) -> DataFrame:
    """Distinct members of either set."""
    e = _entries(spark, base)
    return S.set_union(S.members(e, a), S.members(e, b))


def set_difference(spark: SparkSession, base: str, a: str = SET_A, b: str = SET_B) -> DataFrame:
    """Members of ``a`` not in ``b``."""
    e = _entries(spark, base)
    return S.set_difference(S.members(e, a), S.members(e, b))


def set_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct members of every set."""
    return S.set_cardinality(_entries(spark, base))


def set_membership(spark: SparkSession, base: str, probes: str = PROBE_SET, target: str = SET_A) -> DataFrame:
    """Each member of the probe set, flagged if it belongs to the target set."""
    e = _entries(spark, base)
    return S.set_membership(S.members(e, probes), S.members(e, target))


def scored_set_range(
    spark: SparkSession, base: str, set_key: str = RANGE_SET, lo: float = RANGE_LO, hi: float = RANGE_HI
) -> DataFrame:
    """Members scoring within ``[lo, hi]``, ranked by score then member, both descending."""
    e = _entries(spark, base).where(F.col("set_key") == set_key)
    cur = S.current_scores(e).where(F.col("score").between(lo, hi))
    out = S.ranked(cur)
    return out.select("member", "score", "rank")


def scored_set_rank_slice(
    spark: SparkSession, base: str, set_key: str = SLICE_SET, start: int = SLICE_START, stop: int = SLICE_STOP
) -> DataFrame:
    """Members at 0-based ascending ranks ``start`` to ``stop`` (ties by member)."""
    e = _entries(spark, base).where(F.col("set_key") == set_key)
    top = S.top_members(S.current_scores(e), stop + 1, descending=False)
    return top.select((F.col("rank") - 1).cast("int").alias("rank"), "member", "score").where(
        F.col("rank") >= start
    )


def scored_set_top_members(spark: SparkSession, base: str) -> DataFrame:
    """Top ten members of every scored set."""
    e = _entries(spark, base)
    scored_sets = F.col("set_key").startswith(SCORED_PREFIXES[0])
    for p in SCORED_PREFIXES[1:]:
        scored_sets = scored_sets | F.col("set_key").startswith(p)
    return S.top_members(S.current_scores(e.where(scored_sets)), TOP_K).select("set_key", "rank", "member", "score")


def set_pairwise_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Intersection and union sizes for every pair of sets."""
    return S.pairwise_overlap(_entries(spark, base))


_SETS = """
WITH m AS (SELECT DISTINCT set_key, member FROM set_entries),
cur AS (
  SELECT set_key, member, score FROM (
    SELECT *, row_number() OVER (PARTITION BY set_key, member ORDER BY seq DESC) AS rk FROM set_entries)
  WHERE rk = 1 AND score IS NOT NULL
)"""

SET_INTERSECTION_SQL = _SETS + """
SELECT member FROM m WHERE set_key = 'grp:vip' INTERSECT SELECT member FROM m WHERE set_key = 'grp:active'
"""

SET_UNION_SQL = _SETS + """
SELECT member FROM m WHERE set_key = 'grp:vip' UNION SELECT member FROM m WHERE set_key = 'grp:active'
"""

SET_DIFFERENCE_SQL = _SETS + """
SELECT member FROM m WHERE set_key = 'grp:vip' EXCEPT SELECT member FROM m WHERE set_key = 'grp:active'
"""

SET_CARDINALITY_SQL = _SETS + """
SELECT set_key, count(*) AS n_members FROM m GROUP BY 1
"""

SET_MEMBERSHIP_SQL = _SETS + """
SELECT p.member, EXISTS (SELECT 1 FROM m t WHERE t.set_key = 'grp:vip' AND t.member = p.member) AS in_target
FROM m p WHERE p.set_key = 'tag:mobile'
"""

SCORED_SET_RANGE_SQL = _SETS + """
SELECT member, score, CAST(row_number() OVER (ORDER BY score DESC, member DESC) AS INTEGER) AS rank
FROM cur WHERE set_key = 'board:weekly' AND score BETWEEN 75 AND 100
"""

SCORED_SET_RANK_SLICE_SQL = _SETS + """
SELECT rank, member, score FROM (
  SELECT CAST(row_number() OVER (ORDER BY score, member) - 1 AS INTEGER) AS rank, member, score
  FROM cur WHERE set_key = 'board:daily')
WHERE rank BETWEEN 0 AND 9
"""

SCORED_SET_TOP_MEMBERS_SQL = _SETS + """
SELECT set_key, rank, member, score FROM (
  SELECT set_key, CAST(row_number() OVER (PARTITION BY set_key ORDER BY score DESC, member) AS INTEGER) AS rank,
         member, score
  FROM cur WHERE set_key LIKE 'board:%' OR set_key LIKE 'rank:%')
WHERE rank <= 10
"""

SET_PAIRWISE_OVERLAP_SQL = _SETS + """,
sizes AS (SELECT set_key, count(*) AS n FROM m GROUP BY 1),
common AS (
  SELECT a.set_key AS set_a, b.set_key AS set_b, count(*) AS n_both
  FROM m a JOIN m b ON a.member = b.member AND a.set_key < b.set_key GROUP BY 1, 2
)
SELECT x.set_key AS set_a, y.set_key AS set_b, coalesce(c.n_both, 0) AS n_both,
       x.n + y.n - coalesce(c.n_both, 0) AS n_either
FROM sizes x JOIN sizes y ON x.set_key < y.set_key
LEFT JOIN common c ON c.set_a = x.set_key AND c.set_b = y.set_key
"""
