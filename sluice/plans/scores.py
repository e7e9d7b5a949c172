"""Class score feed (``time,class_name,score``): per-window maxima and winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.lateness import ON_TIME, tag_lateness
from sluice.operators.windows import window_argmax, window_max
from sluice.plans.feeds import scores
from sluice.session import ensure_utc
from sluice.sources import read_table

# Score windows and out-of-order allowance, in milliseconds.
WINDOW_MS = 5_000
DELAY_MS = 10_000


QUERIES = (
    "class_window_max_score",
    "class_top_score",
)


def class_window_max_score(spark: SparkSession, base: str) -> DataFrame:
    """Highest score and row count per class and 5 s window; every valid row counts."""
    ensure_utc(spark)
    return window_max(scores(spark, base), ["class_name"], "event_ms", WINDOW_MS, "score").select(
        "class_name", "window_start_ms", "max_score", "n"
    )


def class_top_score(spark: SparkSession, base: str) -> DataFrame:
    """Best-scoring on-time row per class and 5 s window; ties go to the earliest arrival."""
    ensure_utc(spark)
    seqs = read_table(spark, base, "score_lines").select("seq")
    tagged = tag_lateness(scores(spark, base), "event_ms", ["seq"], WINDOW_MS, DELAY_MS, stats_from=seqs)
    on_time = tagged.where(F.col("status") == ON_TIME)
    return window_argmax(
        on_time, ["class_name"], "event_ms", WINDOW_MS, "score", "seq", ["event_time", "score", "seq"]
    )


_VALID_SCORES = """
WITH parts AS (SELECT seq, string_split(payload, ',') AS f FROM score_lines),
scores AS (
  SELECT seq, f[1] AS event_time, f[2] AS class_name, CAST(f[3] AS INTEGER) AS score,
         epoch_ms(strptime(f[1], '%Y-%m-%d %H:%M:%S')) AS event_ms
  FROM parts
  WHERE len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+')
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

CLASS_WINDOW_MAX_SCORE_SQL = _VALID_SCORES + """
SELECT class_name, event_ms - event_ms % 5000 AS window_start_ms, max(score) AS max_score, count(*) AS n
FROM scores GROUP BY 1, 2
"""

CLASS_TOP_SCORE_SQL = _VALID_SCORES + """,
marked AS (
  SELECT *, event_ms - event_ms % 5000 AS window_start_ms,
         greatest(0, coalesce(max(event_ms) OVER (ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm_before
  FROM scores
)
SELECT class_name, window_start_ms, event_time, score, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY class_name, window_start_ms ORDER BY score DESC, seq) AS rk
  FROM marked WHERE wm_before < window_start_ms + 5000 - 1)
WHERE rk = 1
"""
