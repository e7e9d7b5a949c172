"""Keyed event ticks (``key,event_ms`` lines in arrival order ``seq``).

Window summaries, the watermark trace, late rows, allowed lateness,
per-second rates and count-triggered firings, all evaluated with the exact
per-row watermark of :mod:`sluice.operators.lateness`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import format_utc_second
from sluice.operators.lateness import LATE, ON_TIME, REFIRE, tag_lateness, watermark_trace
from sluice.operators.quantiles import count_below
from sluice.operators.windows import count_trigger, window_summary
from sluice.plans.feeds import ticks
from sluice.session import ensure_utc, materialize
from sluice.sinks.messages import published
from sluice.sources import read_table

# Window sizes, out-of-order allowance and grace, in milliseconds; every tenth row fires.
WINDOW_MS = 3_000
DELAY_MS = 10_000
GRACE_MS = 2_000
RATE_WINDOW_MS = 1_000
TRIGGER_WINDOW_MS = 10_000
TRIGGER_EVERY = 10
# Late rows per 10,000 that may be tolerated.
TOLERATED = (0, 10, 100, 500)


QUERIES = (
    "tick_window_summary",
    "out_of_order_report",
    "tick_watermark_trace",
    "tick_late_rows",
    "tick_window_times",
    "tick_window_refires",
    "message_rate",
    "tick_count_trigger",
    "lateness_allowance",
)


def _seq_range(spark: SparkSession, base: str) -> DataFrame:
    # Bucket sizing needs only the arrival key, read from its own column.
    return read_table(spark, base, "tick_lines").select("seq")


def _tagged(spark: SparkSession, base: str, window_ms: int = WINDOW_MS, grace_ms: int = 0) -> DataFrame:
    ensure_utc(spark)
    return tag_lateness(
        ticks(spark, base), "event_ms", ["seq"], window_ms, DELAY_MS, grace_ms, stats_from=_seq_range(spark, base)
    )


def tick_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, first and last event time per key and 3 s window, every valid row counted."""
    ensure_utc(spark)
    return window_summary(ticks(spark, base), ["key"], "event_ms", WINDOW_MS)


def out_of_order_report(spark: SparkSession, base: str) -> DataFrame:
    """Window summaries over on-time rows under a 10 s out-of-order allowance."""
    return out_of_order_outputs(spark, base)[0]


def out_of_order_outputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The report and the late-data output of the out-of-order job."""
    tagged = _tagged(spark, base)
    report = window_summary(tagged.where(F.col("status") == ON_TIME), ["key"], "event_ms", WINDOW_MS)
    late = tagged.where(F.col("status") == LATE).select("seq", "key", "event_ms", "wm_before")
    return report, late


def invalid_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not ``key,event_ms`` ticks, set aside unchanged."""
    raw = read_table(spark, base, "tick_lines").select("seq", "payload")
    return raw.join(ticks(spark, base).select("seq"), "seq", "left_anti")


def tick_watermark_trace(spark: SparkSession, base: str) -> DataFrame:
    """Per valid row in arrival order: running max event time and the watermark after it."""
    ensure_utc(spark)
    return watermark_trace(ticks(spark, base), "event_ms", ["seq"], DELAY_MS, stats_from=_seq_range(spark, base)).select(
        "seq", "key", "event_ms", "max_ms", "watermark_ms"
    )


def tick_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows arriving after their 3 s window closed (10 s allowance), unchanged."""
    return out_of_order_outputs(spark, base)[1]


def tick_window_times(spark: SparkSession, base: str) -> DataFrame:
    """Sorted event times (duplicates kept) of each key's on-time rows per 3 s window."""
    on_time = _tagged(spark, base).where(F.col("status") == ON_TIME)
    return on_time.groupBy("key", "window_start_ms").agg(
        F.sort_array(F.collect_list("event_ms")).alias("event_times")
    )


def tick_window_refires(spark: SparkSession, base: str) -> DataFrame:
    """Stragglers within 2 s of allowed lateness, with the re-fired window's count."""
    kept = _tagged(spark, base, grace_ms=GRACE_MS).where(F.col("status") != LATE)
    w = Window.partitionBy("key", "window_start_ms").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        kept.withColumn("n", F.count(F.lit(1)).over(w))
        .where(F.col("status") == REFIRE)
        .select("seq", "key", "window_start_ms", "n")
    )


def message_rate(spark: SparkSession, base: str) -> DataFrame:
    """On-time messages per event-time second, with the published text line."""
    tagged = _tagged(spark, base, window_ms=RATE_WINDOW_MS)
    per_second = (
        tagged.where(F.col("status") == ON_TIME)
        .groupBy("window_start_ms")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lines = per_second.withColumn(
        "message",
        F.concat(
            F.lit("time:"),
            format_utc_second(F.col("window_start_ms")),
            F.lit("  count:"),
            F.col("n").cast("string"),
        ),
    )
    return published(spark, "message-rate", lines, F.col("window_start_ms"), F.col("message"))


def tick_count_trigger(spark: SparkSession, base: str) -> DataFrame:
    """Each key's 10 s window fired on every tenth row, with the cumulative count."""
    ensure_utc(spark)
    return count_trigger(ticks(spark, base), ["key"], "event_ms", TRIGGER_WINDOW_MS, TRIGGER_EVERY, "seq")


def lateness_allowance(spark: SparkSession, base: str, tolerated: Sequence[int] = TOLERATED) -> DataFrame:
    """For each tolerated number of late rows per 10,000, the smallest out-of-order allowance that keeps to it.

    Every row is on time from some allowance on, so the answer is an order
    statistic of these numbers and no allowance needs a trial of its own.
    """
    ensure_utc(spark)
    rows = tag_lateness(ticks(spark, base), "event_ms", ["seq"], WINDOW_MS, 0, stats_from=_seq_range(spark, base))
    enough = F.greatest(F.lit(0), F.col("wm_before") - F.col("window_end_ms") + 2)
    counts = materialize(count_below(rows.select(enough.alias("allowance_ms")), [], "allowance_ms"))
    n_valid = counts.agg(F.sum("n")).first()[0] or 0
    counts = counts.select("allowance_ms", (n_valid - F.col("below") - F.col("n")).alias("n_late"), F.explode(F.array(*map(F.lit, tolerated))).alias("per_10000"))
    kept = counts.where(F.col("n_late") * 10_000 <= F.col("per_10000").cast("long") * n_valid)
    return kept.groupBy("per_10000").agg(F.min("allowance_ms").alias("allowance_ms"), F.max("n_late").alias("n_late"), F.lit(n_valid).cast("long").alias("n_valid"))


# DuckDB SQL stating each result (tables as views under their names) ---------

_VALID_TICKS = """
WITH parts AS (SELECT seq, string_split(payload, ',') AS f FROM tick_lines),
ticks AS (
  SELECT seq, f[1] AS key, CAST(f[2] AS BIGINT) AS event_ms FROM parts
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[0-9]+')
)"""

_LATENESS = _VALID_TICKS + """,
marked AS (
  SELECT *, greatest(0, coalesce(max(event_ms) OVER (ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm_before
  FROM ticks
)"""

TICK_WINDOW_SUMMARY_SQL = _VALID_TICKS + """
SELECT key, event_ms - event_ms % 3000 AS window_start_ms, event_ms - event_ms % 3000 + 3000 AS window_end_ms,
       count(*) AS n, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM ticks GROUP BY 1, 2, 3
"""

OUT_OF_ORDER_REPORT_SQL = _LATENESS + """
SELECT key, event_ms - event_ms % 3000 AS window_start_ms, event_ms - event_ms % 3000 + 3000 AS window_end_ms,
       count(*) AS n, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM marked WHERE wm_before < event_ms - event_ms % 3000 + 3000 - 1 GROUP BY 1, 2, 3
"""

TICK_WATERMARK_TRACE_SQL = _VALID_TICKS + """
SELECT seq, key, event_ms, m AS max_ms, m - 10000 AS watermark_ms FROM (
  SELECT *, greatest(0, max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS m
  FROM ticks)
"""

TICK_LATE_ROWS_SQL = _LATENESS + """
SELECT seq, key, event_ms, wm_before FROM marked
WHERE wm_before >= event_ms - event_ms % 3000 + 3000 - 1
"""

TICK_WINDOW_TIMES_SQL = _LATENESS + """
SELECT key, event_ms - event_ms % 3000 AS window_start_ms, list(event_ms ORDER BY event_ms) AS event_times
FROM marked WHERE wm_before < event_ms - event_ms % 3000 + 3000 - 1 GROUP BY 1, 2
"""

TICK_WINDOW_REFIRES_SQL = _LATENESS + """,
kept AS (
  SELECT *, event_ms - event_ms % 3000 AS window_start_ms,
         wm_before >= event_ms - event_ms % 3000 + 3000 - 1 AS refire
  FROM marked WHERE wm_before < event_ms - event_ms % 3000 + 3000 + 1999
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY key, window_start_ms ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM kept
)
SELECT seq, key, window_start_ms, n FROM counted WHERE refire
"""

MESSAGE_RATE_SQL = _LATENESS + """
SELECT window_start_ms, n,
       'time:' || strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S') || '  count:' || n AS message
FROM (SELECT event_ms - event_ms % 1000 AS window_start_ms, count(*) AS n FROM marked
      WHERE wm_before < event_ms - event_ms % 1000 + 1000 - 1 GROUP BY 1)
"""

TICK_COUNT_TRIGGER_SQL = _VALID_TICKS + """
SELECT key, window_start_ms, seq AS fire_seq, n FROM (
  SELECT key, seq, event_ms - event_ms % 10000 AS window_start_ms,
         row_number() OVER (PARTITION BY key, event_ms - event_ms % 10000 ORDER BY seq) AS n
  FROM ticks)
WHERE n % 10 = 0
"""

LATENESS_ALLOWANCE_SQL = _LATENESS + """,
needs AS (SELECT greatest(0, wm_before + 10000 - (event_ms - event_ms % 3000 + 3000) + 2) AS need FROM marked),
trials AS (SELECT d, (SELECT count(*) FROM needs WHERE need > d) AS n_late, (SELECT count(*) FROM needs) AS n_valid FROM (SELECT DISTINCT need AS d FROM needs))
SELECT p::INTEGER AS per_10000, min(d) AS allowance_ms, max(n_late) AS n_late, n_valid
FROM trials, (SELECT unnest([0, 10, 100, 500]) AS p) WHERE n_late * 10000 <= p * n_valid GROUP BY p, n_valid
"""
