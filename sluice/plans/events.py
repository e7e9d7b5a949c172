"""The shared ``events`` table (``event_id, ts, user_id, event_type, value, props``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import epoch_ms
from sluice.operators.joins import asof_join
from sluice.operators.windows import window_summary
from sluice.session import ensure_utc
from sluice.sources import read_table

HOUR_MS = 3_600_000
HOUR_US = 1_000 * HOUR_MS
FUNNEL = ("view", "click", "purchase")


QUERIES = (
    "event_window_summary",
    "event_funnel",
)


def event_window_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, first and last event time per event type and hour."""
    ensure_utc(spark)
    ev = read_table(spark, base, "events").select(
        "event_type", epoch_ms(F.col("ts").cast("timestamp")).alias("event_ms")
    )
    return window_summary(ev, ["event_type"], "event_ms", HOUR_MS)


def event_funnel(spark: SparkSession, base: str, steps: Sequence[str] = FUNNEL, within_us: int = 24 * HOUR_US) -> DataFrame:
    """Per day, how many users reach each step of a funnel within a day of its first.

    From the last step back, each event is given the earliest event of the next
    step after it.  That one leads on soonest, so no other needs a look.
    """
    ensure_utc(spark)
    events = read_table(spark, base, "events").select("user_id", "event_type", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"))
    events = events.where(F.col("event_type").isin(*steps)).dropna().distinct()
    times = [f"at{k}" for k in range(len(steps))]
    chain = None
    for k in reversed(range(len(steps))):
        rows = events.where(F.col("event_type") == steps[k]).select("user_id", F.col("at").alias(times[k]), (-F.col("at") - 1).alias("after"))
        if chain is not None:
            # Time runs backwards here, so that the next event is the last one "before".
            rows = asof_join(rows, chain, ["user_id"], "after", "back", [], HOUR_US, "next")
        chain = rows.select("user_id", times[k], *[f"next.{t}" for t in times[k + 1 :]], (-F.col(times[k])).alias("back"))
    reached = sum((F.when(F.col(t) - F.col("at0") <= within_us, 1).otherwise(0) for t in times[1:]), F.lit(1))
    day = F.to_date(F.timestamp_micros("at0"))
    users = chain.groupBy(day.alias("day"), "user_id").agg(F.max(reached).alias("reached"))
    counts = [F.count(F.when(F.col("reached") > k, 1)) for k in range(len(steps))]
    rows = [F.struct(F.lit(k + 1).alias("step"), F.lit(s).alias("event_type"), n.alias("n_users")) for k, (s, n) in enumerate(zip(steps, counts, strict=True))]
    return users.groupBy("day").agg(F.array(*rows).alias("steps")).select("day", F.inline("steps"))


EVENT_WINDOW_SUMMARY_SQL = """
SELECT event_type, epoch_us(ts) // 1000 // 3600000 * 3600000 AS window_start_ms,
       epoch_us(ts) // 1000 // 3600000 * 3600000 + 3600000 AS window_end_ms, count(*) AS n,
       min(epoch_us(ts) // 1000) AS first_ms, max(epoch_us(ts) // 1000) AS last_ms
FROM events GROUP BY 1, 2, 3
"""

EVENT_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT * FROM e WHERE event_type = 'view'),
c AS (SELECT * FROM e WHERE event_type = 'click'),
p AS (SELECT * FROM e WHERE event_type = 'purchase'),
two AS (SELECT DISTINCT CAST(v.ts AS DATE) AS day, v.user_id FROM v JOIN c ON c.user_id = v.user_id AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR),
three AS (
  SELECT DISTINCT CAST(v.ts AS DATE) AS day, v.user_id FROM v JOIN c ON c.user_id = v.user_id AND c.ts > v.ts
  JOIN p ON p.user_id = v.user_id AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
),
days AS (SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS n FROM v GROUP BY 1)
SELECT day, 1::INTEGER AS step, 'view' AS event_type, n AS n_users FROM days
UNION ALL SELECT day, 2, 'click', (SELECT count(*) FROM two WHERE two.day = days.day) FROM days
UNION ALL SELECT day, 3, 'purchase', (SELECT count(*) FROM three WHERE three.day = days.day) FROM days
"""
