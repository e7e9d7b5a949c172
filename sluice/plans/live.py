"""Live results over a whole feed: each query runs its stream job to the end and returns the table it keeps."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sluice.plans.telemetry import _FIELDS
from sluice.plans.vehicles import ALERT_RULES, Rule
from sluice.plans.words import _TOKENS
from sluice.session import ensure_utc, shared_dir
from sluice.sinks.messages import TopicFolder
from sluice.sources.tables import table_stream
from sluice.streaming.live import alert_stream, read_alerts, read_leaderboard, run_to_end, word_leaderboard_stream

QUERIES = ("live_word_leaderboard", "telemetry_alerts")


def live_word_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent words of every five seconds, renewed each second."""
    ensure_utc(spark)
    root = shared_dir(spark, "leaderboard")
    run_to_end(word_leaderboard_stream(table_stream(spark, base, "word_lines"), root, os.path.join(root, "checkpoint"), available_now=True))
    return read_leaderboard(spark, root)


def telemetry_alerts(spark: SparkSession, base: str, rules: Sequence[Rule] = ALERT_RULES) -> DataFrame:
    """Every unbroken run of readings that meet a rule; alerts are also published, keyed by vehicle."""
    ensure_utc(spark)
    root = shared_dir(spark, "alerts")
    topic = TopicFolder(os.path.join(root, "topic"))
    run_to_end(alert_stream(table_stream(spark, base, "telemetry_feed"), root, os.path.join(root, "checkpoint"), rules, topic, available_now=True))
    return read_alerts(spark, root)


LIVE_WORD_LEADERBOARD_SQL = _TOKENS + """,
spread AS (
  SELECT unnest([s - 4000, s - 3000, s - 2000, s - 1000, s]) AS window_start_ms, token AS word
  FROM (SELECT token, epoch_us(arrived_ts) // 1000 - epoch_us(arrived_ts) // 1000 % 1000 AS s FROM kept)
),
counts AS (SELECT window_start_ms, word, count(*) AS n FROM spread GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY n DESC, word) AS rank FROM counts)
SELECT window_start_ms, window_start_ms + 5000 AS window_end_ms, rank::INTEGER AS rank, word, n FROM ranked WHERE rank <= 10
"""

TELEMETRY_ALERTS_SQL = _FIELDS + """,
watched AS (
  SELECT 'cell_hot' AS rule, *, value > 215 AS hit FROM readings WHERE signal_name = 'BMU_CellTmax'
  UNION ALL SELECT 'pack_low', *, value < 1 FROM readings WHERE signal_name = 'BMU_PackVolt'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY rule, vin ORDER BY event_ms, broker_ts, topic_part, msg_offset)
          - row_number() OVER (PARTITION BY rule, vin, hit ORDER BY event_ms, broker_ts, topic_part, msg_offset) AS run
  FROM watched
)
SELECT rule, vin, arg_min(topic_part, (event_ms, broker_ts, topic_part, msg_offset)) AS topic_part,
       arg_min(msg_offset, (event_ms, broker_ts, topic_part, msg_offset)) AS msg_offset,
       min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value
FROM placed WHERE hit GROUP BY rule, vin, run
"""
