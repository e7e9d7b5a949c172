"""Build small feed tables, laid out like the landed ones, from rows a test writes."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

EPOCH_2024 = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds

SCHEMAS = {
    "tick_lines": "seq bigint, payload string",
    "score_lines": "seq bigint, payload string",
    "trade_lines": "seq bigint, payload string",
    "snapshot_lines": "seq bigint, payload string",
    "word_lines": "seq bigint, arrived_ts timestamp, payload string",
    "shop_logs": "file string, line_no bigint, payload string",
    "user_ages": "seq bigint, name string, age int",
    "set_entries": "seq bigint, set_key string, member string, score double",
    "login_feed": "topic_part int, msg_offset bigint, broker_ts timestamp, msg_key string, payload string",
    "login_lines": "topic_part int, msg_offset bigint, broker_ts timestamp, payload string",
    "student_feed": "topic_part int, msg_offset bigint, broker_ts timestamp, payload string",
    "telemetry_feed": "topic_part int, msg_offset bigint, broker_ts timestamp, payload string",
}


def at(ms_after_2024: int) -> dt.datetime:
    """UTC instant ``ms_after_2024`` milliseconds after 2024-01-01."""
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms_after_2024)


def text_second(ms_after_2024: int) -> str:
    return at(ms_after_2024).strftime("%Y-%m-%d %H:%M:%S")


def text_milli(ms_after_2024: int) -> str:
    t = at(ms_after_2024)
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"


def make_tables(spark: SparkSession, root: str, **tables: list[tuple]) -> str:
    """Write each named table's rows as Parquet under ``root``; returns ``root``."""
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
