"""Landed feed tables: one Parquet dataset per table under a base folder.

Known tables are read with a declared schema, so a file whose columns drift
from the expected types fails at read time instead of changing results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_TOPIC = "topic_part INT, msg_offset BIGINT, broker_ts TIMESTAMP, payload STRING"
_LINES = "seq BIGINT, payload STRING"

# Declared layouts of the landed feeds.
SCHEMAS = {
    "telemetry_feed": _TOPIC,
    "login_feed": "topic_part INT, msg_offset BIGINT, broker_ts TIMESTAMP, msg_key STRING, payload STRING",
    "login_lines": _TOPIC,
    "student_feed": _TOPIC,
    "tick_lines": _LINES,
    "trade_lines": _LINES,
    "snapshot_lines": _LINES,
    "score_lines": _LINES,
    "word_lines": "seq BIGINT, arrived_ts TIMESTAMP, payload STRING",
    "shop_logs": "file STRING, line_no BIGINT, payload STRING",
    "user_ages": "seq BIGINT, name STRING, age INT",
    "set_entries": "seq BIGINT, set_key STRING, member STRING, score DOUBLE",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema (when known).

    Projections and filters applied later are pushed into the Parquet scan
    by Catalyst, so callers should select only the columns they use.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` as a stream: its files now, and those that are added later."""
    schema = SCHEMAS.get(name) or spark.read.parquet(table_path(base, name)).schema
    # A pattern fits a table of one file as well as a folder of them.
    return spark.readStream.schema(schema).parquet(table_path(base, name) + "*")
