"""Loading whole topics into tables, and proof that nothing is lost or doubled on the way."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.records import RECORD_ID, distinct_records
from sluice.operators.reconcile import daily_balance, record_balance
from sluice.plans.feeds import flag_telemetry, login_json, login_line_reason, login_lines, telemetry_fields, telemetry_raw, telemetry_reject_reason
from sluice.session import ensure_utc, shared_dir
from sluice.sources import read_table

QUERIES = ("load_reconciliation", "telemetry_quarantine_repair")


def _telemetry(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = telemetry_raw(spark, base)
    return telemetry_fields(rows.where("accepted")), _rejects(rows.where("not accepted"), telemetry_reject_reason)


def _logins(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = login_json(spark, base)
    return rows.where("reason is null").drop("payload", "valid_json", "reason"), rows.where("reason is not null").select(*RECORD_ID, "reason", "payload")


def _login_lines(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    rows = login_lines(spark, base)
    return rows.where("accepted").drop("payload", "accepted"), _rejects(rows.where("not accepted"), login_line_reason)


def _rejects(rows: DataFrame, reason: Callable[[Column], Column]) -> DataFrame:
    return rows.select(*RECORD_ID, reason(F.col("payload")).alias("reason"), "payload")


# How each topic is read: typed rows to load, and rejected records with their reason and payload.
TOPICS = {"telemetry_feed": _telemetry, "login_feed": _logins, "login_lines": _login_lines}


def load_topic(spark: SparkSession, base: str, topic: str, root: str) -> None:
    """Write each record of a topic once: to ``root/loaded`` if it can be read, else to ``root/rejected``."""
    ensure_utc(spark)
    loaded, rejected = TOPICS[topic](spark, base)
    distinct_records(loaded).write.parquet(os.path.join(root, "loaded"))
    distinct_records(rejected).write.parquet(os.path.join(root, "rejected"))


def topic_balance(spark: SparkSession, base: str, topic: str, root: str) -> DataFrame:
    """Compare a topic with the stores that ``load_topic`` wrote, record by record."""
    stores = (spark.read.parquet(os.path.join(root, name)).select(*RECORD_ID) for name in ("loaded", "rejected"))
    return record_balance(read_table(spark, base, topic).select(*RECORD_ID, "broker_ts"), *stores)


def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Load the telemetry and login topics and compare each with its stores, per partition and day."""
    every = None
    for topic in TOPICS:
        root = shared_dir(spark, f"load-{topic}")
        load_topic(spark, base, topic, root)
        days = daily_balance(topic_balance(spark, base, topic, root)).select(F.lit(topic).alias("topic"), "*")
        every = days if every is None else every.union(days)
    return every


#: What senders are known to get wrong, in the order in which it is mended: a pattern and what takes its place.
REPAIRS = (
    ("separator", r"^[^,]*\z", lambda text: F.translate(text, ";", ",")),
    ("spaces", r"^ | ,|, | \z", lambda text: F.regexp_replace(F.trim(text), " *, *", ",")),
    ("time", r"^([^,]*,){5}[0-9]+\.[0-9]{3}(,|\z)", lambda text: F.regexp_replace(text, r"^((?:[^,]*,){5}[0-9]+)\.", "$1")),
)


def mended_readings(quarantine: DataFrame) -> DataFrame:
    """Readings from the quarantined messages that can be read once known faults are mended.

    Adds ``repairs``, the names of the faults found, and ``raw``, the message as it came.
    """
    rows = quarantine.where("payload is not null").withColumn("raw", F.col("payload"))
    found = []
    for name, fault, mend in REPAIRS:
        mended = F.when(F.col("payload").rlike(fault), mend(F.col("payload"))).otherwise(F.col("payload"))
        rows = rows.withColumn("_before", F.col("payload")).withColumn("payload", mended)
        rows = rows.withColumn(f"_{name}", F.when(F.col("payload") != F.col("_before"), F.lit(name)))
        found.append(f"_{name}")
    rows = rows.withColumn("repairs", F.array_compact(F.array(*found))).drop("_before", *found)
    return telemetry_fields(flag_telemetry(rows).where("accepted"))


def open_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records of a loaded topic that no repair has loaded since."""
    loaded = spark.read.parquet(os.path.join(root, "loaded")).select(*RECORD_ID)
    return spark.read.parquet(os.path.join(root, "rejected")).join(loaded, RECORD_ID, "left_anti")


def repair_quarantine(spark: SparkSession, root: str) -> None:
    """Add the readings that can be mended to ``root/loaded``; repeating it adds nothing."""
    store = os.path.join(root, "loaded")
    columns = spark.read.parquet(store).schema
    mended = mended_readings(open_quarantine(spark, root))
    mended = mended.select(*[F.col(c.name) if c.name in mended.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in columns])
    mended.write.mode("append").parquet(store)


def telemetry_quarantine_repair(spark: SparkSession, base: str) -> DataFrame:
    """Load the telemetry topic, then win back quarantined messages; lists those won back with what was mended."""
    root = shared_dir(spark, "repair-telemetry")
    load_topic(spark, base, "telemetry_feed", root)
    repair_quarantine(spark, root)
    won = mended_readings(spark.read.parquet(os.path.join(root, "rejected")))
    return won.select(*RECORD_ID, "signal_name", "value", "vin", "event_ms", "repairs", F.col("raw").alias("payload"))


LOAD_RECONCILIATION_SQL = """
WITH lines AS (
  SELECT 'telemetry_feed' AS topic, topic_part, msg_offset, broker_ts, rtrim(payload, ',') AS p FROM telemetry_feed
  UNION ALL SELECT 'login_lines', topic_part, msg_offset, broker_ts, rtrim(payload, ',') FROM login_lines
),
split AS (SELECT *, string_split(p, ',') AS f FROM lines),
checked AS (
  SELECT topic, topic_part, msg_offset, broker_ts, coalesce(CASE topic
    WHEN 'telemetry_feed' THEN len(f) >= 6 AND regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f[6], '[0-9]+')
    ELSE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+') END, false) AS ok
  FROM split
  UNION ALL
  SELECT 'login_feed', topic_part, msg_offset, broker_ts, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT'
    AND list_has_any(json_keys(payload), ['phoneName', 'os', 'city', 'loginTime']) END, false)
  FROM login_feed
)
SELECT topic, topic_part, CAST(broker_ts AS DATE) AS day, count(*) AS n_received, count(DISTINCT msg_offset) AS n_records,
       count(DISTINCT msg_offset) FILTER (WHERE ok) AS n_loaded, count(DISTINCT msg_offset) FILTER (WHERE NOT ok) AS n_rejected,
       0::BIGINT AS n_missing, 0::BIGINT AS n_doubled
FROM checked GROUP BY 1, 2, 3
"""

TELEMETRY_QUARANTINE_REPAIR_SQL = """
WITH raw AS (SELECT DISTINCT topic_part, msg_offset, payload FROM telemetry_feed WHERE payload IS NOT NULL),
one AS (SELECT *, CASE WHEN contains(payload, ',') THEN payload ELSE replace(payload, ';', ',') END AS p1 FROM raw),
two AS (SELECT *, list_transform(string_split(p1, ','), lambda x: trim(x, ' ')) AS f2 FROM one),
three AS (
  SELECT *, array_to_string(f2, ',') AS p2,
         array_to_string(list_transform(f2, lambda x, i: CASE WHEN i = 6 AND regexp_full_match(x, '[0-9]+\\.[0-9]{3}') THEN replace(x, '.', '') ELSE x END), ',') AS p3
  FROM two
),
split AS (SELECT *, string_split(p3, ',') AS f, string_split(payload, ',') AS g FROM three)
SELECT topic_part, msg_offset, f[3] AS signal_name, CAST(f[4] AS DOUBLE) AS value, f[5] AS vin, CAST(f[6] AS BIGINT) AS event_ms,
       list_filter([CASE WHEN p1 <> payload THEN 'separator' END, CASE WHEN p2 <> p1 THEN 'spaces' END, CASE WHEN p3 <> p2 THEN 'time' END],
                   lambda x: x IS NOT NULL) AS repairs, payload
FROM split WHERE regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(f[6], '[0-9]+')
  AND NOT coalesce(regexp_full_match(g[4], '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(g[6], '[0-9]+'), false)
"""
