"""Live tables end the same for any cut into batches and after a replay; stores, topics and the load audit."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.reconcile import record_balance, unaccounted
from sluice.plans import loads, ticks
from sluice.sinks.messages import KafkaTopic, TopicFolder
from tests.tables import at, make_tables


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def test_replayed_batch_leaves_each_message_once(spark, tmp_path):
    topic = TopicFolder(str(tmp_path / "topic"))
    for batch, rows in [(0, [("a", "1"), ("b", "2")]), (1, [("a", "3")]), (1, [("a", "3")])]:
        topic.write_batch(spark.createDataFrame(rows, "key string, value string"), batch)
    assert sorted((r.key, r.value) for r in topic.read(spark).collect()) == [("a", "1"), ("a", "3"), ("b", "2")]


def test_kafka_topic_sends_keys_and_values(monkeypatch):
    sent = []
    monkeypatch.setattr("sluice.sinks.messages.write_topic", lambda *args, **more: sent.append((args, more)))
    KafkaTopic("broker:9092", "rates").write_batch("messages", 3)
    assert sent == [(("messages", "broker:9092", "rates"), {"key": "key"})]


def test_load_audit_lists_lost_and_doubled_records(spark, tmp_path):
    # The login lines are made up for the test.
    rows = [(0, k, at(k), f"{k},p,o,c,2025-03-04 00:00:00" if k % 3 else "bad") for k in range(9)]
    base, root = make_tables(spark, str(tmp_path / "base"), login_lines=rows + rows[:2]), str(tmp_path / "stores")
    loads.load_topic(spark, base, "login_lines", root)
    assert unaccounted(loads.topic_balance(spark, base, "login_lines", root)).count() == 0
    loaded, rejected = spark.read.parquet(f"{root}/loaded"), spark.read.parquet(f"{root}/rejected")
    stray = loaded.limit(1).withColumn("msg_offset", F.lit(99).cast("long"))
    broken = loaded.where("msg_offset <> 4").union(loaded.where("msg_offset = 5")).union(stray)
    balance = record_balance(spark.read.parquet(f"{base}/login_lines.parquet"), broken, rejected.where("msg_offset <> 0"))
    assert sorted((r.msg_offset, r.missing, r.doubled) for r in unaccounted(balance).collect()) == [(0, 1, 0), (4, 1, 0), (5, 0, 1), (99, 0, 1)]
