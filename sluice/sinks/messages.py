"""Shaping table rows into topic messages, and the topic writer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import shared_dir
from sluice.sinks.stores import AppendStore


def publish_json(fields: Mapping[str, str], key: Column | None = None) -> tuple[Column, Column]:
    """``(key, value)`` columns: value is a JSON object with members ``fields``
    (member name -> source column); key is optional."""
    value = F.to_json(F.struct(*[F.col(src).alias(name) for name, src in fields.items()]))
    return (key if key is not None else F.lit(None).cast("string")), value


def publish_delimited(cols: Sequence[str], sep: str = ",", null_text: str = "null") -> Column:
    """Columns joined by ``sep`` with no quoting; nulls written as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols])


def topic_sink(df: DataFrame, servers: str, topic: str, checkpoint: str, key: str | None = None, value: str = "value"):
    """Stream ``df`` to a Kafka topic (at-least-once; a stable key lets readers dedupe).

    Needs the Spark Kafka connector on the classpath.
    """
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return (
        df.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None = None, value: str = "value") -> None:
    """Write a batch of messages to a Kafka topic (at-least-once; keep keys stable)."""
    cols = [F.col(value).cast("string").alias("value")]
    if key:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    df.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


class OutputTopic(Protocol):
    """Where messages (``key``, ``value``) go, one micro-batch at a time and at least once."""

    def write_batch(self, messages: DataFrame, batch_id: int) -> None: ...


class KafkaTopic:
    """An output topic in Kafka; a replayed batch sends its messages again under the same keys."""

    def __init__(self, servers: str, topic: str):
        self.servers, self.topic = servers, topic

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        write_topic(messages, self.servers, self.topic, key="key")


class TopicFolder(AppendStore):
    """An output topic landed as files, with any further columns as headers.

    A replayed batch replaces its own messages, so each stays there once.
    """


def published(spark: SparkSession, name: str, rows: DataFrame, key: Column, value: Column) -> DataFrame:
    """Write one message per row to a new topic folder and return the rows that it holds."""
    topic = TopicFolder(shared_dir(spark, name))
    topic.write_batch(rows.select("*", key.cast("string").alias("key"), value.cast("string").alias("value")), 0)
    return topic.read(spark).select(*rows.columns)
