"""Line feeds and inline rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_batch_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as a batch, one ``value`` row per line."""
    return spark.read.text(path)


def text_stream_scan(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of text files as a stream, one ``value`` row per line.

    Run it with ``trigger(availableNow=True)`` to process what is there and stop.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def line_feed_source(spark: SparkSession, fmt: str = "text", **options: str) -> DataFrame:
    """An unbounded newline-delimited feed.

    ``fmt="socket"`` with ``host``/``port`` is Spark's socket source (runs on
    the driver, cannot replay); ``fmt="text"`` with ``path`` reads a landing
    folder and is the form to use at scale.
    """
    reader = spark.readStream.format(fmt)
    path = options.pop("path", None)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def inline_source(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small DataFrame from literal rows, with a declared schema."""
    return spark.createDataFrame(list(rows), schema)
