"""Exact event-time lateness on a stream of keyed ticks, cut into any micro-batches.

Spark's own watermark advances once per micro-batch and drops late rows
without reporting them.  This job applies the per-row rule of
:mod:`sluice.operators.lateness` instead: each micro-batch starts from the
largest event time of all earlier batches (kept in a small table keyed by
batch id), tags every row as on time, re-firing or late, and appends the
tagged rows.  A replayed batch reads the same carried maximum and rewrites
the same files, so results do not depend on how the input was cut.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluice.operators.lateness import LATE, ON_TIME, tag_lateness
from sluice.functions import format_utc_second
from sluice.operators.windows import window_argmax, window_summary
from sluice.plans.feeds import parse_ticks
from sluice.sinks.stores import AppendStore


def _carried_max(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest event time of all batches before ``batch_id``.

    Each batch stores the running maximum, so only the previous batch's row is
    read; the full table is scanned only if that row is missing.
    """
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(os.path.join(path, f"batch_id={batch_id - 1}")).first()["max_ms"]
    except AnalysisException:
        pass
    try:
        prior = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return None
    return prior.agg(F.max("max_ms")).first()[0]


def tick_lateness_stream(
    source: DataFrame,
    root: str,
    checkpoint: str,
    window_ms: int = 3_000,
    delay_ms: int = 10_000,
    grace_ms: int = 0,
    every: str | None = None,
    available_now: bool = False,
    parse: Callable[[DataFrame], DataFrame] = parse_ticks,
    then: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Tag every valid line of a ``seq, payload`` stream with its lateness status.

    ``parse`` turns raw lines into valid rows with ``seq`` and ``event_ms``
    (ticks by default; :func:`sluice.plans.feeds.parse_scores` for scores).
    Micro-batches must arrive in ``seq`` order (a later batch holds later
    lines), which is how a line feed or an ordered landing folder is read.
    ``then`` is called with the tagged rows of every batch and its number.
    """
    tagged = AppendStore(os.path.join(root, "tagged"))
    late_rows = AppendStore(os.path.join(root, "late_rows"))
    invalid = AppendStore(os.path.join(root, "invalid_lines"))
    carried_path = os.path.join(root, "carried_max")
    carried = AppendStore(carried_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = _carried_max(spark, carried_path, batch_id)
        rows = parse(batch).persist()
        out = tag_lateness(rows, "event_ms", ["seq"], window_ms, delay_ms, grace_ms, prior_max=prior).persist()
        try:
            tagged.write_batch(out, batch_id)
            if then is not None:
                then(out, batch_id)
            # The late-data output: late rows as they arrived, plus the watermark they missed.
            late_rows.write_batch(out.where(F.col("status") == LATE).drop("status", "window_start_ms", "window_end_ms"), batch_id)
            invalid.write_batch(batch.join(rows.select("seq"), "seq", "left_anti"), batch_id)
            batch_max = rows.agg(F.max("event_ms")).first()[0]
            top = max(v for v in (prior, batch_max, 0) if v is not None)
            carried.write_batch(spark.createDataFrame([(top,)], "max_ms bigint"), batch_id)
        finally:
            out.unpersist()
            rows.unpersist()

    w = source.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every or "1 second")
    return w.foreachBatch(write)


def lateness_report(spark: SparkSession, root: str, window_ms: int = 3_000) -> tuple[DataFrame, DataFrame]:
    """``(report, late)``: window summaries of on-time rows, and the late-data output."""
    rows = AppendStore(os.path.join(root, "tagged")).read(spark)
    report = window_summary(rows.where(F.col("status") == ON_TIME), ["key"], "event_ms", window_ms)
    late = AppendStore(os.path.join(root, "late_rows")).read(spark).select("seq", "key", "event_ms", "wm_before")
    return report, late


def tagged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every valid row with its window, watermark and lateness status."""
    return AppendStore(os.path.join(root, "tagged")).read(spark).drop("batch_id")


def message_rate_lines(spark: SparkSession, root: str) -> DataFrame:
    """On-time messages per second with their ``time:... count:...`` text line,
    from a lateness stream run with 1-second windows."""
    per_second = tagged_rows(spark, root).where(F.col("status") == ON_TIME).groupBy("window_start_ms").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_second.withColumn(
        "message",
        F.concat(F.lit("time:"), format_utc_second(F.col("window_start_ms")), F.lit("  count:"), F.col("n").cast("string")),
    )


def top_scores(spark: SparkSession, root: str, window_ms: int = 5_000) -> DataFrame:
    """Best on-time row per class and window, from a lateness stream over score lines."""
    on_time = tagged_rows(spark, root).where(F.col("status") == ON_TIME)
    return window_argmax(on_time, ["class_name"], "event_ms", window_ms, "score", "seq", ["event_time", "score", "seq"])
