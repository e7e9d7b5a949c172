"""Results kept current while a stream runs: a leaderboard of words, and alerts on vehicle signals.

Every micro-batch builds on the rows as they were before it, so a replayed
batch or a restart leads to the same tables, however the input is cut.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluice.functions import format_utc_second, nonempty_tokens
from sluice.operators.lateness import ON_TIME
from sluice.operators.records import ARRIVAL, distinct_records
from sluice.plans.feeds import flag_telemetry, telemetry_fields
from sluice.plans.vehicles import ALERT_RULES, Rule, alerts, rule_readings
from sluice.sinks.messages import OutputTopic
from sluice.sinks.stores import BATCH, AppendStore, KeyedStore
from sluice.streaming.jobs import COMPACT_EVERY, _writer

TOP = 10
HISTORY_PARTS = 64


def run_to_end(writer: DataStreamWriter) -> None:
    """Run a job that stops by itself, and raise what it fails with."""
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


# --- the most frequent words of the last seconds ------------------------------------

def leaderboard_store(root: str) -> KeyedStore:
    """For each window, its words and their counts from rank 1 on."""
    return KeyedStore(os.path.join(root, "leaderboard"), ["window_start_ms"], [], ["window_start_ms", "window_end_ms", "words"])


def word_leaderboard_stream(
    source: DataFrame, root: str, checkpoint: str, size: str = "5 seconds", slide: str = "1 second",
    every: str | None = None, available_now: bool = False,
) -> DataStreamWriter:
    """Keep the ten most frequent words of every sliding window of arrival time.

    ``source`` is a ``seq, arrived_ts, payload`` line stream.  Counts only ever
    grow, so a word that a batch doesn't change can't climb into the ten: each
    batch merges its changed counts with the ten of the windows it touches.
    """
    store = leaderboard_store(root)
    words = source.select("arrived_ts", F.explode(nonempty_tokens(F.col("payload"))).alias("word"))
    counts = words.groupBy(F.window("arrived_ts", size, slide).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"), "word", "n").persist()
        try:
            ranked, known = changed, store.before(batch.sparkSession, batch_id)
            if known is not None:
                touched = known.join(changed.select("window_start_ms").distinct(), "window_start_ms", "left_semi")
                ranked = changed.unionByName(touched.select("window_start_ms", "window_end_ms", F.inline("words")))
            ranked = ranked.groupBy("window_start_ms", "window_end_ms", "word").agg(F.max("n").alias("n"))
            rank = F.row_number().over(Window.partitionBy("window_start_ms").orderBy(F.desc("n"), "word"))
            top = ranked.withColumn("rank", rank).where(F.col("rank") <= TOP)
            lists = F.array_sort(F.collect_list(F.struct("rank", "word", "n")))
            top = top.groupBy("window_start_ms", "window_end_ms").agg(lists.alias("words"))
            top = top.withColumn("words", F.transform("words", lambda x: F.struct(x.word.alias("word"), x.n.alias("n"))))
            store.upsert(top, batch_id, COMPACT_EVERY)
        finally:
            changed.unpersist()

    return _writer(counts, checkpoint, every, available_now).outputMode("update").foreachBatch(write)


def read_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per window and rank."""
    rows = leaderboard_store(root).read(spark).select("window_start_ms", "window_end_ms", F.posexplode("words").alias("rank", "top"))
    return rows.select("window_start_ms", "window_end_ms", (F.col("rank") + 1).alias("rank"), "top.word", "top.n")


# --- alerts from rules written as SQL conditions -------------------------------------

ALERT_COLUMNS = ["rule", "vin", "topic_part", "msg_offset", "start_ms", "end_ms", "n_readings", "min_value", "max_value"]


def alert_store(root: str) -> KeyedStore:
    """Current alerts by rule and first reading; one without readings is gone."""
    return KeyedStore(os.path.join(root, "alerts"), ["rule", "topic_part", "msg_offset"], [], ALERT_COLUMNS, tombstone_col="n_readings")


def alert_stream(
    source: DataFrame, root: str, checkpoint: str, rules: Sequence[Rule] = ALERT_RULES, topic: OutputTopic | None = None,
    every: str | None = None, available_now: bool = False,
) -> DataStreamWriter:
    """Keep every unbroken run of readings that meet a rule, from a telemetry topic.

    A late reading may split an alert, join two, or move an alert's start, so
    the alerts of a batch's vehicles are derived again from their watched
    readings, which are stored in parts by vehicle.  New and changed alerts
    also go to ``topic`` as JSON, keyed by vehicle.
    """
    history = AppendStore(os.path.join(root, "watched_readings"), partition_by=["part"])
    table = alert_store(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = telemetry_fields(flag_telemetry(batch).where(F.col("accepted"))).select(*ARRIVAL, "vin", "signal_name", "value", "event_ms")
        watched = rule_readings(readings, rules).withColumn("part", F.pmod(F.xxhash64("vin"), F.lit(HISTORY_PARTS)).cast("int")).persist()
        try:
            touched = watched.select("part", "vin").distinct()
            parts = [r[0] for r in touched.select("part").distinct().collect()]
            if not parts:
                return
            history.write_batch(watched, batch_id)
            so_far = spark.read.schema(watched.withColumn(BATCH, F.lit(0).cast("long")).schema).option("basePath", history.path).parquet(history.path)
            so_far = so_far.where((F.col(BATCH) <= batch_id) & F.col("part").isin(parts)).drop(BATCH)
            now = alerts(distinct_records(so_far.join(touched, ["part", "vin"], "left_semi").drop("part")))
            known = table.before(spark, batch_id)
            if known is not None:
                known = known.join(touched.select("vin"), "vin", "left_semi").select(*ALERT_COLUMNS)
                gone = known.join(now, table.keys, "left_anti").withColumn("n_readings", F.lit(None).cast("long"))
                now = now.join(known, ALERT_COLUMNS, "left_anti").select(*ALERT_COLUMNS).unionByName(gone)
            table.upsert(now, batch_id, COMPACT_EVERY)
            if topic is not None:
                written = spark.read.parquet(os.path.join(table.path, f"{BATCH}={batch_id}")).where("n_readings is not null")
                topic.write_batch(written.select(F.col("vin").alias("key"), F.to_json(F.struct(*ALERT_COLUMNS)).alias("value")), batch_id)
        finally:
            watched.unpersist()

    return _writer(source, checkpoint, every, available_now).foreachBatch(write)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The current alerts; none before the first watched reading."""
    try:
        return alert_store(root).read(spark)
    except AnalysisException:
        return spark.createDataFrame([], "rule string, vin string, topic_part int, msg_offset long, start_ms long, end_ms long, n_readings long, min_value double, max_value double")


# --- message rate ----------------------------------------------------------------------

def rate_publisher(root: str, topic: OutputTopic):
    """What a lateness stream with windows of a second calls to publish its message rate.

    Each second touched by a batch gives one line with the second's count so
    far, keyed by its start, so the last message of a key holds.
    """
    counts = KeyedStore(os.path.join(root, "second_counts"), ["window_start_ms"], [], ["window_start_ms", "n"])

    def publish(tagged: DataFrame, batch_id: int) -> None:
        spark = tagged.sparkSession
        now = tagged.where(F.col("status") == ON_TIME).groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("n"))
        known = counts.before(spark, batch_id)
        if known is not None:
            known = known.withColumnRenamed("n", "before")
            now = now.join(known, "window_start_ms", "left").select("window_start_ms", (F.col("n") + F.coalesce("before", F.lit(0))).alias("n"))
        counts.upsert(now, batch_id, COMPACT_EVERY)
        written = spark.read.parquet(os.path.join(counts.path, f"{BATCH}={batch_id}"))
        line = F.concat(F.lit("time:"), format_utc_second(F.col("window_start_ms")), F.lit("  count:"), F.col("n").cast("string"))
        topic.write_batch(written.select(F.col("window_start_ms").cast("string").alias("key"), line.alias("value")), batch_id)

    return publish
