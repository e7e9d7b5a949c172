"""Vehicle telemetry topic (``bus,msg_id,signal,value,vin,event_ms`` messages).

Ingest with quarantine, per-signal statistics, latest state, lateness
reports and approximate summaries.  Replayed copies of a record are
collapsed after parsing, so the de-duplication shuffle moves a handful of
typed columns instead of raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import epoch_ms, field, floor_ms, split_fields, timestamp_of
from sluice.operators.lateness import LATE, ON_TIME, tag_lateness
from sluice.operators.ordering import keyed_position, keyed_previous, order_buckets
from sluice.operators.records import ARRIVAL, arrival_key, distinct_records
from sluice.operators.sketches import approx_distinct, approx_quantiles
from sluice.plans.feeds import readings, telemetry_raw, telemetry_reject_reason
from sluice.session import ensure_utc
from sluice.sources import read_table

# Bucket sizes, late-arrival and gap thresholds, and watermark delay, in milliseconds.
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
LATE_AFTER_MS = 60_000
GAP_MS = 60_000
DELAY_MS = 10_000

READING_COLUMNS = [
    "topic_part", "msg_offset", "broker_ts", "bus_name", "msg_id", "signal_name", "vin", "value", "event_ms",
]


QUERIES = (
    "telemetry_ingest",
    "telemetry_rejects",
    "telemetry_field_projection",
    "telemetry_signal_minute_stats",
    "telemetry_latest_state",
    "telemetry_late_readings",
    "telemetry_vehicle_daily",
    "telemetry_minute_counts_on_time",
    "approx_distinct_vehicles_hourly",
    "approx_signal_quantiles",
    "topic_dedup_replay",
    "telemetry_signal_gaps",
)


def accepted_readings(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """One row per accepted record with ``columns`` (default: the readings table),
    plus ``lag_ms`` (broker time minus event time) when broker time is kept.

    Only the requested columns and the record id take part in the dedup
    shuffle, since ``distinct`` keeps every column it is given.
    """
    ensure_utc(spark)
    cols = list(dict.fromkeys(["topic_part", "msg_offset", *(columns or READING_COLUMNS)]))
    rows = distinct_records(readings(spark, base).select(*cols))
    if "broker_ts" in cols and "event_ms" in cols:
        rows = rows.withColumn("lag_ms", epoch_ms(F.col("broker_ts")) - F.col("event_ms"))
    return rows


def telemetry_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The typed readings table: accepted records once each."""
    return accepted_readings(spark, base)


def telemetry_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot be read, each with the first rule it breaks."""
    ensure_utc(spark)
    bad = telemetry_raw(spark, base).where(~F.col("accepted")).select(
        "topic_part", "msg_offset", telemetry_reject_reason(F.col("payload")).alias("reason"), "payload"
    )
    return distinct_records(bad)


def telemetry_field_projection(spark: SparkSession, base: str) -> DataFrame:
    """Bus name and message id of each record, rejoined with a comma."""
    raw = read_table(spark, base, "telemetry_feed").select("topic_part", "msg_offset", "payload")
    parts = split_fields(F.col("payload"))
    out = raw.where(F.size(parts) >= 2).select(
        "topic_part", "msg_offset", F.concat_ws(",", field(parts, 1), field(parts, 2)).alias("value")
    )
    return distinct_records(out)


def telemetry_signal_minute_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, min, max and mean value per vehicle, signal and event-time minute."""
    r = accepted_readings(spark, base, ["vin", "signal_name", "event_ms", "value"])
    return r.groupBy("vin", "signal_name", floor_ms(F.col("event_ms"), MINUTE_MS).alias("minute_start_ms")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def telemetry_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Newest reading of every (vehicle, signal) by event time.

    Ties on event time go to the later broker time, then partition, then
    offset.  ``max_by`` is a partial aggregate, so the hot vehicle is reduced
    inside each task before the shuffle; copies need no de-duplication.
    """
    ensure_utc(spark)
    r = readings(spark, base)
    rank = F.struct("event_ms", "broker_ts", "topic_part", "msg_offset")
    best = F.max_by(F.struct("value", "event_ms", "topic_part", "msg_offset"), rank)
    return r.groupBy("vin", "signal_name").agg(best.alias("_b")).select(
        "vin", "signal_name", "_b.value", "_b.event_ms", "_b.topic_part", "_b.msg_offset"
    )


def telemetry_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings accepted by the queue more than a minute after their event time."""
    cols = ["vin", "signal_name", "event_ms", "broker_ts"]
    return accepted_readings(spark, base, cols).where(F.col("lag_ms") > LATE_AFTER_MS).select(
        "topic_part", "msg_offset", "vin", "signal_name", "event_ms", "lag_ms"
    )


def telemetry_vehicle_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per vehicle and UTC day: readings, distinct signals, first and last event time."""
    r = accepted_readings(spark, base, ["vin", "signal_name", "event_ms"])
    day = F.to_date(timestamp_of(F.col("event_ms")))
    return r.groupBy("vin", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("signal_name").alias("n_signals"),
        F.min("event_ms").alias("first_ms"),
        F.max("event_ms").alias("last_ms"),
    )


def telemetry_minute_counts_on_time(spark: SparkSession, base: str) -> DataFrame:
    """Readings per vehicle and event-time minute under a shared 10 s watermark in
    arrival order; late readings are counted apart and windows need an on-time one."""
    ensure_utc(spark)
    arrivals = read_table(spark, base, "telemetry_feed").select("broker_ts")
    bucket = order_buckets(arrivals, arrival_key())
    # Copies share their broker time, hence their bucket: after one shuffle by
    # bucket, both the copy removal and the per-bucket watermark window run
    # without moving rows again.
    rows = readings(spark, base).select("topic_part", "msg_offset", "broker_ts", "vin", "event_ms")
    placed = rows.withColumn("_b", bucket).repartition("_b").distinct()
    tagged = tag_lateness(placed, "event_ms", ARRIVAL, MINUTE_MS, DELAY_MS, bucket_col="_b")
    return (
        tagged.groupBy("vin", F.col("window_start_ms").alias("minute_start_ms"))
        .agg(
            F.count(F.when(F.col("status") == ON_TIME, 1)).alias("n_on_time"),
            F.count(F.when(F.col("status") == LATE, 1)).alias("n_late"),
        )
        .where(F.col("n_on_time") > 0)
    )


def approx_distinct_vehicles_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct vehicles per event-time hour (HyperLogLog++)."""
    ensure_utc(spark)
    r = readings(spark, base)
    return r.groupBy(floor_ms(F.col("event_ms"), HOUR_MS).alias("hour_start_ms")).agg(
        approx_distinct("vin").alias("approx_vehicles")
    )


def approx_signal_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile per signal and UTC day."""
    r = accepted_readings(spark, base, ["signal_name", "event_ms", "value"])
    day = F.to_date(timestamp_of(F.col("event_ms")))
    return (
        r.groupBy("signal_name", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), approx_quantiles("value", [0.5, 0.95]).alias("_q"))
        .select("signal_name", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def topic_dedup_replay(spark: SparkSession, base: str) -> DataFrame:
    """Each record once, with its copy count and 1-based position in its partition."""
    raw = read_table(spark, base, "telemetry_feed").select("topic_part", "msg_offset", "broker_ts", "payload")
    bucket = order_buckets(read_table(spark, base, "telemetry_feed").select("msg_offset"), F.col("msg_offset"))
    # One shuffle by (partition, offset bucket) serves the copy count, the
    # bucket offsets join and the position window.  Copies are equal in every
    # column, so grouping by the whole record is grouping by its id.
    placed = raw.withColumn("_b", bucket).repartition("topic_part", "_b")
    records = placed.groupBy("topic_part", "_b", "msg_offset", "broker_ts", "payload").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return keyed_position(records, ["topic_part"], ["msg_offset"], "_b", "pos").select(
        "topic_part", "msg_offset", "broker_ts", "payload", "copies", "pos"
    )


def telemetry_signal_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Readings whose event time is more than a minute after the previous reading
    of the same vehicle and signal (in event-time order), with the gap.

    The previous reading comes from :func:`keyed_previous` over event-time
    buckets, so the hot vehicle's signals are spread across many tasks.
    """
    r = accepted_readings(spark, base, ["vin", "signal_name", "event_ms"])
    order = ["event_ms", "topic_part", "msg_offset"]
    # Broker times span about the same range as event times and are read from
    # their own column; outliers fall into the edge buckets.
    arrivals = read_table(spark, base, "telemetry_feed").select(F.unix_millis("broker_ts").alias("ms"))
    bucket = order_buckets(arrivals, F.col("ms"), bucket_key=F.col("event_ms"))
    prev = keyed_previous(r, ["vin", "signal_name"], order, bucket, F.col("event_ms"), "prev_event_ms", monotone=True)
    return prev.select(
        "vin", "signal_name", "topic_part", "msg_offset", "event_ms", "prev_event_ms",
        (F.col("event_ms") - F.col("prev_event_ms")).alias("gap_ms"),
    ).where(F.col("gap_ms") > GAP_MS)


_FIELDS = """
WITH raw AS (SELECT DISTINCT topic_part, msg_offset, broker_ts, payload FROM telemetry_feed),
split AS (
  SELECT *, CASE WHEN payload IS NULL THEN NULL WHEN rtrim(payload, ',') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(payload, ','), ',') END AS f
  FROM raw
),
checked AS (
  SELECT *, CASE WHEN payload IS NULL THEN 'null' WHEN len(f) < 6 THEN 'fields'
                 WHEN NOT regexp_full_match(f[4], '-?[0-9]+(\\.[0-9]+)?') THEN 'value'
                 WHEN NOT regexp_full_match(f[6], '[0-9]+') THEN 'time' END AS reason
  FROM split
),
readings AS (
  SELECT topic_part, msg_offset, broker_ts, f[1] AS bus_name, f[2] AS msg_id, f[3] AS signal_name, f[5] AS vin,
         CAST(f[4] AS DOUBLE) AS value, CAST(f[6] AS BIGINT) AS event_ms,
         epoch_us(broker_ts) // 1000 - CAST(f[6] AS BIGINT) AS lag_ms
  FROM checked WHERE reason IS NULL
)"""

TELEMETRY_INGEST_SQL = _FIELDS + """
SELECT * FROM readings
"""

TELEMETRY_REJECTS_SQL = _FIELDS + """
SELECT topic_part, msg_offset, reason, payload FROM checked WHERE reason IS NOT NULL
"""

TELEMETRY_FIELD_PROJECTION_SQL = _FIELDS + """
SELECT topic_part, msg_offset, f[1] || ',' || f[2] AS value FROM split WHERE len(f) >= 2
"""

TELEMETRY_SIGNAL_MINUTE_STATS_SQL = _FIELDS + """
SELECT vin, signal_name, event_ms - event_ms % 60000 AS minute_start_ms, count(*) AS n,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM readings GROUP BY 1, 2, 3
"""

TELEMETRY_LATEST_STATE_SQL = _FIELDS + """
SELECT vin, signal_name, value, event_ms, topic_part, msg_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY vin, signal_name
                               ORDER BY event_ms DESC, broker_ts DESC, topic_part DESC, msg_offset DESC) AS rk
  FROM readings)
WHERE rk = 1
"""

TELEMETRY_LATE_READINGS_SQL = _FIELDS + """
SELECT topic_part, msg_offset, vin, signal_name, event_ms, lag_ms FROM readings WHERE lag_ms > 60000
"""

TELEMETRY_VEHICLE_DAILY_SQL = _FIELDS + """
SELECT vin, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS n_readings,
       count(DISTINCT signal_name) AS n_signals, min(event_ms) AS first_ms, max(event_ms) AS last_ms
FROM readings GROUP BY 1, 2
"""

TELEMETRY_MINUTE_COUNTS_ON_TIME_SQL = _FIELDS + """,
marked AS (
  SELECT *, event_ms - event_ms % 60000 AS minute_start_ms,
         greatest(0, coalesce(max(event_ms) OVER (ORDER BY broker_ts, topic_part, msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm_before
  FROM readings
)
SELECT vin, minute_start_ms,
       count(*) FILTER (WHERE wm_before < minute_start_ms + 60000 - 1) AS n_on_time,
       count(*) FILTER (WHERE wm_before >= minute_start_ms + 60000 - 1) AS n_late
FROM marked GROUP BY 1, 2 HAVING count(*) FILTER (WHERE wm_before < minute_start_ms + 60000 - 1) > 0
"""

TOPIC_DEDUP_REPLAY_SQL = """
SELECT topic_part, msg_offset, any_value(broker_ts) AS broker_ts, any_value(payload) AS payload,
       count(*) AS copies, row_number() OVER (PARTITION BY topic_part ORDER BY msg_offset) AS pos
FROM telemetry_feed GROUP BY 1, 2
"""

TELEMETRY_SIGNAL_GAPS_SQL = _FIELDS + """
SELECT vin, signal_name, topic_part, msg_offset, event_ms, prev_event_ms, event_ms - prev_event_ms AS gap_ms FROM (
  SELECT *, lag(event_ms) OVER (PARTITION BY vin, signal_name ORDER BY event_ms, topic_part, msg_offset) AS prev_event_ms
  FROM readings)
WHERE event_ms - prev_event_ms > 60000
"""
