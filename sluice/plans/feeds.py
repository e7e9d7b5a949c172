"""Typed views of the raw feeds.

Each parser reads only the columns it needs, applies the feed's validity
rules with built-in expressions, and returns typed columns plus a ``valid``
flag or a rejection ``reason`` so that callers can keep or set aside rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import (
    epoch_ms,
    field,
    is_decimal,
    is_digits,
    is_integer,
    json_object,
    parse_milli_time,
    parse_second_time,
    split_fields,
)
from sluice.functions.text import DIGITS
from sluice.operators.ingest import parse_positional
from sluice.sources import read_table

LOGIN_FIELDS = ["phoneName", "os", "city", "loginTime"]
STUDENT_FIELDS = ["sid", "name", "age", "sex"]


# --- keyed event lines: key,event_ms ------------------------------------

def ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid tick lines as ``seq, key, event_ms``.

    Valid: at least two comma-separated fields and the second only digits.
    The key is the first field as sent; further fields are ignored.
    """
    return parse_ticks(read_table(spark, base, "tick_lines").select("seq", "payload"))


# Declared layout of a tick line: the key as sent, then epoch milliseconds.
TICK_SCHEMA = [("key", "string", None), ("event_ms", "bigint", DIGITS)]


def parse_ticks(raw: DataFrame) -> DataFrame:
    """Valid ``seq, key, event_ms`` rows from ``seq, payload`` tick lines."""
    return parse_positional(raw, TICK_SCHEMA, keep=["seq"])


# --- class scores: time,class_name,score --------------------------------

def scores(spark: SparkSession, base: str) -> DataFrame:
    """Valid score lines as ``seq, event_time, event_ms, class_name, score``."""
    return parse_scores(read_table(spark, base, "score_lines").select("seq", "payload"))


def parse_scores(raw: DataFrame) -> DataFrame:
    """Valid score rows from ``seq, payload`` lines (see :func:`scores`)."""
    parts = F.split(F.col("payload"), ",", -1)
    t, cls, sc = field(parts, 1), field(parts, 2), field(parts, 3)
    ts = parse_second_time(t)
    return raw.select(
        "seq",
        t.alias("event_time"),
        epoch_ms(ts).alias("event_ms"),
        cls.alias("class_name"),
        F.when(is_integer(sc), sc.try_cast("int")).alias("score"),
    ).where(F.col("event_ms").isNotNull() & F.col("score").isNotNull() & F.col("class_name").isNotNull())


# --- trades and snapshots: time,code,value ------------------------------

def market_lines(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Valid trade or snapshot lines as ``seq, time_text, event_ms, code, value``.

    Valid: at least three fields, a real time written exactly
    ``yyyy-MM-dd HH:mm:ss.SSS``, any code, and a decimal value.
    """
    return parse_market_lines(read_table(spark, base, table).select("seq", "payload"))


def parse_market_lines(raw: DataFrame) -> DataFrame:
    """Valid ``seq, time_text, event_ms, code, value`` rows from ``seq, payload`` lines."""
    parts = F.split(F.col("payload"), ",", -1)
    t, code, v = field(parts, 1), field(parts, 2), field(parts, 3)
    return raw.select(
        "seq",
        t.alias("time_text"),
        epoch_ms(parse_milli_time(t)).alias("event_ms"),
        code.alias("code"),
        F.when(is_decimal(v), v.try_cast("double")).alias("value"),
    ).where(F.col("event_ms").isNotNull() & F.col("value").isNotNull() & F.col("code").isNotNull())


# --- vehicle telemetry: bus,msg_id,signal,value,vin,event_ms -------------

# A reading is accepted when, after trailing empty fields are dropped, it has
# at least six fields, field 4 is a decimal and field 6 only digits.  Field 6
# being non-empty already implies six fields, so the whole rule is one anchored
# pattern over the raw payload: a filter evaluates it once per record instead
# of splitting the payload for every check.
TELEMETRY_ACCEPTED = r"^[^,]*,[^,]*,[^,]*,-?[0-9]+(\.[0-9]+)?,[^,]*,[0-9]+(,[\s\S]*)?\z"


def telemetry_raw(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry records (copies included) with an ``accepted`` flag."""
    raw = read_table(spark, base, "telemetry_feed").select(
        "topic_part", "msg_offset", "broker_ts", "payload"
    )
    return flag_telemetry(raw)


def flag_telemetry(raw: DataFrame) -> DataFrame:
    """Add ``accepted`` to raw telemetry records."""
    return raw.withColumn("accepted", F.coalesce(F.col("payload").rlike(TELEMETRY_ACCEPTED), F.lit(False)))


def telemetry_fields(df: DataFrame) -> DataFrame:
    """Typed reading fields from ``payload``; the payload is split once."""
    parts = F.split(F.col("payload"), ",", -1)
    return df.select(
        *[c for c in df.columns if c not in ("payload", "accepted")],
        field(parts, 1).alias("bus_name"),
        field(parts, 2).alias("msg_id"),
        field(parts, 3).alias("signal_name"),
        field(parts, 5).alias("vin"),
        field(parts, 4).try_cast("double").alias("value"),
        field(parts, 6).try_cast("bigint").alias("event_ms"),
    )


def telemetry_reject_reason(payload: F.Column) -> F.Column:
    """First broken rule of a record: ``null``, ``fields``, ``value`` or ``time`` (null if none)."""
    parts = split_fields(payload)
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(F.size(parts) < 6, F.lit("fields"))
        .when(~is_decimal(field(parts, 4)), F.lit("value"))
        .when(~is_digits(field(parts, 6)), F.lit("time"))
    )


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Accepted telemetry readings (copies still present)."""
    return telemetry_fields(telemetry_raw(spark, base).where(F.col("accepted")))


# --- JSON logins ---------------------------------------------------------

def login_json(spark: SparkSession, base: str) -> DataFrame:
    """Login records with JSON parse results.

    Adds ``phone_name, os, city, login_time_text``, ``valid_json`` (exactly one
    JSON object) and ``reason``: ``null``, ``empty``, ``json``, ``fields`` (none
    of the four login keys present) or null when the record is accepted.
    """
    raw = read_table(spark, base, "login_feed").select(
        "topic_part", "msg_offset", "broker_ts", "payload"
    )
    return parse_login_json(raw)


def parse_login_json(raw: DataFrame) -> DataFrame:
    """JSON parse results for raw login records (see :func:`login_json`)."""
    parsed, valid, keys = json_object(F.col("payload"), LOGIN_FIELDS)
    n_known = F.size(F.array_distinct(F.array_intersect(keys, F.array(*[F.lit(k) for k in LOGIN_FIELDS]))))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null"))
        .when(F.col("payload").rlike(r"^\s*\z"), F.lit("empty"))
        .when(~valid, F.lit("json"))
        .when(n_known == 0, F.lit("fields"))
    )
    return raw.select(
        "topic_part",
        "msg_offset",
        "broker_ts",
        "payload",
        parsed["phoneName"].alias("phone_name"),
        parsed["os"].alias("os"),
        parsed["city"].alias("city"),
        parsed["loginTime"].alias("login_time_text"),
        valid.alias("valid_json"),
        reason.alias("reason"),
    )


# --- delimited logins: id,phoneName,os,city,loginTime -------------------

def login_lines(spark: SparkSession, base: str) -> DataFrame:
    """Delimited login records with parse results and an ``accepted`` flag.

    Accepted: at least five fields (trailing empty fields dropped) and the
    first only digits.
    """
    raw = read_table(spark, base, "login_lines").select(
        "topic_part", "msg_offset", "broker_ts", "payload"
    )
    parts = split_fields(F.col("payload"))
    id_text = field(parts, 1)
    accepted = F.coalesce((F.size(parts) >= 5) & is_digits(id_text), F.lit(False))
    t = field(parts, 5)
    return raw.select(
        "topic_part",
        "msg_offset",
        "broker_ts",
        "payload",
        accepted.alias("accepted"),
        id_text.try_cast("bigint").alias("login_id"),
        field(parts, 2).alias("phone_name"),
        field(parts, 3).alias("os"),
        field(parts, 4).alias("city"),
        t.alias("login_time_text"),
        parse_second_time(t).alias("login_time"),
    )


def login_line_reason(payload: F.Column) -> F.Column:
    """First broken rule of a delimited login: ``null``, ``fields`` or ``id`` (null if none)."""
    parts = split_fields(payload)
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(F.size(parts) < 5, F.lit("fields"))
        .when(~is_digits(field(parts, 1)), F.lit("id"))
    )


# --- students ------------------------------------------------------------

def students(spark: SparkSession, base: str) -> DataFrame:
    """Student records with a JSON parse; ``accepted`` needs a valid object and a sid."""
    raw = read_table(spark, base, "student_feed").select(
        "topic_part", "msg_offset", "broker_ts", "payload"
    )
    return parse_students(raw)


def parse_students(raw: DataFrame) -> DataFrame:
    """JSON parse results and ``accepted`` for raw student records."""
    parsed, valid, _ = json_object(F.col("payload"), STUDENT_FIELDS)
    return raw.select(
        "topic_part",
        "msg_offset",
        "broker_ts",
        "payload",
        *[parsed[n].alias(n) for n in STUDENT_FIELDS],
        valid.alias("valid_json"),
    ).withColumn("accepted", F.col("valid_json") & F.col("sid").isNotNull())


# --- shopping logs: name,gender,minutes ----------------------------------

def shop_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every shopping log line with ``n_fields``, ``reason`` and typed fields.

    Valid: exactly three fields (trailing empty fields dropped) and a third
    field of optional minus and digits.
    """
    return parse_shop_lines(read_table(spark, base, "shop_logs").select("file", "line_no", "payload"))


def parse_shop_lines(raw: DataFrame) -> DataFrame:
    """Parse results for ``file, line_no, payload`` shopping log lines (see :func:`shop_lines`)."""
    parts = split_fields(F.col("payload"))
    n = F.size(parts)
    minutes = field(parts, 3)
    reason = F.when(n != 3, F.lit("fields")).when(~is_integer(minutes), F.lit("minutes"))
    return raw.select(
        "file",
        "line_no",
        "payload",
        n.cast("int").alias("n_fields"),
        reason.alias("reason"),
        field(parts, 1).alias("name"),
        field(parts, 2).alias("gender"),
        minutes.try_cast("bigint").alias("minutes"),
    )


def valid_shop_lines(spark: SparkSession, base: str) -> DataFrame:
    """Shopping log lines that pass validation, with typed fields."""
    return shop_lines(spark, base).where(F.col("reason").isNull() & F.col("minutes").isNotNull())
