"""Student records topic (JSON ``sid, name, age, sex``) kept current by sid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.cells import latest_cells
from sluice.operators.ordering import keyed_position, keyed_previous, order_buckets
from sluice.operators.records import ARRIVAL, arrival_key, arrival_struct
from sluice.plans.feeds import students
from sluice.session import ensure_utc, materialize
from sluice.sources import read_table

# Student attributes kept as cells, and the relational table's columns.
ATTRIBUTES = ["name", "age", "sex"]
SYNC_COLUMNS = ["sid", "name", "age", "sex", "topic_part", "msg_offset"]


QUERIES = (
    "student_sync",
    "student_current_age_counts",
    "student_cells",
    "student_change_log",
)


def accepted_students(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records (copies included): a valid JSON object with a sid."""
    ensure_utc(spark)
    return students(spark, base).where(F.col("accepted")).select(
        "topic_part", "msg_offset", "broker_ts", "sid", *ATTRIBUTES
    )


def current_students(records: DataFrame) -> DataFrame:
    """The last-arrived record per sid, taken whole (a missing field clears it).

    ``max_by`` over the arrival order is a partial aggregate: each task keeps
    one row per sid, so replays and frequently updated sids shuffle little.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in SYNC_COLUMNS[1:]]), arrival_struct())
    return records.groupBy("sid").agg(best.alias("_r")).select(
        "sid", *[F.col("_r")[c].alias(c) for c in SYNC_COLUMNS[1:]]
    )


def student_sync(spark: SparkSession, base: str) -> DataFrame:
    """The relational student table: current record per sid with its topic position."""
    return current_students(accepted_students(spark, base))


def student_current_age_counts(spark: SparkSession, base: str) -> DataFrame:
    """Current students per (age, sex), as sent; null is its own group."""
    cur = current_students(accepted_students(spark, base))
    return cur.groupBy("age", "sex").agg(F.count(F.lit(1)).alias("n_students"))


def student_cells(spark: SparkSession, base: str) -> DataFrame:
    """Latest non-null value of each attribute per sid as ``info`` cells."""
    rows = accepted_students(spark, base).select("sid", arrival_struct().alias("_order"), *ATTRIBUTES)
    return latest_cells(rows, "sid", "_order", "info", ATTRIBUTES, whole_row=False)


def student_change_log(spark: SparkSession, base: str) -> DataFrame:
    """Each record that changes a sid's (name, age, sex), with its version and changed fields.

    The previous record comes from :func:`keyed_previous` and versions from
    :func:`keyed_position`, so a frequently updated sid is processed across
    order buckets rather than in one task.  A replayed copy equals its
    predecessor and is never emitted.
    """
    recs = accepted_students(spark, base)
    bucket = order_buckets(read_table(spark, base, "student_feed").select("broker_ts"), arrival_key())
    prev = keyed_previous(recs, ["sid"], ARRIVAL, bucket, F.struct(*ATTRIBUTES), "_prev")
    first = F.col("_prev").isNull()
    flags = [first | ~F.col(a).eqNullSafe(F.col("_prev")[a]) for a in ATTRIBUTES]
    changed = F.array_compact(F.array(*[F.when(f, F.lit(a)) for f, a in zip(flags, ATTRIBUTES)]))
    emitted = materialize(prev.withColumn("changed", changed).where(F.size("changed") > 0))
    versioned = keyed_position(emitted, ["sid"], ARRIVAL, bucket, "version")
    return versioned.select(
        "sid", "topic_part", "msg_offset", F.col("version").cast("int").alias("version"), *ATTRIBUTES, "changed"
    )


_STUDENTS = """
WITH raw AS (SELECT DISTINCT topic_part, msg_offset, broker_ts, payload FROM student_feed),
valid AS (SELECT *, coalesce(json_valid(payload), false) AS v FROM raw),
parsed AS (SELECT *, v AND json_type(CASE WHEN v THEN payload ELSE '{}' END) = 'OBJECT' AS ok FROM valid),
safe AS (SELECT *, CASE WHEN ok THEN payload ELSE '{}' END AS jp FROM parsed),
s AS (
  SELECT topic_part, msg_offset, broker_ts,
         json_extract_string(jp, '$.sid') AS sid, json_extract_string(jp, '$.name') AS name,
         json_extract_string(jp, '$.age') AS age, json_extract_string(jp, '$.sex') AS sex
  FROM safe WHERE ok AND json_extract_string(jp, '$.sid') IS NOT NULL
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY broker_ts DESC, topic_part DESC, msg_offset DESC) AS rk FROM s)
  WHERE rk = 1
)"""

STUDENT_SYNC_SQL = _STUDENTS + """
SELECT sid, name, age, sex, topic_part, msg_offset FROM cur
"""

STUDENT_CURRENT_AGE_COUNTS_SQL = _STUDENTS + """
SELECT age, sex, count(*) AS n_students FROM cur GROUP BY 1, 2
"""

STUDENT_CELLS_SQL = _STUDENTS + """,
cells AS (
  SELECT sid, 'name' AS qualifier, name AS value, broker_ts, topic_part, msg_offset FROM s WHERE name IS NOT NULL
  UNION ALL SELECT sid, 'age', age, broker_ts, topic_part, msg_offset FROM s WHERE age IS NOT NULL
  UNION ALL SELECT sid, 'sex', sex, broker_ts, topic_part, msg_offset FROM s WHERE sex IS NOT NULL
)
SELECT sid AS row_key, 'info' AS family, qualifier, value FROM (
  SELECT *, row_number() OVER (PARTITION BY sid, qualifier ORDER BY broker_ts DESC, topic_part DESC, msg_offset DESC) AS rk
  FROM cells)
WHERE rk = 1
"""

STUDENT_CHANGE_LOG_SQL = _STUDENTS + """,
l AS (
  SELECT *, lag(name) OVER w AS pn, lag(age) OVER w AS pa, lag(sex) OVER w AS ps, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY sid ORDER BY broker_ts, topic_part, msg_offset)
),
e AS (
  SELECT *, list_filter([
      CASE WHEN rn = 1 OR pn IS DISTINCT FROM name THEN 'name' END,
      CASE WHEN rn = 1 OR pa IS DISTINCT FROM age THEN 'age' END,
      CASE WHEN rn = 1 OR ps IS DISTINCT FROM sex THEN 'sex' END], lambda x: x IS NOT NULL) AS changed
  FROM l
)
SELECT sid, topic_part, msg_offset,
       CAST(row_number() OVER (PARTITION BY sid ORDER BY broker_ts, topic_part, msg_offset) AS INTEGER) AS version,
       name, age, sex, changed
FROM e WHERE len(changed) > 0
"""
