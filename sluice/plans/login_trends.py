"""Logins per city over time: floods of logins, and a forecast for the newest day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import parse_second_time
from sluice.operators.records import RECORD_ID, distinct_records
from sluice.plans.feeds import login_json
from sluice.plans.logins import _JSON
from sluice.session import ensure_utc, materialize
from sluice.sources import read_table

QUERIES = ("login_surges", "login_forecast")

BASELINE_HOURS = 24
#: A surge lies more than so many standard deviations above the usual count.
SURGE_SPREADS = 3
#: Numbers of days that a forecast may average.
HISTORY_DAYS = (1, 2, 3, 5, 7)


def login_surges(spark: SparkSession, base: str) -> DataFrame:
    """Logins per city and hour, against the mean and spread of the 24 hours before.

    All comparisons are made on whole numbers (24 times the counts), so a count
    exactly at the limit is no surge.
    """
    ensure_utc(spark)
    rows = login_json(spark, base).where("valid_json and city is not null")
    rows = distinct_records(rows.select(*RECORD_ID, "city", F.date_trunc("hour", parse_second_time(F.col("login_time_text"))).alias("hour_start")))
    hours = rows.where("hour_start is not null").groupBy("city", "hour_start").agg(F.count(F.lit(1)).alias("n_logins"))
    number = (F.unix_timestamp("hour_start") / 3600).cast("long")
    by_hour = Window.partitionBy("city").orderBy(number)
    before = by_hour.rangeBetween(-BASELINE_HOURS, -1)
    n = F.col("n_logins").cast("double")
    total, squares = F.coalesce(F.sum(n).over(before), F.lit(0.0)), F.coalesce(F.sum(n * n).over(before), F.lit(0.0))
    known = number - F.first(number).over(by_hour) >= BASELINE_HOURS
    hours = hours.select("city", "hour_start", "n_logins", known.alias("known"), total.alias("total"), (BASELINE_HOURS * squares - total * total).alias("variance"))
    above = BASELINE_HOURS * F.col("n_logins") - F.col("total")
    return hours.select(
        "city", "hour_start", "n_logins",
        F.when(F.col("known"), F.col("total") / BASELINE_HOURS).alias("usual"),
        F.when(F.col("known"), F.sqrt("variance") / BASELINE_HOURS).alias("spread"),
        F.when(F.col("known"), (above > 0) & (above * above > SURGE_SPREADS**2 * F.col("variance"))).alias("surge"),
    )


def login_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected and actual logins per city and hour of the newest day, by arrival at the broker.

    A forecast is the mean of the same hour on the days before.  How many days
    are averaged is decided by which number would have forecast the last of
    them best, so the newest day's own logins play no part.
    """
    ensure_utc(spark)
    span = read_table(spark, base, "login_feed").agg(F.to_date(F.max("broker_ts")).alias("last"), F.to_date(F.min("broker_ts")).alias("first")).first()
    rows = distinct_records(login_json(spark, base).where("valid_json and city is not null").select(*RECORD_ID, "broker_ts", "city"))
    most = max(HISTORY_DAYS) + 1
    ago = F.date_diff(F.lit(span["last"]), F.to_date("broker_ts"))
    counts = rows.groupBy("city", F.hour("broker_ts").alias("hour"), F.least(ago, F.lit(most + 1)).alias("ago")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts)
    hours = counts.where("ago > 0").select("city").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    days = [F.sum(F.when(F.col("ago") == d, F.col("n")).otherwise(0)).alias(f"d{d}") for d in range(most + 1)]
    grid = hours.join(counts.groupBy("city", "hour").agg(*days), ["city", "hour"], "left").fillna(0)

    def mean(first: int, length: int):
        return reduce(lambda a, b: a + b, [F.col(f"d{d}") for d in range(first, first + length)]) / length

    past = (span["last"] - span["first"]).days if span["last"] else 0
    choices = [k for k in HISTORY_DAYS if k < past] or [1]
    errors = grid.agg(*[F.sum((mean(2, k) - F.col("d1")) ** 2) for k in choices]).first()
    best = min(range(len(choices)), key=lambda i: errors[i] or 0.0)
    start = F.timestamp_add("HOUR", F.col("hour"), F.lit(span["last"]).cast("timestamp"))
    return grid.select("city", start.alias("hour_start"), mean(1, choices[best]).alias("forecast"), F.col("d0").alias("n_logins"))


LOGIN_SURGES_SQL = _JSON + """,
hours AS (
  SELECT city, date_trunc('hour', login_time) AS hour_start, count(*) AS n_logins
  FROM checked WHERE ok AND city IS NOT NULL AND login_time IS NOT NULL GROUP BY 1, 2
),
firsts AS (SELECT city, min(hour_start) AS first_hour FROM hours GROUP BY 1),
sums AS (
  SELECT h.city, h.hour_start, h.n_logins, coalesce(sum(b.n_logins), 0) AS s, coalesce(sum(b.n_logins * b.n_logins), 0) AS q
  FROM hours h LEFT JOIN hours b ON b.city = h.city AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
  GROUP BY 1, 2, 3
)
SELECT city, hour_start, n_logins, CASE WHEN known THEN s / 24 END AS usual, CASE WHEN known THEN sqrt(24 * q - s * s) / 24 END AS spread,
       CASE WHEN known THEN n_logins * 24 > s AND (n_logins * 24 - s) * (n_logins * 24 - s) > 9 * (24 * q - s * s) END AS surge
FROM (SELECT *, hour_start >= first_hour + INTERVAL 24 HOUR AS known FROM sums JOIN firsts USING (city))
"""
