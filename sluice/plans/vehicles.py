"""Vehicles over time: trips, vehicles on the road at once, and alerts from rules on their signals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import floor_ms
from sluice.operators.quantiles import lower_medians
from sluice.operators.records import ARRIVAL
from sluice.operators.sessions import number_runs, sessions
from sluice.plans.telemetry import _FIELDS, HOUR_MS, accepted_readings
from sluice.session import materialize

# A longer silence ends a trip.
TRIP_GAP_MS = 1_800_000

QUERIES = ("vehicle_trips", "vehicles_on_road_hourly", "vehicle_signal_deviation")


@dataclass(frozen=True)
class Rule:
    """An alert rule: a SQL condition on the readings (``value``, ``vin``, ``event_ms``, ...) of one signal."""

    name: str
    signal: str
    condition: str


ALERT_RULES = (
    Rule("cell_hot", "BMU_CellTmax", "value > 215"),
    Rule("pack_low", "BMU_PackVolt", "value < 1"),
)


def vehicle_trips(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's trips, separated by more than half an hour without a reading."""
    trips = sessions(accepted_readings(spark, base, ["vin", "signal_name", "event_ms"]), ["vin"], "event_ms", TRIP_GAP_MS, "signal_name")
    return trips.select("vin", F.col("session_no").alias("trip_no"), "start_ms", "end_ms", F.col("n").alias("n_readings"), F.col("n_kinds").alias("n_signals"))


def vehicles_on_road_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, the vehicles on the road: how many in all, most at once and when, and their time on the road.

    A trip is cut at full hours, so each hour is counted by itself; the changes
    of one millisecond are added up before they are put in order, which leaves
    an hour at most 3.6 million rows however many vehicles there are.
    """
    hours = F.sequence(floor_ms(F.col("start_ms"), HOUR_MS), floor_ms(F.col("end_ms"), HOUR_MS), F.lit(HOUR_MS).cast("long"))
    parts = vehicle_trips(spark, base).select("vin", "start_ms", "end_ms", F.explode(hours).alias("hour_start_ms"))
    parts = parts.select(
        "vin", "hour_start_ms", F.greatest("start_ms", "hour_start_ms").alias("on"),
        F.least(F.col("end_ms") + 1, F.col("hour_start_ms") + HOUR_MS).alias("off"),
    )
    changes = parts.select("hour_start_ms", F.explode(F.array(F.struct(F.col("on").alias("ms"), F.lit(1).alias("step")), F.struct(F.col("off").alias("ms"), F.lit(-1).alias("step")))).alias("c"))
    changes = changes.groupBy("hour_start_ms", "c.ms").agg(F.sum("c.step").alias("step"))
    running = changes.selectExpr("hour_start_ms", "ms", "sum(step) over (partition by hour_start_ms order by ms) as n")
    peaks = running.groupBy("hour_start_ms").agg(F.max(F.struct("n", (-F.col("ms")).alias("ms"))).alias("top"))
    totals = parts.groupBy("hour_start_ms", "vin").agg(F.sum(F.col("off") - F.col("on")).alias("ms"))
    totals = totals.groupBy("hour_start_ms").agg(F.count(F.lit(1)).alias("n_vehicles"), F.sum("ms").alias("vehicle_ms"))
    return totals.join(peaks, "hour_start_ms").select(
        "hour_start_ms", "n_vehicles", F.col("top.n").alias("peak"), (-F.col("top.ms")).alias("peak_ms"), "vehicle_ms"
    )


def vehicle_signal_deviation(spark: SparkSession, base: str) -> DataFrame:
    """Each vehicle's median value of every signal, and how far it lies from the fleet's.

    The fleet's median counts every vehicle once, however much it sends; the
    distance is measured in median distances of the fleet.
    """
    readings = accepted_readings(spark, base, ["signal_name", "vin", "value"])
    own = materialize(lower_medians(readings, ["signal_name", "vin"], "value", "typical"))
    fleet = lower_medians(own, ["signal_name"], "typical", "fleet_typical").drop("n")
    own = own.join(fleet, "signal_name").withColumn("apart", F.abs(F.col("typical") - F.col("fleet_typical")))
    own = own.join(lower_medians(own, ["signal_name"], "apart", "fleet_spread").drop("n"), "signal_name")
    return own.select(
        "signal_name", "vin", F.col("n").alias("n_readings"), "typical", "fleet_typical", "fleet_spread",
        F.when(F.col("fleet_spread") > 0, (F.col("typical") - F.col("fleet_typical")) / F.col("fleet_spread")).alias("deviation"),
    )


def rule_readings(readings: DataFrame, rules: Sequence[Rule] = ALERT_RULES) -> DataFrame:
    """The readings that each rule watches, with its name in ``rule`` and whether it is met in ``hit``.

    All rules are checked in one pass; a condition that gives null is not met.
    """
    checks = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), (F.col("signal_name") == r.signal).alias("watched"), F.coalesce(F.expr(f"({r.condition})"), F.lit(False)).alias("hit"))
        for r in rules
    ])
    watched = readings.where(F.col("signal_name").isin(*{r.signal for r in rules}) & F.col("event_ms").isNotNull())
    return watched.withColumn("_check", F.explode(F.filter(checks, lambda c: c.watched))).select("*", "_check.rule", "_check.hit").drop("_check")


def alerts(watched: DataFrame) -> DataFrame:
    """One row per unbroken run of hits of a rule and vehicle, in event-time order."""
    runs = number_runs(watched, ["rule", "vin"], ["event_ms", *ARRIVAL], "hit", floor_ms(F.col("event_ms"), HOUR_MS), "run")
    first = F.min(F.struct("event_ms", *ARRIVAL))
    found = runs.groupBy("rule", "vin", "run").agg(
        first.alias("first"), F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("n_readings"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
    )
    return found.select(
        "rule", "vin", "first.topic_part", "first.msg_offset", F.col("first.event_ms").alias("start_ms"),
        "end_ms", "n_readings", "min_value", "max_value",
    )


VEHICLE_TRIPS_SQL = _FIELDS + """,
marked AS (
  SELECT *, CASE WHEN event_ms - lag(event_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM readings WINDOW w AS (PARTITION BY vin ORDER BY event_ms)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY event_ms) AS trip_no FROM marked)
SELECT vin, trip_no::BIGINT AS trip_no, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS n_readings,
       count(DISTINCT signal_name) AS n_signals
FROM numbered GROUP BY 1, 2
"""

VEHICLES_ON_ROAD_HOURLY_SQL = _FIELDS + """,
marked AS (
  SELECT vin, event_ms, CASE WHEN event_ms - lag(event_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM readings WINDOW w AS (PARTITION BY vin ORDER BY event_ms)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY vin ORDER BY event_ms) AS trip FROM marked),
trips AS (SELECT vin, min(event_ms) AS a, max(event_ms) AS b FROM numbered GROUP BY vin, trip),
parts AS (
  SELECT vin, h, greatest(a, h) AS a, least(b, h + 3599999) AS b
  FROM (SELECT *, unnest(generate_series(a - a % 3600000, b, 3600000)) AS h FROM trips)
),
moments AS (
  SELECT p.h, p.a AS ms, count(*) AS n FROM (SELECT DISTINCT h, a FROM parts) p JOIN parts q ON p.h = q.h AND p.a BETWEEN q.a AND q.b
  GROUP BY 1, 2
)
SELECT h AS hour_start_ms, count(DISTINCT vin) AS n_vehicles,
       (SELECT max(n) FROM moments m WHERE m.h = parts.h) AS peak,
       (SELECT arg_min(ms, (-n, ms)) FROM moments m WHERE m.h = parts.h) AS peak_ms,
       sum(b - a + 1)::BIGINT AS vehicle_ms
FROM parts GROUP BY h
"""

VEHICLE_SIGNAL_DEVIATION_SQL = _FIELDS + """,
own AS (SELECT signal_name, vin, count(*) AS n_readings, quantile_disc(value, 0.5) AS typical FROM readings GROUP BY 1, 2),
fleet AS (SELECT signal_name, quantile_disc(typical, 0.5) AS fleet_typical FROM own GROUP BY 1),
apart AS (SELECT *, abs(typical - fleet_typical) AS apart FROM own JOIN fleet USING (signal_name)),
spreads AS (SELECT signal_name, quantile_disc(apart, 0.5) AS fleet_spread FROM apart GROUP BY 1)
SELECT signal_name, vin, n_readings, typical, fleet_typical, fleet_spread,
       CASE WHEN fleet_spread > 0 THEN (typical - fleet_typical) / fleet_spread END AS deviation
FROM apart JOIN spreads USING (signal_name)
"""
