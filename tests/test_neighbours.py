"""Operators on neighbours in time, on hand-written rows and against brute force."""

import random

from pyspark.sql import functions as F

from sluice.operators.joins import asof_join
from sluice.operators.ordering import order_buckets
from sluice.operators.sessions import number_runs, sessions
from sluice.plans.vehicles import Rule, alerts, rule_readings, vehicle_trips, vehicles_on_road_hourly
from tests.tables import at, make_tables

HALF_HOUR = 1_800_000


def test_sessions_end_only_after_more_than_the_gap(spark):
    rows = [("a", t, k) for t, k in [(0, "x"), (10, "y"), (20, None), (31, "x"), (41, "x")]] + [("b", 5, "x"), ("b", None, "x"), (None, 7, "z")]
    got = sessions(spark.createDataFrame(rows, "key string, ms long, kind string"), ["key"], "ms", 10, "kind").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [("a", 1, 0, 20, 3, 2), ("a", 2, 31, 41, 2, 1), ("b", 1, 5, 5, 1, 1), (None, 1, 7, 7, 1, 1)], key=str
    )


def test_sessions_match_a_walk_through_each_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaab"), rng.randrange(-20_000, 20_000), rng.choice("xyz")) for _ in range(3_000)]
    got = sessions(spark.createDataFrame(rows, "key string, ms long, kind string"), ["key"], "ms", 17, "kind")
    want = []
    for key in "ab":
        last, number = None, 0
        for _, ms, kind in sorted(r for r in rows if r[0] == key):
            if last is None or ms - last > 17:
                number += 1
                want.append([key, number, ms, ms, 0, set()])
            want[-1][3], want[-1][4], last = ms, want[-1][4] + 1, ms
            want[-1][5].add(kind)
    assert sorted(map(tuple, got.collect())) == sorted((*w[:5], len(w[5])) for w in want)


def test_trips_and_vehicles_on_the_road(spark, tmp_path):
    reading = lambda k, ms, vin: (0, k, at(0), f"bus,1A,S{k % 2},1.5,{vin},{ms}")
    rows = [reading(0, 0, "v1"), reading(1, HALF_HOUR, "v1"), reading(2, 2 * HALF_HOUR, "v1"), reading(3, 3 * HALF_HOUR + 1, "v1"), reading(4, 2 * HALF_HOUR, "v2")]
    rows += [rows[0], (0, 9, at(0), "bus,1A,S,x,v1,5"), (0, 10, at(0), None)]
    base = make_tables(spark, str(tmp_path), telemetry_feed=rows)
    assert sorted(map(tuple, vehicle_trips(spark, base).collect())) == [
        ("v1", 1, 0, 2 * HALF_HOUR, 3, 2), ("v1", 2, 3 * HALF_HOUR + 1, 3 * HALF_HOUR + 1, 1, 1), ("v2", 1, 2 * HALF_HOUR, 2 * HALF_HOUR, 1, 1),
    ]
    hour = 2 * HALF_HOUR
    assert sorted(map(tuple, vehicles_on_road_hourly(spark, base).collect())) == [(0, 1, 1, 0, hour), (hour, 2, 2, hour, 3)]


def test_run_numbers_match_a_walk_through_each_key(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), k, rng.random() < 0.6) for k in rng.sample(range(5_000), 2_000)]
    df = spark.createDataFrame(rows, "key string, at long, hit boolean")
    found = number_runs(df, ["key"], ["at"], "hit", (F.col("at") / 50).cast("long"), "run").groupBy("key", "run").agg(F.min("at"), F.count("*")).collect()
    want = []
    for key in "ab":
        open_run = False
        for _, place, hit in sorted(r for r in rows if r[0] == key):
            if hit and not open_run:
                want.append([key, place, 0])
            if hit:
                want[-1][2] += 1
            open_run = hit
    assert sorted((r[0], r[2], r[3]) for r in found) == sorted(map(tuple, want))


def test_alerts_follow_rules_of_text(spark):
    rows = [(0, k, at(0), "v", s, float(v), ms) for k, (ms, s, v) in enumerate([(1, "T", 9), (2, "T", 11), (3, "P", 0), (4, "T", 12), (5, "T", 3), (5, "T", 20), (7_200_000, "T", 30)])]
    readings = spark.createDataFrame(rows, "topic_part int, msg_offset long, broker_ts timestamp, vin string, signal_name string, value double, event_ms long")
    rules = [Rule("hot", "T", "value > 10"), Rule("odd", "T", "value % 2 = 1 OR vin IS NULL"), Rule("none", "Q", "true")]
    assert sorted(map(tuple, alerts(rule_readings(readings, rules)).collect())) == [
        ("hot", "v", 0, 1, 2, 4, 2, 11.0, 12.0), ("hot", "v", 0, 5, 5, 7_200_000, 2, 20.0, 30.0),
        ("odd", "v", 0, 0, 1, 2, 2, 9.0, 11.0), ("odd", "v", 0, 4, 5, 5, 1, 3.0, 3.0),
    ]


def test_asof_join_matches_a_search_for_each_row(spark):
    rng = random.Random(9)
    left = [(k, rng.choice("aaab"), rng.randrange(3_000)) for k in range(800)] + [(900, "z", 5), (901, "a", 10**12)]
    right = [(k, rng.choice("aab"), rng.randrange(3_000), rng.choice([None, 1.5])) for k in range(300)]
    joined = asof_join(
        spark.createDataFrame(left, "id long, key string, ms long"), spark.createDataFrame(right, "seq long, key string, at long, value double"),
        ["key"], "ms", "at", ["seq"], 100,
    ).collect()
    assert len(joined) == len(left)
    for r in joined:
        best = max(((t, seq, v) for seq, key, t, v in right if key == r.key and t <= r.ms), key=lambda x: x[:2], default=None)
        assert (r.last and (r.last["at"], r.last.seq, r.last.value)) == best


def test_one_stray_key_leaves_order_buckets_even(spark):
    keys = spark.range(100_000).select(F.when(F.col("id") == 7, 1 << 60).otherwise(F.col("id") % 50_000).alias("k"))
    bucket = order_buckets(keys, F.col("k"), rows_per_bucket=1_000)
    sizes = [r["count"] for r in keys.groupBy(bucket.alias("b")).count().collect()]
    assert len(sizes) > 90 and max(sizes) < 2_000
    ordered = keys.select("k", bucket.alias("b")).groupBy("b").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("b").collect()
    assert all(a.hi < b.lo for a, b in zip(ordered, ordered[1:]))
