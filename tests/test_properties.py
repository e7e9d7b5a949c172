"""Laws and error bounds that hold for any input."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.lateness import LATE, ON_TIME, tag_lateness
from sluice.operators.ordering import keyed_position, keyed_previous, order_buckets
from sluice.plans import feeds, telemetry, ticks, trades, words


def test_lateness_does_not_depend_on_bucket_size(spark, sf001):
    t = feeds.ticks(spark, sf001)
    one = tag_lateness(t, "event_ms", ["seq"], 3000, 10000)
    many = tag_lateness(t, "event_ms", ["seq"], 3000, 10000, rows_per_bucket=37)
    cols = ["seq", "wm_before", "status"]
    assert one.select(cols).exceptAll(many.select(cols)).count() == 0
    assert one.count() == many.count()


def test_keyed_position_and_previous_match_plain_windows(spark, sf001):
    toks = words.tokenize(spark.read.parquet(f"{sf001}/word_lines.parquet").select("seq", "payload"), keep_empty=False)
    bucket = order_buckets(toks, F.col("seq"), rows_per_bucket=50)
    got = keyed_position(toks, ["token"], ["seq", "pos"], bucket, "p")
    want = toks.withColumn("p", F.row_number().over(Window.partitionBy("token").orderBy("seq", "pos")).cast("long"))
    assert got.exceptAll(want.select(got.columns)).count() == 0
    prev = keyed_previous(toks, ["token"], ["seq", "pos"], bucket, F.struct("seq", "pos"), "prev")
    w = Window.partitionBy("token").orderBy("seq", "pos")
    want_prev = toks.withColumn("prev", F.lag(F.struct("seq", "pos")).over(w))
    assert prev.exceptAll(want_prev.select(prev.columns)).count() == 0


def test_late_and_on_time_rows_partition_valid_rows(spark, sf001):
    report, late = ticks.out_of_order_outputs(spark, sf001)
    valid = feeds.ticks(spark, sf001).count()
    on_time = report.agg(F.sum("n")).first()[0]
    assert on_time + late.count() == valid


def test_one_sided_joins_and_pairs_make_the_full_join(spark, sf001):
    full = trades.trade_snapshot_full_match(spark, sf001)
    n_pairs = trades.trade_snapshot_match(spark, sf001).count()
    n_left = trades.trades_without_snapshot(spark, sf001).count()
    n_right = trades.snapshots_without_trade(spark, sf001).count()
    assert full.count() == n_pairs + n_left + n_right
    assert full.where("join_kind = 'Inner Join Test'").count() == n_pairs


def test_sliding_counts_total_five_times_the_tokens(spark, sf001):
    n_tokens = words.word_tokens(spark, sf001).count()
    total = words.sliding_word_counts(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == 5 * n_tokens


def test_approx_distinct_vehicles_within_bounds(spark, sf001):
    approx = telemetry.approx_distinct_vehicles_hourly(spark, sf001)
    exact = (
        feeds.readings(spark, sf001)
        .groupBy((F.col("event_ms") - F.pmod("event_ms", F.lit(3600000))).alias("hour_start_ms"))
        .agg(F.count_distinct("vin").alias("exact"))
    )
    rows = approx.join(exact, "hour_start_ms").collect()
    assert len(rows) == exact.count() == approx.count()
    errs = [abs(r["approx_vehicles"] - r["exact"]) / r["exact"] for r in rows]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    q = telemetry.approx_signal_quantiles(spark, sf001)
    r = telemetry.accepted_readings(spark, sf001).withColumn("day", F.to_date(F.timestamp_millis("event_ms")))
    ranks = r.groupBy("signal_name", "day").agg(F.sort_array(F.collect_list("value")).alias("vals"))
    rows = q.join(ranks, ["signal_name", "day"]).collect()
    assert len(rows) == q.count()
    for row in rows:
        vals, n = row["vals"], row["n"]
        assert n == len(vals)
        tol = max(1, math.ceil(0.01 * n))
        for qq, got in ((0.5, row["p50"]), (0.95, row["p95"])):
            exact_rank = max(1, math.ceil(qq * n))
            assert got in vals
            lo = vals.index(got) + 1
            hi = n - vals[::-1].index(got)
            assert lo - tol <= exact_rank <= hi + tol


def test_heavy_hitters_meet_error_bounds(spark, sf001):
    toks = words.word_tokens_nonempty(spark, sf001)
    n = toks.count()
    exact = {r["token"]: r["count"] for r in toks.groupBy("token").count().collect()}
    got = {r["word"]: r["approx_count"] for r in words.approx_token_heavy_hitters(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
        if c < (0.001 - 0.0001) * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0001 * n


def test_on_time_minute_counts_cover_every_reading_of_kept_windows(spark, sf001):
    counts = telemetry.telemetry_minute_counts_on_time(spark, sf001)
    assert counts.where(F.col("n_on_time") <= 0).count() == 0
    readings = telemetry.accepted_readings(spark, sf001)
    tagged = tag_lateness(readings, "event_ms", ["broker_ts", "topic_part", "msg_offset"], 60000, 10000,
                          order_key=F.unix_micros("broker_ts"))
    assert tagged.where(F.col("status").isin(ON_TIME, LATE)).count() == readings.count()


def test_hot_key_is_spread_over_bounded_buckets(spark):
    # Made-up rows: key "hot" holds a third of 30,000 rows in arrival order.
    rows = spark.range(30000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("key"),
    )
    bucket = order_buckets(rows, F.col("seq"), rows_per_bucket=1000)
    sizes = rows.groupBy("key", bucket.alias("b")).count()
    hot = sizes.where("key = 'hot'")
    assert hot.count() >= 25
    assert hot.agg(F.max("count")).first()[0] <= 1000
    got = keyed_position(rows, ["key"], ["seq"], bucket, "pos")
    want = rows.withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("seq")).cast("long"))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from sluice.plans import students

    def run_all():
        return [
            ticks.out_of_order_report(spark, sf001),
            words.word_count_windows(spark, sf001),
            students.student_change_log(spark, sf001),
            telemetry.telemetry_minute_counts_on_time(spark, sf001),
        ]

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [df.collect() for df in run_all()]
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = [df.collect() for df in run_all()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(few, many):
        assert sorted(map(str, a)) == sorted(map(str, b))


def test_monotone_previous_matches_lag(spark, sf001):
    r = telemetry.accepted_readings(spark, sf001, ["vin", "signal_name", "event_ms"])
    order = ["event_ms", "topic_part", "msg_offset"]
    bucket = order_buckets(r, F.col("event_ms"), rows_per_bucket=500)
    got = keyed_previous(r, ["vin", "signal_name"], order, bucket, F.col("event_ms"), "prev", monotone=True)
    w = Window.partitionBy("vin", "signal_name").orderBy(*order)
    want = r.withColumn("prev", F.lag("event_ms").over(w))
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_order_buckets_stay_in_range_for_outliers(spark):
    sized = spark.range(1000, 2000).select(F.col("id").alias("k"))
    rows = spark.createDataFrame([(0,), (1500,), (10**15,), (-5,)], "v long")
    b = order_buckets(sized, F.col("k"), rows_per_bucket=100, bucket_key=F.col("v"))
    got = [r[0] for r in rows.select(b).collect()]
    assert got == [0, 5, 9, 0]


def test_ranks_split_a_hot_score_across_buckets(spark):
    from sluice.operators.sets import ranked

    # Made-up scored set: 3,000 members, a third of them sharing the score 50.
    rows = spark.range(3000).select(
        F.lit("board:x").alias("set_key"),
        F.concat(F.lit("m"), F.col("id").cast("string")).alias("member"),
        F.when(F.col("id") % 3 == 0, F.lit(50.0)).otherwise((F.col("id") % 97).cast("double")).alias("score"),
    )
    got = ranked(rows, rows_per_bucket=40)
    w = Window.partitionBy("set_key").orderBy(F.col("score").desc(), F.col("member").desc())
    want = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    assert got.count() == 3000
    assert got.exceptAll(want.select(got.columns)).count() == 0


def test_text_order_key_follows_binary_order(spark):
    from sluice.operators.ordering import text_order_key

    words = ["", "a", "a\\x00", "ab", "abcdefgh", "abcdefgz", "b", "é", "数据", "m1", "m10", "m2"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r["w"] for r in df.orderBy(text_order_key(F.col("w")), "w").collect()]
    assert got == sorted(words, key=lambda s: s.encode("utf-8"))
