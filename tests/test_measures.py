"""Order statistics, funnels, forecasts and repairs on rows written for the test."""

import datetime as dt
import random

import pytest

from sluice.operators.quantiles import lower_medians
from sluice.plans import events, loads, login_trends, ticks, trades
from tests.tables import at, make_tables, text_milli

DAY = 86_400_000


@pytest.mark.parametrize("rows_per_bucket", [7, 1 << 20])
def test_medians_of_skewed_keys(spark, rows_per_bucket):
    rng = random.Random(2)
    rows = [(rng.choice("aaaaab"), rng.choice([0.0, -0.5, rng.gauss(0, 1e-4), rng.gauss(0, 1e9)])) for _ in range(999)] + [("c", 4.0), ("c", 2.0)]
    got = {r.k: (r.n, r.m) for r in lower_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", "m", rows_per_bucket).collect()}
    for key in "abc":
        values = sorted(v for k, v in rows if k == key)
        assert got[key] == (len(values), values[(len(values) - 1) // 2])


def test_funnel_limits_and_order(spark, tmp_path):
    def event(user, kind, ms):
        return (user, kind, at(ms))

    rows = [event(1, "view", 0), event(1, "click", DAY), event(1, "purchase", DAY)]  # the purchase doesn't follow the click
    rows += [event(2, "view", 0), event(2, "click", 5), event(2, "purchase", DAY)] * 2
    rows += [event(3, "view", 0), event(3, "click", DAY + 1), event(3, "purchase", DAY + 2)]  # too late by a millisecond
    rows += [event(4, "click", 0), event(4, "view", 0), event(4, "purchase", 9), event(None, "view", 3 * DAY), event(5, "View", 3 * DAY)]
    rows += [event(6, "view", 2 * DAY)]
    spark.createDataFrame(rows, "user_id long, event_type string, ts timestamp").write.parquet(f"{tmp_path}/events.parquet")
    got = sorted(map(tuple, events.event_funnel(spark, str(tmp_path)).collect()))
    first, third = dt.date(2024, 1, 1), dt.date(2024, 1, 3)
    assert got == [(first, 1, "view", 4), (first, 2, "click", 2), (first, 3, "purchase", 1), (third, 1, "view", 1), (third, 2, "click", 0), (third, 3, "purchase", 0)]


def test_allowance_is_the_smallest_that_keeps_to_the_share(spark, tmp_path):
    times = [10_000, 2_000, 10_001, 7_000, "x", 30_000, 29_999]
    base = make_tables(spark, str(tmp_path), tick_lines=[(k, f"a,{t}") for k, t in enumerate(times)])
    got = {r.per_10000: (r.allowance_ms, r.n_late, r.n_valid) for r in ticks.lateness_allowance(spark, base, (0, 2_000, 10_000)).collect()}
    # Three rows have windows that end at 3,000, 9,000 and 30,000, when 10,000, 10,001 and 30,000 had been seen.
    assert got == {0: (7_002, 0, 6), 2_000: (1_003, 1, 6), 10_000: (0, 3, 6)}
    # Shares times rows go beyond 32 bits, as they do on long feeds.
    assert [tuple(r) for r in ticks.lateness_allowance(spark, base, (1_000_000_000,)).collect()] == [(1_000_000_000, 0, 3, 6)]


def test_forecast_beats_repeating_the_day_before_and_ignores_the_newest_day(spark, tmp_path):
    # The logins are made up for the test.
    rng = random.Random(4)
    rows = []
    for day in range(9):
        for hour in range(24):
            for _ in range(rng.randint(0, 6 + hour % 12)):
                rows.append((0, len(rows), at(day * DAY + hour * 3_600_000 + rng.randrange(3_600_000)), None, '{"city":"%s"}' % rng.choice("xxy")))
    rows.append((0, len(rows), at(8 * DAY + 5), None, '{"city":"new"}'))
    base = make_tables(spark, str(tmp_path / "a"), login_feed=rows + rows[:50])
    got = login_trends.login_forecast(spark, base).collect()
    assert len(got) == 48 and {r.city for r in got} == {"x", "y"}
    counts = {}
    for _, _, ts, _, payload in rows:
        place = payload[9:-2], (ts.replace(tzinfo=None) - dt.datetime(2024, 1, 1)).days, ts.hour
        counts[place] = counts.get(place, 0) + 1
    assert all(r.n_logins == counts.get((r.city, 8, r.hour_start.hour), 0) for r in got)
    repeated = sum((counts.get((r.city, 7, r.hour_start.hour), 0) - r.n_logins) ** 2 for r in got)
    assert sum((r.forecast - r.n_logins) ** 2 for r in got) < repeated
    fewer = make_tables(spark, str(tmp_path / "b"), login_feed=[r for r in rows if r[2] < at(8 * DAY) or r[1] % 3 == 0])
    assert {(r.city, r.hour_start): r.forecast for r in login_trends.login_forecast(spark, fewer).collect()} == {(r.city, r.hour_start): r.forecast for r in got}


def test_repair_loads_mended_readings_once(spark, tmp_path):
    lines = ["b,1,S,2,v,5", "b;1;S;2;v;5", " b , 1,S,2 ,v,1700000000.123 ", "b;1;S;x;v;5", "b,1,S,2,v,1.5", None, "b;1,S,2,v,5", "b ; 1;S;-2.5;v;1700000000.123;;"]
    base = make_tables(spark, str(tmp_path / "t"), telemetry_feed=[(0, k, at(k), line) for k, line in enumerate(lines)] * 2)
    root = str(tmp_path / "stores")
    loads.load_topic(spark, base, "telemetry_feed", root)
    for _ in range(2):
        loads.repair_quarantine(spark, root)
        loaded = spark.read.parquet(f"{root}/loaded").orderBy("msg_offset").collect()
        assert [(r.msg_offset, r.bus_name, r.value, r.event_ms) for r in loaded] == [(0, "b", 2.0, 5), (1, "b", 2.0, 5), (2, "b", 2.0, 1700000000123), (7, "b", -2.5, 1700000000123)]
        assert sorted(r.msg_offset for r in loads.open_quarantine(spark, root).collect()) == [3, 4, 5, 6]
    repairs = {r.msg_offset: r.repairs for r in loads.telemetry_quarantine_repair(spark, base).collect()}
    assert repairs == {1: ["separator"], 2: ["spaces", "time"], 7: ["separator", "spaces", "time"]}


def test_codes_that_move_together(spark, tmp_path):
    prices = {"a": [1.1, 1.2, 1.4, 1.3, 1.9], "b": [5, 4.9, 4.7, 4.8, 4.2], "c": [1.1, 1.2, 1.3, 1.4, 1.5], "d": [3, 4]}
    lines = [f"{text_milli(day * DAY + k)},{code},{price + k}" for code, row in prices.items() for day, price in enumerate(row) for k in (1, 0)]
    base = make_tables(spark, str(tmp_path), trade_lines=list(enumerate(lines)))
    got = {(r.code_a, r.code_b): (r.n_changes, r.correlation) for r in trades.trade_code_correlation(spark, base).collect()}
    assert got["a", "b"] == (4, pytest.approx(-1.0)) and got["a", "c"] == (4, None) and got["a", "d"] == (1, None) and len(got) == 6
