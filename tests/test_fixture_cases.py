"""Small exact cases: window edges, ties, empty tokens, late rows and malformed input."""

from tests.tables import EPOCH_2024, make_tables, text_milli, text_second

from sluice.plans import scores, sets, students, ticks, trades, words

E = EPOCH_2024


def _ticks(spark, tmp_path):
    rows = [
        (1, f"a,{E + 1000}"), (2, f"a,{E + 2500}"), (3, f"b,{E + 12000}"), (4, f"a,{E + 500}"),
        (5, f"b,{E + 12999}"), (6, f"a,{E + 2000}"), (7, f"b,{E + 15000}"), (8, f"a,{E + 100}"),
        (9, "a"), (10, f"a,{E}.5"), (11, ""),  # invalid lines take no part
    ]
    return make_tables(spark, str(tmp_path), tick_lines=rows)


def test_out_of_order_report_and_late_rows(spark, tmp_path):
    base = _ticks(spark, tmp_path)
    report = {tuple(r) for r in ticks.out_of_order_report(spark, base).collect()}
    assert report == {
        ("a", E, E + 3000, 3, E + 500, E + 2500),
        ("b", E + 12000, E + 15000, 2, E + 12000, E + 12999),
        ("b", E + 15000, E + 18000, 1, E + 15000, E + 15000),
    }
    late = sorted(r["seq"] for r in ticks.tick_late_rows(spark, base).collect())
    assert late == [6, 8]


def test_allowed_lateness_refires_with_updated_count(spark, tmp_path):
    base = _ticks(spark, tmp_path)
    refires = [tuple(r) for r in ticks.tick_window_refires(spark, base).collect()]
    assert refires == [(6, "a", E, 4)]


def test_watermark_trace_never_decreases(spark, tmp_path):
    base = _ticks(spark, tmp_path)
    trace = ticks.tick_watermark_trace(spark, base).orderBy("seq").collect()
    assert [r["seq"] for r in trace] == [1, 2, 3, 4, 5, 6, 7, 8]
    maxes = [r["max_ms"] for r in trace]
    assert maxes == sorted(maxes)
    assert all(r["watermark_ms"] == r["max_ms"] - 10000 for r in trace)


def test_window_argmax_first_arrival_wins_ties(spark, tmp_path):
    rows = [
        (1, f"{text_second(0)},c1,80"), (2, f"{text_second(1000)},c1,95"), (3, f"{text_second(4000)},c1,95"),
        (4, f"{text_second(5000)},c1,70"), (5, f"{text_second(2000)},c2,60"),
        (6, f"{text_second(3000)},c1,90.5"), (7, "c1,2024-01-01 00:00:01,99"), (8, "2024-02-30 00:00:00,c1,99"),
    ]
    base = make_tables(spark, str(tmp_path), score_lines=rows)
    got = {(r["class_name"], r["event_time"], r["score"]) for r in scores.class_top_score(spark, base).collect()}
    assert got == {("c1", text_second(1000), 95), ("c1", text_second(5000), 70), ("c2", text_second(2000), 60)}


def test_window_joins_pad_unmatched_rows(spark, tmp_path):
    t = [(1, f"{text_milli(1000)},A,10"), (2, f"{text_milli(2000)},A,11"), (3, f"{text_milli(2999)},B,20")]
    s = [(1, f"{text_milli(500)},A,9.5"), (2, f"{text_milli(2500)},A,10.5"), (3, f"{text_milli(3000)},B,19.5"),
         (4, "2024-01-01 00:00:01.5,A,1"), (5, f"{text_milli(600)},A,n/a")]
    base = make_tables(spark, str(tmp_path), trade_lines=t, snapshot_lines=s)
    assert trades.trade_snapshot_match(spark, base).where("code = 'A'").count() == 4
    left = [tuple(r) for r in trades.trades_without_snapshot(spark, base).collect()]
    assert left == [("B", text_milli(2999), "", 20.0, 0.0, 3, "Left Join Test")]
    right = [tuple(r) for r in trades.snapshots_without_trade(spark, base).collect()]
    assert right == [("B", "", text_milli(3000), 0.0, 19.5, 3, "Right Join Test")]
    full = trades.trade_snapshot_full_match(spark, base)
    assert full.count() == 4 + 1 + 1


def test_tokens_keep_leading_and_inner_empties(spark, tmp_path):
    from tests.tables import at

    lines = ["a,b,a", "a,,b,,", ",a", ",,", ""]
    rows = [(i + 1, at(i * 1000), p) for i, p in enumerate(lines)]
    base = make_tables(spark, str(tmp_path), word_lines=rows)
    toks = words.word_tokens(spark, base).orderBy("seq", "pos").collect()
    by_line = {}
    for r in toks:
        by_line.setdefault(r["seq"], []).append(r["token"])
    assert by_line == {1: ["a", "b", "a"], 2: ["a", "", "b"], 3: ["", "a"], 5: [""]}
    kept = words.word_tokens_nonempty(spark, base).orderBy("seq", "pos").collect()
    assert [(r["seq"], r["pos"], r["token"]) for r in kept] == [
        (1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, "a"), (2, 2, "b"), (3, 1, "a")
    ]
    groups = [tuple(r) for r in words.word_count_windows(spark, base).collect()]
    assert groups == [("a", 0, 3, 1, 2)]


def test_set_algebra_and_score_ranges(spark, tmp_path):
    rows = [
        (1, "grp:vip", "x", None), (2, "grp:vip", "y", None), (3, "grp:vip", "y", None), (4, "grp:vip", "z", None),
        (5, "grp:active", "y", None), (6, "grp:active", "w", None),
        (7, "board:weekly", "m1", 75.0), (8, "board:weekly", "m2", 86.0), (9, "board:weekly", "m3", 52.0),
        (10, "board:weekly", "m4", 86.0), (11, "board:daily", "m1", 75.0), (12, "board:daily", "m2", 86.0),
        (13, "board:daily", "m3", 52.0), (14, "board:daily", "m4", 86.0), (15, "tag:mobile", "x", None),
        (16, "tag:mobile", "q", None),
    ]
    base = make_tables(spark, str(tmp_path), set_entries=rows)

    def members(df):
        return sorted(r["member"] for r in df.collect())

    assert members(sets.set_intersection(spark, base)) == ["y"]
    assert members(sets.set_union(spark, base)) == ["w", "x", "y", "z"]
    assert members(sets.set_difference(spark, base)) == ["x", "z"]
    card = {r["set_key"]: r["n_members"] for r in sets.set_cardinality(spark, base).collect()}
    assert card["grp:vip"] == 3
    rng = [r["member"] for r in sets.scored_set_range(spark, base).orderBy("rank").collect()]
    assert rng == ["m4", "m2", "m1"]
    sl = [(r["rank"], r["member"]) for r in sets.scored_set_rank_slice(spark, base, stop=1).orderBy("rank").collect()]
    assert sl == [(0, "m3"), (1, "m1")]
    flags = {r["member"]: r["in_target"] for r in sets.set_membership(spark, base).collect()}
    assert flags == {"x": True, "q": False}


def test_student_upsert_keeps_whole_latest_record(spark, tmp_path):
    from tests.tables import at

    feed = [
        (0, 1, at(0), '{"sid":"1","name":"n1","age":20,"sex":"f"}'),
        (0, 2, at(1000), '{"sid":"2","name":"n2","age":"22","sex":"m"}'),
        (0, 3, at(2000), '{"sid":"1","name":"n1","age":"21","sex":"f"}'),
        (0, 3, at(2000), '{"sid":"1","name":"n1","age":"21","sex":"f"}'),
    ]
    base = make_tables(spark, str(tmp_path), student_feed=feed)
    rows = {r["sid"]: r["age"] for r in students.student_sync(spark, base).collect()}
    assert rows == {"1": "21", "2": "22"}
    assert students.student_cells(spark, base).count() == 6
    log = [(r["sid"], r["version"], r["changed"]) for r in students.student_change_log(spark, base).orderBy("sid", "version").collect()]
    assert log == [("1", 1, ["name", "age", "sex"]), ("1", 2, ["age"]), ("2", 1, ["name", "age", "sex"])]
