"""Generic operators and sink adapters on small inputs built here."""

import json
import os

from pyspark.sql import functions as F

from sluice.functions import is_decimal, is_digits, parse_milli_time, parse_second_time, split_fields, split_tokens
from sluice.operators.ingest import ingest_delimited, project_fields, rebalance, sql_over_frame, union_all
from sluice.operators.windows import window_collect
from sluice.sinks.cells import write_per_partition
from sluice.sinks.messages import publish_delimited
from sluice.sinks.writers import text_sink


def test_split_semantics(spark):
    df = spark.createDataFrame([(x,) for x in ["a,,b,,", ",,", "", ",a", None, "a, ,"]], "p string")
    got = [(r["f"], r["t"]) for r in df.select(split_fields("p").alias("f"), split_tokens("p").alias("t")).collect()]
    assert got == [
        (["a", "", "b"], ["a", "", "b"]), ([], []), ([], [""]), (["", "a"], ["", "a"]), (None, None),
        (["a", " "], ["a", " "]),
    ]


def test_strict_checks(spark):
    df = spark.createDataFrame([("12", "1.5", "2025-03-04 01:02:03", "2025-03-04 01:02:03.123"),
                                (" 1", "1,5", "2025-02-30 00:00:00", "2025-03-04 01:02:03.12"),
                                ("1\n", "-0.5", "2025-03-04 01:02:03 ", "2025-03-04T01:02:03.123")],
                               "a string, b string, c string, d string")
    got = df.select(is_digits(F.col("a")), is_decimal(F.col("b")), parse_second_time(F.col("c")).isNotNull(),
                    parse_milli_time(F.col("d")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True, True, True), (False, False, False, False), (False, True, False, False)]


def test_positional_ingest_and_projection(spark):
    lines = spark.createDataFrame([("a,1,2.5,x",), ("b,zz",), ("",)], "value string")
    out = ingest_delimited(lines, [("k", "string"), ("n", "int"), ("v", "double")]).collect()
    assert [tuple(r) for r in out] == [("a", 1, 2.5, 4), ("b", None, None, 2), (None, None, None, 0)]
    proj = lines.select(project_fields("value", [1, 3]).alias("p")).collect()
    assert [r["p"] for r in proj] == ["a,2.5", None, None]


def test_sql_over_frame_and_union(spark):
    df = spark.createDataFrame([("team", "x"), ("team", "y")])
    assert [r["desc"] for r in sql_over_frame(spark, df, ["name", "desc"], "SELECT desc FROM {t}").collect()] == ["x", "y"]
    assert union_all(df, df).count() == 4
    assert rebalance(df, 3).rdd.getNumPartitions() == 3


def test_window_collect_orders_rows(spark):
    df = spark.createDataFrame([(3, 1000, "c"), (1, 1500, "a"), (2, 70000, "b")], "seq long, ms long, v string")
    got = {r["window_start_ms"]: ([x["v"] for x in r["rows"]], r["n"]) for r in window_collect(df, F.col("ms"), 60000, "seq", ["v"]).collect()}
    assert got == {0: (["a", "c"], 2), 60000: (["b"], 1)}


def test_text_sink_and_delimited_publish(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("b", "c")], "x string, y string")
    text_sink(df.select(publish_delimited(["x", "y"]).alias("line")), str(tmp_path / "out"), column="line")
    lines = sorted(r["value"] for r in spark.read.text(str(tmp_path / "out")).collect())
    assert lines == ["a,null", "b,c"]


class FileClient:
    """A stand-in cell client that appends the rows it is sent to a local file."""

    def __init__(self, path):
        self.path = path

    def put(self, rows):
        with open(self.path, "a") as f:
            for r in rows:
                f.write(json.dumps(r) + "\n")

    def close(self):
        pass


def test_cells_are_written_in_batches_per_partition(spark, tmp_path):
    target = str(tmp_path / "cells")
    os.makedirs(target)
    df = spark.createDataFrame([(f"k{i}", "info", "q", str(i)) for i in range(25)], "row_key string, family string, qualifier string, value string")

    def factory():
        return FileClient(os.path.join(target, f"{os.getpid()}-{id(object())}.jsonl"))

    write_per_partition(df.repartition(3), factory, batch_size=4)
    written = []
    for name in os.listdir(target):
        with open(os.path.join(target, name)) as f:
            written += [json.loads(x)["row_key"] for x in f]
    assert sorted(written) == sorted(f"k{i}" for i in range(25))


def test_lookup_join_broadcasts_only_small_dimensions(spark):
    from sluice.operators.joins import lookup_join

    facts = spark.createDataFrame([("a", 1), ("b", 2), ("z", 3)], "k string, v int")
    dim = spark.createDataFrame([("a", 10), ("b", 20)], "k string, d int")
    small = lookup_join(facts, dim, "k", max_broadcast_rows=5)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    big = lookup_join(facts, dim, "k", max_broadcast_rows=1)
    assert sorted(tuple(r) for r in big.collect()) == [("a", 1, 10), ("b", 2, 20), ("z", 3, None)]
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in big.collect())


def test_watermark_helpers_on_streams(spark, tmp_path):
    from sluice.operators.lateness import ascending_watermark, bounded_watermark, ingestion_time

    path = str(tmp_path / "lines")
    spark.createDataFrame([("2024-01-01 00:00:01.000,A,1",)], "value string").write.text(path)
    stream = spark.readStream.text(path)
    parsed = stream.select(F.split("value", ",")[0].alias("t"))
    asc = ascending_watermark(parsed, "t", "yyyy-MM-dd HH:mm:ss.SSS")
    assert "EventTimeWatermark" in asc._jdf.queryExecution().logical().toString()
    stamped = ingestion_time(stream)
    assert "EventTimeWatermark" in stamped._jdf.queryExecution().logical().toString()
    bounded = bounded_watermark(asc, "event_time", "10 seconds")
    assert bounded.isStreaming
    batch = ingestion_time(spark.createDataFrame([("x",)], "value string"))
    assert batch.columns == ["value", "ingest_ts"] and batch.count() == 1


def test_positional_parse_with_declared_schema(spark):
    from sluice.functions.text import DIGITS
    from sluice.operators.ingest import parse_positional

    lines = spark.createDataFrame(
        [(1, "a,10"), (2, "b, 11"), (3, "c"), (4, "d,12,extra"), (5, ""), (6, "e,1.5")], "seq long, payload string"
    )
    got = parse_positional(lines, [("key", "string", None), ("ms", "bigint", DIGITS)], keep=["seq"]).collect()
    assert [tuple(r) for r in got] == [(1, "a", 10), (4, "d", 12)]
