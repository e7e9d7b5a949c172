"""Single odd values must neither end a query nor change what it keeps."""

import pytest
from pyspark.sql import functions as F
from sluice.functions.time import format_utc_second, timestamp_of
from sluice.operators.windows import window_argmax

# Payloads made up for the test.
PAYLOADS = {
    '{"a":"x"}': True,
    ' \t{"a":"x"}\n': True,
    "{}": True,
    '{"a":{"b":[1,2]}}': True,
    '{"a":"x"}{"b":"y"}': False,
    '{"a":"x"},{"b":"y"}': False,
    '{"a":"x"}],[{"b":"y"}': False,
    '{"a":"x"},"w":{"b":"y"}': False,
    '{"a":"x"} x }': False,
    "{'a':'x'}": False,
    '{"a":x}': False,
    '{"a":"x"': False,
    '[{"a":"x"}]': False,
    "5": False,
    "null": False,
    "": False,
    None: False,
}


@pytest.mark.parametrize(("ms", "text"), [(0, "1970-01-01 00:00:00"), (1741000000000000000, "1741000000000000000")])
def test_times_beyond_the_range_of_timestamps(spark, ms, text):
    row = spark.createDataFrame([(ms,)], "ms long").select(format_utc_second(F.col("ms")), timestamp_of(F.col("ms")).isNull()).first()
    assert tuple(row) == (text, ms > 0)


def test_smallest_score_can_win_its_window(spark):
    rows = spark.createDataFrame([("c", 0, -(2**31), 1)], "k string, ms long, score int, seq long")
    best = window_argmax(rows, ["k"], "ms", 5000, "score", "seq", ["score", "seq"])
    assert best.first().score == -(2**31)
