"""The command-line runner lists and runs queries."""

import inspect

from sluice.__main__ import main
from sluice.plans.catalog import queries


def test_every_listed_query_takes_spark_and_a_folder():
    qs = queries()
    assert len(qs) >= 60
    for name, fn in qs.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base"], name
        assert fn.__doc__, name


def test_cli_writes_a_query_result(spark, sf001, tmp_path):
    out = str(tmp_path / "out")
    assert main(["set_cardinality", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["no_such_query", sf001, out]) == 2
