"""Every query runs on empty feeds (returning no rows) and on the odd-rows tables."""

import os

import pytest

from sluice.plans.catalog import queries
from sluice.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


@pytest.mark.parametrize("name", sorted(queries()))
def test_query_on_empty_tables(spark, empty_base, name):
    assert queries()[name](spark, empty_base).collect() == []


@pytest.mark.parametrize("name", sorted(queries()))
def test_query_runs_on_odd_rows(spark, odd, name):
    df = queries()[name](spark, odd)
    assert df.count() >= 0
    assert df.schema == queries()[name](spark, odd).schema
