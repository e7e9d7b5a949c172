"""Every query with DuckDB SQL beside its code must match that SQL exactly,
on the sf0.01 tables and on the small tables full of odd rows."""

import importlib

import pytest

from tests.oracle import assert_same

PLAN_MODULES = ["events", "ticks", "scores", "trades", "words", "telemetry", "vehicles", "logins", "students", "shop", "sets", "live", "loads", "login_trends"]


def _cases():
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"sluice.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield pytest.param(mod, name[:-4].lower(), getattr(mod, name), id=f"{m}.{name[:-4].lower()}")


CASES = list(_cases())


@pytest.mark.parametrize("mod,query,sql", CASES)
def test_matches_its_sql(spark, sf001, mod, query, sql):
    n = assert_same(getattr(mod, query)(spark, sf001), sql, sf001)
    assert n > 0


@pytest.mark.parametrize("mod,query,sql", CASES)
def test_matches_its_sql_on_odd_rows(spark, odd, mod, query, sql):
    assert_same(getattr(mod, query)(spark, odd), sql, odd)
