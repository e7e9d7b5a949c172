"""Every query by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import events, live, loads, login_trends, logins, scores, sets, shop, students, telemetry, ticks, trades, vehicles, words

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [ticks, scores, trades, words, telemetry, vehicles, logins, students, shop, sets, events, live, loads, login_trends]


def queries() -> dict[str, Query]:
    """The query functions each plan module lists in its ``QUERIES``, by name."""
    out: dict[str, Query] = {}
    for mod in _MODULES:
        for name in getattr(mod, "QUERIES", ()):
            out[name] = getattr(mod, name)
    return out
