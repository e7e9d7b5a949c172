"""Generic ingest and projection of line and message tables.

These are the building blocks behind the feed parsers: positional parsing
with declared types, field projection, row and group filters, SQL over a
registered or an unnamed frame, unions and rebalancing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import field, split_fields


def ingest_delimited(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]],
    column: str = "value",
    sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed columns from a delimited text column, bound by position.

    ``schema`` lists ``(name, spark_type)`` pairs.  Extra fields are ignored;
    missing or unparsable fields give null (``try_cast``), and ``_n_fields``
    (after dropping trailing empty fields) lets callers require a layout.
    """
    parts = split_fields(F.col(column), sep)
    cols = [field(parts, i + 1).try_cast(t).alias(n) for i, (n, t) in enumerate(schema)]
    return lines.select(*keep, *cols, F.size(parts).alias("_n_fields"))


def parse_positional(
    lines: DataFrame,
    fields: Sequence[tuple[str, str, str | None]],
    column: str = "payload",
    sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed columns bound by position under a declared schema, valid rows only.

    ``fields`` lists ``(name, spark_type, pattern)``; a row is valid when it has
    at least that many fields, every pattern (``None`` for any text) matches
    its field exactly and every cast succeeds.  Extra fields are ignored.
    """
    parts = F.split(F.col(column), re.escape(sep), -1)
    cols, checks = [], []
    for i, (name, typ, pattern) in enumerate(fields):
        text = field(parts, i + 1)
        value = text if typ == "string" else text.try_cast(typ)
        cols.append(value.alias(name))
        checks.append(value.isNotNull() & (F.lit(True) if pattern is None else text.rlike(pattern)))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return lines.where(F.coalesce(valid, F.lit(False))).select(*keep, *cols)


def project_fields(column: Column | str, positions: Sequence[int], sep: str = ",") -> Column:
    """Fields at 1-based ``positions`` rejoined with ``sep`` (null if any is missing)."""
    parts = split_fields(F.col(column) if isinstance(column, str) else column, sep)
    return F.concat(*[x for i, p in enumerate(positions) for x in ([F.lit(sep)] if i else []) + [field(parts, p)]])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where ``predicate`` holds (pushed into the scan when it can be)."""
    return df.where(predicate)


def filter_groups(aggregated: DataFrame, predicate: Column) -> DataFrame:
    """Keep aggregated groups where ``predicate`` holds (SQL ``HAVING``)."""
    return aggregated.where(predicate)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``view`` and run ``sql`` against it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)


def sql_over_frame(spark: SparkSession, df: DataFrame, names: Sequence[str], sql: str) -> DataFrame:
    """Name the columns of ``df`` and run ``sql``, which refers to it as ``{t}``,
    without registering a view."""
    return spark.sql(sql, t=df.toDF(*names))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate same-shaped tables, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, e.g. ahead of a slow sink."""
    return df.repartition(n)
