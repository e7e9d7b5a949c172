"""Wide-column cells: ``(row_key, family, qualifier, value)`` rows.

A cell store keeps, per row key and qualifier, the value of the last write.
Reducing a feed to its final cells is an aggregation with ``max_by`` over
the arrival order, which Spark computes partially in every task, so replays
and hot row keys cost no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def to_cells(df: DataFrame, row_key: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Unpivot columns ``qualifiers`` into one cell per row and column; null values give no cell."""
    cells = df.unpivot([row_key], list(qualifiers), "qualifier", "value")
    return cells.where(F.col("value").isNotNull()).select(
        F.col(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier", "value"
    )


def latest_cells(
    df: DataFrame,
    row_key: str,
    order: str,
    family: str,
    qualifiers: Sequence[str],
    whole_row: bool,
) -> DataFrame:
    """Final cells after writing every row of ``df`` in ``order``.

    ``whole_row=True``: the last row per key writes all its columns (a put of
    the whole record).  ``whole_row=False``: each column keeps the last non-null
    value written to it, so a row missing a field leaves that cell untouched.
    """
    if whole_row:
        best = F.max_by(F.struct(*[F.col(q) for q in qualifiers]), F.col(order))
        latest = df.groupBy(row_key).agg(best.alias("_r")).select(
            row_key, *[F.col("_r")[q].alias(q) for q in qualifiers]
        )
        return to_cells(latest, row_key, family, qualifiers)
    cells = df.unpivot([row_key, order], list(qualifiers), "qualifier", "value").where(
        F.col("value").isNotNull()
    )
    return cells.groupBy(row_key, "qualifier").agg(F.max_by("value", order).alias("value")).select(
        F.col(row_key).alias("row_key"), F.lit(family).alias("family"), "qualifier", "value"
    )


# Column family and qualifier of archived raw messages.
ARCHIVE_FAMILY, ARCHIVE_QUALIFIER = "ke", "test"


def archive_cells(records: DataFrame, family: str = ARCHIVE_FAMILY, qualifier: str = ARCHIVE_QUALIFIER) -> DataFrame:
    """One cell per raw message, keyed ``<broker epoch ms>_<partition>_<offset>``.

    Adding partition and offset to the arrival millisecond keeps messages of
    the same millisecond apart, and a replay rewrites the same keys.
    """
    key = F.concat_ws(
        "_",
        F.unix_millis(F.col("broker_ts")).cast("string"),
        F.col("topic_part").cast("string"),
        F.col("msg_offset").cast("string"),
    )
    return records.select(
        key.alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        F.col("payload").alias("value"),
    )
