"""Relational sinks over JDBC.

Appends use Spark's JDBC writer with a batch size; upserts first reduce the
batch to one row per key, load it into a staging table, and run the caller's
merge statement (for example ``REPLACE INTO`` or ``MERGE``) through a
connection factory the caller supplies, one transaction per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sluice.operators.joins import latest_per_key


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000,
                partitions: int | None = None) -> None:
    """Insert every row; duplicates are kept.  ``partitions`` caps parallel connections."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties)


def jdbc_upsert(
    df: DataFrame,
    url: str,
    staging_table: str,
    properties: dict[str, str],
    key: str,
    seq: str,
    columns: Sequence[str],
    merge: Callable[[], None],
) -> None:
    """Replace each key's row with its latest version (by ``seq``).

    The batch is reduced in Spark, written to ``staging_table`` (overwritten),
    and ``merge`` moves it into the target in one transaction; a replayed
    batch stages the same rows and merges to the same result.
    """
    latest = latest_per_key(df, key, seq, [c for c in columns if c != key])
    latest.write.mode("overwrite").jdbc(url, staging_table, properties=properties)
    merge()
