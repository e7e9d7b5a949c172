"""Reading back keyed stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.stores import KeyedStore


def snapshot_scan(spark: SparkSession, store: KeyedStore, hash_name: str) -> DataFrame:
    """Every current ``(field, value)`` entry of one hash in a keyed hash store."""
    return store.read(spark).where(F.col("hash") == hash_name).select("field", "value")
