"""Comparing a topic with the stores it was loaded into, record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.records import RECORD_ID


def record_balance(topic: DataFrame, loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each record, how often the topic and each store hold it.

    Returns the record id, ``broker_ts``, ``received`` (copies in the topic),
    ``loaded``, ``rejected``, ``missing`` (in neither store) and ``doubled``
    (store rows beyond the one that it should have).  A record that only a
    store holds has no ``broker_ts`` and counts as doubled.  All three sides are
    stacked and counted in one shuffle.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        time = F.col("broker_ts") if name == "received" else F.lit(None).cast("timestamp")
        return df.select(*RECORD_ID, time.alias("broker_ts"), *[F.lit(int(n == name)).alias(n) for n in ("received", "loaded", "rejected")])

    rows = side(topic, "received").union(side(loaded, "loaded")).union(side(rejected, "rejected"))
    counts = rows.groupBy(*RECORD_ID).agg(F.max("broker_ts").alias("broker_ts"), *[F.sum(n).alias(n) for n in ("received", "loaded", "rejected")])
    known = (F.col("received") > 0).cast("int")
    stored = F.col("loaded") + F.col("rejected")
    return counts.withColumn("missing", F.greatest(known - stored, F.lit(0))).withColumn("doubled", F.greatest(stored - known, F.lit(0)))


def unaccounted(balance: DataFrame) -> DataFrame:
    """The records of a balance that are missing or doubled."""
    return balance.where("missing > 0 or doubled > 0")


def daily_balance(balance: DataFrame) -> DataFrame:
    """A balance added up per partition and day of arrival."""
    return balance.groupBy("topic_part", F.to_date("broker_ts").alias("day")).agg(
        F.sum("received").alias("n_received"),
        F.count_if(F.col("received") > 0).alias("n_records"),
        F.count_if(F.col("loaded") > 0).alias("n_loaded"),
        F.count_if(F.col("rejected") > 0).alias("n_rejected"),
        F.sum("missing").cast("long").alias("n_missing"),
        F.sum("doubled").cast("long").alias("n_doubled"),
    )
