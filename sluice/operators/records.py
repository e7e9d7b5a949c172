"""Topic records: identity, replay copies and arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ["topic_part", "msg_offset"]
ARRIVAL = ["broker_ts", "topic_part", "msg_offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: replayed copies share ``(topic_part, msg_offset)``
    and are equal in every column, so any copy stands for the record.

    ``df`` must keep both record-id columns; every other column is a function
    of the record, so whole-row ``distinct`` collapses exactly the copies.
    Unlike keeping the first value of each column per id, it plans as a hash
    aggregate (no sort), combined in each task before the shuffle.  Apply it
    after projecting to the needed columns, so that the shuffle moves parsed
    fields rather than raw payloads.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()


def arrival_key() -> Column:
    """Numeric key that never decreases along arrival order (broker time in µs)."""
    return F.unix_micros(F.col("broker_ts"))


def arrival_struct() -> Column:
    """Struct ordering records by arrival: broker time, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ARRIVAL])
