"""Event-time helpers: strict parsing of wall-clock text and millisecond buckets.

Times without a zone are read in the session zone, which the plans set to
UTC (:func:`sluice.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_PATTERN = "yyyy-MM-dd HH:mm:ss"
SECOND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MILLI_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
MILLI_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"

#: Timestamps count microseconds in 64 bits.
LAST_MS = 9_223_372_036_854_775


def _strict(text: Column, shape: str, pattern: str) -> Column:
    # The shape check rejects what the lenient parser would still accept
    # (two fraction digits, a 'T' separator); the parser rejects impossible
    # dates such as 30 February.
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))


def parse_second_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP, null for any other form."""
    return _strict(text, SECOND_SHAPE, SECOND_PATTERN)


def parse_milli_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` text to TIMESTAMP, null for any other form."""
    return _strict(text, MILLI_SHAPE, MILLI_PATTERN)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (truncating sub-millisecond digits)."""
    return F.unix_millis(ts)


def floor_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned bucket of ``size_ms`` holding ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms).cast("long"))


def timestamp_of(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP, null beyond the range that one can hold."""
    return F.when(F.abs(ms) <= LAST_MS, F.timestamp_millis(ms))


def format_utc_second(ms: Column) -> Column:
    """Epoch milliseconds rendered as ``yyyy-MM-dd HH:mm:ss``; as the number itself beyond the range of timestamps."""
    return F.coalesce(F.date_format(timestamp_of(ms), SECOND_PATTERN), ms.cast("string"))
