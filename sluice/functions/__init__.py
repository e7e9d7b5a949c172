"""Column expressions used across operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from sluice.functions.text import (
    field,
    is_decimal,
    is_digits,
    is_integer,
    nonempty_tokens,
    split_fields,
    split_tokens,
)
from sluice.functions.time import (
    epoch_ms,
    floor_ms,
    format_utc_second,
    parse_milli_time,
    parse_second_time,
    timestamp_of,
)

__all__ = [
    "epoch_ms",
    "field",
    "floor_ms",
    "format_utc_second",
    "is_decimal",
    "is_digits",
    "is_integer",
    "nonempty_tokens",
    "parse_milli_time",
    "parse_second_time",
    "split_fields",
    "split_tokens",
    "timestamp_of",
]
