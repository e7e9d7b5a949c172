"""Splitting and validating delimited text.

Feeds are split the way the producing services split them: at every
separator, with trailing empty fields dropped.  Two flavours differ only on
the empty line: as *fields* it has none, as *tokens* it is one empty token.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns.  ``\z`` anchors at the true end of the text, so a
# trailing newline does not sneak past ``$``.
DIGITS = r"^[0-9]+\z"
INTEGER = r"^-?[0-9]+\z"
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_trailing(c: Column, sep: str) -> Column:
    if len(sep) == 1:
        # Trimming one character needs no regular expression.
        return F.call_function("rtrim", F.lit(sep), c)
    return F.regexp_replace(c, f"(?:{re.escape(sep)})+\\z", "")


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Fields of a line with trailing empty fields removed.

    ``'a,,b,,'`` gives ``[a, '', b]``; ``',,'`` and ``''`` give ``[]``;
    a null line gives null.
    """
    c = _col(c)
    stripped = _strip_trailing(c, sep)
    return F.when(c.isNull(), F.lit(None).cast("array<string>")).when(
        stripped == "", F.array().cast("array<string>")
    ).otherwise(F.split(stripped, re.escape(sep), -1))


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Tokens of a line: like :func:`split_fields`, but an empty line is one empty token."""
    c = _col(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(split_fields(c, sep))


def nonempty_tokens(c: Column | str, sep: str = ",") -> Column:
    """Tokens of a line with every empty token removed."""
    return F.array_remove(F.split(_col(c), re.escape(sep), -1), "")


def field(arr: Column, i: int) -> Column:
    """1-based field ``i`` of a split line, null when the line is shorter."""
    return F.get(arr, i - 1)


def is_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(c.rlike(DIGITS), F.lit(False))


def is_integer(c: Column) -> Column:
    """Optional minus followed by digits."""
    return F.coalesce(c.rlike(INTEGER), F.lit(False))


def is_decimal(c: Column) -> Column:
    """Optional minus, digits, and an optional dot with digits."""
    return F.coalesce(c.rlike(DECIMAL), F.lit(False))
