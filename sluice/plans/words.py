"""Comma-separated word lines: tokens, windowed counts, count windows, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import epoch_ms, nonempty_tokens, split_tokens
from sluice.operators.ordering import order_buckets
from sluice.operators.sketches import heavy_hitters
from sluice.operators.windows import count_window, sliding_count, tumbling_count
from sluice.session import ensure_utc
from sluice.sources import read_table

# Window sizes (ms), count-window length, and heavy-hitter share and error.
TUMBLE_MS = 10_000
SLIDE_SIZE_MS = 5_000
SLIDE_MS = 1_000
GROUP_OF = 3
HEAVY_SHARE = 0.001
HEAVY_ERROR = 0.0001


QUERIES = (
    "word_tokens",
    "word_tokens_nonempty",
    "windowed_word_counts",
    "sliding_word_counts",
    "word_count_windows",
    "approx_token_heavy_hitters",
)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "word_lines").select("seq", "arrived_ts", "payload")


def tokenize(lines: DataFrame, keep_empty: bool = True) -> DataFrame:
    """One row per token with its 1-based ``pos`` in the line.

    ``keep_empty`` keeps leading and inner empty tokens (trailing ones are
    dropped, an empty line is one empty token); otherwise every empty token is
    dropped and positions count kept tokens only.
    """
    toks = split_tokens(F.col("payload")) if keep_empty else nonempty_tokens(F.col("payload"))
    others = [c for c in lines.columns if c != "payload"]
    return lines.select(*others, F.posexplode(toks).alias("pos", "token")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens keeping leading and inner empty ones: ``seq, pos, token``."""
    return tokenize(_lines(spark, base).drop("arrived_ts")).select("seq", "pos", "token")


def word_tokens_nonempty(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty tokens with positions among kept tokens: ``seq, pos, token``."""
    return tokenize(_lines(spark, base).drop("arrived_ts"), keep_empty=False).select("seq", "pos", "token")


def windowed_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words per 10 s window of arrival (processing) time."""
    toks = tokenize(_lines(spark, base).drop("seq"))
    return tumbling_count(toks.withColumnRenamed("token", "word"), ["word"], epoch_ms(F.col("arrived_ts")), TUMBLE_MS)


def sliding_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words per 5 s window of arrival time, a window starting every second."""
    toks = tokenize(_lines(spark, base).drop("seq"))
    return sliding_count(
        toks.withColumnRenamed("token", "word"), ["word"], epoch_ms(F.col("arrived_ts")), SLIDE_SIZE_MS, SLIDE_MS
    )


def word_count_windows(spark: SparkSession, base: str) -> DataFrame:
    """One row per complete run of three occurrences of a word, in arrival order."""
    toks = tokenize(_lines(spark, base).drop("arrived_ts"), keep_empty=False).withColumnRenamed("token", "word")
    bucket = order_buckets(_lines(spark, base).select("seq"), F.col("seq"))
    out = count_window(toks, ["word"], GROUP_OF, ["seq", "pos"], bucket)
    return out.select("word", "group_no", "n", "first_seq", "last_seq")


def approx_token_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Words holding at least 0.1 % of all non-empty tokens, with their counts."""
    toks = tokenize(_lines(spark, base).drop("arrived_ts"), keep_empty=False).select(F.col("token").alias("word"))
    return heavy_hitters(toks, "word", HEAVY_SHARE, HEAVY_ERROR).withColumnRenamed("count", "approx_count")


_TOKENS = """
WITH lines AS (
  SELECT seq, arrived_ts,
    CASE WHEN payload = '' THEN ['']
         WHEN rtrim(payload, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(payload, ','), ',') END AS toks,
    list_filter(string_split(payload, ','), lambda x: x <> '') AS kept
  FROM word_lines
),
tokens AS (SELECT seq, arrived_ts, generate_subscripts(toks, 1) AS pos, unnest(toks) AS token FROM lines),
kept AS (SELECT seq, arrived_ts, generate_subscripts(kept, 1) AS pos, unnest(kept) AS token FROM lines)"""

WORD_TOKENS_SQL = _TOKENS + """
SELECT seq, CAST(pos AS INTEGER) AS pos, token FROM tokens
"""

WORD_TOKENS_NONEMPTY_SQL = _TOKENS + """
SELECT seq, CAST(pos AS INTEGER) AS pos, token FROM kept
"""

WINDOWED_WORD_COUNTS_SQL = _TOKENS + """
SELECT w AS window_start_ms, w + 10000 AS window_end_ms, token AS word, count(*) AS n FROM (
  SELECT token, (epoch_us(arrived_ts) // 1000) - (epoch_us(arrived_ts) // 1000) % 10000 AS w FROM tokens)
GROUP BY 1, 2, 3
"""

SLIDING_WORD_COUNTS_SQL = _TOKENS + """
SELECT w AS window_start_ms, w + 5000 AS window_end_ms, token AS word, count(*) AS n FROM (
  SELECT token, (epoch_us(arrived_ts) // 1000) - (epoch_us(arrived_ts) // 1000) % 1000 - k * 1000 AS w
  FROM tokens, range(5) r(k))
GROUP BY 1, 2, 3
"""

WORD_COUNT_WINDOWS_SQL = _TOKENS + """
SELECT token AS word, (rn - 1) // 3 AS group_no, count(*) AS n, min(seq) AS first_seq, max(seq) AS last_seq FROM (
  SELECT token, seq, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS rn FROM kept)
GROUP BY 1, 2 HAVING count(*) = 3
"""

APPROX_TOKEN_HEAVY_HITTERS_SQL = _TOKENS + """
SELECT token AS word, count(*) AS approx_count FROM kept GROUP BY 1
HAVING count(*) >= 0.001 * (SELECT count(*) FROM kept)
"""
