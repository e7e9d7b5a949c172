"""Trades and market snapshots (``time,code,value``) paired per code and 3 s window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions import floor_ms
from sluice.operators.joins import asof_join, window_cogroup, window_join, with_window
from sluice.plans.feeds import market_lines
from sluice.session import ensure_utc

# Pairing window and report hour, in milliseconds.
WINDOW_MS = 3_000
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
# Labels that downstream readers expect in join_kind, one per kind of row.
INNER = "Inner Join Test"
LEFT_ONLY = "Left Join Test"
RIGHT_ONLY = "Right Join Test"


QUERIES = (
    "trade_snapshot_match",
    "trades_without_snapshot",
    "snapshots_without_trade",
    "trade_snapshot_full_match",
    "trade_snapshot_cogroup",
    "trade_snapshot_spread_hourly",
    "trade_last_snapshot",
    "trade_hour_bars",
    "trade_code_correlation",
)


def _sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    trades = with_window(market_lines(spark, base, "trade_lines"), "event_ms", WINDOW_MS).select(
        F.col("code"),
        "window_start_ms",
        F.col("time_text").alias("tx_time"),
        F.col("value").alias("tx_value"),
        F.col("seq").alias("tx_seq"),
        F.col("event_ms").alias("tx_ms"),
    )
    snaps = with_window(market_lines(spark, base, "snapshot_lines"), "event_ms", WINDOW_MS).select(
        F.col("code"),
        "window_start_ms",
        F.col("time_text").alias("md_time"),
        F.col("value").alias("md_value"),
        F.col("seq").alias("md_seq"),
        F.col("event_ms").alias("md_ms"),
    )
    return trades, snaps


def trade_snapshot_match(spark: SparkSession, base: str) -> DataFrame:
    """Every trade paired with every snapshot of the same code and 3 s window."""
    trades, snaps = _sides(spark, base)
    return window_join(trades, snaps, ["code"], "inner").select(
        "code", "tx_time", "md_time", "tx_value", "md_value", "tx_seq", "md_seq",
        F.lit(INNER).alias("join_kind"),
    )


def trades_without_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Trades with no snapshot of their code and window, padded with '' and 0."""
    trades, snaps = _sides(spark, base)
    keys = snaps.select("code", "window_start_ms").distinct()
    return window_join(trades, keys, ["code"], "left_anti").select(
        "code", "tx_time", F.lit("").alias("md_time"), "tx_value", F.lit(0.0).alias("md_value"),
        "tx_seq", F.lit(LEFT_ONLY).alias("join_kind"),
    )


def snapshots_without_trade(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots with no trade of their code and window, padded with '' and 0."""
    trades, snaps = _sides(spark, base)
    keys = trades.select("code", "window_start_ms").distinct()
    return window_join(snaps, keys, ["code"], "left_anti").select(
        "code", F.lit("").alias("tx_time"), "md_time", F.lit(0.0).alias("tx_value"), "md_value",
        "md_seq", F.lit(RIGHT_ONLY).alias("join_kind"),
    )


def trade_snapshot_full_match(spark: SparkSession, base: str) -> DataFrame:
    """Matched pairs plus unmatched trades and snapshots, from one full outer join."""
    trades, snaps = _sides(spark, base)
    j = window_join(trades.drop("tx_ms"), snaps.drop("md_ms"), ["code"], "full")
    kind = (
        F.when(F.col("tx_seq").isNotNull() & F.col("md_seq").isNotNull(), F.lit(INNER))
        .when(F.col("md_seq").isNull(), F.lit(LEFT_ONLY))
        .otherwise(F.lit(RIGHT_ONLY))
    )
    return j.select(
        "code", "window_start_ms", "tx_seq", "md_seq",
        F.coalesce("tx_time", F.lit("")).alias("tx_time"),
        F.coalesce("md_time", F.lit("")).alias("md_time"),
        F.coalesce("tx_value", F.lit(0.0)).alias("tx_value"),
        F.coalesce("md_value", F.lit(0.0)).alias("md_value"),
        kind.alias("join_kind"),
    )


def trade_snapshot_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """Trade and snapshot seqs per code and window, either list possibly empty."""
    trades, snaps = _sides(spark, base)
    return window_cogroup(trades, snaps, ["code"], "tx_seq", "md_seq", "trade_seqs", "snapshot_seqs")


def trade_snapshot_spread_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per code and trade hour: pair count, trades paired, mean and largest absolute spread.

    Snapshots are first reduced to one summary row per code and window, so a
    trade joins one row instead of every snapshot: the pair statistics follow
    from the summary (count, sum, min and max snapshot value) without ever
    materialising the pairs.
    """
    trades, snaps = _sides(spark, base)
    summary = snaps.groupBy("code", "window_start_ms").agg(
        F.count(F.lit(1)).alias("s_n"),
        F.sum("md_value").alias("s_sum"),
        F.min("md_value").alias("s_min"),
        F.max("md_value").alias("s_max"),
    )
    per_trade = window_join(trades, summary, ["code"], "inner").select(
        "code",
        floor_ms(F.col("tx_ms"), HOUR_MS).alias("hour_start_ms"),
        F.col("s_n"),
        (F.col("s_n") * F.col("tx_value") - F.col("s_sum")).alias("spread_sum"),
        F.greatest(F.abs(F.col("tx_value") - F.col("s_min")), F.abs(F.col("tx_value") - F.col("s_max"))).alias("abs_max"),
    )
    return per_trade.groupBy("code", "hour_start_ms").agg(
        F.sum("s_n").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_trades"),
        (F.sum("spread_sum") / F.sum("s_n")).alias("avg_spread"),
        F.max("abs_max").alias("max_abs_spread"),
    )


def trade_last_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each trade with the latest snapshot of its code at or before the trade, however old."""
    trades, snaps = _sides(spark, base)
    snaps = snaps.drop("window_start_ms")
    found = asof_join(trades, snaps, ["code"], "tx_ms", "md_ms", ["md_seq"], HOUR_MS)
    return found.select(
        "tx_seq", "code", "tx_time", "tx_value", "last.md_seq", "last.md_time", "last.md_value",
        (F.col("tx_ms") - F.col("last.md_ms")).alias("age_ms"),
    )


def trade_hour_bars(spark: SparkSession, base: str) -> DataFrame:
    """Opening, highest, lowest and closing price per code and hour, with the close of the code's bar before."""
    trades = market_lines(spark, base, "trade_lines").withColumn("at", F.struct("event_ms", "seq"))
    bars = trades.groupBy("code", floor_ms(F.col("event_ms"), HOUR_MS).alias("hour_start_ms")).agg(
        F.min_by("value", "at").alias("open"), F.max("value").alias("high"), F.min("value").alias("low"),
        F.max_by("value", "at").alias("close"), F.count(F.lit(1)).alias("n_trades"),
    )
    return bars.withColumn("prev_close", F.lag("close").over(Window.partitionBy("code").orderBy("hour_start_ms")))


def trade_code_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How closely the daily price changes of every two codes go together (Pearson).

    Trades are first reduced to one closing price per code and day, so the join
    of two codes over their common days stays small.  Changes count as equal
    when they agree to nine decimals, which hides rounding of the prices.
    """
    ensure_utc(spark)
    trades = market_lines(spark, base, "trade_lines")
    closes = trades.groupBy("code", floor_ms(F.col("event_ms"), DAY_MS).alias("day")).agg(F.max_by("value", F.struct("event_ms", "seq")).alias("close"))
    sides = [closes.select("day", F.col("code").alias(f"code_{s}"), F.col("close").alias(f"close_{s}")) for s in "ab"]
    by_day = Window.partitionBy("code_a", "code_b").orderBy("day")
    changes = [(F.col(f"close_{s}") - F.lag(f"close_{s}").over(by_day)).alias(s) for s in "ab"]
    pairs = sides[0].join(sides[1], "day").where("code_a < code_b").select("code_a", "code_b", *changes).where("a is not null")
    moved = [F.min(F.round(s, 9)) < F.max(F.round(s, 9)) for s in "ab"]
    found = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_changes"), F.corr("a", "b").alias("r"), (moved[0] & moved[1]).alias("moved"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return found.select("code_a", "code_b", "n_changes", F.when(F.col("moved") & (F.col("n_changes") >= 3), bounded).alias("correlation"))


_SIDES = """
WITH tp AS (SELECT seq, string_split(payload, ',') AS f FROM trade_lines),
sp AS (SELECT seq, string_split(payload, ',') AS f FROM snapshot_lines),
trades AS (
  SELECT seq AS tx_seq, f[1] AS tx_time, f[2] AS code, CAST(f[3] AS DOUBLE) AS tx_value,
         epoch_ms(strptime(f[1], '%Y-%m-%d %H:%M:%S.%g')) AS tx_ms
  FROM tp WHERE len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
),
snaps AS (
  SELECT seq AS md_seq, f[1] AS md_time, f[2] AS code, CAST(f[3] AS DOUBLE) AS md_value,
         epoch_ms(strptime(f[1], '%Y-%m-%d %H:%M:%S.%g')) AS md_ms
  FROM sp WHERE len(f) >= 3 AND regexp_full_match(f[3], '-?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}')
    AND try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
),
t AS (SELECT *, tx_ms - tx_ms % 3000 AS w FROM trades),
s AS (SELECT *, md_ms - md_ms % 3000 AS w FROM snaps)"""

TRADE_SNAPSHOT_MATCH_SQL = _SIDES + """
SELECT t.code, tx_time, md_time, tx_value, md_value, tx_seq, md_seq, 'Inner Join Test' AS join_kind
FROM t JOIN s ON t.code = s.code AND t.w = s.w
"""

TRADES_WITHOUT_SNAPSHOT_SQL = _SIDES + """
SELECT code, tx_time, '' AS md_time, tx_value, 0.0::DOUBLE AS md_value, tx_seq, 'Left Join Test' AS join_kind
FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.code = t.code AND s.w = t.w)
"""

SNAPSHOTS_WITHOUT_TRADE_SQL = _SIDES + """
SELECT code, '' AS tx_time, md_time, 0.0::DOUBLE AS tx_value, md_value, md_seq, 'Right Join Test' AS join_kind
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.code = t.code AND s.w = t.w)
"""

TRADE_SNAPSHOT_FULL_MATCH_SQL = _SIDES + """
SELECT t.code, t.w AS window_start_ms, tx_seq, md_seq, tx_time, md_time, tx_value, md_value, 'Inner Join Test' AS join_kind
FROM t JOIN s ON t.code = s.code AND t.w = s.w
UNION ALL
SELECT code, w, tx_seq, NULL, tx_time, '', tx_value, 0.0, 'Left Join Test'
FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.code = t.code AND s.w = t.w)
UNION ALL
SELECT code, w, NULL, md_seq, '', md_time, 0.0, md_value, 'Right Join Test'
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE s.code = t.code AND s.w = t.w)
"""

TRADE_SNAPSHOT_COGROUP_SQL = _SIDES + """,
keys AS (SELECT code, w FROM t UNION SELECT code, w FROM s)
SELECT k.code, k.w AS window_start_ms,
  coalesce((SELECT list(tx_seq ORDER BY tx_seq) FROM t WHERE t.code = k.code AND t.w = k.w), []) AS trade_seqs,
  coalesce((SELECT list(md_seq ORDER BY md_seq) FROM s WHERE s.code = k.code AND s.w = k.w), []) AS snapshot_seqs
FROM keys k
"""

TRADE_SNAPSHOT_SPREAD_HOURLY_SQL = _SIDES + """
SELECT t.code, tx_ms - tx_ms % 3600000 AS hour_start_ms, count(*) AS n_pairs, count(DISTINCT tx_seq) AS n_trades,
       sum(tx_value - md_value) / count(*) AS avg_spread,
       max(abs(tx_value - md_value)) AS max_abs_spread
FROM t JOIN s ON t.code = s.code AND t.w = s.w GROUP BY 1, 2
"""

TRADE_LAST_SNAPSHOT_SQL = _SIDES + """
SELECT tx_seq, trades.code, tx_time, tx_value, m.md_seq, m.md_time, m.md_value, tx_ms - m.md_ms AS age_ms
FROM trades LEFT JOIN LATERAL (
  SELECT * FROM snaps WHERE snaps.code = trades.code AND md_ms <= tx_ms ORDER BY md_ms DESC, md_seq DESC LIMIT 1) m ON true
"""

TRADE_HOUR_BARS_SQL = _SIDES + """,
bars AS (
  SELECT code, tx_ms - tx_ms % 3600000 AS hour_start_ms, arg_min(tx_value, (tx_ms, tx_seq)) AS open, max(tx_value) AS high,
         min(tx_value) AS low, arg_max(tx_value, (tx_ms, tx_seq)) AS close, count(*) AS n_trades
  FROM trades GROUP BY 1, 2
)
SELECT *, lag(close) OVER (PARTITION BY code ORDER BY hour_start_ms) AS prev_close FROM bars
"""

TRADE_CODE_CORRELATION_SQL = _SIDES + """,
closes AS (SELECT code, tx_ms // 86400000 AS day, arg_max(tx_value, (tx_ms, tx_seq)) AS close FROM trades GROUP BY 1, 2),
changes AS (
  SELECT a.code AS code_a, b.code AS code_b, a.close - lag(a.close) OVER w AS x, b.close - lag(b.close) OVER w AS y
  FROM closes a JOIN closes b ON a.day = b.day AND a.code < b.code WINDOW w AS (PARTITION BY a.code, b.code ORDER BY a.day)
)
SELECT code_a, code_b, count(*) AS n_changes,
       CASE WHEN count(*) >= 3 AND min(round(x, 9)) < max(round(x, 9)) AND min(round(y, 9)) < max(round(y, 9)) THEN corr(x, y) END AS correlation
FROM changes WHERE x IS NOT NULL GROUP BY 1, 2
"""
