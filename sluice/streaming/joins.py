"""Trades and market snapshots paired on a stream, per code and event-time window.

State holds the rows of each window until windows ``forget_after`` newer have
been seen.  That is far beyond the lag of either feed; a line that comes even
later is ignored.  With ``forget_after=None`` nothing is ever forgotten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sluice.functions import floor_ms
from sluice.plans.feeds import parse_market_lines
from sluice.plans.trades import INNER, LEFT_ONLY, RIGHT_ONLY
from sluice.sinks.stores import AppendStore, KeyedStore
from sluice.streaming.jobs import COMPACT_EVERY, _writer

FORGET_AFTER = "7 days"


def _side(lines: DataFrame, window_ms: int, prefix: str, forget_after: str | None) -> DataFrame:
    rows = parse_market_lines(lines).select(
        F.col("code"),
        F.timestamp_millis(floor_ms(F.col("event_ms"), window_ms)).alias(f"{prefix}_window"),
        F.col("time_text").alias(f"{prefix}_time"),
        F.col("value").alias(f"{prefix}_value"),
        F.col("seq").alias(f"{prefix}_seq"),
    )
    return rows.withWatermark(f"{prefix}_window", forget_after) if forget_after else rows


def trade_match_stream(
    trades: DataFrame,
    snapshots: DataFrame,
    root: str,
    checkpoint: str,
    window_ms: int = 3_000,
    forget_after: str | None = FORGET_AFTER,
    every: str | None = None,
    available_now: bool = False,
) -> DataStreamWriter:
    """Append every trade x snapshot pair of equal code and window to a pairs table."""
    t = _side(trades, window_ms, "tx", forget_after).alias("t")
    s = _side(snapshots, window_ms, "md", forget_after).alias("s")
    pairs = t.join(s, (F.col("t.code") == F.col("s.code")) & (F.col("tx_window") == F.col("md_window"))).select(
        F.col("t.code").alias("code"), "tx_time", "md_time", "tx_value", "md_value", "tx_seq", "md_seq",
        F.lit(INNER).alias("join_kind"),
    )
    store = AppendStore(os.path.join(root, "trade_pairs"))
    return _writer(pairs, checkpoint, every, available_now).foreachBatch(store.write_batch)


def read_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All trade and snapshot pairs written so far."""
    return AppendStore(os.path.join(root, "trade_pairs")).read(spark).drop("batch_id")


def market_window_store(root: str) -> KeyedStore:
    """Both feeds' rows per code and window."""
    return KeyedStore(os.path.join(root, "market_windows"), ["code", "window_start_ms"], [], ["code", "window_start_ms", "trades", "snapshots"])


def market_window_stream(
    trades: DataFrame,
    snapshots: DataFrame,
    root: str,
    checkpoint: str,
    window_ms: int = 3_000,
    forget_after: str | None = FORGET_AFTER,
    every: str | None = None,
    available_now: bool = False,
) -> DataStreamWriter:
    """Keep the trades and snapshots of every code and window, for readers of those without a partner.

    Each batch rewrites the windows that it touched as a whole, so a row that
    finds its partner late is no longer listed as unmatched afterwards.
    """
    fields = {"tx": ["tx_seq", "tx_time", "tx_value"], "md": ["md_seq", "md_time", "md_value"]}
    sides = []
    for prefix, lines in (("tx", trades), ("md", snapshots)):
        rows = _side(lines, window_ms, prefix, None)
        row = {p: F.struct(*names) if p == prefix else F.lit(None).cast("struct<" + ",".join(f"{n}:{k}" for n, k in zip(names, ("bigint", "string", "double"), strict=True)) + ">") for p, names in fields.items()}
        sides.append(rows.select("code", F.col(f"{prefix}_window").alias("window"), *[c.alias(p) for p, c in row.items()]))
    both = sides[0].unionByName(sides[1])
    if forget_after:
        both = both.withWatermark("window", forget_after)
    groups = both.groupBy("code", "window").agg(F.collect_list("tx").alias("trades"), F.collect_list("md").alias("snapshots"))
    store = market_window_store(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.withColumn("window_start_ms", F.unix_millis("window")), batch_id, COMPACT_EVERY)

    return _writer(groups, checkpoint, every, available_now).outputMode("update").foreachBatch(write)


def read_unmatched_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades without a snapshot so far, in the layout of the batch query."""
    rows = market_window_store(root).read(spark).where(F.size("snapshots") == 0).select("code", F.inline("trades"))
    return rows.select("code", "tx_time", F.lit("").alias("md_time"), "tx_value", F.lit(0.0).alias("md_value"), "tx_seq", F.lit(LEFT_ONLY).alias("join_kind"))


def read_unmatched_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots without a trade so far, in the layout of the batch query."""
    rows = market_window_store(root).read(spark).where(F.size("trades") == 0).select("code", F.inline("snapshots"))
    return rows.select("code", F.lit("").alias("tx_time"), "md_time", F.lit(0.0).alias("tx_value"), "md_value", "md_seq", F.lit(RIGHT_ONLY).alias("join_kind"))
