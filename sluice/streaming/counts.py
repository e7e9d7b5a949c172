"""Windows that close by count on a stream: every n-th row of a key fires, whatever batch brings it.

The state of a key is how many rows it had and where its open group began, so
it stays the same size however long the stream runs.  Batches must hold later
rows than those before them, as a line feed or an ordered folder does.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.functions import floor_ms, nonempty_tokens
from sluice.plans.feeds import parse_ticks
from sluice.sinks.stores import AppendStore
from sluice.streaming.jobs import _writer


def _fire(every: int, names: list[str], key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    count, opened = state.get if state.exists else (0, 0)
    seqs = np.sort(np.concatenate([b["seq"].to_numpy() for b in batches]))
    place = count + 1 + np.arange(len(seqs))
    firsts = np.append([opened] if count % every else [], seqs[(place - 1) % every == 0]).astype(np.int64)
    fires = place % every == 0
    count += len(seqs)
    state.update((count, int(firsts[-1]) if count % every else 0))
    last = seqs[fires]
    yield pd.DataFrame({**dict(zip(names, key, strict=True)), "n": place[fires], "first_seq": firsts[: len(last)], "last_seq": last}, columns=[*names, "n", "first_seq", "last_seq"])


def every_nth(rows: DataFrame, keys: Sequence[str], every: int) -> DataFrame:
    """A row each time a key has ``every`` more rows of a stream: its rows so far (``n``), and the first and last ``seq`` of the group."""
    kinds = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.select(*keys, "seq").groupBy(*keys).applyInPandasWithState(
        partial(_fire, every, list(keys)), f"{kinds}, n long, first_seq long, last_seq long", "n long, opened long", "append", GroupStateTimeout.NoTimeout
    )


def word_window_stream(
    source: DataFrame, root: str, checkpoint: str, size: int = 3, every: str | None = None, available_now: bool = False
) -> DataStreamWriter:
    """Append a row for each complete group of ``size`` occurrences of a word in a ``seq, payload`` line stream."""
    words = source.select("seq", F.explode(nonempty_tokens(F.col("payload"))).alias("word"))
    fired = every_nth(words, ["word"], size)
    groups = fired.select("word", (F.col("n") / size - 1).cast("long").alias("group_no"), F.lit(size).cast("long").alias("n"), "first_seq", "last_seq")
    return _writer(groups, checkpoint, every, available_now).foreachBatch(AppendStore(os.path.join(root, "word_windows")).write_batch)


def read_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """All complete groups so far."""
    return AppendStore(os.path.join(root, "word_windows")).read(spark).drop("batch_id")


def tick_trigger_stream(
    source: DataFrame, root: str, checkpoint: str, window_ms: int = 10_000, rows: int = 10, every: str | None = None, available_now: bool = False
) -> DataStreamWriter:
    """Fire each key's event-time window on every ``rows``-th line of a ``seq, payload`` tick stream."""
    ticks = parse_ticks(source).withColumn("window_start_ms", floor_ms(F.col("event_ms"), window_ms))
    fired = every_nth(ticks, ["key", "window_start_ms"], rows).select("key", "window_start_ms", F.col("last_seq").alias("fire_seq"), "n")
    return _writer(fired, checkpoint, every, available_now).foreachBatch(AppendStore(os.path.join(root, "tick_triggers")).write_batch)


def read_tick_triggers(spark: SparkSession, root: str) -> DataFrame:
    """All firings so far, with the window's rows up to each."""
    return AppendStore(os.path.join(root, "tick_triggers")).read(spark).drop("batch_id")
