"""Writers for text, console, several sinks at once, and checkpointed runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

BatchWriter = Callable[[DataFrame, int], None]


def text_sink(df: DataFrame, path: str, mode: str = "errorifexists", column: str | None = None) -> None:
    """Write one line per row: ``column``, or all columns joined by commas."""
    line = F.col(column) if column else F.concat_ws(",", *[F.col(c).cast("string") for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def console_sink(df: DataFrame, rows: int = 20) -> DataStreamWriter | None:
    """Print rows: a console stream for streaming input, ``show`` for a batch."""
    if df.isStreaming:
        return df.writeStream.format("console").option("truncate", "false").option("numRows", rows)
    df.show(rows, truncate=False)
    return None


def fan_out(writers: Sequence[BatchWriter]) -> BatchWriter:
    """One ``foreachBatch`` function feeding several sinks from a batch computed once.

    The batch is persisted while the sinks write, so parsing is not repeated;
    there is no atomicity across sinks, but each sink is idempotent per batch id.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for w in writers:
                w(batch, batch_id)
        finally:
            batch.unpersist()

    return write


def checkpointed_run(df: DataFrame, sink: BatchWriter, checkpoint: str, every: str = "1 second") -> DataStreamWriter:
    """A micro-batch run that checkpoints source offsets and state every ``every``."""
    return (
        df.writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .foreachBatch(sink)
    )
