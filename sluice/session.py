"""Session helpers shared by the plans and streaming jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Read and render wall-clock text as UTC.

    Feed times carry no zone and are defined as UTC, so parsing and
    formatting must not depend on the JVM's default zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    The folder comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Only a local-mode session without that setting
    falls back to a new folder under the system temp directory, since there
    every task shares one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        base = tempfile.mkdtemp(prefix="sluice-")
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def numbered(df: DataFrame, column: str) -> DataFrame:
    """Compute ``df`` once, with a different number for each row in ``column``."""
    rows = df.withColumn(column, F.monotonically_increasing_id())
    fixed = materialize(rows)
    return rows.localCheckpoint() if fixed is rows else fixed


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, when the plan reads it several times.

    The rows are written with ``checkpoint()`` to the session's checkpoint
    folder (``spark.checkpoint.dir``), which on a cluster is shared storage, so
    losing an executor afterwards does not recompute the upstream stages.
    Without a checkpoint folder the frame is returned unchanged.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not ckpt:
            return df
        sc.setCheckpointDir(ckpt)
    return df.checkpoint(eager=True)
