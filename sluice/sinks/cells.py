"""Writing wide-column cells or hash fields through a client the caller supplies.

``client_factory`` is called once per partition on the executors and must
return an object with ``put(rows)`` (a list of dicts) and ``close()``.  Rows
are sent in batches of ``batch_size``; since cells are keyed, a retried task
rewrites the same cells.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def write_per_partition(df: DataFrame, client_factory: Callable[[], Any], batch_size: int = 100) -> None:
    """Send every row of ``df`` through one client per partition, in batches."""

    def send(rows) -> None:
        client = client_factory()
        try:
            buf = []
            for r in rows:
                buf.append(r.asDict())
                if len(buf) >= batch_size:
                    client.put(buf)
                    buf = []
            if buf:
                client.put(buf)
        finally:
            client.close()

    df.foreachPartition(send)
