"""Readers for landed feed tables, message topics and text feeds."""

from sluice.sources.tables import read_table
from sluice.sources.feeds import inline_source, line_feed_source, text_batch_scan, text_stream_scan

__all__ = [
    "inline_source",
    "line_feed_source",
    "read_table",
    "text_batch_scan",
    "text_stream_scan",
]
