"""sluice: stream and batch analytics for message feeds on Spark.

The package turns delimited and JSON messages into typed tables, computes
windowed and running aggregates, handles out-of-order events with exact
watermark rules, joins feeds by key and time window, runs set and ranking
queries, and keeps keyed stores current from micro-batches.

Layout:

* ``sluice.functions`` - column expressions (splitting, validation, time, JSON).
* ``sluice.sources``   - readers for landed tables, topics and text feeds.
* ``sluice.operators`` - DataFrame -> DataFrame building blocks.
* ``sluice.sinks``     - writers for append-only and keyed stores.
* ``sluice.streaming`` - Structured Streaming jobs built from the operators.
* ``sluice.plans``     - end-to-end queries over a folder of feed tables.
"""

__version__ = "0.1.0"
