"""End-to-end queries over a folder of landed feed tables.

Each query is a function ``(spark, base_dir) -> DataFrame``; the tables are
read from ``base_dir`` and the result is returned lazily.
"""
