"""Writers for message topics, append-only tables and keyed stores.

Each sink is a DataFrame transform that shapes rows (pure, testable) plus a
thin writer.  Keyed writers are idempotent: replaying a micro-batch rewrites
the same keys with the same values.
"""
