"""shopstream: a PySpark warehouse for a streaming retail shop.

It turns a database change feed and raw app logs into typed change rows, a wide
review fact, a day-partitioned cart table, user labels, keyed dimension tables
and cleaned, routed log streams.  Every job is a function over DataFrames, so
the same code serves batch backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
