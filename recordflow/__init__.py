"""recordflow: keyed user-profile tables built with Spark.

The package turns nested JSON records from an HTTP API and from a message
topic into clean, keyed tables.  It flattens and validates records, sends
each micro-batch to several sinks safely under replay, enforces unique keys,
upserts, generated ids and foreign keys with set-based Spark plans, splits
identifying columns from the rest in repeatable incremental loads, and
builds raw, cleaned and aggregated layers with one view over batch and
streaming results.

Layout:

* ``functions``  column expressions (JSON parsing, timestamps, text rules)
* ``sources``    table, topic, API and JDBC readers
* ``operators``  table rules and order-dependent operators
* ``sinks``      replay-safe Parquet writers and the atomic split commit
* ``streaming``  Structured Streaming jobs built on the operators
* ``plans``      the named jobs, each a function of ``(spark, root)``
"""

from recordflow.specs import PROFILE_FIELDS

__all__ = ["PROFILE_FIELDS"]
