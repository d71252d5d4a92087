"""Market tick analytics on Spark.

Ticks arrive as framed Avro messages on a topic, land in an append-only raw
table, are staged (validated, rounded, keyed) and rolled up into hourly
open/high/low/close bars and a daily data-quality report.  Every step is a
DataFrame-to-DataFrame function so that Catalyst plans the whole chain.

Sub-packages:

* ``functions`` - column expressions (rounding, keys, epoch conversions, labels)
* ``sources``   - table schemas and readers, the message codec, topic and file sinks
* ``operators`` - batch transformations (staging, bars, quality, audits, ...)
* ``plans``     - multi-step jobs that write tables (refreshes, backfills, merges)
* ``streaming`` - Structured Streaming jobs (ingestion, staged and bar streams)
* ``jobs``      - ready-to-run jobs taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
