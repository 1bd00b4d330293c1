"""pipeworks: warehouse, telemetry, replication, quality, search, churn and anomaly
pipelines expressed as Spark DataFrame jobs.

Layout:
  sources/    declared-schema table readers and file sinks
  functions/  column expressions shared by operators (text, hashing, statistics)
  operators/  DataFrame -> DataFrame building blocks, one module per domain
  streaming/  micro-batch drivers (foreachBatch) that reuse the operators
  plans/      whole jobs and named queries taking (spark, table_dir)
"""

__all__ = ["session"]
