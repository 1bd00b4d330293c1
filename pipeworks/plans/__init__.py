"""Whole jobs and named queries: functions of (spark, table_dir, ...) returning DataFrames."""
