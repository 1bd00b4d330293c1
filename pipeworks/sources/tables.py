"""Declared schemas of the raw inputs and a reader that applies them.

Every input is read with its schema spelled out, so a drifted file fails at the scan
instead of silently changing a type. Timestamps are zone-less microseconds meaning UTC;
with the session zone pinned to UTC they read as ``TIMESTAMP``.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pipeworks.session import use_utc

SCHEMAS: dict[str, str] = {
    "products": "sku STRING, category STRING, brand STRING, unit_cost DECIMAL(12,2), "
    "unit_price DECIMAL(12,2)",
    "shop_customers": "customer_id BIGINT, extract_date DATE, email STRING, first_name STRING, "
    "last_name STRING, signup_date DATE, state STRING, segment STRING",
    "shop_orders": "order_id BIGINT, order_ts TIMESTAMP, customer_id BIGINT, channel STRING, "
    "payment_method STRING, status STRING, ship_state STRING",
    "order_lines": "order_line_id BIGINT, order_id BIGINT, sku STRING, quantity INT, "
    "unit_price DECIMAL(12,2), unit_cost DECIMAL(12,2), discount_rate DECIMAL(5,2)",
    "device_readings": "landing_file STRING, file_modified_at TIMESTAMP, line_no INT, "
    "event_id STRING, device_id STRING, event_time STRING, ingest_time STRING, "
    "temperature_c DOUBLE, vibration_rms DOUBLE, battery_pct INT, lat DOUBLE, lon DOUBLE",
    "change_log": "cdc_id BIGINT, table_name STRING, op STRING, pk STRING, payload_json STRING, "
    "emitted_at STRING",
    "daily_order_facts": "event_date DATE, order_id STRING, customer_id BIGINT, amount_usd DOUBLE, "
    "is_refund INT, loaded_at TIMESTAMP",
    "usage_daily": "event_date DATE, user_id BIGINT, plan STRING, country STRING, "
    "tenure_days INT, sessions INT, support_tickets INT, usage_minutes DOUBLE, mrr_usd DOUBLE, "
    "churn_30d INT",
    "card_payments": "txn_id STRING, txn_ts TIMESTAMP, merchant_id STRING, country STRING, "
    "payment_method STRING, device STRING, amount_usd DOUBLE, is_chargeback INT",
    "kb_docs": "filename STRING, modified_at TIMESTAMP, text STRING",
    "kb_docs_refresh": "filename STRING, modified_at TIMESTAMP, text STRING",
    "search_requests": "query_id BIGINT, asked_at TIMESTAMP, query_text STRING",
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``table_dir`` with its declared schema."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(table_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a curated Parquet table, optionally with a declared schema."""
    use_utc(spark)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


#: CSV that keeps every value: quotes are doubled, outer white space, line breaks and microseconds stay.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headered CSV files with the columns of ``schema``, matched by name.

    The files of one call share one header; a file with another one stops the read, and so
    does a missing column or a value that doesn't fit its type. Further columns are left
    out. An empty field is NULL, a quoted empty field is an empty text.
    """
    use_utc(spark)
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True)
    # No text can equal a value made up for this read, so none is taken for NULL.
    reader = reader.option("nullValue", uuid.uuid4().hex)
    declared = StructType.fromDDL(schema)
    found = reader.option("inferSchema", False).csv(path).columns
    if missing := [c for c in declared.names if c not in found]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    fields = [declared[c] if c in declared.names else StructField(c, StringType()) for c in found]
    reader = reader.option("enforceSchema", False).option("mode", "FAILFAST")
    return reader.schema(StructType(fields)).csv(path).select(*declared.names)


def read_jsonl(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read newline-delimited JSON files as one table with a declared schema."""
    use_utc(spark)
    return spark.read.option("mode", "FAILFAST").schema(schema).json(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:  # missing path or empty folder
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path`` with a known schema, or an empty one before the first write.

    Unlike ``table_exists`` this reads no file to find out.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int = 0, upper: int = 0, partitions: int = 1,
              properties: dict | None = None) -> DataFrame:
    """Read a relational table, split into ``partitions`` ranges of ``partition_column``."""
    props = dict(properties or {})
    if partition_column and partitions > 1:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
