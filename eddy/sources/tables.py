"""Declared schemas of the workload's tables and their batch and stream readers.

Schemas are fixed, never inferred: a table is read with its ``StructType`` so
a file with a drifted column fails instead of silently changing types.  Each
table is one Parquet dataset ``<root>/<name>.parquet``; readers only select,
so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "behavior_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]),
    "topic_messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "staff": T.StructType([
        T.StructField("staff_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("dept_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
    ]),
    "departments": T.StructType([
        T.StructField("dept_id", T.StringType()),
        T.StructField("dept_name", T.StringType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]),
    "rack_telemetry": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("rack_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("power", T.DoubleType()),
        T.StructField("ts_ms", T.LongType()),
    ]),
    "login_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_log": T.StructType([
        T.StructField("log_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("amount", T.DecimalType(32, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "receipt_log": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "rate_history": T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("conversion_rate", T.DecimalType(32, 2)),
        T.StructField("update_time", T.TimestampType()),
    ]),
    "alert_rules": T.StructType([
        T.StructField("rule_id", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("threshold", T.LongType()),
        T.StructField("effective_ts", T.TimestampType()),
    ]),
}

# Tables holding exact redeliveries: rows equal in this column are copies.
COPY_KEYS: dict[str, str] = {
    "behavior_log": "seq",
    "sensor_readings": "reading_id",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream read of table ``name``: each new Parquet file is new input."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name))
