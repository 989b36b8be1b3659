"""Batch readers for the Parquet tables of a data folder, with their declared schemas.

A data folder holds one ``<name>.parquet`` per table. Readers pass the declared schema
so nothing is inferred, and leave column pruning and filter pushdown to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Log records as a consumer reads them from a topic.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# A subscription message as received.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("recordData", T.BinaryType(), True),
    T.StructField("messageId", T.StringType(), True),
    T.StructField("publishTime", T.StringType(), True),
])

# A warehouse row, in the column order of the target table.
WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("recordName", T.StringType(), True),
    T.StructField("recordEvent", T.StringType(), True),
    T.StructField("recordTs", T.StringType(), True),
    T.StructField("loadTs", T.StringType(), True),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("outbox_id", T.LongType(), True),
    T.StructField("producer", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("topic", T.StringType(), True),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("committed_offset", T.LongType(), True),
    T.StructField("commit_time", T.TimestampType(), True),
    T.StructField("metadata", T.StringType(), True),
])

ROUTE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("subscription", T.StringType(), True),
    T.StructField("target_table", T.StringType(), True),
    T.StructField("message_schema", T.StringType(), True),
    T.StructField("time_pattern", T.StringType(), True),
    T.StructField("batch_seconds", T.IntegerType(), True),
    T.StructField("active", T.BooleanType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "topic_log": TOPIC_RECORD_SCHEMA,
    "envelopes": ENVELOPE_SCHEMA,
    "warehouse_rows": WAREHOUSE_SCHEMA,
    "outbox": OUTBOX_SCHEMA,
    "committed_offsets": COMMIT_SCHEMA,
    "topic_routes": ROUTE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with the declared schema when there is one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def topic_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_log")


def envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "envelopes")


def warehouse_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "warehouse_rows")


def outbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outbox")


def committed_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "committed_offsets")


def topic_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_routes")
