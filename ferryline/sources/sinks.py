"""Writers for topics, subscriptions and warehouse tables.

Offline, a topic or a subscription is a folder of Parquet files with the record
schema, and a warehouse table is a Parquet folder. The same calls take ``fmt="kafka"``
or a warehouse connector with its options. Every writer is one Spark write action; a
failed write raises and fails the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("ferryline")


def by_position(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Rename a frame's columns to a target table's columns by position, as an INSERT
    without a column list does."""
    if len(df.columns) != len(columns):
        raise ValueError(f"{len(df.columns)} columns do not fit a table of {len(columns)}")
    return df.toDF(*columns)


def append(df: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
           partition_by: list[str] | None = None) -> int:
    """Append rows in one write action and return how many were written."""
    obs = Observation("append")
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
    if options:
        w = w.options(**options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt in ("kafka", "bigquery", "jdbc"):
        w.save()
    else:
        w.save(path)
    rows = int(obs.get["rows"])
    log.info("appended %d rows to %s", rows, path)
    return rows


def insert_into(df: DataFrame, table: str) -> int:
    """Append rows to an existing catalog table by column position, whatever its columns are
    called, and return how many were written."""
    obs = Observation("insert_into")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table)
    rows = int(obs.get["rows"])
    log.info("appended %d rows to table %s", rows, table)
    return rows


def append_by_position(df: DataFrame, path: str, columns: list[str] | tuple[str, ...], **kw) -> int:
    return append(by_position(df, columns), path, **kw)


def kafka_options(bootstrap_servers: str, topic: str | None = None, max_block_ms: int = 2000) -> dict[str, str]:
    """Options for Spark's Kafka sink. Without ``topic`` each row names its own."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.max.block.ms": str(max_block_ms)}
    if topic:
        opts["topic"] = topic
    return opts


def topic_record_frame(records: DataFrame) -> DataFrame:
    """Topic records in the shape Spark's Kafka sink takes: key and value as bytes plus
    the target topic and the record headers, where there are any."""
    cols = [F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")]
    if "topic" in records.columns:
        cols.append(F.col("topic"))
    if "headers" in records.columns:
        cols.append(F.col("headers"))
    return records.select(*cols)


def write_topic(records: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> int:
    """Publish topic records; with the Kafka format, to the brokers in ``options``."""
    return append(topic_record_frame(records), path, fmt=fmt, options=options)


def write_batch(df: DataFrame, table: str, batch_id: int) -> int:
    """Write one micro-batch to its own ``batch_id=<id>`` folder of a table, replacing
    what an earlier attempt of the same batch left there. A replayed batch therefore
    never doubles rows, and readers of ``table`` see ``batch_id`` as a column."""
    obs = Observation(f"batch_{batch_id}")
    (df.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={int(batch_id)}"))
    rows = int(obs.get["rows"])
    log.info("batch %d: wrote %d rows to %s", batch_id, rows, table)
    return rows
