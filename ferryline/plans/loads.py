"""Batch loads run end to end into fresh folders under the shared root; each returns
the table it wrote, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline import jobs
from ferryline.functions import times
from ferryline.operators import ingest as ingest_ops
from ferryline.operators import publish as publish_ops
from ferryline.operators import relay as relay_ops
from ferryline.sources import sinks, tables
from ferryline.sources.workspace import new_run_folder, path_exists

# Load time used by the reproducible loads below.
LOAD_TIME = "2026-03-16T00:07:09Z"
EVENTS_LOAD_TIME = "2024-02-01T00:07:09Z"


def read_warehouse(spark: SparkSession, path: str, extra: list[T.StructField] | None = None) -> DataFrame:
    """The rows of a warehouse folder; none if nothing was ever loaded."""
    schema = T.StructType(list(tables.WAREHOUSE_SCHEMA.fields) + list(extra or []))
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Decode every subscription message and append it to a warehouse table."""
    table = new_run_folder(spark, "ingest_subscription") + "/warehouse"
    jobs.ingest(tables.envelopes(spark, root), table, load_time=LOAD_TIME)
    return read_warehouse(spark, table)


def events_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish each events row, relay it, decode it and load it, in one write action;
    ``event_id`` rides along for checking."""
    records = publish_ops.publish_events(tables.read_table(spark, root, "events"))
    envelopes = records.select("event_id", F.encode(F.col("value"), "UTF-8").alias("recordData"),
                               F.col("event_id").cast("string").alias("messageId"))
    rows = ingest_ops.ingest_envelopes(envelopes, ingest_ops.load_time(EVENTS_LOAD_TIME), keep=("event_id",))
    table = new_run_folder(spark, "events_to_warehouse") + "/warehouse"
    sinks.append(rows, table)
    return read_warehouse(spark, table, [T.StructField("event_id", T.LongType())]) \
        .select("event_id", "recordName", "recordEvent", "recordTs", "loadTs")


def publish_then_ingest(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Round trip of the outbox: publish to a topic folder, relay to a subscription
    folder, ingest into a warehouse table."""
    run = new_run_folder(spark, "publish_then_ingest")
    records = publish_ops.publish_outbox(tables.outbox(spark, root))
    # The folder stands in for the broker, which would assign partition, offset and time.
    topic = records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    sinks.append(topic, f"{run}/topic")
    topic_read = spark.read.schema(tables.TOPIC_RECORD_SCHEMA).parquet(f"{run}/topic")
    sinks.append(relay_ops.relay_envelopes(topic_read, topic=None), f"{run}/subscription")
    jobs.ingest(spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(f"{run}/subscription"), f"{run}/warehouse",
                load_time=LOAD_TIME)
    return read_warehouse(spark, f"{run}/warehouse")


def idempotent_load(spark: SparkSession, root: str) -> DataFrame:
    """Load keyed by messageId, then load again a subset; nothing is doubled."""
    table = new_run_folder(spark, "idempotent_load") + "/messages"
    env = tables.envelopes(spark, root)
    decoded = ingest_ops.decode_payloads(env, keep=("messageId",)).select(
        "messageId", F.col("name").alias("recordName"), F.col("eventId").alias("recordEvent"),
        F.col("ingestionTs").alias("recordTs"))
    jobs.merge_new_keys(spark, decoded, table, "messageId")
    rerun = decoded.where(F.substring(F.col("messageId"), -1, 1).isin("0", "2", "4", "6", "8"))
    jobs.merge_new_keys(spark, rerun, table, "messageId")
    return spark.read.schema(decoded.schema).parquet(table)


def curated_messages(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per published event: wrapped payloads recovered, repeats merged, messages
    without a valid event id in quarantine. The envelopes arrive in two loads, of which the second
    is merged into the table of the first by event."""
    run, first = new_run_folder(spark, "curated_messages"), F.pmod(F.xxhash64("messageId"), F.lit(2)) == 0
    events = None
    for part in (first, ~first):
        events = jobs.curate_events(spark, tables.envelopes(spark, root).where(part), run, events)
    return events


def warehouse_append_halves(spark: SparkSession, root: str, split: str = "2026-03-09T00:00:00Z") -> DataFrame:
    """Ingest in two disjoint runs, each with its own load time, into one table."""
    table = new_run_folder(spark, "warehouse_append_halves") + "/warehouse"
    env = tables.envelopes(spark, root)
    t = times.parse_rfc3339(F.col("publishTime"))
    cut = times.parse_rfc3339(F.lit(split))
    jobs.ingest(env.where(t < cut), table, load_time=LOAD_TIME)
    jobs.ingest(env.where(~(t < cut) | t.isNull()), table, load_time="2026-03-16T01:07:09Z")
    return read_warehouse(spark, table)


def ingest_partitioned_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Ingest into a table partitioned by the UTC date of each message's event time."""
    table = new_run_folder(spark, "ingest_partitioned_by_date") + "/warehouse"
    env = tables.envelopes(spark, root)
    jobs.ingest(env, table, load_time=LOAD_TIME, partition_by=["event_date"],
                extra={"event_date": ingest_ops.event_date(F.col("recordName"))})
    return read_warehouse(spark, table, [T.StructField("event_date", T.DateType())])


# Reference SQL (DuckDB, session time zone UTC): the warehouse rows events_to_warehouse
# returns, with the event's ts read as a UTC wall time.
EVENTS_TO_WAREHOUSE_SQL = """
WITH s AS (SELECT event_id, ts, md5(CAST(event_id AS VARCHAR)) AS h FROM events)
SELECT event_id,
       'FastMessage_' || (epoch_us(ts) // 1000) AS recordName,
       h[1:8] || '-' || h[9:12] || '-4' || h[14:16] || '-8' || h[18:20] || '-' || h[21:32] AS recordEvent,
       strftime(ts, '%Y-%m-%d %H:%M:%S') || '.' || minute(ts) || second(ts) AS recordTs,
       '2024-02-01 00:07:09.79' AS loadTs
FROM s
"""
