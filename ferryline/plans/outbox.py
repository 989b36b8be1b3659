"""Publishing reports: outbox rows, the shared events table and whole-row messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.operators import publish
from ferryline.sources import sinks, tables
from ferryline.sources.routes import load_routes
from ferryline.sources.workspace import new_run_folder, written


def publish_outbox(spark: SparkSession, root: str) -> DataFrame:
    """One keyed JSON message record per outbox row, on its target topic."""
    return publish.publish_outbox(tables.outbox(spark, root))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """One keyed JSON message record per row of the events table."""
    return publish.publish_events(tables.read_table(spark, root, "events"))


def publish_table_rows(spark: SparkSession, root: str, table: str = "documents", key: str = "doc_id") -> DataFrame:
    """One whole-row JSON message per row of any table, keyed by one column."""
    return publish.publish_table_rows(tables.read_table(spark, root, table), key)


def publish_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publishes every order line under an event id of its own, though no column identifies one;
    returns the records in the topic."""
    topic = new_run_folder(spark, "publish_order_lines") + "/topic"
    lines = publish.publish_stored_rows(tables.read_table(spark, root, "lineitem"), keep=("l_orderkey", "l_linenumber"))
    sinks.append(lines, topic)
    return spark.read.schema(lines.schema).parquet(topic)


def outbox_time_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish the outbox rows that pass the check of their times. Returned are the others, as
    written to a quarantine table with the reason."""
    run, rows = new_run_folder(spark, "outbox_time_check"), tables.outbox(spark, root)
    jobs.publish_checked_outbox(rows, f"{run}/topic", f"{run}/quarantine")
    columns = ["outbox_id", "id_time", "created_at", "reason"]
    return written(spark, f"{run}/quarantine", publish.check_outbox_times(rows).select(*columns).schema)


def outbox_unrouted(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows addressed to a topic with no active route."""
    return publish.unrouted_outbox(tables.outbox(spark, root), tables.topic_routes(spark, root))


def stamp_by_route_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Outbox rows stamped with the time pattern of their topic's route."""
    return publish.stamp_by_route_pattern(tables.outbox(spark, root), load_routes(tables.topic_routes(spark, root)))


def producer_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions of each producer, split by five-minute silences."""
    return publish.producer_sessions(tables.outbox(spark, root))


def outbox_republish_missing(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the outbox rows that never reached the topic; returns the new records."""
    topic = new_run_folder(spark, "outbox_republish_missing") + "/topic"
    jobs.republish_missing(tables.outbox(spark, root), tables.read_table(spark, root, "record_headers"),
                           tables.topic_routes(spark, root), topic)
    return spark.read.parquet(topic).select(
        F.col("headers")[0]["value"].cast("string").cast("bigint").alias("outbox_id"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "topic")


# Reference SQL (DuckDB, session time zone UTC) stating what each report returns.

_STAMPED_OUTBOX = """
  SELECT outbox_id, created_at, topic, md5(CAST(outbox_id AS VARCHAR)) AS h FROM outbox"""

PUBLISH_OUTBOX_SQL = f"""
WITH s AS ({_STAMPED_OUTBOX}),
     m AS (SELECT outbox_id, topic, h,
                  'FastMessage_' || (epoch_us(created_at) // 1000) AS name,
                  h[1:8] || '-' || h[9:12] || '-4' || h[14:16] || '-8' || h[18:20] || '-' || h[21:32] AS eventId,
                  strftime(created_at, '%Y-%m-%d %H:%M:%S') || '.' || minute(created_at) || second(created_at)
                    AS ingestionTs
           FROM s)
SELECT outbox_id,
       CAST(CAST('0x' || h[1:8] AS BIGINT) % 2147483648 AS VARCHAR) AS key,
       CASE WHEN name IS NULL THEN CAST(json_object('eventId', eventId) AS VARCHAR)
            ELSE CAST(json_object('name', name, 'eventId', eventId, 'ingestionTs', ingestionTs) AS VARCHAR) END
         AS value,
       coalesce(topic, 'quick-messages') AS topic
FROM m
"""

PUBLISH_EVENTS_SQL = """
WITH s AS (SELECT event_id, ts, md5(CAST(event_id AS VARCHAR)) AS h FROM events),
     m AS (SELECT event_id, h, 'FastMessage_' || (epoch_us(ts) // 1000) AS name,
                  h[1:8] || '-' || h[9:12] || '-4' || h[14:16] || '-8' || h[18:20] || '-' || h[21:32] AS eventId,
                  strftime(ts, '%Y-%m-%d %H:%M:%S') || '.' || minute(ts) || second(ts) AS ingestionTs
           FROM s)
SELECT event_id,
       CAST(CAST('0x' || h[1:8] AS BIGINT) % 2147483648 AS VARCHAR) AS key,
       CASE WHEN name IS NULL THEN CAST(json_object('eventId', eventId) AS VARCHAR)
            ELSE CAST(json_object('name', name, 'eventId', eventId, 'ingestionTs', ingestionTs) AS VARCHAR) END
         AS value
FROM m
"""

OUTBOX_TIME_CHECK_SQL = """
SELECT * FROM (
  SELECT outbox_id, id_time, created_at,
         CASE WHEN created_at IS NULL THEN 'null_time'
              WHEN created_at < TIMESTAMPTZ '2020-01-01 00:00:00+00' THEN 'before_epoch'
              WHEN created_at > id_time + INTERVAL 1 DAY THEN 'future'
              WHEN created_at < id_time - INTERVAL 1 DAY THEN 'stale' END AS reason
  FROM (SELECT outbox_id, created_at,
               CAST(epoch_ms((outbox_id >> 22) + 1577836800000) AS TIMESTAMPTZ) AS id_time FROM outbox))
WHERE reason IS NOT NULL
"""

OUTBOX_UNROUTED_SQL = """
WITH r AS (SELECT topic, bool_or(active) AS any_active FROM topic_routes GROUP BY topic)
SELECT outbox_id, coalesce(o.topic, 'quick-messages') AS route_topic, r.topic IS NOT NULL AS known
FROM outbox o LEFT JOIN r ON r.topic = coalesce(o.topic, 'quick-messages')
WHERE NOT coalesce(r.any_active, false)
"""

PRODUCER_SESSIONS_SQL = """
WITH o AS (SELECT producer, created_at, outbox_id FROM outbox WHERE created_at IS NOT NULL),
     l AS (SELECT *, lag(created_at) OVER (PARTITION BY producer ORDER BY created_at, outbox_id) AS p FROM o),
     s AS (SELECT *, sum(CASE WHEN p IS NULL OR epoch_us(created_at) - epoch_us(p) > 300000000 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY producer ORDER BY created_at, outbox_id ROWS UNBOUNDED PRECEDING) AS sid
           FROM l)
SELECT producer, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS rows
FROM s GROUP BY producer, sid
"""

OUTBOX_REPUBLISH_MISSING_SQL = f"""
SELECT * FROM ({PUBLISH_OUTBOX_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM record_headers h WHERE h.outbox_id = p.outbox_id)
  AND outbox_id NOT IN (SELECT outbox_id FROM ({OUTBOX_TIME_CHECK_SQL}))
  AND outbox_id NOT IN (SELECT outbox_id FROM ({OUTBOX_UNROUTED_SQL}))
"""
