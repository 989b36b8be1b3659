"""Reports over the log topic (``topic_log``) and the consumer commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators import consumers, logstats
from ferryline.sources import tables


def partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Volume, bytes, null keys, tombstones and offset and time range per partition."""
    return logstats.partition_stats(tables.topic_log(spark, root))


def hourly_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes and distinct keys per topic per UTC hour of record time."""
    return logstats.hourly_topic_volume(tables.topic_log(spark, root))


def approx_distinct_keys_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per topic and hour, with fixed memory per group."""
    return logstats.approx_distinct_keys_hourly(tables.topic_log(spark, root))


def approx_payload_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate payload size percentiles per topic and UTC day."""
    return logstats.approx_payload_size_quantiles(tables.topic_log(spark, root))


def approx_heavy_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys holding a large share (about 1%) of their topic's records."""
    return logstats.heavy_keys(tables.topic_log(spark, root))


def key_skew_top_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest keys per topic and their share of the topic."""
    return logstats.key_skew_top_keys(tables.topic_log(spark, root))


def oversize_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest payloads per topic."""
    return logstats.oversize_payloads(tables.topic_log(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing offset ranges inside each partition."""
    return logstats.offset_gaps(tables.topic_log(spark, root))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    """quick-messages records more than a minute behind their partition's newest."""
    return logstats.late_records(tables.topic_log(spark, root))


def producer_retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records a producer retry appended again after the original."""
    return logstats.producer_retry_duplicates(tables.topic_log(spark, root))


def tombstone_keys(spark: SparkSession, root: str) -> DataFrame:
    """Deletes per key and whether the key was written again afterwards."""
    return logstats.tombstone_keys(tables.topic_log(spark, root))


def compacted_topic_view(spark: SparkSession, root: str) -> DataFrame:
    """What a compacted topic keeps: the latest value per key, deletes removed."""
    return logstats.compacted_view(tables.topic_log(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per group and partition: latest commit, log end and the records not yet covered."""
    return consumers.consumer_lag(tables.committed_offsets(spark, root), tables.topic_log(spark, root))


def resume_from_commits(spark: SparkSession, root: str, group_id: str = "dw-loader") -> DataFrame:
    """The log records a consumer group still has to process after a stop."""
    return consumers.resume_positions(tables.committed_offsets(spark, root), tables.topic_log(spark, root), group_id)


def offset_resets(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a consumer group backwards."""
    return consumers.offset_resets(tables.committed_offsets(spark, root))


def commit_stalls(spark: SparkSession, root: str, threshold_hours: int = 3) -> DataFrame:
    """Periods longer than the threshold without a commit, per group and partition."""
    return consumers.commit_stalls(tables.committed_offsets(spark, root), threshold_hours * 3600)


def key_partition_placement(spark: SparkSession, root: str) -> DataFrame:
    """Records per key and partition, to find keys that lost their order."""
    return logstats.key_partition_placement(tables.topic_log(spark, root))


def producer_resends_daily(spark: SparkSession, root: str) -> DataFrame:
    """Records that each producer sent again per day, to find unstable connections."""
    return logstats.producer_resends_daily(tables.topic_log(spark, root), tables.read_table(spark, root, "record_headers"))


def consumer_catch_up_eta(spark: SparkSession, root: str) -> DataFrame:
    """When each consumer group will have worked off its lag, and which ones will not."""
    return consumers.catch_up_eta(tables.committed_offsets(spark, root), tables.topic_log(spark, root))


def consumer_delay_hourly(spark: SparkSession, root: str) -> DataFrame:
    """How long records waited per hour until each consumer group had processed them."""
    return consumers.delay_hourly(tables.committed_offsets(spark, root), tables.topic_log(spark, root))


# Reference SQL (DuckDB, session time zone UTC) stating what each report returns.

PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM topic_log GROUP BY topic, "partition"
"""

HOURLY_TOPIC_VOLUME_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, count(DISTINCT key) AS distinct_keys
FROM topic_log GROUP BY 1, 2
"""

KEY_SKEW_TOP_KEYS_SQL = """
WITH c AS (SELECT topic, key, count(*) AS records FROM topic_log WHERE key IS NOT NULL GROUP BY 1, 2),
     t AS (SELECT topic, count(*) AS n FROM topic_log GROUP BY 1),
     r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rk FROM c)
SELECT r.topic, CAST(rk AS INTEGER) AS rank, key, records, records / n AS share
FROM r JOIN t USING (topic) WHERE rk <= 10
"""

OVERSIZE_PAYLOADS_SQL = """
SELECT topic, CAST(rk AS INTEGER) AS rank, "partition", "offset", value_bytes FROM (
  SELECT topic, "partition", "offset", octet_length(value) AS value_bytes,
         row_number() OVER (PARTITION BY topic ORDER BY octet_length(value) DESC, "partition", "offset") AS rk
  FROM topic_log WHERE value IS NOT NULL) WHERE rk <= 20
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_log),
     l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS p FROM o)
SELECT topic, "partition", p + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - p - 1 AS missing
FROM l WHERE "offset" - p > 1
"""

LATE_RECORDS_SQL = """
WITH q AS (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM topic_log WHERE topic = 'quick-messages')
SELECT "partition", "offset", "timestamp", (epoch_us(seen) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM q WHERE epoch_us(seen) - epoch_us("timestamp") > 60000000
"""

PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", first_offset FROM (
  SELECT topic, "partition", "offset",
         min("offset") OVER (PARTITION BY topic, "partition", key, value, "timestamp") AS first_offset
  FROM topic_log) WHERE "offset" > first_offset
"""

COMPACTED_TOPIC_VIEW_SQL = """
SELECT topic, "partition", key, "offset", value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS r
  FROM topic_log WHERE key IS NOT NULL) WHERE r = 1 AND value IS NOT NULL
"""

TOMBSTONE_KEYS_SQL = """
WITH k AS (SELECT topic, key, count(DISTINCT "partition") AS np FROM topic_log WHERE key IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT t.topic, t.key, t.value IS NULL AS tomb,
                  CASE WHEN np = 1 THEN row_number() OVER (PARTITION BY t.topic, t.key ORDER BY "offset")
                       ELSE row_number() OVER (PARTITION BY t.topic, t.key ORDER BY "timestamp", "offset", "partition")
                  END AS pos
           FROM topic_log t JOIN k USING (topic, key))
SELECT topic, key, count(*) FILTER (WHERE tomb) AS tombstones,
       coalesce(max(pos) FILTER (WHERE NOT tomb) > min(pos) FILTER (WHERE tomb), false) AS revived
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (WHERE tomb) > 0
"""

_LATEST_COMMITS = """
  SELECT group_id, topic, "partition", committed_offset, commit_time,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY commit_time DESC, committed_offset DESC) AS r
  FROM committed_offsets"""

CONSUMER_LAG_SQL = f"""
WITH l AS ({_LATEST_COMMITS}),
     e AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset FROM topic_log GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition", committed_offset, commit_time, log_end_offset,
       log_end_offset - committed_offset AS lag
FROM l LEFT JOIN e USING (topic, "partition") WHERE r = 1
"""

RESUME_FROM_COMMITS_SQL = f"""
WITH l AS (SELECT * FROM ({_LATEST_COMMITS}) WHERE r = 1 AND group_id = 'dw-loader'),
     tp AS (SELECT DISTINCT topic FROM l)
SELECT t.topic, t."partition", t."offset"
FROM topic_log t JOIN tp USING (topic)
LEFT JOIN l ON l.topic = t.topic AND l."partition" = t."partition"
WHERE l.committed_offset IS NULL OR t."offset" >= l.committed_offset
"""

OFFSET_RESETS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_time, committed_offset FROM committed_offsets),
     l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                                 ORDER BY commit_time, committed_offset) AS p FROM d)
SELECT group_id, topic, "partition", commit_time, committed_offset, p AS previous_offset, p - committed_offset AS rewind
FROM l WHERE committed_offset < p
"""

COMMIT_STALLS_SQL = """
WITH d AS (SELECT DISTINCT group_id, topic, "partition", commit_time FROM committed_offsets),
     l AS (SELECT *, lag(commit_time) OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time) AS p FROM d)
SELECT group_id, topic, "partition", p AS stall_start, commit_time AS stall_end,
       (epoch_us(commit_time) - epoch_us(p)) // 1000000 AS stall_seconds
FROM l WHERE epoch_us(commit_time) - epoch_us(p) > 10800000000
"""

KEY_PARTITION_PLACEMENT_SQL = """
SELECT topic, key, "partition", count(*) AS records, count(*) OVER (PARTITION BY topic, key) AS key_partitions
FROM topic_log WHERE key IS NOT NULL GROUP BY topic, key, "partition"
"""

PRODUCER_RESENDS_DAILY_SQL = """
WITH h AS (SELECT topic, "partition", "offset", any_value(producer) AS producer, any_value(attempt) AS attempt,
                  any_value(outbox_id) AS outbox_id
           FROM record_headers GROUP BY ALL)
SELECT producer, CAST("timestamp" AS DATE) AS day, count(*) AS records,
       count(*) FILTER (attempt > 1) AS resent, count(DISTINCT outbox_id) AS outbox_rows
FROM topic_log LEFT JOIN h USING (topic, "partition", "offset")
WHERE topic = 'quick-messages' GROUP BY 1, 2
"""

CONSUMER_CATCH_UP_ETA_SQL = """
WITH c AS (SELECT *, epoch_us((SELECT max(commit_time) FROM committed_offsets)) - epoch_us(commit_time) AS ago
           FROM committed_offsets),
     latest AS (SELECT * FROM c QUALIFY row_number() OVER
                  (PARTITION BY group_id, topic, "partition" ORDER BY ago, committed_offset DESC) = 1),
     start AS (SELECT * FROM c QUALIFY row_number() OVER
                 (PARTITION BY group_id, topic, "partition"
                  ORDER BY ago < 10800000000, CASE WHEN ago < 10800000000 THEN -ago ELSE ago END,
                           committed_offset DESC) = 1),
     ends AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_log GROUP BY ALL),
     r AS (SELECT l.group_id, l.topic, l."partition", log_end - l.committed_offset AS lag,
                  CASE WHEN s.ago > 0 THEN (l.committed_offset - s.committed_offset) / (s.ago / 1e6) END AS commit_rate
           FROM latest l JOIN start s USING (group_id, topic, "partition") LEFT JOIN ends USING (topic, "partition"))
SELECT *, CASE WHEN lag <= 0 THEN 0.0 WHEN commit_rate > 0 THEN lag / commit_rate END AS eta_seconds FROM r
"""

CONSUMER_DELAY_HOURLY_SQL = """
WITH f AS (SELECT group_id, topic, "partition", committed_offset,
                  min(min(commit_time)) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_offset DESC) AS done
           FROM committed_offsets GROUP BY group_id, topic, "partition", committed_offset),
     r AS (SELECT group_id, l.topic, "partition", "offset", "timestamp"
           FROM topic_log l JOIN (SELECT DISTINCT group_id, topic FROM committed_offsets) g ON l.topic = g.topic),
     w AS (SELECT r.group_id, r.topic, date_trunc('hour', r."timestamp") AS hour, epoch_us(done) - epoch_us(r."timestamp") AS wait
           FROM r ASOF LEFT JOIN f ON r.group_id = f.group_id AND r.topic = f.topic AND r."partition" = f."partition"
                                      AND r."offset" < f.committed_offset),
     h AS (SELECT group_id, topic, hour, count(*) AS records, count(wait) AS processed,
                  list(wait ORDER BY wait) FILTER (WHERE wait IS NOT NULL) AS waits FROM w GROUP BY ALL)
SELECT group_id, topic, hour, records, processed, waits[(processed * 50 + 99) // 100] AS p50_us,
       waits[(processed * 99 + 99) // 100] AS p99_us, waits[processed] AS max_us FROM h
"""
