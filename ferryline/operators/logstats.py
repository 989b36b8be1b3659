"""Health reports over a log topic: volume, keys, payload sizes, offsets and order.

Aggregates use Spark's partial (map-side) aggregation, so a hot key or partition is
reduced in every task before anything is shuffled. Ordered questions (gaps, late
records) use the bucketed scans of ``operators.sequence`` with offset ranges as
buckets, so one log partition never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions import times
from ferryline.operators.ranking import top_k
from ferryline.operators.sequence import with_previous, with_running_max

# Offsets per scan bucket: bounds the rows any one task sorts for one log partition.
OFFSET_BUCKET = 1 << 16


def _value_bytes():
    return F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")


def partition_stats(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.sum(_value_bytes()).alias("value_bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time"))


def hourly_topic_volume(log: DataFrame) -> DataFrame:
    return (log.groupBy("topic", times.utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(_value_bytes()).alias("value_bytes"),
                 F.countDistinct("key").alias("distinct_keys")))


def approx_distinct_keys_hourly(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per topic and hour; fixed-size state per
    group whatever the number of keys."""
    return (log.groupBy("topic", times.utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.approx_count_distinct("key", rsd).alias("approx_keys")))


def approx_payload_size_quantiles(log: DataFrame, accuracy: int = 1_000) -> DataFrame:
    size = F.octet_length("value").cast("bigint")
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], accuracy)
    return (log.where(F.col("value").isNotNull())
            .groupBy("topic", times.utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"), F.max(size).alias("max_bytes"))
            .select("topic", "day", "records", F.col("_q")[0].alias("p50_bytes"),
                    F.col("_q")[1].alias("p90_bytes"), F.col("_q")[2].alias("p99_bytes"), "max_bytes"))


def _topic_totals(log: DataFrame) -> DataFrame:
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))


def key_counts(log: DataFrame) -> DataFrame:
    """Records per (topic, key) for non-null keys, combined map-side."""
    return log.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def heavy_keys(log: DataFrame, threshold: float = 0.0075) -> DataFrame:
    """Keys holding at least ``threshold`` of their topic's records (null keys count in
    the total). Counts are exact; the per-key state lives in spillable aggregation."""
    counts = key_counts(log).join(_topic_totals(log), on="topic")
    return (counts.where(F.col("records") >= F.col("_n") * F.lit(threshold))
            .select("topic", "key", F.col("records").alias("approx_records")))


def key_skew_top_keys(log: DataFrame, k: int = 10) -> DataFrame:
    counts = key_counts(log)
    top = top_k(counts, ["topic"], [F.col("records").desc(), F.col("key").asc()], k)
    return (top.join(_topic_totals(log), on="topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), "key", "records",
                    (F.col("records") / F.col("_n")).alias("share")))


def oversize_payloads(log: DataFrame, k: int = 20) -> DataFrame:
    rows = log.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", F.octet_length("value").cast("bigint").alias("value_bytes"))
    top = top_k(rows, ["topic"], [F.col("value_bytes").desc(), F.col("partition").asc(), F.col("offset").asc()], k)
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "partition", "offset", "value_bytes")


def offset_gaps(log: DataFrame) -> DataFrame:
    """Missing offset ranges inside each log partition."""
    offsets = log.select("topic", "partition", "offset").distinct()
    bucket = times.floor_div(F.col("offset"), OFFSET_BUCKET)
    prev = with_previous(offsets, ["topic", "partition"], ["offset"], bucket, ["offset"])
    gaps = prev.where(F.col("prev_exists") & (F.col("offset") - F.col("prev_offset") > 1))
    return gaps.select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                       (F.col("offset") - 1).alias("gap_end"),
                       (F.col("offset") - F.col("prev_offset") - 1).alias("missing"))


def late_records(log: DataFrame, topic: str = "quick-messages", max_lag_seconds: int = 60) -> DataFrame:
    """Records more than ``max_lag_seconds`` older than the newest record that came
    before them (by offset) in the same partition."""
    rows = log.where(F.col("topic") == F.lit(topic)).select(
        "topic", "partition", "offset", "timestamp", F.unix_micros("timestamp").alias("_us"))
    bucket = times.floor_div(F.col("offset"), OFFSET_BUCKET)
    seen = with_running_max(rows, ["topic", "partition"], ["offset"], bucket, "_us", "_seen")
    late = seen.where(F.col("_seen") - F.col("_us") > F.lit(max_lag_seconds * times.MICROS_PER_SECOND))
    return late.select("partition", "offset", "timestamp",
                       times.floor_div(F.col("_seen") - F.col("_us"), times.MICROS_PER_MILLI).alias("lateness_ms"))


def producer_retry_duplicates(log: DataFrame) -> DataFrame:
    """Records that repeat an earlier record of the same partition with equal key, value
    and timestamp (nulls equal). Partitioning by the whole record keeps each group to
    its few retry copies, so a hot key is spread over all its distinct values; digests stand
    for keys and values, so that long payloads aren't shuffled."""
    w = Window.partitionBy("topic", "partition", "timestamp", "_key", "_value")
    d = log.select("topic", "partition", "offset", "timestamp", F.unhex(F.sha2("key", 256)).alias("_key"),
                   F.unhex(F.sha2("value", 256)).alias("_value"))
    return (d.withColumn("first_offset", F.min("offset").over(w)).where(F.col("offset") > F.col("first_offset"))
            .select("topic", "partition", "offset", "first_offset"))


def tombstone_keys(log: DataFrame) -> DataFrame:
    """Deletes per (topic, key) and whether the key was written again after a delete.

    "Written again" means some value comes after some tombstone: the latest value is
    later than the earliest tombstone. A key confined to one partition is ordered by
    offset, one spread over partitions by timestamp then offset. Pure aggregation.
    """
    rows = log.where(F.col("key").isNotNull())
    tomb = F.col("value").isNull()
    by_time = F.struct("timestamp", "offset", "partition")
    g = rows.groupBy("topic", "key").agg(
        F.count(F.when(tomb, 1)).alias("tombstones"),
        F.min("partition").alias("_p0"), F.max("partition").alias("_p1"),
        F.min(F.when(tomb, F.col("offset"))).alias("_t_off"),
        F.max(F.when(~tomb, F.col("offset"))).alias("_v_off"),
        F.min(F.when(tomb, by_time)).alias("_t_time"),
        F.max(F.when(~tomb, by_time)).alias("_v_time"))
    revived = F.when(F.col("_p0") == F.col("_p1"), F.col("_v_off") > F.col("_t_off")) \
        .otherwise(F.col("_v_time") > F.col("_t_time"))
    return (g.where(F.col("tombstones") > 0)
            .select("topic", "key", "tombstones", F.coalesce(revived, F.lit(False)).alias("revived")))


def compacted_view(log: DataFrame) -> DataFrame:
    """What log compaction keeps: the latest record per (topic, partition, key) by
    offset, without the keys whose latest record is a tombstone."""
    latest = (log.where(F.col("key").isNotNull())
              .groupBy("topic", "partition", "key")
              .agg(F.max(F.struct("offset", "value", "timestamp")).alias("_l")))
    return (latest.where(F.col("_l.value").isNotNull())
            .select("topic", "partition", "key", "_l.offset", "_l.value", "_l.timestamp"))


def key_partition_placement(log: DataFrame) -> DataFrame:
    """Records per key and partition, and in how many partitions each key occurs. A key in more
    than one has lost its order. Null keys have no fixed place and are left out."""
    placed = (log.where(F.col("key").isNotNull())
              .groupBy("topic", "key", "partition").agg(F.count(F.lit(1)).alias("records")))
    return placed.withColumn("key_partitions", F.count(F.lit(1)).over(Window.partitionBy("topic", "key")))


def producer_resends_daily(log: DataFrame, headers: DataFrame, topic: str = "quick-messages") -> DataFrame:
    """Records, repeated attempts and outbox rows per producer and UTC day. Records without
    headers count under a null producer."""
    place = ["topic", "partition", "offset"]
    known = (headers.dropDuplicates(place)
             .select("topic", F.col("partition").cast("int").alias("partition"), "offset", "producer", "attempt", "outbox_id"))
    rows = log.where(F.col("topic") == F.lit(topic)).select(*place, times.utc_date(F.col("timestamp")).alias("day"))
    return (rows.join(known, place, "left").groupBy("producer", "day")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("attempt") > 1, 1)).alias("resent"),
                 F.count_distinct("outbox_id").alias("outbox_rows")))
