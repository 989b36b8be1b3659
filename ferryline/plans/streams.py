"""Streaming jobs run to completion over a data folder, each in a fresh folder under
the shared root, returning the table they wrote read back as a batch.

Jobs whose point is a stop and a new start (restart, crash, late arrivals) get their input
in two arrivals, each written with the parallelism of its scan. The others stream the table
where it lies, in micro-batches of a bounded size.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions import times
from ferryline.functions.payloads import declared_schema
from ferryline.operators import ingest as ingest_ops
from ferryline.operators import profiles as profile_ops
from ferryline.sources import tables
from ferryline.sources.routes import active_routes
from ferryline.sources.workspace import new_run_folder
from ferryline.streaming import ingest as stream_ingest
from ferryline.streaming import jobs as stream_jobs
from ferryline.streaming.runtime import BATCH_BYTES, StreamFailed, await_done, read_stream

LOAD_TIME = "2026-03-16T00:07:09Z"
RECORD_COLUMNS = ["recordName", "recordEvent", "recordTs"]


def arrive(rows: DataFrame, folder: str) -> None:
    """Add rows to an archive folder, in as many files as their scan has tasks."""
    rows.write.mode("append").parquet(folder)


def in_two_arrivals(table: DataFrame, first: Column, folder: str, job: Callable[[DataFrame], None]) -> None:
    """Let the rows that meet ``first`` arrive in a folder, run a job over its stream, then do the
    same with the rest: the second run continues from the first one's checkpoint."""
    first = F.coalesce(first, F.lit(False))
    for part in (first, ~first):
        arrive(table.where(part), folder)
        job(read_stream(table.sparkSession, folder, table.schema))


def _half(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(2)) == 0


def _table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType,
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of the data folder as a stream, be it one file or a folder of many. Spark takes
    a single file as a stream only by a pattern, hence the braces."""
    return read_stream(spark, tables.table_path(root, f"{{{name}}}"), schema, batch_bytes=batch_bytes)


def _envelope_stream(spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return _table_stream(spark, root, "envelopes", tables.ENVELOPE_SCHEMA, batch_bytes)


def _topic_stream(spark: SparkSession, root: str) -> DataFrame:
    return _table_stream(spark, root, "topic_log", tables.TOPIC_RECORD_SCHEMA)


def _warehouse(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.WAREHOUSE_SCHEMA).parquet(path)


def ingest_subscription_stream(spark: SparkSession, root: str) -> DataFrame:
    """The ingest job as a checkpointed stream over the whole subscription."""
    run = new_run_folder(spark, "ingest_subscription_stream")
    stream_ingest.ingest_to_files(_envelope_stream(spark, root), f"{run}/warehouse", f"{run}/checkpoint")
    return _warehouse(spark, f"{run}/warehouse")


def backfill_available_now(spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Backfill from an archive in micro-batches of a bounded size, then stop."""
    run = new_run_folder(spark, "backfill_available_now")
    stream_ingest.ingest_to_files(_envelope_stream(spark, root, batch_bytes), f"{run}/warehouse", f"{run}/checkpoint")
    return _warehouse(spark, f"{run}/warehouse")


def ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop the ingest stream once a batch is done and more input has arrived, and start it
    again on the same checkpoint."""
    run = new_run_folder(spark, "ingest_restart")
    envelopes, archive = tables.envelopes(spark, root), f"{run}/archive"
    first = F.coalesce(_half("messageId"), F.lit(False))

    def start(trigger: str | None) -> StreamingQuery:
        rows = stream_ingest.warehouse_stream(read_stream(spark, archive, tables.ENVELOPE_SCHEMA))
        return stream_ingest.start_file_sink(rows, f"{run}/warehouse", f"{run}/checkpoint", trigger=trigger)

    arrive(envelopes.where(first), archive)
    running = start("0 seconds")
    while running.isActive and running.lastProgress is None:
        time.sleep(0.1)
    arrive(envelopes.where(~first), archive)
    if running.exception():
        raise running.exception()
    running.stop()
    await_done(start(None))
    return _warehouse(spark, f"{run}/warehouse").select(*RECORD_COLUMNS)


class _InjectedFailure(RuntimeError):
    pass


def ingest_crash_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Fail right after writing a micro-batch, before it is recorded as done, then
    restart on the same checkpoint: the replayed batch replaces its own output."""
    run = new_run_folder(spark, "ingest_crash_recovery")

    def crash(batch_id: int) -> None:
        raise _InjectedFailure(f"failure after writing batch {batch_id}")

    def ingest(envelopes: DataFrame) -> None:
        try:
            stream_ingest.ingest_to_batches(envelopes, f"{run}/warehouse", f"{run}/checkpoint", after_write=crash)
        except StreamFailed as err:
            if "failure after writing batch" not in str(err):
                raise
        else:
            raise RuntimeError("the ingest stream was expected to fail after its first batch")
        stream_ingest.ingest_to_batches(envelopes, f"{run}/warehouse", f"{run}/checkpoint")

    in_two_arrivals(tables.envelopes(spark, root), _half("messageId"), f"{run}/archive", ingest)
    return spark.read.parquet(f"{run}/warehouse").select(*RECORD_COLUMNS)


def ingest_topic_direct(spark: SparkSession, root: str) -> DataFrame:
    """Load quick-messages straight from the log topic into warehouse rows."""
    run = new_run_folder(spark, "ingest_topic_direct")
    topic = _topic_stream(spark, root).where(F.col("topic") == F.lit("quick-messages"))
    rows = ingest_ops.ingest_envelopes(topic.withColumnRenamed("value", "recordData"), ingest_ops.load_time(LOAD_TIME))
    await_done(stream_ingest.start_file_sink(rows.toDF(*tables.WAREHOUSE_SCHEMA.fieldNames()), f"{run}/warehouse",
                                             f"{run}/checkpoint"))
    return _warehouse(spark, f"{run}/warehouse")


def relay_topic_to_subscription(spark: SparkSession, root: str) -> DataFrame:
    """Relay quick-messages records into subscription envelopes as a stream."""
    run = new_run_folder(spark, "relay_topic_to_subscription")
    stream_jobs.relay_stream(_topic_stream(spark, root), f"{run}/subscription", f"{run}/checkpoint")
    return spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(f"{run}/subscription")


def publish_outbox_stream(spark: SparkSession, root: str) -> DataFrame:
    """Publish outbox rows as they arrive; a restart on the checkpoint republishes nothing."""
    run = new_run_folder(spark, "publish_outbox_stream")
    in_two_arrivals(tables.outbox(spark, root), _half("outbox_id"), f"{run}/arrivals",
                    lambda rows: stream_jobs.publish_outbox_stream(rows, f"{run}/topic", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/topic").select("outbox_id", "key", "value", "topic")


def event_time_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per minute of event time, kept by a checkpointed streaming aggregation
    that is stopped and restarted midway."""
    run = new_run_folder(spark, "event_time_minute_counts")
    in_two_arrivals(tables.envelopes(spark, root), _half("messageId"), f"{run}/arrivals",
                    lambda rows: stream_jobs.event_time_minute_counts(rows, f"{run}/counts", f"{run}/checkpoint"))
    return stream_jobs.latest_updates(spark.read.parquet(f"{run}/counts"), ["window_start"])


def watermarked_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-minute event-time counts emitted once final under a ten-minute watermark. The later
    half of the subscription arrives after the earlier one is counted, so messages of the later
    half that are too late for the watermark are dropped."""
    run = new_run_folder(spark, "watermarked_window_counts")
    envelopes = tables.envelopes(spark, root)
    published = F.unix_micros(times.parse_rfc3339(F.col("publishTime")))
    middle = envelopes.agg(F.percentile_approx(published, 0.5)).first()[0]
    in_two_arrivals(envelopes, published <= F.lit(middle), f"{run}/arrivals",
                    lambda rows: stream_jobs.watermarked_window_counts(rows, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts")


def sliding_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records per one-minute window sliding every ten seconds, as a stream."""
    run = new_run_folder(spark, "sliding_throughput")
    stream_jobs.sliding_throughput(_topic_stream(spark, root), f"{run}/counts", f"{run}/checkpoint")
    return stream_jobs.latest_updates(spark.read.parquet(f"{run}/counts"), ["window_start"])


def _profile_schema(spark: SparkSession, root: str) -> T.StructType:
    from ferryline.plans.profiles import route_schema
    return route_schema(spark, root, profile_ops.PROFILE_TOPIC)


def stream_profile_merge(spark: SparkSession, root: str) -> DataFrame:
    """Keep the profiles table current from the update stream, batch by batch."""
    run = new_run_folder(spark, "stream_profile_merge")
    stream_jobs.profile_merge_stream(_topic_stream(spark, root), f"{run}/profiles", f"{run}/checkpoint")
    return stream_jobs.profiles_table(spark, f"{run}/profiles", _profile_schema(spark, root))


def stream_quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """One streaming ingest writing good messages to the warehouse and bad ones to
    quarantine in the same micro-batch; returns both sinks together."""
    run = new_run_folder(spark, "stream_quarantine_split")
    stream_ingest.quarantine_split_stream(_envelope_stream(spark, root), f"{run}/warehouse", f"{run}/quarantine",
                                          f"{run}/checkpoint")
    good = spark.read.parquet(f"{run}/warehouse").select(F.lit("warehouse").alias("destination"), "messageId",
                                                         *RECORD_COLUMNS)
    bad = spark.read.parquet(f"{run}/quarantine").select(F.lit("quarantine").alias("destination"), "messageId",
                                                         *RECORD_COLUMNS)
    return good.unionByName(bad)


def stream_dedupe_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest dropping repeated message ids within a publish-time watermark."""
    run = new_run_folder(spark, "stream_dedupe_watermark")
    stream_jobs.dedupe_within_watermark(_envelope_stream(spark, root), f"{run}/warehouse", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/warehouse")


def stream_relay_join(spark: SparkSession, root: str) -> DataFrame:
    """Live matching of topic records and subscription messages by payload."""
    run = new_run_folder(spark, "stream_relay_join")
    stream_jobs.relay_join_stream(_topic_stream(spark, root), _envelope_stream(spark, root), f"{run}/matches",
                                  f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/matches")


def batch_observed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Input rows of every ingest micro-batch, recorded with the batch's write, next to
    the rows the batch left in the table."""
    run = new_run_folder(spark, "batch_observed_counts")
    stream_ingest.observed_batch_counts(_envelope_stream(spark, root), f"{run}/warehouse", f"{run}/batch_counts",
                                        f"{run}/checkpoint")
    written = spark.read.parquet(f"{run}/warehouse").groupBy("batch_id").agg(F.count(F.lit(1)).alias("written_rows"))
    counts = spark.read.parquet(f"{run}/batch_counts").select(F.col("batch").alias("batch_id"), "input_rows")
    return counts.join(written, on="batch_id", how="left").select(
        "batch_id", "input_rows", F.coalesce(F.col("written_rows"), F.lit(0)).alias("written_rows"))


def route_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stream every topic with an active route into the route's target table, one
    checkpointed stream per route; returns the rows appended per table."""
    run = new_run_folder(spark, "route_by_topic")
    routes = {f"{run}/tables/{r.target_table.replace('/', '_')}": r for r in active_routes(tables.topic_routes(spark, root))}
    streams = [stream_jobs.start_route(_topic_stream(spark, root), r.topic, declared_schema(r.message_schema), table,
                                       table.replace("/tables/", "/checkpoints/")) for table, r in routes.items()]
    for stream in streams:
        await_done(stream)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(table).agg(F.count(F.lit(1)).alias("appended"))
        .select(F.lit(r.target_table).alias("target_table"), F.lit(r.topic).alias("topic"), "appended")
        for table, r in routes.items()])


# Reference SQL (DuckDB, session time zone UTC): the envelopes the relay stream writes.
RELAY_TOPIC_TO_SUBSCRIPTION_SQL = """
SELECT value AS recordData,
       topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS messageId,
       strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS publishTime
FROM topic_log WHERE topic = 'quick-messages' AND value IS NOT NULL
"""
