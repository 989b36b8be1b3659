"""Streaming versions of the publish, relay, routing and monitoring jobs.

Aggregations that must stay exact over the whole stream run in update mode into an
update log: each micro-batch writes the rows it changed to its own ``batch_id`` folder
(replay-safe), and the current table is the newest row per key across the log
(``latest_updates``). Writes stay proportional to each batch, not to the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ferryline.functions import times
from ferryline.functions.payloads import relay_match_payload
from ferryline.operators import ingest as ingest_ops
from ferryline.operators import profiles as profile_ops
from ferryline.operators.publish import publish_outbox
from ferryline.operators.relay import relay_envelopes
from ferryline.sources.sinks import topic_record_frame, write_batch
from ferryline.sources.workspace import path_exists
from ferryline.streaming.runtime import await_done, with_trigger


def _start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    return with_trigger(w, trigger).start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    return await_done(_start_file_sink(df, path, checkpoint, trigger))


def _update_log(df: DataFrame, table: str, checkpoint: str, trigger: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    w = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return await_done(with_trigger(w, trigger).start())


def latest_updates(log: DataFrame, keys: list[str]) -> DataFrame:
    """The current table of an update log: per key, the row of the newest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def publish_outbox_stream(outbox: DataFrame, topic_folder: str, checkpoint: str, trigger: str | None = None,
                          fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Publish outbox rows as they arrive. The file sink commits each batch once; with
    the Kafka format delivery is at-least-once and the stable keys let readers dedupe."""
    records = publish_outbox(outbox)
    if fmt == "kafka":
        w = (topic_record_frame(records).writeStream.format("kafka").options(**(options or {}))
             .option("checkpointLocation", checkpoint))
        await_done(with_trigger(w, trigger).start())
    else:
        _file_sink(records, topic_folder, checkpoint, trigger)


def relay_stream(topic_records: DataFrame, subscription_folder: str, checkpoint: str,
                 trigger: str | None = None, topic: str = "quick-messages") -> None:
    """Copy topic records into subscription envelopes; the checkpoint makes a restart
    relay no record twice."""
    _file_sink(relay_envelopes(topic_records, topic), subscription_folder, checkpoint, trigger)


def event_time_minute_counts(envelopes: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> None:
    """Distinct messages per minute of event time, kept current batch by batch. Nothing
    is dropped for lateness, so the id state grows with the stream; set
    ``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider to keep it on disk."""
    d = ingest_ops.decode_payloads(envelopes)
    d = d.dropDuplicates(["messageId"]).select(ingest_ops.event_time_from_name(F.col("name")).alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    counts = (d.groupBy(F.window("event_time", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), "messages"))
    _update_log(counts, table, checkpoint, trigger)


def watermarked_window_counts(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                              delay: str = "10 minutes") -> None:
    """One-minute event-time counts written once final: a window is emitted when the
    watermark passes its end, and messages older than the watermark are dropped."""
    d = ingest_ops.decode_payloads(envelopes).select(
        "messageId", ingest_ops.event_time_from_name(F.col("name")).alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    counts = (d.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages"))
    _file_sink(counts, path, checkpoint, trigger)


def sliding_throughput(topic_records: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                       topic: str = "quick-messages") -> None:
    """Records and bytes per one-minute window sliding every ten seconds."""
    d = topic_records.where(F.col("topic") == F.lit(topic))
    counts = (d.groupBy(F.window("timestamp", "1 minute", "10 seconds").alias("w"))
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum(F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")).alias("value_bytes"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "records", "value_bytes"))
    _update_log(counts, table, checkpoint, trigger)


#: Micro-batches after which a merged table's updates are folded into a new full version of it.
FOLD_EVERY = 100


def profile_merge_stream(topic_records: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                         fold_every: int = FOLD_EVERY) -> None:
    """Merge profile updates batch by batch.

    Each batch writes the latest record of the profiles it has (deletes included) under
    ``table/updates``. Every ``fold_every`` batches all updates so far become a full version under
    ``table/folded``, and readers start from there. A replayed batch writes the same again, and the
    result does not depend on batch boundaries. Older versions and updates may be deleted once no
    reader uses them.
    """
    records = profile_ops.with_profile_id(profile_ops.profile_records(topic_records))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(profile_ops.latest_per_profile(batch), f"{table}/updates", batch_id)
        if (batch_id + 1) % fold_every == 0:
            write_batch(merged_profiles(batch.sparkSession, table, batch_id, fold_every), f"{table}/folded", batch_id)

    w = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    await_done(with_trigger(w, trigger).start())


def merged_profiles(spark: SparkSession, table: str, last_batch: int, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The latest record of each profile after a batch: the last full version before that batch, and
    the updates since. A version counts once its write is complete."""
    folded = last_batch // fold_every * fold_every - 1
    while folded >= 0 and not path_exists(spark, f"{table}/folded/batch_id={folded}/_SUCCESS"):
        folded -= fold_every
    rows = spark.read.parquet(f"{table}/updates").where(F.col("batch_id").between(folded + 1, last_batch)).drop("batch_id")
    if folded >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{table}/folded/batch_id={folded}"))
    return profile_ops.latest_per_profile(rows)


def profiles_table(spark: SparkSession, table: str, schema: T.StructType, fold_every: int = FOLD_EVERY) -> DataFrame:
    """The profiles as of the last batch that ``profile_merge_stream`` wrote."""
    last = spark.read.parquet(f"{table}/updates").agg(F.max("batch_id")).first()[0]
    return profile_ops.profiles_from_latest(merged_profiles(spark, table, -1 if last is None else last, fold_every), schema)


def start_route(topic_records: DataFrame, topic: str, schema: T.StructType, table: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """One route: records of its topic with a value, decoded by its declared schema and
    appended to its target table. Returns the running stream, so that routes run side by side."""
    from ferryline.operators.profiles import decode_value

    d = topic_records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
    msg = decode_value(F.col("value"), schema)
    rows = d.select("partition", "offset", *[msg[f.name].alias(f.name) for f in schema.fields])
    return _start_file_sink(rows, table, checkpoint, trigger)


def dedupe_within_watermark(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                            delay: str = "10 minutes") -> None:
    """Ingest that drops repeated message ids, remembering each id only until the
    publish-time watermark passes it, so the state stays bounded."""
    d = envelopes.withColumn("publish_ts", times.parse_rfc3339(F.col("publishTime")))
    d = d.withWatermark("publish_ts", delay).dropDuplicatesWithinWatermark(["messageId"])
    rows = ingest_ops.ingest_envelopes(d, F.current_timestamp(), keep=("messageId", "publishTime"))
    _file_sink(rows, path, checkpoint, trigger)


def relay_join_stream(topic_records: DataFrame, envelopes: DataFrame, path: str, checkpoint: str,
                      trigger: str | None = None, bound: str = "1 hour", delay: str = "2 hours") -> None:
    """Match topic records to subscription messages live: a stream-stream join on a digest of
    the payload, with a message accepted from shortly before the record up to ``bound`` after
    it. A wrapped message counts by its inner payload.

    Every record takes part, retries too. Of the messages with one payload, one stands for all
    that were published in the same minute, so a record has at most one match per minute however
    often its payload occurs. A record matches if that minute reaches into its time bounds; the
    message itself may then lie up to a minute outside them. The watermarks bound the state.

    Time is cut into spans, and only the rows of one span are compared: a record takes part in each
    span that its bounds touch, a message in the one of its minute. So a payload that keeps coming
    back is spread over the tasks, and its work grows with its matches, not with the square of its rows."""
    earliest = F.col("record_ts") - F.expr("INTERVAL 2 MINUTES")
    latest = F.col("record_ts") + F.expr(f"INTERVAL {bound}")
    epoch = F.timestamp_seconds(F.lit(0))
    # Some four times as long as the bounds, so that most records lie in a single span.
    span_seconds = 4 * (F.unix_seconds(epoch + F.expr(f"INTERVAL {bound}")) + 120)

    def span(time: Column) -> Column:
        return F.floor(F.unix_seconds(time) / span_seconds)

    t = (topic_records.where((F.col("topic") == F.lit("quick-messages")) & F.col("value").isNotNull()
                             & (F.octet_length("value") > 0))
         .select("partition", "offset", F.col("timestamp").alias("record_ts"),
                 F.unhex(F.sha2("value", 256)).alias("t_payload"))
         .withWatermark("record_ts", delay)
         .withColumn("t_span", F.explode(F.sequence(span(earliest), span(latest)))))
    e = (envelopes.select("messageId", F.unhex(F.sha2(relay_match_payload(F.col("recordData")), 256)).alias("e_payload"),
                          times.parse_rfc3339(F.col("publishTime")).alias("publish_ts"))
         .withColumn("minute", F.date_trunc("minute", "publish_ts"))
         .withWatermark("publish_ts", delay).dropDuplicatesWithinWatermark(["e_payload", "minute"])
         .withColumn("e_span", span(F.col("minute"))))
    # The bounds on publish_ts follow from those on its minute; Spark needs them to drop old state.
    cond = ((F.col("t_payload") == F.col("e_payload")) & (F.col("t_span") == F.col("e_span"))
            & (F.col("minute") > earliest) & (F.col("minute") <= latest)
            & (F.col("publish_ts") >= earliest) & (F.col("publish_ts") <= latest + F.expr("INTERVAL 1 MINUTE")))
    j = t.join(e, cond, "inner").select(
        "partition", "offset", "messageId", "record_ts", "publish_ts",
        (F.unix_micros("publish_ts") - F.unix_micros("record_ts")).alias("latency_us"))
    _file_sink(j, path, checkpoint, trigger)
