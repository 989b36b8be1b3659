"""The relay between a log topic and a subscription, and the reports that check it.

The relay copies each topic record's value into one subscription envelope. The checks
match topic records and envelopes by payload bytes. A misconfigured relay may wrap a
payload as ``{"schema": ..., "payload": "<text>"}``; such an envelope stands for the
UTF-8 bytes of its inner text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions import payloads, times
from ferryline.operators.publish import check_outbox_times
from ferryline.operators.ranking import nearest_rank
from ferryline.operators.sequence import with_previous, with_running_max
from ferryline.operators.warehouse import RECORD_COLUMNS, repair_nulls

QUICK_TOPIC = "quick-messages"


def relay_envelopes(records: DataFrame, topic: str | None = QUICK_TOPIC) -> DataFrame:
    """One envelope per topic record with a value; works on a table or a stream.

    ``messageId`` is ``topic:partition:offset``, unique per record, so a replayed relay
    gives the same ids. ``publishTime`` is the record time as RFC 3339 UTC.
    """
    rows = records.where(F.col("value").isNotNull())
    if topic is not None:
        rows = rows.where(F.col("topic") == F.lit(topic))
    return rows.select(
        F.col("value").alias("recordData"),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")).alias("messageId"),
        times.format_utc(F.col("timestamp"), times.PUBLISH_TIME_PATTERN).alias("publishTime"),
    )


def topic_candidates(topic_log: DataFrame, topic: str = QUICK_TOPIC) -> DataFrame:
    """Topic records that should reach the subscription: non-empty values of the topic."""
    return topic_log.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull()
                           & (F.octet_length("value") > 0))


def envelope_payloads(envelopes: DataFrame) -> DataFrame:
    """Every payload an envelope can match: its data, and for a wrapped envelope also the
    inner text's bytes. Columns: messageId, publish_us, payload, is_inner."""
    text = payloads.payload_text(F.col("recordData"))
    u = payloads.decode_unwrapping(text)
    d = envelopes.where(F.col("recordData").isNotNull() & (F.octet_length("recordData") > 0)).select(
        "messageId", F.unix_micros(times.parse_rfc3339(F.col("publishTime"))).alias("publish_us"),
        F.col("recordData"), u["wrapped"].alias("_w"), u["inner"].alias("_inner"))
    own = d.select("messageId", "publish_us", F.col("recordData").alias("payload"), F.lit(False).alias("is_inner"))
    inner = (d.where(F.col("_w"))
             .select("messageId", "publish_us", F.encode(F.col("_inner"), "UTF-8").alias("payload"),
                     F.lit(True).alias("is_inner")))
    return own.unionByName(inner)


def _digest(payload: str) -> Column:
    """Stands for a payload in joins, so that long ones aren't shuffled."""
    return F.unhex(F.sha2(payload, 256)).alias("digest")


def lost_records(topic_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Topic records whose payload never arrived on the subscription."""
    cands = topic_candidates(topic_log).select("partition", "offset", "timestamp", _digest("value"))
    arrived = envelope_payloads(envelopes).select(_digest("payload")).distinct()
    return cands.join(arrived, on="digest", how="left_anti").select("partition", "offset", "timestamp")


def relay_latency(topic_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Microseconds from each topic record to the first envelope carrying its payload."""
    cands = topic_candidates(topic_log).select("partition", "offset", "timestamp", _digest("value"))
    first_seen = envelope_payloads(envelopes).groupBy(_digest("payload")).agg(F.min("publish_us").alias("first_us"))
    return (cands.join(first_seen, on="digest", how="inner")
            .select("partition", "offset", "timestamp",
                    (F.col("first_us") - F.unix_micros("timestamp")).alias("latency_us")))


def relay_latency_hourly(latency: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p99 and the maximum of relay latency per UTC hour."""
    rows = latency.select(times.utc_hour(F.col("timestamp")).alias("hour"), "latency_us")
    pct = nearest_rank(rows, ["hour"], "latency_us", {"p50_us": 50, "p99_us": 99})
    return pct.select("hour", F.col("n").alias("records"), "p50_us", "p99_us", F.col("max").alias("max_us"))


def end_to_end_latency(outbox: DataFrame, headers: DataFrame, topic_log: DataFrame, envelopes: DataFrame,
                       warehouse: DataFrame) -> DataFrame:
    """Per UTC hour of creation, how many outbox rows reached the topic, the subscription and the
    warehouse, with percentiles of the microseconds from creation to the first load.

    A topic record names its outbox row in its headers. Rows with impossible times are left out.
    Wide payloads are reduced to digests and message fields before anything is shuffled.
    """
    rows = (check_outbox_times(outbox).where(F.col("reason").isNull())
            .select("outbox_id", "created_at", times.utc_hour(F.col("created_at")).alias("hour")))
    message = payloads.decode_message(payloads.payload_text(F.col("value")))
    records = (topic_log.where(F.col("topic") == F.lit(QUICK_TOPIC))
               .select("topic", "partition", "offset", F.when(F.octet_length("value") > 0, _digest("value")).alias("digest"),
                       *[message[f].alias(f) for f in payloads.MESSAGE_FIELDS])
               .join(headers.where(F.col("outbox_id").isNotNull()).select("topic", "partition", "offset", "outbox_id"),
                     ["topic", "partition", "offset"]))
    arrived = envelope_payloads(envelopes).select(_digest("payload")).distinct().withColumn("relayed", F.lit(True))
    loads = (repair_nulls(warehouse).where(F.col("recordEvent").isNotNull())
             .groupBy(*RECORD_COLUMNS).agg(F.min(times.parse_utc_wall_prefix(F.col("loadTs"))).alias("loaded_at")))
    traced = (records.join(arrived, "digest", "left")
              .join(loads, F.col("relayed") & (F.col("eventId") == F.col("recordEvent"))
                    & F.col("name").eqNullSafe(F.col("recordName"))
                    & F.col("ingestionTs").eqNullSafe(F.col("recordTs")), "left")
              .groupBy("outbox_id").agg(F.max("relayed").alias("relayed"), F.min("loaded_at").alias("loaded_at"),
                                        F.lit(True).alias("published")))
    traced = rows.join(traced, "outbox_id", "left").withColumn(
        "latency_us", F.unix_micros("loaded_at") - F.unix_micros("created_at"))
    counts = traced.groupBy("hour").agg(
        F.count("*").alias("outbox_rows"), F.count("published").alias("published"),
        F.count("relayed").alias("relayed"), F.count("loaded_at").alias("loaded"))
    ranks = nearest_rank(traced, ["hour"], "latency_us", {"p50_us": 50, "p99_us": 99})
    return (counts.join(ranks, "hour", "left")
            .select("hour", "outbox_rows", "published", "relayed", "loaded", "p50_us", "p99_us", F.col("max").alias("max_us")))


def relay_latency_quantiles(latency: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate hourly p50, p95 and p99 with a bounded-memory quantile sketch; the
    rank error is at most 1/accuracy of the hour's rows."""
    rows = latency.select(times.utc_hour(F.col("timestamp")).alias("hour"), "latency_us")
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("hour").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("hour", "records", F.col("_q")[0].alias("p50_us"), F.col("_q")[1].alias("p95_us"),
                    F.col("_q")[2].alias("p99_us")))


def relay_duplicates(envelopes: DataFrame) -> DataFrame:
    """Payloads published under more than one message id, with the ids in numeric order."""
    d = (envelopes.where(F.col("recordData").isNotNull() & (F.octet_length("recordData") > 0))
         .select(F.col("recordData").alias("payload"), "messageId",
                 times.parse_rfc3339(F.col("publishTime")).alias("_t"))
         .groupBy("payload", "messageId").agg(F.min("_t").alias("_t"), F.max("_t").alias("_t2")))
    g = d.groupBy("payload").agg(
        F.count(F.lit(1)).alias("_ids"),
        F.sort_array(F.collect_list(F.struct(F.col("messageId").try_cast("decimal(38,0)").alias("n"),
                                             F.col("messageId").alias("id")))).alias("_sorted"),
        F.min("_t").alias("first_publish"), F.max("_t2").alias("last_publish"))
    return (g.where(F.col("_ids") >= 2)
            .select("payload", F.transform("_sorted", lambda x: x["id"]).alias("message_ids"),
                    "first_publish", "last_publish"))


def foreign_messages(envelopes: DataFrame, topic_log: DataFrame) -> DataFrame:
    """Subscription messages whose payload (or inner payload) matches no topic value."""
    values = topic_log.where((F.col("topic") == F.lit(QUICK_TOPIC)) & F.col("value").isNotNull()) \
        .select(_digest("value")).distinct()
    matched = (envelope_payloads(envelopes).select("messageId", _digest("payload"))
               .join(values, on="digest", how="left_semi").select("messageId").distinct())
    msgs = (envelopes.where(F.col("recordData").isNotNull() & (F.octet_length("recordData") > 0))
            .dropDuplicates(["messageId"]).select("messageId", "publishTime", "recordData"))
    return msgs.join(matched, on="messageId", how="left_anti")


def relay_reconciliation(topic_log: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per payload, records on the topic against distinct messages on the subscription,
    for every payload where the two differ."""
    topic_side = (topic_candidates(topic_log).groupBy(F.col("value").alias("payload"))
                  .agg(F.count(F.lit(1)).alias("topic_records")))
    sub = (envelopes.where(F.col("recordData").isNotNull() & (F.octet_length("recordData") > 0))
           .select("messageId", payloads.relay_match_payload(F.col("recordData")).alias("payload"))
           .distinct()
           .groupBy("payload").agg(F.count(F.lit(1)).alias("subscription_messages")))
    j = topic_side.join(sub, on="payload", how="full_outer")
    t = F.coalesce(F.col("topic_records"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("subscription_messages"), F.lit(0)).cast("bigint")
    return (j.select("payload", t.alias("topic_records"), s.alias("subscription_messages"))
            .where(F.col("topic_records") != F.col("subscription_messages"))
            .withColumn("diff", F.col("subscription_messages") - F.col("topic_records")))


def wrapped_windows(envelopes: DataFrame, bucket_micros: int = times.MICROS_PER_SECOND) -> DataFrame:
    """Time ranges in which consecutive subscription messages were all wrapped.

    Messages are ordered by publish instant, then message id as a number. A wrapped
    message after an unwrapped one (or first of all) starts a run; every wrapped message
    belongs to the latest start at or before it. The whole subscription is one
    sequence, so it is scanned in time slices, never in one task.
    """
    d = (envelopes.dropDuplicates(["messageId"])
         .select("messageId",
                 F.unix_micros(times.parse_rfc3339(F.col("publishTime"))).alias("_us"),
                 F.col("messageId").try_cast("decimal(38,0)").alias("_num"),
                 payloads.decode_unwrapping(payloads.payload_text(F.col("recordData")))["wrapped"].alias("_w"))
         .withColumn("_g", F.lit(0)))
    order = ["_us", "_num", "messageId"]
    bucket = times.floor_div(F.col("_us"), bucket_micros)
    prev = with_previous(d, ["_g"], order, bucket, ["_w"])
    starts_run = F.col("_w") & (~F.col("prev_exists") | ~F.coalesce(F.col("prev__w"), F.lit(False)))
    marked = prev.withColumn("_start", F.when(starts_run, F.struct(*order)))
    runs = with_running_max(marked, ["_g"], order, bucket, "_start", "_run", inclusive=True)
    return (runs.where(F.col("_w"))
            .groupBy("_run")
            .agg(F.timestamp_micros(F.min("_us")).alias("first_publish"),
                 F.timestamp_micros(F.max("_us")).alias("last_publish"),
                 F.count(F.lit(1)).alias("messages"))
            .select("first_publish", "last_publish", "messages"))
