"""Ingest: decode subscription envelopes and shape warehouse rows.

The chain is envelope -> payload text -> JSON message -> three columns -> warehouse
row with the batch's load time. One row goes out per row in, undecodable ones
included, as real nulls. Everything is column expressions, so the chain runs the same
in a batch job and in a streaming query, inside one projection and without a shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions import payloads, times

WAREHOUSE_COLUMNS = ("recordName", "recordEvent", "recordTs", "loadTs")


def load_time(value: datetime | str | None = None) -> Column:
    """The load time of a batch: a fixed instant when given (an aware datetime or RFC
    3339 text), else the current time. In a streaming query ``current_timestamp`` is
    fixed per micro-batch and kept across a replay of that batch."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError("load time must carry a time zone")
        value = value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return times.parse_rfc3339(F.lit(value))


def decode_payloads(envelopes: DataFrame, data: str = "recordData", keep: tuple[str, ...] = ("messageId", "publishTime")) -> DataFrame:
    """Envelopes with the three message fields decoded from their payload."""
    msg = payloads.decode_message(payloads.payload_text(F.col(data)))
    return envelopes.select(*keep, *[msg[f].alias(f) for f in payloads.MESSAGE_FIELDS])


def to_warehouse_rows(decoded: DataFrame, loaded_at: Column, pattern: str = times.WIRE_TIME_PATTERN,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse rows in table order: name, eventId, ingestionTs and the load time."""
    return decoded.select(
        *keep,
        F.col("name").alias("recordName"), F.col("eventId").alias("recordEvent"),
        F.col("ingestionTs").alias("recordTs"), times.format_utc(loaded_at, pattern).alias("loadTs"))


def ingest_envelopes(envelopes: DataFrame, loaded_at: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """The whole ingest transform: envelopes in, warehouse rows out."""
    return to_warehouse_rows(decode_payloads(envelopes, keep=keep), loaded_at, keep=keep)


def payload_inspection(envelopes: DataFrame) -> DataFrame:
    """Each payload as text (invalid UTF-8 replaced by U+FFFD) and whether it was valid."""
    return envelopes.select(
        "messageId", payloads.payload_text(F.col("recordData")).alias("text"),
        F.coalesce(payloads.is_valid_utf8(F.col("recordData")), F.lit(False)).alias("valid_utf8"))


def classify_payloads(envelopes: DataFrame) -> DataFrame:
    """Envelopes with decoded fields and ``reason`` (null for usable messages)."""
    text = payloads.payload_text(F.col("recordData"))
    msg = payloads.decode_message(text)
    return envelopes.select(
        "messageId", "publishTime", "recordData",
        *[msg[f].alias(f) for f in payloads.MESSAGE_FIELDS],
        payloads.quarantine_reason(F.col("recordData"), text, msg).alias("reason"))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("messageId", "publishTime", "recordData", "reason")


def daily_reasons(bad: DataFrame) -> DataFrame:
    """Quarantined messages per UTC day of publishing and reason, with the number of the same
    reason on the day before. A redelivered message counts once."""
    counts = (bad.groupBy(times.utc_date(times.parse_rfc3339(F.col("publishTime"))).alias("day"), "reason")
              .agg(F.count_distinct("messageId").alias("messages")))
    before = counts.select(F.date_add("day", 1).alias("day"), "reason", F.col("messages").alias("previous"))
    return (counts.join(before, ["day", "reason"], "left")
            .select("day", "reason", "messages", F.coalesce("previous", F.lit(0)).alias("previous_messages")))


def unwrap_payloads(envelopes: DataFrame) -> DataFrame:
    """Decode payloads, reading the inner text of relay-wrapped ones."""
    u = payloads.decode_unwrapping(payloads.payload_text(F.col("recordData")))
    return envelopes.select("messageId", u["wrapped"].alias("wrapped"),
                            *[u[f].alias(f) for f in payloads.MESSAGE_FIELDS])


def batch_window_counts(envelopes: DataFrame, seconds: int = 10) -> DataFrame:
    """Envelopes per micro-batch window of publish time, undecodable ones included."""
    t = times.parse_rfc3339(F.col("publishTime"))
    return (envelopes.groupBy(times.utc_floor(t, seconds * times.MICROS_PER_SECOND).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("message_rows")))


_NAME_TIME = r"^FastMessage_([0-9]+)"


def event_time_from_name(name: Column) -> Column:
    """Instant of the epoch milliseconds after 'FastMessage_' in a name, else null."""
    digits = F.regexp_extract(name, _NAME_TIME, 1)
    ms = F.when(digits != F.lit(""), digits.try_cast("bigint"))
    return times.timestamp_from_epoch_millis(ms)


def message_event_times(decoded: DataFrame) -> DataFrame:
    """Typed event time from the name, the producer's wall time from ingestionTs, and the
    producer's zone offset in whole hours. One row per message id."""
    d = decoded.dropDuplicates(["messageId"])
    event_time = event_time_from_name(F.col("name"))
    local = times.parse_utc_wall_prefix(F.col("ingestionTs"))
    diff_s = (F.unix_seconds(local) - times.floor_div(F.unix_micros(event_time), times.MICROS_PER_SECOND))
    hours = F.round(diff_s.cast("decimal(38,6)") / F.lit(3600), 0).cast("int")
    return d.select("messageId", event_time.alias("event_time"), local.alias("local_time"),
                    hours.alias("offset_hours"))


_NAME_FORMAT = r"^FastMessage_[0-9]{13}\z"
_EVENT_FORMAT = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"


def message_format_checks(decoded: DataFrame) -> DataFrame:
    """Per message id, whether each field keeps the published message format; only
    messages that break a rule, and only decodable ones (not three nulls)."""
    d = decoded.dropDuplicates(["messageId"]).where(
        F.col("name").isNotNull() | F.col("eventId").isNotNull() | F.col("ingestionTs").isNotNull())
    local = times.parse_utc_wall_prefix(F.col("ingestionTs"))
    expected_ts = times.format_utc(local, times.WIRE_TIME_PATTERN)
    checks = d.select(
        "messageId",
        F.coalesce(F.col("name").rlike(_NAME_FORMAT), F.lit(False)).alias("name_ok"),
        F.coalesce(F.col("eventId").rlike(_EVENT_FORMAT), F.lit(False)).alias("event_ok"),
        F.coalesce(expected_ts == F.col("ingestionTs"), F.lit(False)).alias("ts_ok"))
    return checks.where(~(F.col("name_ok") & F.col("event_ok") & F.col("ts_ok")))


def drop_redeliveries(envelopes: DataFrame) -> DataFrame:
    """One row per message id; a redelivery repeats the whole envelope."""
    return envelopes.dropDuplicates(["messageId"]).select("messageId", "recordData", "publishTime")


def first_per_event(decoded: DataFrame) -> DataFrame:
    """One decoded message per event id: the earliest published, ties to the smallest
    message id as a number. An aggregate with map-side combine, not a window, so a
    repeated event id never gathers all its copies in one task."""
    d = decoded.where(F.col("eventId").isNotNull())
    best = F.min(F.struct(
        times.parse_rfc3339(F.col("publishTime")).alias("t"),
        F.col("messageId").try_cast("decimal(38,0)").alias("n"),
        F.col("messageId").alias("messageId"), F.col("publishTime").alias("publishTime"),
        F.col("name").alias("name"), F.col("ingestionTs").alias("ingestionTs")))
    return (d.groupBy("eventId").agg(best.alias("_b"))
            .select("eventId", "_b.messageId", "_b.publishTime", "_b.name", "_b.ingestionTs"))


def event_messages(envelopes: DataFrame) -> DataFrame:
    """Each envelope's message, unwrapped where the relay wrapped it, with ``valid``: whether its
    event id has the published format."""
    u = payloads.decode_unwrapping(payloads.without_mark(payloads.payload_text(F.col("recordData"))))
    return (envelopes.select("messageId", "publishTime", "recordData", u["eventId"].alias("eventId"), u["name"].alias("name"))
            .withColumn("valid", F.coalesce(F.col("eventId").rlike(_EVENT_FORMAT), F.lit(False))))


def curated_events(messages: DataFrame) -> DataFrame:
    """One typed row per event from its first message, with the number of its messages.

    Messages are counted once however often they were delivered. They are grouped by event and
    message first, so an event with very many deliveries never fills one task.
    """
    published = times.parse_rfc3339(F.col("publishTime"))
    first = F.struct(published.isNull().alias("unknown"), published.alias("publish_time"),
                     F.col("messageId").try_cast("decimal(38,0)").alias("n"), "messageId", "name")
    return (messages.groupBy("eventId", "messageId").agg(F.min(first).alias("_m"))
            .groupBy("eventId").agg(F.min("_m").alias("_m"), F.count("*").alias("messages"))
            .select("eventId", "_m.messageId", "_m.name", event_time_from_name(F.col("_m.name")).alias("event_time"),
                    "_m.publish_time", "messages"))


def merged_events(events: DataFrame | None, messages: DataFrame, arrived: DataFrame) -> DataFrame:
    """The table of ``curated_events`` after new messages. Events that ``arrived`` has messages of are
    worked out again from all of their messages, and every other event stays as it is."""
    if events is None:
        return curated_events(messages)
    changed = arrived.select("eventId").distinct()
    return (events.join(changed, "eventId", "left_anti")
            .unionByName(curated_events(messages.join(changed, "eventId", "left_semi"))))


def event_date(name: Column) -> Column:
    """UTC date of a message's event time, from its name."""
    return times.utc_date(event_time_from_name(name))
