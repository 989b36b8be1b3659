"""Publishing: turn rows of any table or stream into keyed JSON message records.

Each row becomes one message ``{"name", "eventId", "ingestionTs"}`` and one topic
record ``(key, value)``. The event id and the key are derived from a stable row key,
so publishing the same rows again gives the same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.functions import stamps, times
from ferryline.functions.patterns import utc_pattern
from ferryline.operators.sequence import with_previous, with_running_max
from ferryline.sources.routes import Route

DEFAULT_TOPIC = "quick-messages"


def stamp_messages(df: DataFrame, event_time: str, row_key: str, *, wall_time: bool = False,
                   pattern: str = times.WIRE_TIME_PATTERN) -> DataFrame:
    """Add the message fields ``name``, ``eventId`` and ``ingestionTs`` to each row."""
    fields = stamps.stamp_columns(F.col(event_time), F.col(row_key), wall_time=wall_time, pattern=pattern)
    return df.select("*", *[c.alias(n) for n, c in fields.items()])


def to_topic_records(stamped: DataFrame, row_key: str, keep: list[str] | None = None) -> DataFrame:
    """Pair each stamped message with its record key: ``key`` and JSON ``value`` text."""
    h = stamps.md5_hex(F.col(row_key))
    return stamped.select(*(keep or []), stamps.key_from_digest(h).alias("key"),
                          stamps.encode_message(F.col("name"), F.col("eventId"), F.col("ingestionTs")).alias("value"))


def publish_events(events: DataFrame) -> DataFrame:
    """One record per row of an events table (``event_id``, ``ts`` as UTC wall time)."""
    stamped = stamp_messages(events, "ts", "event_id", wall_time=True)
    return to_topic_records(stamped, "event_id", keep=["event_id"])


def route_topic(topic: Column) -> Column:
    """The topic a row goes to: its own, or the default topic when it names none."""
    return F.coalesce(topic, F.lit(DEFAULT_TOPIC))


def publish_outbox(outbox: DataFrame) -> DataFrame:
    """One record per outbox row on its target topic; works on a table or a stream."""
    stamped = stamp_messages(outbox, "created_at", "outbox_id")
    records = to_topic_records(stamped.withColumn("topic", route_topic(F.col("topic"))), "outbox_id",
                               keep=["outbox_id", "topic"])
    return records.select("outbox_id", "key", "value", "topic")


def publish_table_rows(df: DataFrame, key_column: str) -> DataFrame:
    """One message per row of any table: the whole row as a JSON object, keyed by one
    of its columns. Rows are never split, whatever their size."""
    return df.select(F.col(key_column), F.col(key_column).cast("string").alias("key"),
                     stamps.encode_row(*df.columns).alias("value"))


def publish_stored_rows(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One message per row of a Parquet table (or a stream of its files) that has no unique key:
    ``eventId``, record ``key`` and the whole row, with its event id, as a JSON object.

    The ids come from where a row is stored, so equal rows get ids of their own, and publishing the
    same files again repeats every id and key. ``df`` is the scan itself, filtered at most.
    """
    stored = df.select("*", stamps.md5_hex(stamps.stored_row_key()).alias("_digest"))
    event_id = stamps.uuid_from_digest(F.col("_digest")).alias("eventId")
    return stored.select(event_id, stamps.key_from_digest(F.col("_digest")).alias("key"), *keep,
                         stamps.encode_row(event_id, *df.columns).alias("value"))


# Outbox ids are time-ordered: (ms since 2020-01-01) << 22 | worker << 12 | sequence.
OUTBOX_ID_EPOCH_MS = 1_577_836_800_000
OUTBOX_ID_TIME_SHIFT = 22


def outbox_id_time(outbox_id: Column) -> Column:
    return F.timestamp_millis(F.shiftright(outbox_id, OUTBOX_ID_TIME_SHIFT) + F.lit(OUTBOX_ID_EPOCH_MS))


def outbox_time_reason(created_at: Column, id_time: Column) -> Column:
    """Why an outbox row's time is impossible, or null when it is fine."""
    return (F.when(created_at.isNull(), F.lit("null_time"))
            .when(created_at < F.timestamp_millis(F.lit(OUTBOX_ID_EPOCH_MS)), F.lit("before_epoch"))
            .when(created_at > id_time + F.expr("INTERVAL 1 DAY"), F.lit("future"))
            .when(created_at < id_time - F.expr("INTERVAL 1 DAY"), F.lit("stale")))


def check_outbox_times(outbox: DataFrame) -> DataFrame:
    """Every outbox row with ``id_time`` and ``reason`` (null for rows that pass)."""
    id_time = outbox_id_time(F.col("outbox_id"))
    return (outbox.withColumn("id_time", id_time)
            .withColumn("reason", outbox_time_reason(F.col("created_at"), F.col("id_time"))))


def unrouted_outbox(outbox: DataFrame, routes: DataFrame) -> DataFrame:
    """Outbox rows whose topic has no active route; ``known`` when an inactive route
    names it. Routes are few, so the join keeps them on the small side."""
    per_topic = routes.groupBy("topic").agg(F.max(F.col("active").cast("int")).alias("_any_active"))
    rows = outbox.select("outbox_id", route_topic(F.col("topic")).alias("route_topic"))
    joined = rows.join(per_topic, rows["route_topic"] == per_topic["topic"], "left")
    return (joined.where(F.coalesce(F.col("_any_active"), F.lit(0)) == 0)
            .select("outbox_id", "route_topic", F.col("_any_active").isNotNull().alias("known")))


def missing_outbox(outbox: DataFrame, headers: DataFrame, routes: DataFrame) -> DataFrame:
    """Outbox rows that no record of the topic names in its headers, without those held back for
    an impossible time or a topic without an active route."""
    active = routes.where("active").select(F.col("topic").alias("_active")).distinct()
    return (check_outbox_times(outbox).where(F.col("reason").isNull()).select(*outbox.columns)
            .join(active, route_topic(F.col("topic")) == F.col("_active"), "left_semi")
            .join(headers.select("outbox_id"), "outbox_id", "left_anti"))


def stamp_by_route_pattern(outbox: DataFrame, routes: list[Route]) -> DataFrame:
    """``ingestionTs`` of each outbox row formatted by its topic's route pattern."""
    topic = route_topic(F.col("topic"))
    wall = times.utc_wall(F.col("created_at"))
    expr = None
    for r in routes:
        if r.time_pattern is None:
            continue
        branch = times.format_wall(wall, utc_pattern(r.time_pattern))
        expr = F.when(topic == F.lit(r.topic), branch) if expr is None else expr.when(topic == F.lit(r.topic), branch)
    ingestion = F.lit(None).cast("string") if expr is None else expr
    return outbox.select("outbox_id", topic.alias("route_topic"), ingestion.alias("ingestionTs"))


def producer_sessions(outbox: DataFrame, gap_seconds: int = 300,
                      bucket_micros: int = 60 * times.MICROS_PER_SECOND) -> DataFrame:
    """Activity sessions per producer: a new session starts at a producer's first row
    and after every silence longer than ``gap_seconds``.

    Sequences are scanned in time slices of ``bucket_micros``, so a producer with most
    of the rows is still spread over many tasks.
    """
    rows = outbox.where(F.col("created_at").isNotNull()).select("producer", "created_at", "outbox_id")
    bucket = times.floor_div(F.unix_micros(F.col("created_at")), bucket_micros)
    prev = with_previous(rows, ["producer"], ["created_at", "outbox_id"], bucket, ["created_at"])
    gap = F.unix_micros(F.col("created_at")) - F.unix_micros(F.col("prev_created_at"))
    starts = prev.withColumn(
        "_start", F.when(~F.col("prev_exists") | (gap > F.lit(gap_seconds * times.MICROS_PER_SECOND)),
                         F.col("created_at")))
    bucket2 = times.floor_div(F.unix_micros(F.col("created_at")), bucket_micros)
    with_start = with_running_max(starts, ["producer"], ["created_at", "outbox_id"], bucket2, "_start",
                                  "session_start", inclusive=True)
    return (with_start.groupBy("producer", "session_start")
            .agg(F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("rows")))
