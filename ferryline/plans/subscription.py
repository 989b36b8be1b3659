"""Reports over the subscription (``envelopes``): decoding, quarantine, dedupe, timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.functions import times
from ferryline.operators import ingest
from ferryline.sources import tables
from ferryline.sources.workspace import new_run_folder, written


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope with name, eventId and ingestionTs decoded; bad rows kept."""
    return ingest.decode_payloads(tables.envelopes(spark, root))


def payload_text(spark: SparkSession, root: str) -> DataFrame:
    """Each payload as text, flagging payloads that are not valid UTF-8."""
    return ingest.payload_inspection(tables.envelopes(spark, root))


def quarantine_undecodable(spark: SparkSession, root: str) -> DataFrame:
    """Load the envelopes: usable messages go to a warehouse table, and the rest, which is returned
    with the reason, to a quarantine table."""
    run, envelopes = new_run_folder(spark, "quarantine_undecodable"), tables.envelopes(spark, root)
    jobs.ingest_with_quarantine(envelopes, f"{run}/warehouse", f"{run}/quarantine")
    return written(spark, f"{run}/quarantine", ingest.quarantined(ingest.classify_payloads(envelopes)).schema)


def unwrap_relay_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages, unwrapping payloads a misconfigured relay wrapped."""
    return ingest.unwrap_payloads(tables.envelopes(spark, root))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes per 10-second window of publish time."""
    return ingest.batch_window_counts(tables.envelopes(spark, root))


def message_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Typed event time per message and the producer's zone offset."""
    return ingest.message_event_times(ingest.decode_payloads(tables.envelopes(spark, root)))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages whose fields break the published format, as written to a review table."""
    failing = ingest.message_format_checks(ingest.decode_payloads(tables.envelopes(spark, root)))
    review = new_run_folder(spark, "message_review")
    jobs.write_review(failing, review)
    return written(spark, review, failing.schema)


def dedupe_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """One envelope per message id."""
    return ingest.drop_redeliveries(tables.envelopes(spark, root))


def dedupe_by_event_id(spark: SparkSession, root: str) -> DataFrame:
    """One message per event id, the first published."""
    return ingest.first_per_event(ingest.decode_payloads(tables.envelopes(spark, root)))


def approx_distinct_events_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct event ids per UTC day of publish time."""
    d = ingest.decode_payloads(tables.envelopes(spark, root)).where(F.col("eventId").isNotNull())
    return (d.groupBy(times.utc_date(times.parse_rfc3339(F.col("publishTime"))).alias("day"))
            .agg(F.approx_count_distinct("eventId", rsd).alias("approx_events")))


def quarantine_daily_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages per day and reason beside the day before."""
    return ingest.daily_reasons(ingest.quarantined(ingest.classify_payloads(tables.envelopes(spark, root))))


# Reference SQL (DuckDB, session time zone UTC) stating what each report returns.
# Publish times are cut to microseconds before they are read.
_PUBLISH_INSTANT = r"CAST(regexp_replace(publishTime, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)"

BATCH_COUNTS_SQL = f"""
SELECT CAST(make_timestamp((epoch_us({_PUBLISH_INSTANT}) // 10000000) * 10000000) AS TIMESTAMPTZ) AS window_start,
       count(*) AS message_rows
FROM envelopes GROUP BY 1
"""

DEDUPE_REDELIVERED_SQL = """
SELECT messageId, any_value(recordData) AS recordData, any_value(publishTime) AS publishTime
FROM envelopes GROUP BY messageId
"""
