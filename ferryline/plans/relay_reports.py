"""Reports comparing the log topic with the subscription the relay feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators import relay
from ferryline.sources import tables


def relay_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payloads whose topic record count and subscription message count differ."""
    return relay.relay_reconciliation(tables.topic_log(spark, root), tables.envelopes(spark, root))


def relay_lost_records(spark: SparkSession, root: str) -> DataFrame:
    """Topic records whose payload never reached the subscription."""
    return relay.lost_records(tables.topic_log(spark, root), tables.envelopes(spark, root))


def relay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Payloads the relay published under more than one message id."""
    return relay.relay_duplicates(tables.envelopes(spark, root))


def foreign_messages(spark: SparkSession, root: str) -> DataFrame:
    """Subscription messages that did not come from the topic."""
    return relay.foreign_messages(tables.envelopes(spark, root), tables.topic_log(spark, root))


def relay_latency(spark: SparkSession, root: str) -> DataFrame:
    """Microseconds from each topic record to its first envelope."""
    return relay.relay_latency(tables.topic_log(spark, root), tables.envelopes(spark, root)) \
        .select("partition", "offset", "latency_us")


def relay_latency_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact hourly p50, p99 and maximum of relay latency."""
    return relay.relay_latency_hourly(relay.relay_latency(tables.topic_log(spark, root), tables.envelopes(spark, root)))


def relay_end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per hour, how far outbox rows came and how long they took from creation to load."""
    return relay.end_to_end_latency(tables.outbox(spark, root), tables.read_table(spark, root, "record_headers"),
                                    tables.topic_log(spark, root), tables.envelopes(spark, root),
                                    tables.warehouse_rows(spark, root))


def approx_relay_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly p50, p95 and p99 of relay latency."""
    return relay.relay_latency_quantiles(relay.relay_latency(tables.topic_log(spark, root), tables.envelopes(spark, root)))


def wrapped_window(spark: SparkSession, root: str) -> DataFrame:
    """Time ranges in which the relay wrapped every payload."""
    return relay.wrapped_windows(tables.envelopes(spark, root))
