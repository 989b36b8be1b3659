"""Streaming jobs against their batch definitions: stream equals batch, a restart or
a crash neither loses nor doubles rows, and merges do not depend on batch bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.plans import loads, outbox, streams
from ferryline.sources import tables
from ferryline.streaming.jobs import relay_join_stream

COLS = ["recordName", "recordEvent", "recordTs"]


def _bag(df, cols=COLS):
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_rows(spark, sf001):
    return _bag(loads.ingest_subscription(spark, sf001))


def test_batch_ingest_is_one_row_per_envelope(spark, sf001, batch_rows):
    assert sum(batch_rows.values()) == tables.envelopes(spark, sf001).count()
    assert "null" not in {v for row in batch_rows for v in row}


@pytest.mark.parametrize("job", [streams.ingest_subscription_stream, streams.backfill_available_now,
                                 streams.ingest_restart, streams.ingest_crash_recovery])
def test_streams_equal_the_batch_ingest(spark, sf001, batch_rows, job):
    assert _bag(job(spark, sf001)) == batch_rows


def test_halves_equal_one_run(spark, sf001, batch_rows):
    df = loads.warehouse_append_halves(spark, sf001)
    assert _bag(df) == batch_rows
    assert df.select("loadTs").distinct().count() == 2


def test_stream_load_time_is_shared_within_a_batch(spark, sf001):
    df = streams.ingest_subscription_stream(spark, sf001)
    assert df.select("loadTs").distinct().count() == 1


def test_partitioned_ingest_keeps_rows_in_their_partition(spark, sf001, batch_rows):
    df = loads.ingest_partitioned_by_date(spark, sf001)
    assert _bag(df) == batch_rows
    from ferryline.operators.ingest import event_date
    assert df.where(~event_date(F.col("recordName")).eqNullSafe(F.col("event_date"))).count() == 0


def test_idempotent_load_equals_one_run(spark, sf001):
    df = loads.idempotent_load(spark, sf001)
    assert df.count() == df.select("messageId").distinct().count() == \
        tables.envelopes(spark, sf001).select("messageId").distinct().count()


def test_publish_stream_equals_batch_publish(spark, sf001):
    got = _bag(streams.publish_outbox_stream(spark, sf001), ["outbox_id", "key", "value", "topic"])
    want = _bag(outbox.publish_outbox(spark, sf001), ["outbox_id", "key", "value", "topic"])
    assert got == want


def test_publish_then_ingest_returns_the_stamped_messages(spark, sf001):
    got = loads.publish_then_ingest(spark, sf001)
    pub = outbox.publish_outbox(spark, sf001).select(F.from_json("value", "name STRING, eventId STRING, ingestionTs STRING").alias("m"))
    assert _bag(got) == _bag(pub.select("m.*"), ["name", "eventId", "ingestionTs"])


def test_quarantine_split_routes_every_row_once(spark, sf001):
    df = streams.stream_quarantine_split(spark, sf001)
    assert df.count() == tables.envelopes(spark, sf001).count()
    from ferryline.plans import subscription
    assert df.where(F.col("destination") == "quarantine").count() == subscription.quarantine_undecodable(spark, sf001).count()


def test_merge_new_keys_never_doubles(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), f"v{i}") for i in range(20)], "k STRING, v STRING")
    table = str(tmp_path / "t")
    assert jobs.merge_new_keys(spark, rows, table, "k") == 20
    assert jobs.merge_new_keys(spark, rows.where("k < '5'"), table, "k") == 0
    assert spark.read.parquet(table).count() == 20


def test_batch_counts_match_rows_written(spark, sf001):
    df = streams.batch_observed_counts(spark, sf001)
    assert df.where(F.col("input_rows") != F.col("written_rows")).count() == 0
    assert df.agg(F.sum("input_rows")).first()[0] == tables.envelopes(spark, sf001).count()


def test_relay_join_matches_every_record_of_a_repeated_payload(spark, tmp_path):
    # Made-up records: 40 retries in one minute, one record five hours later, one that was never
    # relayed, and one whose only message in its time bounds follows an equal one just before them.
    at = lambda hour, minute, second: f"2026-03-02 {hour:02}:{minute:02}:{second:02}"
    records = [(k, "again", at(1, 0, k)) for k in range(40)] + [(40, "again", at(6, 0, 0)), (41, "lost", at(1, 0, 0)),
                                                                (42, "edge", at(3, 1, 30))]
    messages = [("again", at(1, 0, k)) for k in range(40)] + [("again", at(6, 0, 5)), ("edge", at(3, 0, 10)), ("edge", at(3, 0, 40))]
    (spark.createDataFrame(records, "offset long, value string, at string").coalesce(1)
     .select(F.lit("quick-messages").alias("topic"), F.lit(0).alias("partition"), "offset", F.encode("value", "UTF-8").alias("value"),
             F.to_timestamp("at").alias("timestamp")).write.parquet(f"{tmp_path}/topic"))
    (spark.createDataFrame([(str(k), *m) for k, m in enumerate(messages)], "messageId string, data string, at string").coalesce(1)
     .select("messageId", F.encode("data", "UTF-8").alias("recordData"),
             F.date_format(F.to_timestamp("at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("publishTime")).write.parquet(f"{tmp_path}/messages"))
    source = lambda name: spark.readStream.schema(spark.read.parquet(f"{tmp_path}/{name}").schema).parquet(f"{tmp_path}/{name}")
    relay_join_stream(source("topic"), source("messages"), f"{tmp_path}/matches", f"{tmp_path}/checkpoint")
    got = Counter(r.offset for r in spark.read.parquet(f"{tmp_path}/matches").collect())
    assert got == Counter([*range(41), 42])
