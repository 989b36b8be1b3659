"""Streams over small archives of several files, and loads of nothing or into named tables."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.plans.loads import read_warehouse
from ferryline.sources import tables
from ferryline.streaming import ingest as stream_ingest
from ferryline.streaming import jobs as stream_jobs
from ferryline.streaming.runtime import read_stream

START = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)


def _envelope(number: int, minute: float, payload: str | None = None) -> tuple:
    """An invented message with an event time so many minutes after START."""
    at = START + timedelta(minutes=minute)
    name = f"FastMessage_{int(at.timestamp() * 1000)}"
    text = payload or f'{{"name":"{name}","eventId":"e{number}","ingestionTs":"t{number}"}}'
    return bytearray(text.encode()), str(number), at.strftime("%Y-%m-%dT%H:%M:%SZ")


@pytest.fixture
def envelopes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), tables.ENVELOPE_SCHEMA)


def test_a_batch_takes_no_more_than_its_bytes(spark, envelopes, tmp_path):
    archive, table = str(tmp_path / "archive"), str(tmp_path / "table")
    for n in range(3):
        envelopes(_envelope(n, n)).coalesce(1).write.mode("append").parquet(archive)
    src = read_stream(spark, archive, tables.ENVELOPE_SCHEMA, batch_bytes=1)
    stream_ingest.ingest_to_batches(src, table, str(tmp_path / "checkpoint"))
    got = spark.read.parquet(table).groupBy("batch_id").count().collect()
    assert sorted(tuple(r) for r in got) == [(0, 1), (1, 1), (2, 1)]


def test_json_archive_is_a_stream_source(spark, envelopes, tmp_path):
    archive, table = str(tmp_path / "archive"), str(tmp_path / "table")
    envelopes(_envelope(1, 0), _envelope(2, 1)).write.json(archive)
    src = read_stream(spark, archive, tables.ENVELOPE_SCHEMA, fmt="json", options={"mode": "FAILFAST"})
    stream_ingest.ingest_to_files(src, table, str(tmp_path / "checkpoint"))
    assert {r.recordEvent for r in spark.read.parquet(table).collect()} == {"e1", "e2"}


def test_final_windows_leave_out_messages_beyond_the_watermark(spark, envelopes, tmp_path):
    archive, counts = str(tmp_path / "archive"), str(tmp_path / "counts")

    def arrive(*rows):
        envelopes(*rows).write.mode("append").parquet(archive)
        stream_jobs.watermarked_window_counts(read_stream(spark, archive, tables.ENVELOPE_SCHEMA), counts,
                                              str(tmp_path / "checkpoint"))

    arrive(_envelope(1, 0), _envelope(2, 0.5), _envelope(3, 30))
    arrive(_envelope(4, 0.2), _envelope(5, 25), _envelope(6, 60))
    got = {(r.minute, r.messages) for r in spark.read.parquet(counts).select(
        ((F.unix_seconds("window_start") - int(START.timestamp())) / 60).alias("minute"), "messages").collect()}
    assert got == {(0, 2), (25, 1), (30, 1)}


def test_relay_join_matches_every_record(spark, envelopes, tmp_path):
    log = [(bytearray(b"k"), bytearray(v), "quick-messages", 0, n, START + timedelta(seconds=n), 0)
           for n, v in enumerate([b"null", b"null", b"null", b'{"a":1}', b"lost"])]
    spark.createDataFrame(log, tables.TOPIC_RECORD_SCHEMA).write.parquet(str(tmp_path / "log"))
    wrapped = '{"schema":{"type":"string"},"payload":"{\\"a\\":1}"}'
    envelopes(*[_envelope(n, 1, "null") for n in range(4)], _envelope(9, 1, wrapped), _envelope(9, 1, wrapped)) \
        .write.parquet(str(tmp_path / "subscription"))
    stream_jobs.relay_join_stream(read_stream(spark, str(tmp_path / "log"), tables.TOPIC_RECORD_SCHEMA),
                                  read_stream(spark, str(tmp_path / "subscription"), tables.ENVELOPE_SCHEMA),
                                  str(tmp_path / "matches"), str(tmp_path / "checkpoint"))
    offsets = sorted(r.offset for r in spark.read.parquet(str(tmp_path / "matches")).collect())
    assert offsets == [0, 1, 2, 3]


def test_relay_join_compares_a_repeated_payload_only_nearby(spark, envelopes, tmp_path):
    # One made-up payload that comes again and again for 17 hours.
    sent, published = [7 * n for n in range(150)], [11 * n for n in range(95)]
    log = [(bytearray(b"k"), bytearray(b"null"), "quick-messages", 0, m, START + timedelta(minutes=m), 0) for m in sent]
    spark.createDataFrame(log, tables.TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "log"))
    envelopes(*[_envelope(m, m, "null") for m in published]).coalesce(1).write.parquet(str(tmp_path / "subscription"))
    checkpoint = str(tmp_path / "checkpoint")
    stream_jobs.relay_join_stream(read_stream(spark, str(tmp_path / "log"), tables.TOPIC_RECORD_SCHEMA),
                                  read_stream(spark, str(tmp_path / "subscription"), tables.ENVELOPE_SCHEMA),
                                  str(tmp_path / "matches"), checkpoint)
    got = sorted((r.offset, int(r.messageId)) for r in spark.read.parquet(str(tmp_path / "matches")).collect())
    assert got == [(s, p) for s in sent for p in published if s - 2 < p <= s + 60]

    join = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'symmetricHashJoin'").first()
    for side in ("left", "right"):
        state = (spark.read.format("statestore").option("operatorId", join.operatorId).option("batchId", 0)
                 .option("joinSide", side).load(checkpoint))
        compared = [r["count"] for r in state.groupBy("key").count().collect()]
        assert len(compared) > 3 and max(compared) < 60


def test_loading_nothing_leaves_no_file(spark, envelopes, tmp_path):
    assert jobs.ingest(envelopes(), str(tmp_path / "table")) == 0
    assert not (tmp_path / "table").exists()
    assert read_warehouse(spark, str(tmp_path / "table")).count() == 0


def test_named_table_is_filled_by_position(spark, envelopes):
    spark.sql("DROP TABLE IF EXISTS default.messages_by_position")
    spark.sql("CREATE TABLE default.messages_by_position (a STRING, b STRING, c STRING, d STRING) USING parquet")
    assert jobs.ingest(envelopes(_envelope(7, 0)), "default.messages_by_position", fmt="table") == 1
    row = spark.table("default.messages_by_position").first()
    assert (row.b, row.c) == ("e7", "t7")
    spark.sql("DROP TABLE default.messages_by_position")
