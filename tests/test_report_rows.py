"""Reports on small tables whose expected rows are written down or counted in plain Python.

All messages are made up for the tests.
"""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from ferryline import jobs
from ferryline.functions.payloads import declared_schema
from ferryline.plans import streams, subscription
from ferryline.sources import named_tables, tables
from tests.compare import spark_rows

START = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)
EVENT = "0123abcd-0123-4abc-8abc-0123456789a{}"


def _message(name, event, time):
    return json.dumps({"name": name, "eventId": event, "ingestionTs": time})


#: Message id and payload; one id is delivered twice.
MESSAGES = [
    ("1", _message("FastMessage_1772452805000", EVENT.format(1), "2026-03-02 07:00:05.05")),
    ("1", _message("FastMessage_1772452805000", EVENT.format(1), "2026-03-02 07:00:05.05")),
    ("2", _message("it's", EVENT.format(2), "2026-03-02 12:00:65.05")),
    ("3", _message("FastMessage_1772452865999x", "E3", None)),
    ("4", "null"),
    ("5", _message("O'Neil", None, "t")),
    ("6", _message("typographic ’", EVENT.format(6), "2026-03-02 12:01:05.15")),
]
STORED = [
    ("FastMessage_1772452805000", EVENT.format(1), "2026-03-02 07:00:05.05", "2026-03-02 12:10:00.100"),
    ("FastMessage_1772452805000", EVENT.format(1), "2026-03-02 07:00:05.05", "2026-03-02 12:09:50.950"),
    ("FastMessage_1772452805000", EVENT.format(2), "2026-03-02 07:00:05.05", "2026-03-02 12:09:50.950"),
    ("O'Neil", "null", "t", "unknown"),
    ("null", "null", "null", "2026-03-02 12:09:50.950"),
    (None, "null", "null", "2026-03-02 12:09:40.940"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    sent = [(bytearray(text.encode()), number, "2026-03-02T12:00:00Z") for number, text in MESSAGES]
    spark.createDataFrame(sent, tables.ENVELOPE_SCHEMA).write.parquet(f"{root}/envelopes.parquet")
    spark.createDataFrame(STORED, tables.WAREHOUSE_SCHEMA).write.parquet(f"{root}/warehouse_rows.parquet")
    profile = "email STRING, first STRING, last STRING, company STRING, created_at STRING, country STRING"
    routes = [("profile-updates", None, "profiles", profile, None, 10, True), ("counts", None, "counts", "n BIGINT, Name STRING", None, 10, True),
              ("off", None, "off", "n BIGINT", None, 10, False)]
    spark.createDataFrame(routes, tables.ROUTE_SCHEMA).write.parquet(f"{root}/topic_routes.parquet")
    values = [("7", {"email": "a@b.c", "company": "x"}), ("7", {"email": "a@b.c", "company": None}), ("7", None),
              ("7", {"email": " A@b.c", "company": "y", "country": "DE"}), ("8", {"email": "a@b"}), ("x", {"email": "@b.c"})]
    log = [_record(key, None if v is None else json.dumps(v), n, "profile-updates") for n, (key, v) in enumerate(values)]
    counts = ['{"n":1,"Name":"a"}', '{"n":"1","name":"a"}', '{"n":null}', '{"N":2,"email":3}', "[1]", "{", None]
    log += [_record("k", v, n, "counts") for n, v in enumerate(counts)] + [_record("k", '{"n":1}', 0, "off")]
    log += [_record("k", "12345", n, "quick-messages") for n in (0, 5, 70)] + [_record("k", None, 70, "quick-messages")]
    spark.createDataFrame(log, tables.TOPIC_RECORD_SCHEMA).write.parquet(f"{root}/topic_log.parquet")
    return root


def _record(key, value, second, topic):
    return (bytearray(key.encode()), None if value is None else bytearray(value.encode()), topic, 0, second,
            START + timedelta(seconds=second), 0)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_time_of_messages(spark, folder):
    got = {r[0]: r[1:] for r in spark_rows(subscription.message_event_time(spark, folder))}
    local = int(datetime(2026, 3, 2, 7, 0, 5, tzinfo=timezone.utc).timestamp()) * 10**6
    assert got["1"] == (1772452805 * 10**6, local, -5)
    assert got["2"] == got["4"] == got["5"] == (None, None, None)
    assert got["3"] == (1772452865999 * 1000, None, None)
    assert len(got) == 6


def test_messages_that_break_the_format(spark, folder):
    assert _rows(subscription.validate_messages(spark, folder)) == Counter(
        [("2", False, True, False), ("3", False, False, False), ("5", False, False, False), ("6", False, True, True)])


def test_windows_of_streams(spark, folder):
    minute = int(START.timestamp()) * 10**6
    assert Counter(spark_rows(streams.event_time_minute_counts(spark, folder))) == Counter([(minute, 1), (minute + 60 * 10**6, 1)])
    want = Counter()
    for second, size in ((0, 5), (5, 5), (70, 5), (70, 0)):
        for s in range(second // 10 * 10 - 50, second + 1, 10):
            want[s] += 1
            want[s, "bytes"] += size
    got = {(r[0] - minute) // 10**6: r for r in spark_rows(streams.sliding_throughput(spark, folder))}
    assert {s: (r[2], r[3]) for s, r in got.items()} == {s: (want[s], want[s, "bytes"]) for s in want if isinstance(s, int)}


def test_routes_get_their_topics_records(spark, folder):
    assert _rows(streams.route_by_topic(spark, folder)) == Counter([("profiles", "profile-updates", 5), ("counts", "counts", 6)])


@pytest.mark.parametrize("job", ["ingest", "publish"])
def test_a_failure_between_two_tables_doubles_no_row(spark, folder, tmp_path, monkeypatch, job):
    made = datetime(2020, 1, 1, tzinfo=timezone.utc)  # the time that ids from 0 on stand for
    outbox = spark.createDataFrame([(n, "p", made if n else None, "t") for n in range(4)], tables.OUTBOX_SCHEMA)
    good, bad = f"{tmp_path}/good", f"{tmp_path}/bad"

    def start(name):
        if job == "ingest":
            return jobs.ingest_with_quarantine(tables.envelopes(spark, folder), good, bad, run=name)
        return jobs.publish_checked_outbox(outbox, good, bad, run=name)

    calls = []

    def failing(rows, table, run):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("stopped between the tables")
        return named_tables.append_once(rows, table, run)

    monkeypatch.setattr(jobs, "append_once", failing)
    with pytest.raises(OSError):
        start("monday")
    monkeypatch.undo()
    first = start("monday")
    counts = lambda: tuple(spark.read.parquet(t).count() for t in (good, bad))
    assert counts() == first and sum(first) == (len(MESSAGES) if job == "ingest" else 4)
    start("monday")
    assert counts() == first
    start("tuesday")
    assert counts() == tuple(2 * n for n in first)


def test_merging_events_in_parts_gives_the_same_table(spark, tmp_path):
    rows = [(bytearray(_message(f"FastMessage_{n}000", EVENT.format(n % 3), "t").encode()), str(n), f"2026-03-02T12:00:{50 - n}Z")
            for n in range(10, 22)] + [(bytearray(b"damaged"), "9", None)]
    envelopes = spark.createDataFrame(rows, tables.ENVELOPE_SCHEMA)
    whole = jobs.curate_events(spark, envelopes, f"{tmp_path}/whole")
    events = None
    for part in ("messageId < 14", "messageId >= 13", "messageId % 5 = 0"):
        events = jobs.curate_events(spark, envelopes.where(part), f"{tmp_path}/parts", events)
    assert _rows(events) == _rows(whole)
    assert {(r.messageId, r.messages) for r in whole.collect()} == {("21", 4), ("20", 4), ("19", 4)}
    assert spark.read.parquet(f"{tmp_path}/parts/quarantine").count() == 1
