"""Merges that go on where an earlier run stopped, and the table of curated events, on small
made-up messages and records."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.functions.payloads import declared_schema
from ferryline.operators import consumers, profiles, relay
from ferryline.operators.ingest import curated_events
from ferryline.sources import tables
from ferryline.streaming import jobs as stream_jobs
from ferryline.streaming.runtime import read_stream

START = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
EVENT = "0000000{}-0000-4000-8000-000000000000"
PROFILE = "id BIGINT, email STRING, first STRING, last STRING, company STRING, created_at STRING, country STRING"


def _record(key, value, offset, partition=0, topic="profile-updates", second=None):
    data = lambda text: None if text is None else bytearray(text.encode())
    at = START + timedelta(seconds=offset if second is None else second)
    return data(key), data(value), topic, partition, offset, at, 0


@pytest.fixture
def log(spark):
    return lambda *rows: spark.createDataFrame(list(rows), tables.TOPIC_RECORD_SCHEMA)


def test_folded_updates_give_the_same_profiles(spark, log, tmp_path):
    archive, table = str(tmp_path / "log"), str(tmp_path / "profiles")
    email = lambda name: f'{{"email":"{name}"}}'
    arrivals = [[_record("0123", email("a"), 0), _record("5", email("b"), 1)],
                [_record("123", email("c"), 2), _record("x", email("no"), 3)],
                [_record("5", None, 4)],
                [_record("7", email("d"), 5), _record("123", email("late"), 6, second=1)],
                [_record("8", email("p0"), 7, 0), _record("8", email("p1"), 7, 1)]]
    for rows in arrivals:
        log(*rows).coalesce(1).write.mode("append").parquet(archive)
        stream_jobs.profile_merge_stream(read_stream(spark, archive, tables.TOPIC_RECORD_SCHEMA), table,
                                         str(tmp_path / "checkpoint"), fold_every=2)
    assert sorted(p.name for p in (tmp_path / "profiles" / "folded").iterdir()) == ["batch_id=1", "batch_id=3"]
    got = stream_jobs.profiles_table(spark, table, declared_schema(PROFILE), fold_every=2).collect()
    assert {(r.id, r.email) for r in got} == {(123, "c"), (7, "d"), (8, "p1")}


def test_history_does_not_depend_on_how_records_arrive(log):
    rng = random.Random(4)
    rows = [_record(str(rng.randrange(4)), rng.choice([None, "{}", "{}"]), n, second=rng.randrange(60) * 600) for n in range(80)]
    want = set()
    for key in {bytes(r[0]) for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[5], r[4]))
        for r, after in zip(own, own[1:] + [None]):
            if r[1] is not None:
                want.add((int(key), r[4], (after[5] - r[5]).total_seconds() if after else None))
    history = None
    rng.shuffle(rows)
    for part in (rows[:30], rows[20:50], rows[50:]):
        history = profiles.extended_history(history, log(*part))
    seconds = (F.unix_seconds("valid_to") - F.unix_seconds("valid_from")).alias("seconds")
    got = profiles.profile_versions(history, declared_schema(PROFILE)).select("id", "offset", seconds).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_consumer_reads_each_record_once_over_two_runs(spark, log, tmp_path):
    commits, table = str(tmp_path / "commits"), str(tmp_path / "table")
    spark.createDataFrame([("g", "t", 0, 1, START, None), ("other", "t", 1, 9, START, None)],
                          tables.COMMIT_SCHEMA).write.parquet(commits)
    first = [_record("k", "v", n, p, "t") for n in range(3) for p in (0, 1)]
    assert jobs.consume(log(*first), commits, "g", table) == 5
    assert jobs.consume(log(*first), commits, "g", table) == 0
    assert jobs.consume(log(*first, _record("k", "v", 3, 1, "t")), commits, "g", table) == 1
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(table).collect())
    assert got == [(0, 1), (0, 2), (1, 0), (1, 1), (1, 2), (1, 3)]


def _envelope(number, text, second):
    at = START + timedelta(seconds=second)
    return bytearray(text.encode()), str(number), at.strftime("%Y-%m-%dT%H:%M:%SZ")


def test_curated_events_do_not_change_when_loaded_again(spark, tmp_path):
    message = lambda event, name: f'{{"name":"{name}","eventId":"{event}","ingestionTs":"t"}}'
    inner = message(EVENT.format(2), "FastMessage_1000").replace('"', '\\"')
    rows = [_envelope(10, message(EVENT.format(1), "FastMessage_2000"), 5),
            _envelope(9, "\ufeff" + message(EVENT.format(1), "first"), 5),
            _envelope(9, "\ufeff" + message(EVENT.format(1), "first"), 5),
            _envelope(11, f'{{"schema":{{}},"payload":"\ufeff{inner}"}}', 1),
            _envelope(12, message("damaged", "n"), 0), _envelope(13, "", 0)]
    envelopes = spark.createDataFrame(rows, tables.ENVELOPE_SCHEMA)
    good, bad = str(tmp_path / "messages"), str(tmp_path / "quarantine")
    assert jobs.curate(spark, envelopes.where("messageId <> '9'"), good, bad) == (2, 2)
    assert jobs.curate(spark, envelopes, good, bad) == (1, 0)
    assert jobs.curate(spark, envelopes, good, bad) == (0, 0)
    got = {r.eventId: r for r in curated_events(spark.read.parquet(good)).withColumn("ms", F.unix_millis("event_time")).collect()}
    assert {e: (r.messageId, r.name, r.ms, r.messages) for e, r in got.items()} == {
        EVENT.format(1): ("9", "first", None, 2), EVENT.format(2): ("11", "FastMessage_1000", 1000, 1)}


def test_end_to_end_latency_counts_each_stop(spark, log):
    ids = [(int((START - datetime(2020, 1, 1, tzinfo=timezone.utc)).total_seconds()) * 1000 << 22) + n for n in range(5)]
    outbox = spark.createDataFrame([(i, "p", START, None) for i in ids[:4]] + [(ids[4], "p", None, None)], tables.OUTBOX_SCHEMA)
    text = [f'{{"name":"n{n}","eventId":"e{n}"}}' for n in range(3)]
    records = log(*[_record("k", t, n, topic="quick-messages") for n, t in enumerate(text)], _record("k", text[0], 3, topic="quick-messages"))
    headers = spark.createDataFrame([("quick-messages", 0, n, ids[n % 3]) for n in range(4)] + [("quick-messages", 0, 9, None)],
                                    "topic string, partition long, offset long, outbox_id long")
    envelopes = spark.createDataFrame([_envelope(n, text[n], n) for n in (0, 1)], tables.ENVELOPE_SCHEMA)
    loaded = spark.createDataFrame([("n0", "e0", "null", "2026-03-02 12:00:07.07"), ("n0", "e0", "null", "2026-03-02 12:00:03.03"),
                                    ("n1", "e1", "null", "unknown"), ("n2", "e2", "null", "2026-03-02 12:00:03.03")],
                                   tables.WAREHOUSE_SCHEMA)
    rows = relay.end_to_end_latency(outbox, headers, records, envelopes, loaded).collect()
    assert [tuple(r)[1:] for r in rows] == [(4, 3, 2, 1, 3_000_000, 3_000_000, 3_000_000)]


def test_commits_follow_the_records_read(log):
    got = consumers.next_commits(log(_record("k", "v", 4, 2, "t"), _record("k", "v", 7, 2, "t")), "g").first()
    assert (got.group_id, got.topic, got.partition, got.committed_offset) == ("g", "t", 2, 8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_changes_turn_old_profiles_into_new_ones(spark, data_root, folder):
    records, schema = profiles.profile_records(tables.topic_log(spark, f"{data_root}/{folder}")), declared_schema(PROFILE)
    since = datetime(2026, 3, 9, tzinfo=timezone.utc)

    def state(rows):
        return {r.id: tuple(r)[2:] for r in profiles.profile_upsert(rows, schema).collect()}

    old, new = state(records.where(F.unix_micros("timestamp") < int(since.timestamp()) * 1_000_000)), state(records)
    changes = profiles.net_changes(records, schema, since)
    got = {r.id: (r.op, r.changed, tuple(r)[3:]) for r in changes.collect()}
    wanted = {}
    for k in old.keys() | new.keys():
        if k not in old:
            wanted[k] = "insert", None, new[k]
        elif k not in new:
            wanted[k] = "delete", None, (None,) * 6
        elif old[k] != new[k]:
            wanted[k] = "update", [f for f, a, b in zip(profiles.PROFILE_FIELDS, old[k], new[k]) if a != b], new[k]
    assert got == wanted and len(got) == changes.count()
    sent = {int(r.key): r.value and tuple(json.loads(r.value).values())[1:] for r in profiles.change_records(changes, "t").collect()}
    assert sent == {k: None if op == "delete" else fields for k, (op, _, fields) in wanted.items()}
