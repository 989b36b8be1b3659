"""Relay and subscription reports against plain-Python versions that read the Parquet
files row by row."""

import json
import math
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ferryline.plans import relay_reports, subscription


def _us(text):
    return int(datetime.fromisoformat(text).timestamp() * 1_000_000) if text else None


def _exact_us(text):
    dt = datetime.fromisoformat(text)
    return (int(dt.timestamp()) * 1_000_000) + dt.microsecond if dt.timestamp() >= 0 else None


def _inner(data):
    try:
        o = json.loads(data.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if isinstance(o, dict) and "schema" in o and "payload" in o and isinstance(o["payload"], str):
        return o["payload"].encode("utf-8")
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    root = f"{data_root}/{request.param}"
    log = pq.read_table(f"{root}/topic_log.parquet").to_pylist()
    env = pq.read_table(f"{root}/envelopes.parquet").to_pylist()
    return root, log, env


def _candidates(log):
    return [r for r in log if r["topic"] == "quick-messages" and r["value"] is not None and len(r["value"]) > 0]


def _first_seen(env):
    first = {}
    for e in env:
        d = e["recordData"]
        if not d:
            continue
        t = _exact_us(e["publishTime"])
        for p in {d, _inner(d)} - {None}:
            if p not in first or t < first[p]:
                first[p] = t
    return first


def test_lost_records(spark, folder):
    root, log, env = folder
    seen = _first_seen(env)
    want = Counter((r["partition"], r["offset"]) for r in _candidates(log) if r["value"] not in seen)
    got = Counter((r["partition"], r["offset"]) for r in relay_reports.relay_lost_records(spark, root).collect())
    assert got == want


def test_latency_and_hourly_percentiles(spark, folder):
    root, log, env = folder
    seen = _first_seen(env)
    want = {}
    for r in _candidates(log):
        if r["value"] in seen:
            ts = r["timestamp"]
            rec_us = int(ts.timestamp()) * 1_000_000 + ts.microsecond
            want[(r["partition"], r["offset"])] = (seen[r["value"]] - rec_us, rec_us)
    got = {(r["partition"], r["offset"]): r["latency_us"] for r in relay_reports.relay_latency(spark, root).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    hours = {}
    for lat, rec_us in want.values():
        hours.setdefault(rec_us // 3_600_000_000, []).append(lat)
    hourly = {int(r["hour"].timestamp()) // 3600: (r["records"], r["p50_us"], r["p99_us"], r["max_us"])
              for r in relay_reports.relay_latency_hourly(spark, root).collect()}
    for h, vals in hours.items():
        vals.sort()
        n = len(vals)
        assert hourly[h] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.99 * n) - 1], vals[-1])
    assert len(hourly) == len(hours)


def test_reconciliation_and_foreign(spark, folder):
    root, log, env = folder
    topic = Counter(r["value"] for r in _candidates(log))
    sub = {}
    for e in env:
        d = e["recordData"]
        if d:
            p = _inner(d) or d
            sub.setdefault(p, set()).add(e["messageId"])
    want = {p: (topic.get(p, 0), len(sub.get(p, ())), len(sub.get(p, ())) - topic.get(p, 0))
            for p in set(topic) | set(sub) if topic.get(p, 0) != len(sub.get(p, ()))}
    got = {bytes(r["payload"]): (r["topic_records"], r["subscription_messages"], r["diff"])
           for r in relay_reports.relay_reconciliation(spark, root).collect()}
    assert got == want
    values = {r["value"] for r in log if r["topic"] == "quick-messages" and r["value"] is not None}
    foreign = {e["messageId"] for e in env if e["recordData"] and e["recordData"] not in values
               and _inner(e["recordData"]) not in values}
    assert {r["messageId"] for r in relay_reports.foreign_messages(spark, root).collect()} == foreign


def test_relay_duplicates(spark, folder):
    root, _, env = folder
    ids = {}
    for e in env:
        if e["recordData"]:
            ids.setdefault(e["recordData"], set()).add(e["messageId"])
    want = {p: sorted(v, key=int) for p, v in ids.items() if len(v) >= 2}
    got = {bytes(r["payload"]): list(r["message_ids"]) for r in relay_reports.relay_duplicates(spark, root).collect()}
    assert got == want


def test_wrapped_windows_partition_the_wrapped_messages(spark, folder):
    root, _, env = folder
    first = {}
    for e in env:
        first.setdefault(e["messageId"], e)
    order = sorted(first.values(), key=lambda e: (_exact_us(e["publishTime"]), int(e["messageId"])))
    runs, cur = [], None
    for e in order:
        w = bool(e["recordData"]) and _inner(e["recordData"]) is not None
        if w:
            t = _exact_us(e["publishTime"])
            cur = [t, t, 1] if cur is None else [cur[0], t, cur[2] + 1]
        elif cur is not None:
            runs.append(tuple(cur))
            cur = None
    if cur is not None:
        runs.append(tuple(cur))
    got = sorted((int(r["first_publish"].timestamp() * 1e6), int(r["last_publish"].timestamp() * 1e6), r["messages"])
                 for r in relay_reports.wrapped_window(spark, root).collect())
    assert sum(g[2] for g in got) == sum(r[2] for r in runs)
    assert len(got) == len(runs)


def test_dedupe_by_event_id_keeps_the_first_published(spark, folder):
    root, _, env = folder
    decoded = {r["messageId"]: r for r in subscription.decode_payloads(spark, root).collect()}
    best = {}
    for e in env:
        ev = decoded[e["messageId"]]["eventId"]
        if ev is None:
            continue
        k = (_exact_us(e["publishTime"]), int(e["messageId"]))
        if ev not in best or k < best[ev][0]:
            best[ev] = (k, e["messageId"])
    got = {r["eventId"]: r["messageId"] for r in subscription.dedupe_by_event_id(spark, root).collect()}
    assert got == {ev: v[1] for ev, v in best.items()}
