"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from ferryline.functions import times
from ferryline.operators import logstats
from ferryline.plans import log_reports, relay_reports, subscription
from ferryline.sources import tables


def test_distinct_keys_per_hour(spark, sf001):
    log = tables.topic_log(spark, sf001)
    exact = logstats.hourly_topic_volume(log).select("topic", "hour", "distinct_keys")
    j = log_reports.approx_distinct_keys_hourly(spark, sf001).join(exact, ["topic", "hour"]).collect()
    errs = [abs(r["approx_keys"] - r["distinct_keys"]) / max(r["distinct_keys"], 1) for r in j]
    assert all(r["approx_keys"] == r["distinct_keys"] for r in j if r["distinct_keys"] <= 1)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_distinct_events_per_day(spark, sf001):
    d = subscription.decode_payloads(spark, sf001).where(F.col("eventId").isNotNull())
    exact = d.groupBy(times.utc_date(times.parse_rfc3339(F.col("publishTime"))).alias("day")) \
        .agg(F.countDistinct("eventId").alias("n"))
    for r in subscription.approx_distinct_events_daily(spark, sf001).join(exact, "day").collect():
        if r["n"] < 10:
            assert r["approx_events"] == r["n"]
        else:
            assert abs(r["approx_events"] - r["n"]) <= 0.05 * r["n"]


def _rank_ok(values, v, p):
    vals = sorted(values)
    n = len(vals)
    lo = sum(x < v for x in vals)
    hi = sum(x <= v for x in vals)
    target = p * n
    return v in vals and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_payload_size_percentiles(spark, sf001):
    log = tables.topic_log(spark, sf001).where(F.col("value").isNotNull())
    rows = log.select("topic", times.utc_date(F.col("timestamp")).alias("day"),
                      F.octet_length("value").alias("b")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["topic"], r["day"]), []).append(r["b"])
    got = log_reports.approx_payload_size_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["topic"], r["day"])]
        assert r["records"] == len(vals) and r["max_bytes"] == max(vals)
        for col, p in (("p50_bytes", 0.5), ("p90_bytes", 0.9), ("p99_bytes", 0.99)):
            assert _rank_ok(vals, r[col], p), (r, col)


def test_latency_percentiles(spark, sf001):
    lat = relay_reports.relay_latency(spark, sf001)
    hours = relay_reports.relay_latency_hourly(spark, sf001).collect()
    approx = {r["hour"]: r for r in relay_reports.approx_relay_latency_quantiles(spark, sf001).collect()}
    assert len(approx) == len(hours)
    rows = tables.topic_log(spark, sf001).select("partition", "offset", "timestamp").join(lat, ["partition", "offset"]) \
        .select(times.utc_hour(F.col("timestamp")).alias("hour"), "latency_us").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["hour"], []).append(r["latency_us"])
    for h, r in approx.items():
        assert r["records"] == len(groups[h])
        for col, p in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            assert _rank_ok(groups[h], r[col], p)


def test_heavy_keys_bounds(spark, sf001):
    log = tables.topic_log(spark, sf001)
    totals = {r["topic"]: r["n"] for r in log.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {(r["topic"], bytes(r["key"])): r["records"] for r in logstats.key_counts(log).collect()}
    got = {(r["topic"], bytes(r["key"])): r["approx_records"] for r in log_reports.approx_heavy_keys(spark, sf001).collect()}
    for (t, k), c in counts.items():
        if c >= 0.01 * totals[t]:
            assert (t, k) in got
    for (t, k), est in got.items():
        assert counts[(t, k)] >= 0.005 * totals[t]
        assert counts[(t, k)] <= est <= counts[(t, k)] + math.floor(0.005 * totals[t])
