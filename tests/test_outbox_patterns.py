"""Route time patterns applied to outbox rows, against plain Python formatting."""

import pyarrow.parquet as pq
import pytest

from ferryline.plans import outbox


def _fmt(ts, pattern):
    if ts is None or pattern is None:
        return None
    if pattern == "yyyy-MM-dd HH:mm:ss.ms":
        return ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{ts.minute}{ts.second}"
    if pattern == "yyyy-MM-dd'T'HH:mm:ss.SSSX":
        return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"
    if pattern == "yyyy-MM-dd HH:mm:ss.SSS":
        return ts.strftime("%Y-%m-%d %H:%M:%S.") + f"{ts.microsecond // 1000:03d}"
    raise AssertionError(f"pattern {pattern!r} has no Python counterpart in this test")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stamp_by_route_pattern(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    routes = {r["topic"]: r["time_pattern"] for r in pq.read_table(f"{root}/topic_routes.parquet").to_pylist()}
    rows = pq.read_table(f"{root}/outbox.parquet").to_pylist()
    want = {}
    for r in rows:
        topic = r["topic"] if r["topic"] is not None else "quick-messages"
        ts = r["created_at"]
        want[r["outbox_id"]] = (topic, _fmt(ts.astimezone(ts.tzinfo) if ts else None, routes.get(topic)))
    got = {r["outbox_id"]: (r["route_topic"], r["ingestionTs"]) for r in outbox.stamp_by_route_pattern(spark, root).collect()}
    assert got == want
