"""Table-writing steps: quarantine before publish, atomic replacement, backfill."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ferryline import jobs
from ferryline.plans import outbox, subscription
from ferryline.sources import tables


def test_checked_outbox_publishes_only_passing_rows(spark, sf001, tmp_path):
    sent, held = jobs.publish_checked_outbox(tables.outbox(spark, sf001), str(tmp_path / "topic"),
                                             str(tmp_path / "held"))
    failing = outbox.outbox_time_check(spark, sf001)
    assert held == failing.count()
    assert sent + held == tables.outbox(spark, sf001).count()
    published = spark.read.parquet(str(tmp_path / "topic"))
    want = outbox.publish_outbox(spark, sf001).join(failing, "outbox_id", "left_anti").count()
    assert published.count() == want


def test_republished_rows_are_found_by_their_header(spark, sf001, tmp_path):
    rows, routes = tables.outbox(spark, sf001), tables.topic_routes(spark, sf001)
    headers = tables.read_table(spark, sf001, "record_headers")
    assert jobs.republish_missing(rows, headers, routes, str(tmp_path / "first")) > 0
    sent = spark.read.parquet(str(tmp_path / "first")).select(
        F.col("headers")[0]["value"].cast("string").cast("bigint").alias("outbox_id"))
    known = headers.select("outbox_id").unionByName(sent)
    assert jobs.republish_missing(rows, known, routes, str(tmp_path / "second")) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_reasons_against_plain_counting(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    seen = {(r.publishTime[:10], r.reason, r.messageId) for r in subscription.quarantine_undecodable(spark, root).collect()}
    counts = Counter((date.fromisoformat(day), reason) for day, reason, _ in seen)
    want = {(day, reason, n, counts[day - timedelta(days=1), reason]) for (day, reason), n in list(counts.items())}
    assert {tuple(r) for r in subscription.quarantine_daily_reasons(spark, root).collect()} == want


def test_compaction_keeps_rows_in_fewer_files(spark, tmp_path):
    rows = spark.range(40).selectExpr("id % 7 AS a", "IF(id % 5 = 0, NULL, 'x') AS b", "id % 10 AS batch_id")
    rows.write.partitionBy("batch_id").parquet(str(tmp_path / "small"))
    got = jobs.compact(spark, str(tmp_path / "small"), str(tmp_path / "large"))
    assert len(got.inputFiles()) == 1 < len(spark.read.parquet(str(tmp_path / "small")).inputFiles())
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, rows.collect()))


def test_compaction_shares_large_files_among_tasks(spark, tmp_path):
    table, rows = str(tmp_path / "mixed"), 24_060
    for part in (spark.range(0, 24_000, 1, 4), spark.range(24_000, rows, 1, 60)):
        part.select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).write.mode("append").parquet(table)
    got = jobs.compact(spark, table, str(tmp_path / "large"), file_bytes=600_000)
    sizes = [f.stat().st_size for f in (tmp_path / "large").glob("*.parquet")]
    assert 1 < len(sizes) < 10 and max(sizes) < 800_000
    assert (got.count(), got.select("id").distinct().count()) == (rows, rows)
