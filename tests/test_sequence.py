"""The bucketed scans and rankings equal their plain, single-task definitions."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferryline.operators.ranking import nearest_rank, top_k
from ferryline.operators.sequence import with_next, with_previous, with_running_max


def _rows(n=600, keys=3, seed=7):
    rnd = random.Random(seed)
    # A hot key holds most rows, so it spans many buckets.
    return [(("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(keys)}"), i, rnd.randrange(-50, 1000))
            for i in rnd.sample(range(10_000), n)]


def test_previous_next_and_running_max_match_plain_windows(spark):
    df = spark.createDataFrame(_rows(), "k STRING, o BIGINT, v BIGINT")
    bucket = F.floor(F.col("o") / 97)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = with_previous(df, ["k"], ["o"], bucket, ["v"])
    got = with_next(got, ["k"], ["o"], bucket, ["v"])
    got = with_running_max(got, ["k"], ["o"], bucket, "v", "m")
    got = got.select("k", "o", F.col("prev_v").alias("p"), F.col("next_v").alias("n"), "m")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_nearest_rank_is_exact(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([rnd.randrange(-10**6, 10**6), rnd.randrange(0, 50), 7])) for g in range(4)
            for _ in range(rnd.randrange(1, 400))]
    df = spark.createDataFrame(rows, "g INT, v BIGINT")
    got = {r["g"]: (r["n"], r["p50"], r["p99"]) for r in nearest_rank(df, ["g"], "v", {"p50": 50, "p99": 99}).collect()}
    for g in range(4):
        vals = np.sort(np.array([v for gg, v in rows if gg == g]))
        n = len(vals)
        want = (n, int(vals[-(-50 * n // 100) - 1]), int(vals[-(-99 * n // 100) - 1]))
        assert got[g] == want


def test_top_k_keeps_ties_by_the_second_order(spark):
    rows = [("t", bytes([i % 5]), 10 - i // 5) for i in range(40)]
    df = spark.createDataFrame(rows, "topic STRING, key BINARY, records BIGINT")
    got = top_k(df, ["topic"], [F.col("records").desc(), F.col("key").asc()], 3).orderBy("rank").collect()
    assert [(bytes(r["key"]), r["records"]) for r in got] == [(b"\x00", 10), (b"\x01", 10), (b"\x02", 10)]
