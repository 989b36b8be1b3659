"""Top-k and exact percentiles that scale with the data.

``top_k`` relies on Spark's window group limit: a ``row_number() <= k`` filter makes
every map task keep only its own k best rows per group before the shuffle, so a group
holding most of the data still moves only k rows per input partition.

``nearest_rank`` finds exact nearest-rank percentiles without sorting a whole group
in one task: values are counted per coarse bucket, prefix sums over the small bucket
table locate the bucket holding each wanted rank, and only the distinct values of those
buckets are ranked, by their counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def value_bucket(v: Column, per_octave: int = 16) -> Column:
    """Bucket number that never decreases as ``v`` grows: ``per_octave`` buckets per
    power of two, mirrored for negative values."""
    pos = F.floor(F.log2(v.cast("double") + 1) * per_octave)
    neg = -F.floor(F.log2(1 - v.cast("double")) * per_octave) - 1
    return F.when(v >= 0, pos).otherwise(neg).cast("bigint")


def nearest_rank(df: DataFrame, group: Sequence[str], value: str,
                 percents: Mapping[str, int]) -> DataFrame:
    """Per group, for each ``name -> p`` in ``percents`` (p in whole percent, 1..100),
    the smallest value v such that at least p% of the group's values are at most v.

    Returns one row per group with ``n`` (values), ``max`` and one column per name.
    """
    group = list(group)
    d = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    d = d.withColumn("_b", value_bucket(F.col("_v")))
    counts = d.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_bmax"))
    wcum = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*group)
    cum = counts.select(*group, "_b", "_c", F.sum("_c").over(wcum).alias("_cum"),
                        F.sum("_c").over(wall).alias("n"), F.max("_bmax").over(wall).alias("max"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(int(p)).alias("p")) for name, p in percents.items()])
    targets = (cum.select("*", F.explode(wanted).alias("_t"))
               .withColumn("_rank", ((F.col("_t.p") * F.col("n") + 99) / 100).cast("bigint"))
               .where((F.col("_cum") - F.col("_c") < F.col("_rank")) & (F.col("_rank") <= F.col("_cum")))
               .select(*group, "_b", "n", "max", F.col("_t.name").alias("_name"),
                       (F.col("_rank") - (F.col("_cum") - F.col("_c"))).alias("_pos")))
    values = d.groupBy(*group, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (values.join(targets, on=group + ["_b"], how="inner").withColumn("_upto", F.sum("_c").over(w))
              .where((F.col("_upto") - F.col("_c") < F.col("_pos")) & (F.col("_pos") <= F.col("_upto"))))
    aggs = [F.max(F.when(F.col("_name") == name, F.col("_v"))).alias(name) for name in percents]
    return picked.groupBy(*group).agg(F.max("n").alias("n"), F.max("max").alias("max"), *aggs)
