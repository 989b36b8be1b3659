"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

Rows are shuffled within their source and ranked; sorted by fractional rank, the sources
interleave in proportion, and equal cuts of that order are the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranks are counted within this many buckets of equal expected size, so that no source and no
#: shard is ever sorted in one task.
BUCKET_BITS = 12


def _counted_before(rows: DataFrame, group: list[str], bucket: str) -> DataFrame:
    """For each bucket, how many rows its group has in the buckets before it, and in all."""
    within = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    return (rows.groupBy(*group, bucket).agg(F.count("*").alias("n"))
            .select(*group, bucket, F.sum("n").over(within).alias("total"),
                    (F.sum("n").over(within.orderBy(bucket)) - F.col("n")).alias("before")))


def interleaved_shards(rows: DataFrame, shards: int = 8, seed: int = 17, ties: tuple[str, ...] = ()) -> DataFrame:
    """`rows` (with doc_id and source) with shard and slot.

    shard runs from 0 to `shards` - 1 and slot without gaps from 0 within each. The sizes of any
    two shards differ by one row at most, and each source has its share in every shard. The seed
    fixes the shuffle; `ties` are columns that order rows with equal doc_ids. A null source is
    one of its own. Columns named shard or slot are replaced.
    """
    kept = rows.drop("shard", "slot")
    stratum, ties = ["_stratum"], [F.col(c) for c in ties]
    shuffled = (kept.withColumn("_stratum", F.concat(F.lit("="), F.col("source").cast("string")))
                .withColumn("_stratum", F.coalesce("_stratum", F.lit("")))
                .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
                .withColumn("_bucket", F.shiftright("_order", 64 - BUCKET_BITS)))
    rank = F.row_number().over(Window.partitionBy("_stratum", "_bucket").orderBy("_order", "doc_id", *ties))
    ranked = (shuffled.join(_counted_before(shuffled, stratum, "_bucket"), ["_stratum", "_bucket"])
              .withColumn("_rank", (F.col("before") + rank - 0.5) / F.col("total"))
              .withColumn("_bucket", F.floor(F.col("_rank") * (1 << BUCKET_BITS)))
              .drop("before", "total"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_rank", "_stratum", "_order", "doc_id", *ties)) - 1
    placed = (ranked.join(_counted_before(ranked, [], "_bucket"), "_bucket")
              .withColumn("_place", F.col("before") + place)
              .withColumn("shard", F.floor(F.col("_place") * shards / F.col("total")).cast("int")))
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return placed.withColumn("slot", F.col("_place") - first).select(*kept.columns, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder of its own under `path`, in many files."""
    sharded.write.partitionBy("shard").parquet(path)
