"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. The distinct blocks, sorted, get integer names; then
adjacent pairs of names are named the same way until one name stands for each whole text. Equal
names mean equal texts, without any hash that could collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.sources.workspace import checkpointed

BLOCK_BYTES = 4096
_ROW = ["row", "doc_id", "text_sha256", "blocks"]


def _named(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `name`: one integer for each distinct value of `columns`, by its place in sorted order
    within its hash partition. The result is kept, as a later run could deal partitions anew."""
    names = (parts.select(*columns).distinct().sortWithinPartitions(*columns)
             .select(*columns, F.monotonically_increasing_id().alias("name")))
    return checkpointed(parts.join(names, columns).drop(*columns))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group of equal texts of every document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id is kept, and keep_id is that doc_id; of rows
    that share it, one is kept. A null text counts as empty, and a null doc_id as smaller than
    all others. text_sha256 is the lowercase hex digest of the text in UTF-8. Other columns are
    ignored.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = (documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), data.alias("data"))
            .withColumn("text_sha256", F.sha2("data", 256))
            .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.octet_length("data") / BLOCK_BYTES)).cast("int")))
    pieces = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda k: F.substring("data", k * BLOCK_BYTES + 1, BLOCK_BYTES))
    level = _named(rows.select(*_ROW, F.posexplode(pieces).alias("place", "block")), ["block"])
    whole, width = level.where("blocks = 1"), level.agg(F.max("blocks")).first()[0] or 1
    level = level.where("blocks > 1")
    while width > 1:
        width = -(-width // 2)
        even = F.col("place") % 2 == 0
        pairs = (level.groupBy(*_ROW, F.floor(F.col("place") / 2).cast("int").alias("half"))
                 .agg(F.max(F.when(even, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
        level = _named(pairs.withColumnRenamed("half", "place"), ["left", "right"])
    whole = whole.select(*_ROW, "name").union(level.select(*_ROW, "name"))
    groups = (whole.groupBy("blocks", "name")
              .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")))
    return (whole.join(groups, ["blocks", "name"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"))
