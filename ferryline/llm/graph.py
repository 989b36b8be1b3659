"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.sources.workspace import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """Root of every node of `edges` (columns a, b): the smallest node it is linked with.

    Returns (node, root) for each node but the roots themselves. Alternates the large-star
    and small-star steps, which re-hang neighbours under the smallest one, until nothing
    changes; the number of rounds grows with the logarithm of the longest chain. Each round
    is written to the session's checkpoint folder, so a lost executor costs no earlier round.
    """
    edges = checkpointed(edges.where("a <> b")
                         .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while before != (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()):
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = checkpointed(large.join(least, "u").select(F.explode(stars).alias("e"))
                             .select("e.*").where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
