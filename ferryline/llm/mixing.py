"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents, which starts over when it runs out. A document's
virtual finish time is the words that its queue has given with it, divided by the source's
target. All sources reach their targets at virtual time 1, where the mix has all its words, so
the queues are cut there. Sorted by finish time, the sources interleave by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.sources.workspace import checkpointed, saved

#: A source's words are added up within this many buckets of its shuffled order, so that no source
#: is ever sorted in one task.
BUCKET_BITS = 12


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows`, of few columns, with `number`: their place in the given order, from 0. Each task
    counts its own range of the order."""
    ranged = checkpointed(rows.orderBy(*order).select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
                          .withColumn("task", F.shiftright("at", 33)))
    before = (ranged.groupBy("task").agg(F.count("*").alias("n"))
              .select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before")))
    place = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.join(F.broadcast(before), "task").select("row.*", place.alias("number"))


def targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """`sources` (source, source_size, weight) with target: `share` times all sizes, dealt by weight.
    No target exceeds `repeats` times its source's size; what is above goes to the other sources by
    weight, until none is above."""
    most, weight = F.col("source_size") * float(repeats), F.col("weight").cast("double")
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        capped = weight * level >= most
        count, taken, rest = sources.agg(
            F.count_if(capped), F.coalesce(F.sum(F.when(capped, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~capped, weight)), F.lit(0.0))).first()
        if count == full or not rest:
            return sources.withColumn("target", F.when(capped, most).otherwise(weight * level))
        level, full = max(level, (budget - taken) / rest), count


def mixture(rows: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2, seed: int = 23) -> DataFrame:
    """The part of every document that a mix takes, in the order of the mix.

    `rows` has doc_id, source and size, in words; `weights` has source, each once, and weight.
    Returns doc_id, source, size, source_size, target (the source's words in the mix), taken (the
    document's words in it, repeats counted) and turns: one struct for each time the document is
    taken, with its virtual finish time and its words. A queue's last document is cut where the
    target is reached, so each source gives its target, less than one word off. Documents that the
    mix leaves out come last, with taken 0.

    The mix has `share` times the words of all documents, and a document comes `repeats` times at
    most. A null source is one of its own, a null or negative size counts as 0, and a source
    without a weight gets none. The seed fixes the shuffle. Repeated rows are taken like others.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source")
    shuffled = saved(rows.select("doc_id", "source", key, F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size"))
                     .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id")), "shuffled")
    bucket = F.shiftright("_order", 64 - BUCKET_BITS).alias("_bucket")
    buckets = shuffled.groupBy("_source", bucket).agg(F.sum("size").alias("_words"))
    sizes = checkpointed(buckets.groupBy("_source").agg(F.sum("_words").alias("source_size"))
                         .join(weights.select(key, "weight"), "_source", "left").fillna(0, ["weight"]))
    given = F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_words")
    starts = buckets.select("_source", "_bucket", given.alias("_given")).join(targets(sizes, share, repeats), "_source")
    within = F.sum("size").over(Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    queued = (shuffled.withColumn("_bucket", bucket).withColumn("_within", F.coalesce(within, F.lit(0)))
              .join(starts, ["_source", "_bucket"]).withColumn("_first", F.col("_given") + F.col("_within")))

    def turn(k: Column) -> Column:
        start = F.col("_first") + k * F.col("source_size")
        words = F.least(F.col("size"), F.greatest(F.floor("target") - start, F.lit(0))).cast("long")
        return F.struct(F.try_divide(start + words, F.col("target")).alias("finish"), words.alias("words"))

    turns = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), turn), lambda t: t["words"] > 0)
    return (queued.withColumn("turns", turns)
            .withColumn("taken", F.aggregate("turns", F.lit(0).cast("long"), lambda total, t: total + t["words"]))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "turns")
            .orderBy(F.try_element_at("turns", F.lit(1))["finish"].asc_nulls_last(), "doc_id"))


def in_training_order(mix: DataFrame) -> DataFrame:
    """One row for each time a document is taken, sorted by virtual finish time over all tasks:
    doc_id, source, words and finish."""
    return (mix.select("doc_id", "source", F.explode("turns").alias("turn"))
            .select("doc_id", "source", "turn.words", "turn.finish").orderBy("finish", "source", "doc_id"))
