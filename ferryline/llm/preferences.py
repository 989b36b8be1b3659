"""Preference examples from pairs of conversations, one chosen and one rejected.

The turns that both begin with are rendered once, as the prompt. The turns from the first
difference on are the two completions, cut into segments that are trained on or masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_TEXT, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"


def _segments(turns: Column) -> Column:
    """Two segments a turn: its heading, always masked, and its text, trained on if the assistant's."""
    heading = lambda t: F.struct(F.concat(F.lit(TURN_START), t["role"], F.lit(TURN_TEXT)).alias("text"),
                                 F.lit(False).alias("trained"))
    body = lambda t: F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"),
                              (t["role"] == "assistant").alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(heading(t), body(t))))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One example per pair: pair_id, prompt, prompt_turns, chosen, rejected and usable.

    Both inputs have pair_id, turn, role and text. `chosen` and `rejected` are arrays of
    (text, trained). An example is usable if both completions have text to train on, which fails
    for equal conversations, where one begins with all of the other, and where one is missing.
    A null role or text counts as empty, a null turn as before all others, and a repeated row as
    one. Rows without pair_id are one pair of their own. Other columns are ignored.
    """
    def turns(rows: DataFrame, side: int) -> DataFrame:
        text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        return rows.select("pair_id", F.struct(F.col("turn").cast("long"), text("role"), text("text"),
                                               F.lit(side).alias("side")).alias("t"))

    def side(k: int) -> Column:
        return F.filter("turns", lambda t: t["side"] == k)

    pairs = (turns(chosen, 0).unionByName(turns(rejected, 1)).groupBy("pair_id")
             .agg(F.array_sort(F.array_distinct(F.collect_list("t"))).alias("turns"))
             .select("pair_id", side(0).alias("a"), side(1).alias("b")))
    equal = F.zip_with("a", "b", lambda x, y: x.isNotNull() & y.isNotNull()
                       & x["role"].eqNullSafe(y["role"]) & x["text"].eqNullSafe(y["text"]))
    differs = F.array_position(equal, F.lit(False))
    prompt = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    pairs = pairs.withColumn("prompt_turns", prompt)
    rest = lambda c: _segments(F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c), F.lit(1))))
    trained = lambda c: F.exists(c, lambda s: s["trained"])
    shared = _segments(F.slice("a", 1, F.col("prompt_turns")))
    return (pairs.select("pair_id", F.array_join(F.transform(shared, lambda s: s["text"]), "").alias("prompt"),
                         "prompt_turns", rest("a").alias("chosen"), rest("b").alias("rejected"))
            .withColumn("usable", trained("chosen") & trained("rejected")))
