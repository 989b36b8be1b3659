"""Spelling variants of a corpus's words, by an index of variable-length grams.

A word is cut into one gram per letter: the shortest run from there that few words share. Runs
that many words share stand in a dictionary of bounded size, and only those are made longer. One
edit spoils just the grams that hold its place. So among grams that have no place in common one
stays intact, and the lists of a few rare grams hold every word that is one edit away.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.sources.workspace import checkpointed

#: A run of letters, once A to Z are folded.
LETTERS = "[a-z\\u00C0-\\u00FF]+"
#: Shortest word with variants, and letters in the shortest and longest gram. With its end marks, a
#: word has two more letters than the longest gram at least, so that two grams are always apart.
SHORTEST, SHORT_GRAM, LONG_GRAM = 5, 2, 4
#: A run is in the dictionary if more than this many words share it, and more than this share of all
#: runs. The share bounds the dictionary: to LONG_GRAM / COMMON_SHARE runs.
COMMON_WORDS, COMMON_SHARE = 50, 1e-5
#: Words of one list that are compared in one group.
LIST_PART = 2000


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text, with A to Z folded."""
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(folded, F.lit(LETTERS), F.lit(0))


def _marked(word: str | Column) -> str | Column:
    return f"^{word}$" if isinstance(word, str) else F.concat(F.lit("^"), word, F.lit("$"))


def grams(word: str, common: set[str]) -> list[tuple[str, int]]:
    """Each gram of a word with its first place: from every letter the shortest run that isn't common."""
    text, found = _marked(word), []
    for start in range(len(text) - SHORT_GRAM + 1):
        end = start + SHORT_GRAM
        while text[start:end] in common and end < min(len(text), start + LONG_GRAM):
            end += 1
        found.append((text[start:end], start))
    return found


def spread(found: list[tuple[str, int]], common: dict[str, int]) -> set[str]:
    """The rarest grams that have no place in common, so that one edit leaves at least one intact."""
    chosen, low, high = set(), 0, 1 << 62
    for gram, start in sorted(found, key=lambda g: (common.get(g[0], 0), -len(g[0]), g[1])):
        if low <= high and (start > low or start + len(gram) - 1 < high):
            chosen.add(gram)
            low, high = max(low, start), min(high, start + len(gram) - 1)
    return chosen


def _indexer(common: dict[str, int]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ns, listed, parts, asked = [], [], [], [], []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = grams(word, common)
                chosen = spread(found, common)
                for gram in {g for g, _ in found}:
                    words.append(word)
                    ns.append(n)
                    listed.append(gram)
                    parts.append(1 + common.get(gram, 0) // LIST_PART)
                    asked.append(gram in chosen)
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(ns, pa.int64()), pa.array(listed, pa.string()),
                                   pa.array(parts, pa.int32()), pa.array(asked, pa.bool_())],
                                  names=["word", "n", "gram", "parts", "asked"])

    return index


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (columns word and n, each word once, of SHORTEST letters at least) that differ
    by one inserted, deleted or replaced letter: word, n, other, other_n; each pair both ways."""
    length = F.length("word") + 2
    starts = F.sequence(F.lit(1), length - SHORT_GRAM + 1)
    runs = words.select(F.explode(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(SHORT_GRAM), F.least(F.lit(LONG_GRAM), length - s + 1)),
        lambda q: F.substring(_marked(F.col("word")), s, q)))))).alias("run"))
    total = words.agg(F.sum(length * (LONG_GRAM - SHORT_GRAM + 1))).first()[0] or 0
    shared = runs.groupBy("run").count().where(F.col("count") > max(COMMON_WORDS, total * COMMON_SHARE))
    common = {r["run"]: r["count"] for r in shared.collect()}
    index = checkpointed(words.select("word", "n").mapInArrow(
        _indexer(common), "word string, n long, gram string, parts int, asked boolean"))
    lists = index.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    asked = (index.where("asked").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("gram", "part", F.col("word").alias("other"), F.col("n").alias("other_n")))
    return (lists.join(asked, ["gram", "part"])
            .where((F.abs(F.length("word") - F.length("other")) <= 1) & (F.levenshtein("word", "other", 1) == 1))
            .select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                    F.col("n").alias("other_n")).distinct())


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Usual form of every word: word, n, form, root, n_near, form_n.

    `words` has word, each once, and n, how often it occurs. Words are near if one inserted,
    deleted or replaced letter makes them equal. A word's form is its most frequent near word (of
    equally frequent ones the first in code-point order) if it occurs at least `times` as often
    (`times` is 2 or more); else null. root is the last word reached over forms. Words shorter than
    five letters are left out.
    """
    words = checkpointed(words.select("word", F.col("n").cast("long")).where(F.length("word") >= SHORTEST))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form"))).alias("best"))
    usual = -F.col("best.n") >= times * F.col("n")
    found = checkpointed(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    # Every step doubles the forms that a root lies ahead, and each form is `times` as frequent.
    ahead = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = (found.agg(F.max("n")).first()[0] or 1).bit_length().bit_length()
    for _ in range(steps):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = checkpointed(ahead.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return (found.join(ahead, "word", "left")
            .select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n"))
