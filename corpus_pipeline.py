"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, whole. `run` writes what each
stage returns and reads it again, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferryline.llm.decontamination import EDITED_WORDS, benchmark_matches
from ferryline.llm.exact_duplicates import exact_duplicates
from ferryline.llm.language import fit_languages, in_known_language
from ferryline.llm.near_duplicates import near_duplicates
from ferryline.llm.packing import packed_sequences
from ferryline.llm.queries import vocabulary
from ferryline.sources.tables import read_table
from ferryline.sources.workspace import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a text in one of the languages that the labelled ones have."""
    return in_known_language(docs, fit_languages(docs))


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts, the one with the largest doc_id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    sha = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.withColumn("_own", sha)
    once = F.row_number().over(Window.partitionBy("doc_id", "_own").orderBy("doc_id"))
    return (rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_own"] == kept["_sha"]), "left_semi")
            .withColumn("_once", once).where("_once = 1").select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies, which are alike to 80 % or more: the one
    with the smallest doc_id. Documents without a text or doc_id stay, and of documents that share a
    doc_id only the copies go."""
    copies = near_duplicates(docs, percent=80).where("NOT kept").select(F.col("doc_id").alias("_id"), "text_hash")
    same = (docs["doc_id"] == copies["_id"]) & (F.xxhash64(docs["text"]) == copies["text_hash"])
    return docs.join(copies, same, "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, exact or edited. Items of fewer than four words are
    phrases of ordinary texts, which stay."""
    matches = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).where(F.col("item_words") >= EDITED_WORDS)
    return docs.join(matches.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048."""
    return packed_sequences(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("known_language", known_language),
    ("without_exact_duplicates", without_exact_duplicates),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark_items", without_benchmark_items),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
