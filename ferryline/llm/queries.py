"""The corpus operators applied to the whole tables of a data folder.

Each function takes a session and a folder with `documents.parquet`, `pages.parquet` or
`benchmark.parquet` and returns one row per document, page, match or piece. Where an operator
returns texts or token ids, these reports hold digests of them, which are easy to compare.
Vocabulary files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.llm.clustering import clustered
from ferryline.llm.decontamination import benchmark_matches
from ferryline.llm.exact_duplicates import exact_duplicates
from ferryline.llm.language import fit_languages, language_of
from ferryline.llm.main_text import main_texts
from ferryline.llm.mixing import mixture, numbered
from ferryline.llm.near_duplicates import near_duplicates
from ferryline.llm.packing import packed_sequences
from ferryline.llm.repeated_passages import without_repeated_passages
from ferryline.llm.secrets import with_secrets
from ferryline.llm.sharding import interleaved_shards
from ferryline.llm.spelling import letter_runs, variants
from ferryline.sources.tables import read_table
from ferryline.sources.workspace import saved


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents")).drop("text_hash")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of equal row counts with the same mixture of sources."""
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return interleaved_shards(rows, shards=8, ties=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in each document."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = with_secrets(documents, vocabulary("byte_bpe_50k.tiktoken")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_texts(read_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items and alignment scores."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packed_sequences(read_table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stays once passages of earlier documents are removed."""
    kept = without_repeated_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each vector after three rounds, with digests of the centroids."""
    return clustered(read_table(spark, sf_dir, "embeddings"), clusters=16, rounds=3)


def word_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The usual form of each word that occurs three times, and how many words are spelled alike.

    So that a clean corpus has misspelled words too, one in 97 of a document's words loses a
    letter, chosen by a checksum of the document's id and the word.
    """
    runs = (read_table(spark, sf_dir, "documents")
            .select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(letter_runs(F.col("text"))).alias("run")))
    digest, length = F.crc32(F.concat_ws(":", "doc_id", "run")), F.length("run")
    place = (digest % length).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, length))
    words = (runs.select(F.when(digest % 97 == 0, shorter).otherwise(F.col("run")).alias("word"))
             .groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= 5) & (F.col("n") >= 3)))
    return variants(words).select("word", "form", "root", "n", "n_near", "form_n")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes. The sources,
    in order, weigh 5, 2 and 1 in turn."""
    words = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    rows = saved(read_table(spark, sf_dir, "documents").select("doc_id", "source", words.alias("size")), "document-sizes")
    sources = numbered(rows.select("source").distinct(), F.col("source").asc_nulls_last())
    weights = sources.select("source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("number") % 3 + 1).cast("int")).alias("weight"))
    return mixture(rows, weights).select("doc_id", "size", "source_size", "target", "taken")
