"""Corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm import exact_dedup, language_id, license_scan, mixing, ngram_join, packing, quality, substring_dedup, tree_model, vector_search, warc
from searchlake.session import run_folder
from searchlake.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_dedup.group_copies(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights per source takes."""
    return mixing.mix_sources(documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each tokenized document, or piece of one, in sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_path())


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never saw every fifth document."""
    docs = documents(spark, tables_dir)
    fold = language_id.fold("doc_id", 5)
    rated = language_id.identify_languages(docs, language_id.fit_languages(docs.where(fold != 0)))
    return rated.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document names its license."""
    return license_scan.scan_licenses(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every vector whose id is divisible by 50."""
    return vector_search.search_top(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive in the shared folder, read it back and describe each page's record."""
    archive = run_folder(spark, "archive")
    warc.write_archive(warc.mark_revisits(read_table(spark, tables_dir, "pages")), archive)
    return warc.read_archive(spark, archive).select(
        F.col("name").try_cast("long").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.regexp_replace("digest", "^sha256:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return ngram_join.near_duplicates(documents(spark, tables_dir), n=4, percent=85)


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of 13 words or more that an earlier document has."""
    return substring_dedup.remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a model that never saw every seventh document."""
    fold = language_id.fold("doc_id", 7)
    scored = tree_model.score_texts(documents(spark, tables_dir), fold != 2)
    return scored.select("doc_id", (fold == 2).alias("held_out"), *scored.columns[1:])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is, by a model that never saw the labels of every fifth document."""
    features = quality.text_features(documents(spark, tables_dir))
    fold = language_id.fold("doc_id", 5)
    good = read_table(spark, tables_dir, "labels").where((fold != 0) & (F.col("quality") == 1))
    scored = quality.score_quality(features, quality.fit_quality(features, good.select("doc_id"))).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
