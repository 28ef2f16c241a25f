"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it wrote: documents without an identified language go, then
copies and near copies; the rest is mixed to target weights and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlake.llm import exact_dedup, language_id, mixing, ngram_join, packing
from searchlake.llm.queries import documents, tokenizer_path
from searchlake.session import run_folder


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language a model learned from the labelled ones can tell."""
    return language_id.drop_unidentified(docs, language_id.fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return ngram_join.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, some twice and some not at all, so that sources reach their weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each tokenized piece in sequences of 2048 tokens, which follow the training order."""
    return packing.pack_documents(docs, tokenizer_path(), in_order=True)


STAGES = [
    ("language ID", keep_identified),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    folder = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
