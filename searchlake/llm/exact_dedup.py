"""Exact deduplication: group by a 128-bit content hash and compare the texts inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.session import materialize

#: Runs of white space that differ from one single space.
LONG_GAPS = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def normalized(text: Column) -> Column:
    """The text with each run of white space (space, 0x09-0x0D) as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), LONG_GAPS, " ")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the copy that stays: the smallest id among equal texts.

    Columns: the id, keep_id, group_size, kept, text_sha256 (of the normalised text).

    Texts are grouped by hash *and* bytes, so two texts with the same hash stay apart. Copies
    collapse before the shuffle: each task sends one row per distinct text. The ids come back by
    a join on narrow rows, which adaptive execution splits where one text has very many copies.

    Null and empty texts are copies of each other. Rows that repeat an id count towards the size
    and share the decision. An empty table gives no rows; other columns are ignored.
    """
    body = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("body"))
    groups = (
        body.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("digest"), "keep_id", "group_size")
    )
    keys = body.select("id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("digest"))
    return keys.join(groups, ["hash", "digest"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text a document with a smaller id has; all columns stay.

    Rows without an id stay. Of rows that repeat an id, only those with a copied text go.
    """
    dropped = materialize(group_copies(docs, id_col, text_col).where(~F.col("kept") & F.col(id_col).isNotNull())
                        .select(F.col(id_col).alias("dropped_id"), F.col("text_sha256").alias("dropped_text")))
    same = (docs[id_col] == dropped["dropped_id"]) & (F.sha2(normalized(docs[text_col]), 256) == dropped["dropped_text"])
    return docs.join(dropped, same, "left_anti")
