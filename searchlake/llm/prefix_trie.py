"""Trie of the turns that conversations begin with, built from digests of fixed-length blocks of turns."""

from __future__ import annotations

import sys
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURNS_PER_BLOCK = 4
#: The node of no turns.
ROOT = b"root"
WORD = r"[^\x20\x09-\x0D]+"
BLOCK = "conv long, start binary, end binary, depth long, turns array<struct<node: binary, words: long>>, last boolean"


class Trie(NamedTuple):
    """``nodes`` has a row per distinct beginning; ``ends`` the node of each conversation's last turn."""

    nodes: DataFrame
    ends: DataFrame


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Each conversation as blocks of a few turns: the nodes before and after the block, and the node of each turn in it.

    A node is a 128-bit digest chained over all turns so far. A conversation streams through one task in order, so its
    length does not matter; the texts themselves stay where they are. A first row stands for the root.
    """
    def chain(batches):
        conv = None
        node, start, depth, block, rows = ROOT, ROOT, 0, [], []

        def close(last: bool) -> None:
            rows.append((conv, start, node, depth - len(block), block, last))

        for batch in batches:
            for c, turn, words in zip(*(column.to_pylist() for column in batch.columns)):
                if c != conv:
                    if conv is not None:
                        close(True)
                    conv, node, start, depth, block = c, ROOT, ROOT, 0, []
                    rows.append((c, b"", ROOT, -1, [(ROOT, 0)], False))
                elif len(block) == TURNS_PER_BLOCK:
                    close(False)
                    start, block = node, []
                node, depth = blake2b(node + turn.encode(), digest_size=16).digest(), depth + 1
                block.append((node, words))
            yield as_batch(rows)
            rows.clear()
        if conv is not None:
            close(True)
            yield as_batch(rows)

    return turns.mapInArrow(chain, BLOCK)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    turn = pa.struct([("node", pa.binary()), ("words", pa.int64())])
    kinds = {"conv": pa.int64(), "start": pa.binary(), "end": pa.binary(), "depth": pa.int64(), "turns": pa.list_(turn), "last": pa.bool_()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    columns[4] = [[{"node": n, "words": w} for n, w in turns] for turns in columns[4]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def node_totals(blocks: DataFrame, totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """``node``, its ``parent``, ``depth`` and ``words``, and ``totals`` (an aggregate function's name and its input) over its conversations.

    Equal blocks after equal beginnings are one row from here on. Where only one block follows a beginning, all
    conversations go through all of its turns, and each turn has the block's totals. Only where blocks
    diverge are totals added up turn by turn.
    """
    whole = blocks.groupBy("start", "end").agg(
        F.any_value("depth").alias("depth"), F.any_value("turns").alias("turns"), *[getattr(F, f)(x).alias(name) for name, (f, x) in totals.items()])
    forks = blocks.groupBy("start").agg((F.min("end") != F.max("end")).alias("fork"))
    turn = whole.join(forks, "start").select(
        "start", "fork", "depth", "turns", *totals, F.posexplode("turns").alias("i", "turn"))
    turns = turn.select(
        "fork", F.col("turn.node").alias("node"), F.when(F.col("i") == 0, F.col("start")).otherwise(F.try_element_at("turns", F.col("i"))["node"]).alias("parent"),
        (F.col("depth") + F.col("i") + 1).alias("depth"), F.col("turn.words").alias("words"), *totals)
    merged = turns.where("fork").groupBy("node").agg(*[F.any_value(c).alias(c) for c in ("parent", "depth", "words")], *[
        getattr(F, "min" if f == "min" else "sum")(name).alias(name) for name, (f, _) in totals.items()])
    return turns.where("NOT fork").drop("fork").unionByName(merged)


def build_trie(conversations: DataFrame, everyone: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations: a node for each distinct sequence of first turns (role and text).

    ``nodes`` has node (a digest), conv_id (the smallest of its members, the conversations that begin so), depth,
    parent and parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in its subtree) and saved_tokens:
    the words that need not be processed again if each turn in the subtree is processed once for all members.
    ``ends`` has conv_id and the node of its last turn. ``everyone`` may list ids (first column) of conversations
    that can have no turns; these are members of the root only.

    Turns are ordered by ``turn``, nulls first, and then by content. A null role or text counts as empty. Rows without a
    conversation id are left out; repeated rows are turns of their own. Empty tables give no nodes; other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turns = conversations.select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).where("conv IS NOT NULL")
    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "content")
    blocks = turn_blocks(ordered.select("conv", "content", "words"))
    if everyone is not None:
        silent = everyone.select(F.col(everyone.columns[0]).cast("long").alias("conv")).where("conv IS NOT NULL").distinct() \
            .join(turns.select("conv"), "conv", "left_anti")
        root = F.lit(bytearray(ROOT))
        blocks = blocks.union(silent.select("conv", F.lit(bytearray()), root, F.lit(-1).cast("long"),
                                            F.array(F.struct(root.alias("node"), F.lit(0).cast("long").alias("words"))), F.lit(True)))
    blocks = materialize(blocks)

    members = materialize(node_totals(blocks, {"n_convs": ("count", F.col("conv")), "conv_id": ("min", F.col("conv"))}))
    children = members.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(members.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    # Each node counts for its smallest member. A member's nodes above a given one are taken off again.
    own = nodes.groupBy(F.col("conv_id").alias("conv")).agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = node_totals(blocks.join(own, "conv"), {"subtree": ("sum", F.col("saved")), "n_leaves": ("sum", F.col("leaves"))}) \
        .select("node", "subtree", "n_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    shared = nodes.where("n_convs > 1").withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0))).join(below, "node") \
        .select("node", "n_leaves", (F.col("subtree") - F.col("above")).alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(shared, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", F.nullif("parent", F.lit(bytearray())).alias("parent"), "parent_conv_id", "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    return Trie(full, blocks.where("last").select(F.col("conv").alias("conv_id"), F.col("end").alias("node")))


def id_list_digests(ends: DataFrame, ids_per_text: int = 1000) -> DataFrame:
    """``node`` and the SHA-256 (lower-case hex) of its conversation ids in ascending order, joined by commas.

    Ids are first joined within ranges of ``ids_per_text``, so even a node with very many conversations has few and short
    texts, which stream through one task.
    """
    texts = ends.groupBy("node", F.floor(F.col("conv_id") / ids_per_text).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    out.append((node, state.hexdigest()))
                node, state = own, sha256(ids.encode())
            yield pair_batch(out)
        if state:
            yield pair_batch([(node, state.hexdigest())])

    return texts.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(digest, "node binary, ids_sha256 string")


def pair_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ids_sha256"])
