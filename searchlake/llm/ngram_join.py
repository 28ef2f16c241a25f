"""N-gram Jaccard join: near-duplicate documents by vertical partitions of the n-gram order."""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.components import components
from searchlake.llm.words import find_words, mix, ngram_hashes, text_slices
from searchlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The first fragment of the n-gram order, as a part of all hashes, that rules most documents out.
FIRST_FRAGMENT = 0.25
FRAGMENTS = 8
#: Where each fragment of the n-gram order but the first begins.
BORDERS = np.array([i * 2**64 // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64)
#: Members of a family that one task compares with as many others, and members of small families that share a cell.
DOCUMENTS_PER_BLOCK = 512
DOCUMENTS_PER_CELL = 256
BYTES_PER_BATCH = 4 << 20
SALTS = np.array([3, 5, 7], np.uint64)
DEALT = "cell long, fragment long, family long, low long, high long, block long, id long, size long, grams binary"
OVERLAPS = "cell long, family long, low long, high long, ids binary, sizes binary, left binary, right binary, pairs binary, counts binary"


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of numbers and packed columns as a batch."""
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64() if kind == "long" else pa.binary()) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def shingle_sets(column: pa.Array, n: int):
    """Sorted distinct n-gram hashes of each text in turn; a shorter text is one n-gram, no words give none."""
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets, lower=True)
        grams = ngram_hashes(words.hashes, n)
        for a, b in zip(words.texts[:-1].tolist(), words.texts[1:].tolist()):
            own = grams[a:b - n + 1] if b - a >= n else ngram_hashes(words.hashes[a:b], b - a)
            yield np.unique(own) if b > a else own


def least_overlap(size: Column, percent: int) -> Column:
    """The fewest n-grams that a set of this size must share with a partner: ceil(size * percent / 100)."""
    return F.ceil(size * percent / F.lit(100))


def set_summaries(docs: DataFrame, n: int) -> DataFrame:
    """``id``, ``size`` and two checksums of each document's set."""
    def summarize(batches):
        for batch in batches:
            rows = [(len(grams), grams.sum(), mix(grams).sum()) for grams in shingle_sets(batch.column(1), n)]
            sizes, key, check = zip(*rows) if rows else ([],) * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (key, check)]],
                names=["id", "size", "key", "check"])

    return docs.mapInArrow(summarize, "id long, size long, key long, check long")


def early_limit() -> np.uint64:
    return np.uint64(int(FIRST_FRAGMENT * 2**64))


def ngram_rows(docs: DataFrame, n: int, early: bool = False) -> DataFrame:
    """``id`` and ``gram`` of each document's n-grams; with ``early``, those in the first fragment by the set's checksum."""

    def rows(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), n))
            ids = np.array(batch.column(0).to_pylist(), np.int64)
            if early:
                ids = np.array([grams.sum() for grams in sets], np.uint64).view(np.int64)
                sets = [grams[:np.searchsorted(grams, early_limit(), "right")] for grams in sets]
            at = 0
            while at < len(sets):  # a few hundred documents at a time keep the batches small
                group = sets[at:at + 500]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[at:at + 500], [len(s) for s in group])), pa.array(np.concatenate(group).view(np.int64))],
                    names=["id", "gram"])
                at += 500

    return docs.mapInArrow(rows, "id long, gram long")


def fragment_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a common n-gram in one fragment (left place times the number on the right, plus right place) and how many they share."""
    grams = np.concatenate(right)
    owners = np.repeat(np.arange(len(right)), [len(x) for x in right])
    order = np.argsort(grams, kind="stable")
    grams, owners = grams[order], owners[order]
    pairs, counts = [], []
    for i, own in enumerate(left):
        first, last = np.searchsorted(grams, own), np.searchsorted(grams, own, "right")
        many = last - first
        places = np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())
        shared = np.bincount(owners[places], minlength=len(right))
        found = np.flatnonzero(shared)
        pairs.append(i * len(right) + found)
        counts.append(shared[found])
    return np.concatenate(pairs), np.concatenate(counts)


def link_pairs(ids: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray, fragments: list[tuple[np.ndarray, np.ndarray]],
               percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among members, from the partial overlaps of all fragments.

    ``left`` and ``right`` are places in ``ids``; the overlaps are summed per pair before the exact threshold.
    """
    total = np.zeros(len(left) * len(right), np.int64)
    for pairs, counts in fragments:
        total[pairs] += counts
    pairs = np.flatnonzero(total)
    overlap = total[pairs]
    a, b = left[pairs // len(right)], right[pairs % len(right)]
    close = (100 * overlap >= percent * (sizes[a] + sizes[b] - overlap)) & (a != b)
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, j in zip(a[close].tolist(), b[close].tolist()):
        x, y = find(i), find(j)
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((int(ids[i]), int(ids[j])))
    return links


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    One row per document: the id, n_shingles (size of its set) and component_id (the smallest id
    reachable over links). The result is exact but for collisions of 64-bit hashes.

    1. Documents with equal sets count as one from here on.
    2. The first fragment of the n-gram order rules most documents out: a document with a partner
       misses few of its n-grams elsewhere, so this fragment cannot hold too many that are its own alone.
    3. Of the rest, documents that share one of their rarest n-grams (prefix filter) form families.
       Families are found by links to one member per n-gram, never by listing pairs.
    4. Inside a family, each fragment of the n-gram order counts its own overlaps in a group of its own, and these are
       summed per pair, in cells of bounded size. A cell returns only links that connect new documents, fewer than it has documents.

    Null, empty and blank texts have no n-grams and stay alone. Rows without an id take no part; rows
    that repeat an id share its component. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    summaries = materialize(set_summaries(texts, n))
    set_key = ["key", "check", "size"]
    sets = materialize(summaries.where("size > 0").groupBy(*set_key).agg(F.min("id").alias("first")))
    open_texts = find_open_texts(texts, sets, n, percent)
    merged = components(family_links(open_texts, find_families(open_texts, n, percent), n, percent))
    return (
        summaries.join(sets, set_key, "left").join(merged, F.col("first") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )


def find_open_texts(texts: DataFrame, sets: DataFrame, n: int, percent: int) -> DataFrame:
    """``id``, ``text`` and ``needed`` (the least overlap with a partner) of the documents that the first fragment does not rule out.

    They are written once, so that later steps shuffle these few texts instead of all.
    """
    alone = ngram_rows(texts, n, early=True).groupBy("gram").agg(F.min("id").alias("key"), F.max("id").alias("last")) \
        .where(F.col("key") == F.col("last")).groupBy("key").agg(F.count(F.lit(1)).alias("alone"))
    spare = F.col("size") - least_overlap(F.col("size"), percent)
    open_sets = (
        sets.join(alone, "key", "left").where(F.coalesce("alone", F.lit(0)) <= spare)
        .select(F.col("first").alias("open_id"), least_overlap(F.col("size"), percent).alias("needed")))
    return materialize(texts.join(open_sets, F.col("id") == F.col("open_id")).select("id", "text", "needed"))


def find_families(open_texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``id`` and ``family`` of the documents that may have a partner; partners are in the same family."""
    grams = ngram_rows(open_texts.select("id", "text"), n)
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    own = Window.partitionBy("id")
    place = F.row_number().over(own.orderBy("owners", "gram"))
    prefix = materialize(
        grams.join(counts, "gram").withColumn("place", place).withColumn("common", F.count(F.lit(1)).over(own))
        .join(open_texts.select("id", "needed").distinct(), "id").where("place <= common - needed + 1").select("id", "gram"))
    heads = prefix.groupBy("gram").agg(F.min("id").alias("head"))
    members = materialize(components(prefix.join(heads, "gram").select(F.col("id").alias("a"), F.col("head").alias("b"))))
    return members.select(F.col("node").alias("id"), F.col("component").alias("family")) \
        .union(members.select("component", "component").distinct())


def family_links(texts: DataFrame, families: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents of a family that belong together.

    A large family is cut into blocks, and each pair of blocks is a cell of its own; small families share cells. The n-grams of
    a cell's members are dealt to one group per fragment of the n-gram order. Each counts the partial overlaps there, packed in one row
    per family, and these are summed per pair in the cell.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / DOCUMENTS_PER_BLOCK).alias("blocks"))
    shared_cells = families.count() // DOCUMENTS_PER_CELL + 1
    placed = materialize(families.join(sizes, "family").select(
        F.col("id").alias("member"), "family", "blocks", F.pmod(F.xxhash64("id", F.lit("block")), F.col("blocks")).alias("block")))

    def deal(batches):
        for batch in batches:
            rows, held = [], 0
            columns = [batch.column(c).to_pylist() for c in ("id", "family", "blocks", "block")]
            for grams, id_, family, blocks, block in zip(shingle_sets(batch.column("text"), n), *columns):
                cuts = [0, *np.searchsorted(grams, BORDERS).tolist(), len(grams)]
                parts = [grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                for other in range(blocks):
                    low, high = min(block, other), max(block, other)
                    cell = family % shared_cells if blocks == 1 else -1 - int(mix(np.array([family, low, high], np.int64).view(np.uint64) * SALTS).sum() >> np.uint64(1))
                    rows += [(cell, f, family, low, high, block, id_, len(grams), part) for f, part in enumerate(parts)]
                    held += 8 * len(grams)
                    if held > BYTES_PER_BATCH:
                        yield batch_of(rows, DEALT)
                        rows, held = [], 0
            yield batch_of(rows, DEALT)

    def members(table: pa.Table):
        """The table sorted by family, block pair and id, and where each family's block pair begins and ends."""
        table = table.sort_by([(c, "ascending") for c in ("family", "low", "high", "id")])
        keys = np.stack([table[c].to_numpy() for c in ("family", "low", "high")])
        return table, [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), len(table)]

    def count(table: pa.Table) -> pa.Table:
        table, borders = members(table)
        cell, fragment = table["cell"][0].as_py(), table["fragment"][0].as_py()
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        family, low, high, block, ids, sizes = (table[c].to_numpy() for c in ("family", "low", "high", "block", "id", "size"))
        out = []
        for a, b in zip(borders, borders[1:]):
            left, right = np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])
            if len(left) and len(right):
                pairs, counts = fragment_overlaps([grams[a + i] for i in left], [grams[a + i] for i in right])
                about = [x.astype(np.int64).tobytes() if fragment == 0 else b"" for x in (ids[a:b], sizes[a:b], left, right)]
                out.append((cell, family[a], low[a], high[a], *about, pairs.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()))
        return pa.Table.from_batches([batch_of(out, OVERLAPS)])

    def link(table: pa.Table) -> pa.Table:
        groups: dict[tuple, list] = {}
        for row in table.to_pylist():
            groups.setdefault((row["family"], row["low"], row["high"]), []).append(row)
        found = []
        for rows in groups.values():
            about = next(r for r in rows if r["ids"])
            numbers = [np.frombuffer(about[c], np.int64) for c in ("ids", "sizes", "left", "right")]
            found += link_pairs(*numbers, [(np.frombuffer(r["pairs"], np.int32), np.frombuffer(r["counts"], np.int32)) for r in rows], percent)
        return pa.table([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    dealt = texts.join(placed, F.col("id") == F.col("member")).select("id", "text", "family", "blocks", "block").mapInArrow(deal, DEALT)
    return dealt.groupBy("cell", "fragment").applyInArrow(count, OVERLAPS).groupBy("cell").applyInArrow(link, "a long, b long")


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that a similar document with a smaller id stands for; all columns stay."""
    dropped = materialize(near_duplicates(docs, n, percent, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
                        .select(F.col(id_col).alias("dropped_id")))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
