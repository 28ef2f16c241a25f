"""Removing repeated passages: recompression reveals shared runs of words, exact windows verify them."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.words import MULTIPLIER, Words, bucket_count, find_words, mix, ngram_hashes, powers, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: One in this many symbols is compared between documents.
SAMPLED = 2
PACKED = "bucket long, part long, ids binary, counts binary, places binary, names binary"
FOUND = "part long, ids binary, counts binary, places binary"
PLACES = "id long, places array<int>"


def compress(names: np.ndarray, opens_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One round of recompression: join runs of equal symbols, and pairs of a left and a right symbol.

    Whether two neighbours join depends on these two alone: one bit of its name makes a symbol left or
    right. Returns the first member of each new symbol and the new names. A name is a hash of the
    first and last member, so equal content gets the same name in every task, however long its runs are.
    """
    right = (names >> np.uint64(17)) & np.uint64(1) == 1
    joins = np.zeros(len(names), bool)
    joins[1:] = ((names[1:] == names[:-1]) | (~right[:-1] & right[1:])) & ~opens_text[1:]
    starts = np.flatnonzero(~joins)
    last = np.append(starts[1:], len(names)) - 1
    return starts, mix(names[starts] * np.uint64(MULTIPLIER) + names[last] + np.uint64(1))


def revealing_spans(words: Words, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and name of the sampled second-level symbols with all that decides their borders.

    A symbol's borders follow from the first-level symbols on both sides, and theirs from one more word.
    Wherever the words of such a span occur, the same symbol arises. Spans over ``longest`` words,
    and those that would reach beyond their text, are left out.
    """
    if len(words.hashes) < 3:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    opens = np.zeros(len(words.hashes) + 1, bool)
    opens[words.texts] = True
    first, names = compress(words.hashes, opens[:-1])
    second, _ = compress(names, opens[first])
    ends = np.append(second[1:], len(first))
    inner = (second >= 1) & (ends + 1 < len(first))
    start = first[second[inner] - 1] - 1
    end = first[ends[inner] + 1] + 1
    text = np.searchsorted(words.texts, [start, end - 1], "right")
    good = (start >= 0) & (end - start <= longest) & (text[0] == text[1])
    start, end = start[good], end[good]
    up, down = powers(len(words.hashes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(words.hashes * up[:len(words.hashes)]))
    keys = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
    sampled = keys % np.uint64(SAMPLED) == 0
    return start[sampled], end[sampled], keys[sampled]


def lists(ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row per id with its places."""
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order].astype(np.int32)
    starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    offsets = np.append(starts, len(ids)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(ids[starts]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(places))], names=["id", "places"])


def packed(ids: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Entries that come document by document: the ids, how many places each has, and the places."""
    opens = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    counts = np.diff(np.append(opens, len(ids)))
    return ids[opens].tobytes(), counts.astype(np.int32).tobytes(), places.astype(np.int32).tobytes()


def unpacked(ids: bytes, counts: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int32)), np.frombuffer(places, np.int32)


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows of numbers and packed columns as a batch."""
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64() if kind == "long" else pa.binary()) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def repeated(names: np.ndarray, ids: np.ndarray, only_later: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each entry: is its name in another document (``only_later``: one with a smaller id); is its id the smallest."""
    order = np.lexsort((ids, names))
    names, ids = names[order], ids[order]
    opens = np.append(True, names[1:] != names[:-1])[:len(names)]
    group = np.cumsum(opens) - 1
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(names)) - 1
    least = ids == ids[first][group] if len(ids) else np.zeros(0, bool)
    found = ~least if only_later else (ids[first] != ids[last])[group] if len(ids) else least
    out = np.empty((2, len(names)), bool)
    out[0, order], out[1, order] = found, least
    return out[0], out[1]


def find_repeated(docs: DataFrame, name: Callable[[pa.RecordBatch], Iterator[tuple]], only_later: bool, buckets: int) -> DataFrame:
    """The places whose name occurs in another document, as one list per document.

    ``name`` yields ids, places and names for parts of a batch. Entries travel packed in binary columns to the bucket of
    their name, and the answers, packed too, back to the part of the table that they came from. What a part already shows as repeated is not compared again elsewhere, so a name that
    very many documents share costs a bucket one document per part.
    """
    def pack(batches):
        for batch in batches:
            for ids, places, names in name(batch):
                found, least = repeated(names, ids, only_later)
                bucket = ((names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                part = int(mix(np.unique(ids).view(np.uint64)).sum().view(np.int64)) if len(ids) else 0
                rows = []
                for sent in (True, False):  # entries to compare, then those whose answer is known
                    which = np.flatnonzero(least if sent else found)
                    which = which[np.argsort(bucket[which], kind="stable")]
                    cuts = np.searchsorted(bucket[which], np.arange(buckets + 1))
                    for b in np.flatnonzero(np.diff(cuts)).tolist():
                        own = which[cuts[b]:cuts[b + 1]]
                        rows.append((b, part, *packed(ids[own], places[own]), names[own].tobytes() if sent else b""))
                yield batch_of(rows, PACKED)

    def compare(table: pa.Table) -> pa.Table:
        blocks = table.drop_columns(["bucket"]).to_pylist()
        out = [(row["part"], row["ids"], row["counts"], row["places"]) for row in blocks if not row["names"]]
        blocks = [(row["part"], *unpacked(row["ids"], row["counts"], row["places"]), np.frombuffer(row["names"], np.uint64)) for row in blocks if row["names"]]
        if blocks:
            found, _ = repeated(np.concatenate([b[3] for b in blocks]), np.concatenate([b[1] for b in blocks]), only_later)
            for (part, ids, places, _), hit in zip(blocks, np.split(found, np.cumsum([len(b[3]) for b in blocks])[:-1])):
                if hit.any():
                    out.append((part, *packed(ids[hit], places[hit])))
        return pa.Table.from_batches([batch_of(out, FOUND)])

    def gather(table: pa.Table) -> pa.Table:
        ids, places = zip(*(unpacked(row["ids"], row["counts"], row["places"]) for row in table.to_pylist()))
        return pa.Table.from_batches([lists(np.concatenate(ids), np.concatenate(places))])

    found = docs.mapInArrow(pack, PACKED).groupBy("bucket").applyInArrow(compare, FOUND).groupBy("part").applyInArrow(gather, PLACES)
    return found.groupBy(F.col("id").alias("found_id")).agg(F.flatten(F.collect_list("places")).alias("places"))


def listed(column: pa.Array, texts: Words, first: int, end: int, size: int) -> np.ndarray:
    """Marks, over all words of rows ``first`` to ``end``, of the places that the column lists for each row."""
    column = column.slice(first, end - first)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    places = column.drop_null().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(end - first), lengths)
    at = texts.texts[row] + places
    marks = np.zeros(size, bool)
    marks[at[at < texts.texts[row + 1]]] = True
    return marks


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that a window of ``window`` words covers which also starts in a document with a smaller id.

    One row per document: the id, n_words, n_removed and kept_text (the words left, joined by one space).

    1. Two rounds of recompression cut all texts into symbols. Equal passages are cut alike inside, so a
       symbol (with the words that decide its borders) found in one document only proves that every window around it is unique.
    2. Only the windows that are left, those around shared symbols, are compared word for word by 64-bit hash.

    Null and empty texts have no words. Rows without an id take no part; rows that repeat an id are one
    document. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")

    def symbols(batch):
        ids = batch.column(0).to_numpy()
        for first, _, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets)
            start, _, keys = revealing_spans(words, window)
            row = np.searchsorted(words.texts, start, "right") - 1
            yield ids[first + row], start - words.texts[row], keys

    def windows(batch):
        ids = batch.column(0).to_numpy()
        for first, end, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets)
            start, stop, _ = revealing_spans(words, window)
            size = len(words.hashes)
            alone = ~listed(batch.column(2), words, first, end, size)[start]
            ruled_out = np.zeros(size + 2, np.int64)
            np.add.at(ruled_out, np.maximum(stop[alone] - window, 0), 1)
            np.add.at(ruled_out, start[alone] + 1, -1)
            row = np.repeat(np.arange(end - first), np.diff(words.texts))
            whole = np.arange(size) + window <= words.texts[row + 1]
            at = np.flatnonzero(whole & (np.cumsum(ruled_out)[:size] == 0))
            names = ngram_hashes(words.hashes, window)
            yield ids[first + row[at]], at - words.texts[row[at]], names[at]

    def cut(batches):
        for batch in batches:
            out = []
            for first, end, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                size = len(words.hashes)
                at = np.flatnonzero(listed(batch.column(2), words, first, end, size))
                covered = np.zeros(size + window + 1, np.int64)
                covered[at] += 1
                covered[at + window] -= 1
                kept = np.cumsum(covered)[:size] == 0
                raw = data.tobytes()
                for i, (a, b) in enumerate(zip(words.texts[:-1].tolist(), words.texts[1:].tolist())):
                    own = raw[offsets[i]:offsets[i + 1]].split()
                    left = own if kept[a:b].all() else [own[j] for j in np.flatnonzero(kept[a:b]).tolist()]
                    out.append((b - a, b - a - len(left), b" ".join(left)))
            sizes, removed, left = zip(*out) if out else ([],) * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(left, pa.binary())], names=["id", "n_words", "n_removed", "kept_text"])

    def with_places(found: DataFrame) -> DataFrame:
        return texts.join(found, F.col("id") == F.col("found_id"), "left").select("id", "text", "places")

    buckets = bucket_count(texts)
    shared = find_repeated(texts, symbols, only_later=False, buckets=buckets)
    repeats = find_repeated(with_places(shared), windows, only_later=True, buckets=buckets)
    return with_places(repeats).mapInArrow(cut, "id long, n_words long, n_removed long, kept_text binary") \
        .select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept_text").cast("string"))
