"""Packing tokenized documents into training sequences of a fixed length, best fit first."""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.words import find_words, process_cache, ramp, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOCUMENTS_PER_GROUP = 40_000
RUNS_PER_TASK = 1 << 10
KNOWN_WORDS = 1_000_000
SLICE_BYTES = 2 << 20  # finding words takes about 40 times as much memory
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


class WordTokens:
    """Token ids of words, each tokenized once per Python process and then looked up by hash.

    The tokenizer must never join text across white space, as word-level BPE with dropped white
    space does. Then the ids of a text are those of its words in a row. At most ``KNOWN_WORDS``
    words are kept; beyond that the table starts again, which costs time only.
    """

    #: Latin words with at most one full stop or comma: lower-casing is all the normalisation they need.
    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.last = np.zeros(self.full.get_vocab_size(), bool)
        self.last[[i for word, i in self.full.get_vocab().items() if word.endswith("</w>")]] = True
        self.marks = {mark: self.encode_fully([mark])[0] for mark in ".,"}
        self.has_word_ends = bool(self.last.any())
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode_fully(self, words: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.full.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; plain words skip the tokenizer's slow general normalisation."""
        out: list = [None] * len(words)
        plain, other = [], []
        for i, word in enumerate(words):
            match = self.PLAIN.fullmatch(word) if self.has_word_ends else None
            if match:
                plain.append((i, match[1].lower(), match[2]))
            else:
                other.append(i)
        stems = list(dict.fromkeys(stem for _, stem, _ in plain))
        ids = np.array(self.plain.encode(" ".join(stems), add_special_tokens=False).ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(stems):
            raise ValueError("the tokenizer does not mark the end of each word")
        known = dict(zip(stems, np.split(ids, ends[:-1]))) if stems else {}
        for i, stem, mark in plain:
            out[i] = np.append(known[stem], self.marks[mark]) if mark else known[stem]
        for i, word_ids in zip(other, self.encode_fully([words[i] for i in other])):
            out[i] = word_ids
        return out

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(hashes) > KNOWN_WORDS:
            self.clear()
        ids = self.encode(words)
        count = np.array([len(x) for x in ids], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, *ids]).astype(np.uint32)
        hashes = np.append(self.hashes, hashes)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.first = np.append(self.first, first)[order]
        self.count = np.append(self.count, count)[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Places of sorted hashes in the table, -1 for unknown ones."""
        at = np.searchsorted(self.hashes, hashes)
        found = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        found[inside] = self.hashes[at[inside]] == hashes[inside]
        return np.where(found, at, -1)

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text in turn."""
        words = find_words(data, offsets)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = self.find(distinct) < 0
        if new.any():
            raw = data.tobytes()
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in spans]
            if len(self.hashes) + len(texts) > KNOWN_WORDS:  # the table starts again: learn all words of these texts
                spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
                texts, new = [raw[a:b].decode("utf-8", "replace") for a, b in spans], np.ones(len(distinct), bool)
                self.clear()
            self.learn(distinct[new], texts)
        at = self.find(distinct)[inverse]
        count = self.count[at]
        ids = self.ids[np.repeat(self.first[at], count) + ramp(count)]
        bounds = np.append(0, np.cumsum(count))[words.texts]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[a:b]


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Cut each document's ids, ``end_id`` included, into pieces of at most ``length`` (``PIECES``, and the document's ``run``)."""
    def cut(batches):
        cache = process_cache("word tokens")
        if tokenizer not in cache:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            cache[tokenizer] = WordTokens(tokenizer)
        for batch in batches:
            ids, runs = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for first, _, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                rows = []
                for i, tokens in enumerate(cache[tokenizer].encode_texts(data, offsets), first):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), length)):
                        part = tokens[start:start + length]
                        rows.append((ids[i], piece, start, len(part), zlib.crc32(part), runs[i]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["id", "piece", "start", "length", "ids_crc32", "run"])

    return docs.mapInArrow(cut, PIECES + ", run long")


class OpenBins:
    """A segment tree over the possible remaining capacities, to find the tightest bin that still fits.

    Leaf ``c`` counts the open bins with ``c`` places left; each inner node counts those below it.
    """

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, left: int, name: int) -> None:
        self.bins[left].append(name)
        node = left + self.size
        while node:
            self.tree[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return a bin with the least room that is enough: its room and its name."""
        node = length + self.size
        while not self.tree[node]:  # climb to the nearest subtree on the right that is not empty
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        left = node - self.size
        while node:
            self.tree[node] -= 1
            node >>= 1
        return left, self.bins[left].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each piece; ``lengths`` come in decreasing order."""
    open_bins, bins, offsets, count = OpenBins(capacity), [], [], 0
    for length in lengths:
        found = open_bins.take(length)
        left, name = found or (capacity, count)
        count += found is None
        bins.append(name)
        offsets.append(capacity - left)
        if left > length:
            open_bins.add(left - length, name)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", documents_per_group: int = DOCUMENTS_PER_GROUP, in_order: bool = False) -> DataFrame:
    """Tokenize documents and pack them into few sequences of at most ``length`` tokens.

    One row per piece: the id, piece, start (the document's tokens before it), length, ids_crc32,
    sequence_id and offset. ``tokenizer`` is the path of a tokenizers file on every executor. Only
    documents longer than a sequence are cut.

    Pieces are dealt at random into groups of bounded size, and each group is packed by best-fit
    decreasing. A group of tens of thousands of pieces fills its sequences but for the last few,
    so more groups cost next to nothing. With ``in_order``, a group is a run of consecutive documents instead, so that
    sequences keep the order in which a table was written, but for the places inside a group.

    Null and empty texts are one end token. Rows that repeat an id are packed each; an empty table
    gives no rows; other columns are ignored.
    """
    size = docs.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("bytes")).first()
    groups = max(size["rows"], size["bytes"] // length) // documents_per_group + 1  # a piece has a byte for each token at least
    place = F.monotonically_increasing_id()  # the number of the task, and the place in it in the low 33 bits
    run = F.shiftright(place, 33) * RUNS_PER_TASK + F.floor(place.bitwiseAND(F.lit((1 << 33) - 1)) / documents_per_group)
    pieces = tokenized_pieces(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col), run.alias("run")), tokenizer, length, end_id)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_fit(table["length"].to_pylist(), length)
        base = table["group"][0].as_py() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array([base + b for b in bins], pa.int64())) \
            .append_column("offset", pa.array(offsets, pa.int64()))

    group = F.col("run") if in_order else F.pmod(F.xxhash64("id", "piece"), F.lit(groups))
    packed = pieces.withColumn("group", group).drop("run").groupBy("group").applyInArrow(pack, PIECES + ", sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
