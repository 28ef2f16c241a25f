"""Scoring texts with context-tree weighting over bytes, beside a word-frequency baseline."""

from __future__ import annotations

import math
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.llm.substring_dedup import batch_of
from searchlake.llm.words import LOWERED, MULTIPLIER, Words, bucket_count, find_words, mix, text_slices
from searchlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEPTH = 5
SHARED = 3
PART_BYTES = 1 << 25  # the longer a part, the fewer different codes it has for its length
EDGE = 0xFF  # never part of UTF-8: stands before each text and ends it
SLOT_BITS = 21
RECENT = 4
PRIOR = 8.0  # occurrences in the text that weigh as much as all texts learned from
BYTES_AT_ONCE = 1 << 20  # each byte takes up to about 80 bytes of memory while it is counted or scored


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log gamma for positive values, by Stirling's series after moving the argument up by 8."""
    shift = np.zeros_like(x)
    for i in range(8):
        shift += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a bit sequence with these counts under the Krichevsky-Trofimov estimate."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - math.log(math.pi) - log_gamma(zeros + ones + 1.0)


def kt_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1.0)


class Level(NamedTuple):
    """Nodes of contexts of one length. A key is the context, then the bits of the next byte so far.

    ``stop`` is the posterior weight of the node's own estimate ``one`` (probability of a 1) against the deeper ones.
    """

    keys: np.ndarray
    one: np.ndarray
    stop: np.ndarray


def low_bytes(codes: np.ndarray, count: int) -> np.ndarray:
    return codes & np.uint64((1 << 8 * count) - 1)


def log2_probability(levels: list[Level], codes: np.ndarray) -> np.ndarray:
    """Of the last byte of each code after the bytes before it: per bit, the mixture over all depths."""
    total = np.zeros(len(codes))
    byte, before = low_bytes(codes, 1), codes >> np.uint64(8)
    for bit in range(8):
        node = np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
        one = np.full(len(codes), 0.5)
        for depth in range(len(levels) - 1, -1, -1):
            level = levels[depth]
            if len(level.keys):
                wanted = (low_bytes(before, depth) << np.uint64(8)) | node
                at = np.minimum(np.searchsorted(level.keys, wanted), len(level.keys) - 1)
                one = np.where(level.keys[at] == wanted, level.stop[at] * level.one[at] + (1 - level.stop[at]) * one, 0.5)
        total += np.log2(np.where((byte >> np.uint64(7 - bit)) & np.uint64(1) == 1, one, 1 - one))
    return total


def count_bits(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, None]:
    """The deepest nodes of these codes with their zeros and ones; nothing lies below them."""
    byte, context = low_bytes(codes, 1), codes >> np.uint64(8)
    nodes = np.concatenate([(context << np.uint64(8)) | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit)) for bit in range(8)])
    bits = np.concatenate([(byte >> np.uint64(7 - bit)) & np.uint64(1) for bit in range(8)])
    keys, place = np.unique(nodes, return_inverse=True)
    number = np.tile(counts.astype(float), 8)
    zeros, ones = (np.bincount(place, number * (bits == b), len(keys)) for b in (0, 1))
    return keys, zeros, ones, None


def weigh(nodes: tuple, depths: range) -> tuple[list[Level], tuple]:
    """Weigh nodes of the last of ``depths`` and all above them up to the first.

    Nodes are keys, zeros, ones and the log probability that the deeper nodes give to the same bits.
    Returns the levels and the nodes one depth above them.
    """
    keys, zeros, ones, below = nodes
    levels: list[Level] = []
    for depth in reversed(depths):
        block = kt_block(zeros, ones)
        weighted, stop = block, np.ones(len(keys))
        if below is not None:
            weighted = np.logaddexp(block, below) - math.log(2)
            stop = np.exp(block - math.log(2) - weighted)
        # Single precision would make a bit that was the same 2**24 times certain, and a text with the other bit impossible.
        levels.insert(0, Level(keys, kt_one(zeros, ones), stop.astype(np.float32)))
        if depth:
            keys, place = np.unique((low_bytes(keys >> np.uint64(8), depth - 1) << np.uint64(8)) | low_bytes(keys, 1), return_inverse=True)
            zeros, ones, below = (np.bincount(place, x, len(keys)).astype(float) for x in (zeros, ones, weighted))
    return levels, (keys, zeros, ones, below)


def byte_codes(data: np.ndarray, offsets: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts, and their ends, with the ``depth`` bytes before it; and where texts begin."""
    gaps = np.repeat(offsets[1:], depth)
    stream = np.insert(LOWERED.astype(np.uint8)[data], gaps, EDGE) if depth else data
    stream = np.append(np.full(depth, EDGE, np.uint8), stream).astype(np.uint64)
    codes = np.zeros(len(stream) - depth, np.uint64)
    for i in range(depth + 1):
        codes = (codes << np.uint64(8)) | stream[i:i + len(codes)]
    # Of the edge bytes after a text, the first is its end; the others only fill the context of the next text.
    lengths = np.diff(offsets)
    begins = np.append(0, np.cumsum(lengths + 1))
    keep = np.ones(len(codes), bool)
    ends = np.cumsum(lengths + depth)
    for i in range(1, depth):
        keep[ends - i] = False
    return codes[keep], begins


def earlier(keys: np.ndarray) -> np.ndarray:
    """How often each key stands before its own place."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[:len(keys)]
    places, out = np.arange(len(keys)), np.empty(len(keys), np.int64)
    out[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return out


def adapt(bits: np.ndarray, codes: np.ndarray, begins: np.ndarray, recent: int) -> np.ndarray:
    """Log2 probabilities of the bytes of texts, once each text has also taught what followed the same ``recent`` bytes in it so far.

    So a name or a pattern that only one text has is spelled out once, not each time it returns.
    """
    text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins)) << np.uint64(8 * recent + 8)
    code = text | low_bytes(codes, recent + 1)
    return np.log2((earlier(code) + PRIOR * np.exp2(bits)) / (earlier(code >> np.uint64(8)) + PRIOR))


def squeeze(x: np.ndarray) -> bytes:
    """Compress numbers; their bytes of equal weight stand together, as they are alike."""
    raw = x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unsqueeze(raw: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    flat = np.frombuffer(pa.decompress(raw[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


PACKED = "part long, bucket long, ids binary, offsets binary, texts binary, codes binary, numbers binary"
NODES = "key long, zeros double, ones double, below double"
SCORES = "id long, key long, n_tokens long, bytes long, bits double"


def text_keys(ids: np.ndarray, words: Words) -> np.ndarray:
    """A key for each text: its id and the words it has, in any order. Texts with one key have the same word counts."""
    sums = np.append(np.uint64(0), np.cumsum(mix(words.hashes)))[words.texts]
    return (mix(ids.astype(np.uint64)) + sums[1:] - sums[:-1]).view(np.int64)


def tree_scores(texts: DataFrame, buckets: int, depth: int = DEPTH) -> DataFrame:
    """Learn the tree from the rows marked ``learn`` and score every text: its words and end, bytes and log2 probability.

    Every context of up to ``depth`` bytes counts, however rare. A code is a byte with the ``depth`` bytes
    before it. Texts are packed in parts, and the different codes of a part go to the bucket of their last
    ``SHARED`` context bytes. A bucket so has all that its branches of the tree were learned from; it weighs
    them and sends each part the probabilities of its codes. Only nodes of shorter contexts, of which there
    are no more than pairs of bytes however long the texts, are summed over the buckets and known to all.
    """
    top = min(SHARED, depth)

    def merge(tagged: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        known, place = np.unique(np.concatenate(tagged), return_inverse=True)
        return [known], [np.bincount(place, np.concatenate(numbers), len(known)).astype(np.int64)]

    def code_rows(part: int, tagged: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        codes, place = np.unique(tagged >> np.uint64(1), return_inverse=True)
        learned = np.bincount(place, numbers * (tagged & np.uint64(1)), len(codes)).astype(np.int64)
        bucket = (mix(low_bytes(codes >> np.uint64(8), top)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        codes, learned = codes[order], learned[order]
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        return batch_of([(part, b, b"", b"", b"", squeeze(np.diff(codes[x:y], prepend=np.uint64(0))), squeeze(learned[x:y]))
                         for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if x < y], PACKED)

    def pack(batches):
        part, size, tagged, numbers = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            ids, learn = batch.column(0).to_numpy(), np.array(batch.column(2).to_pylist(), np.uint64)
            for start, end, data, offsets in text_slices(batch.column(1), BYTES_AT_ONCE):
                codes = byte_codes(data, offsets, depth)[0]
                new, times = np.unique((codes << np.uint64(1)) | np.repeat(learn[start:end], np.diff(offsets) + 1), return_counts=True)
                tagged.append(new)
                numbers.append(times)
                size += len(codes)
                yield batch_of([(part, -1, ids[start:end].tobytes(), offsets.tobytes(), squeeze(data), b"", b"")], PACKED)
                if len(tagged) > 4:
                    tagged, numbers = merge(tagged, numbers)
                if size >= PART_BYTES:
                    yield code_rows(part, *(x[0] for x in merge(tagged, numbers)))
                    part, size, tagged, numbers = part + 1, 0, [], []
        if tagged:
            yield code_rows(part, *(x[0] for x in merge(tagged, numbers)))

    def branches(table: pa.Table):
        """The codes of each row, the different ones among them with their places, and what ``weigh`` makes of those learned."""
        rows = [np.cumsum(unsqueeze(raw, np.uint64)) for raw in table["codes"].to_pylist()]
        codes, place = np.unique(np.concatenate(rows), return_inverse=True)
        learned = np.bincount(place, np.concatenate([unsqueeze(raw, np.int64) for raw in table["numbers"].to_pylist()]), len(codes))
        return rows, codes, place, *weigh(count_bits(codes[learned > 0], learned[learned > 0]), range(top, depth + 1))

    def nodes_above(table: pa.Table) -> pa.Table:
        keys, *sums = branches(table)[-1]
        return pa.table([keys.view(np.int64), *sums], names=["key", "zeros", "ones", "below"])

    packed = materialize(texts.select("id", "text", "learn").mapInArrow(pack, PACKED))
    codes = packed.where("bucket >= 0")
    above = codes.groupBy("bucket").applyInArrow(nodes_above, NODES) \
        .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("key").toArrow()
    shared = weigh((above["key"].to_numpy().view(np.uint64), *(above[c].to_numpy() for c in ("zeros", "ones", "below"))), range(top))[0]
    shared = texts.sparkSession.sparkContext.broadcast([tuple(level) for level in shared])

    def answer(table: pa.Table) -> pa.Table:
        rows, codes, place, levels, _ = branches(table)
        values, at, out = log2_probability([*(Level(*level) for level in shared.value), *levels], codes).astype(np.float32), 0, []
        for part, raw, row in zip(table["part"].to_pylist(), table["codes"].to_pylist(), rows):
            out.append((part, 0, b"", b"", b"", raw, squeeze(values[place[at:at + len(row)]])))
            at += len(row)
        return pa.Table.from_batches([batch_of(out, PACKED)])

    def score(table: pa.Table) -> pa.Table:
        answers = table.filter(pc.greater_equal(table["bucket"], 0))
        known = np.concatenate([np.cumsum(unsqueeze(raw, np.uint64)) for raw in answers["codes"].to_pylist()])
        values = np.concatenate([unsqueeze(raw, np.float32) for raw in answers["numbers"].to_pylist()])
        order = np.argsort(known)
        known, values = known[order], values[order]
        slot_of = np.zeros(1 << SLOT_BITS, np.int32)  # most codes are found by their hash, the others by search
        slot_of[slots(known)] = np.arange(len(known))
        out = []
        for ids, offsets, raw in zip(*(table.filter(pc.less(table["bucket"], 0))[c].to_pylist() for c in ("ids", "offsets", "texts"))):
            data, offsets = unsqueeze(raw, np.uint8), np.frombuffer(offsets, np.int64)
            codes, begins = byte_codes(data, offsets, depth)
            at = slot_of[slots(codes)]
            other = np.flatnonzero(known[at] != codes)
            at[other] = np.searchsorted(known, codes[other])
            adapted = adapt(values[at].astype(float), codes, begins, min(RECENT, depth))
            bits = np.diff(np.append(0.0, np.cumsum(adapted))[begins])
            ids, words = np.frombuffer(ids, np.int64), find_words(data, offsets, lower=True)
            out.append((ids, text_keys(ids, words), np.diff(words.texts) + 1, np.diff(offsets) + 1, bits))
        return pa.table([np.concatenate(x) for x in zip(*out)], names=["id", "key", "n_tokens", "bytes", "bits"])

    return packed.where("bucket < 0").union(codes.groupBy("bucket").applyInArrow(answer, PACKED)).groupBy("part").applyInArrow(score, SCORES)


def slots(codes: np.ndarray) -> np.ndarray:
    return ((codes * np.uint64(MULTIPLIER)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


WORD_SUMS = "part long, ids binary, logs binary, known binary"
WORD_BLOCKS = "bucket long, part long, ids binary, names binary, trained binary, spread binary, texts binary, times binary"


def word_frequency_sums(docs: DataFrame, buckets: int) -> DataFrame:
    """Per key of texts: ``logs`` (sum over their words of log10(c + 1)) and ``n_known`` (words with c > 0).

    ``c`` is the word's count in the documents marked ``learn``. The row with a null key has the number of
    words learned from and of different ones. Counts of a word meet in the bucket of its hash, packed with
    the documents that hold it, so one shuffle both counts the words and sends the answer back.
    """
    def pack(batches):
        for batch in batches:
            all_ids, learn = batch.column(0).to_numpy(), np.array(batch.column(2).to_pylist(), bool)
            for start, end, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, lower=True)
                names, place = np.unique(words.hashes, return_inverse=True)
                text = np.repeat(np.arange(end - start), np.diff(words.texts))
                trained = np.bincount(place, learn[start:end][text], len(names)).astype(np.int32)
                pairs, times = np.unique(place * (end - start) + text, return_counts=True)
                holder, spread = pairs % (end - start), np.bincount(pairs // (end - start), minlength=len(names))
                borders = np.append(0, np.cumsum(spread))
                cuts = np.searchsorted(names, [np.uint64(min(i * 2**64 // buckets, 2**64 - 1)) for i in range(buckets)] if buckets else [])
                cuts = [*cuts.tolist(), len(names)]
                part = int(mix(all_ids[start:end].astype(np.uint64)).sum().view(np.int64))
                keys, rows = text_keys(all_ids[start:end], words), []
                for b, (x, y) in enumerate(zip(cuts, cuts[1:])):
                    if x < y:
                        inside = slice(borders[x], borders[y])
                        own, texts = np.unique(holder[inside], return_inverse=True)
                        rows.append((b, part, keys[own].tobytes(), names[x:y].tobytes(), trained[x:y].tobytes(), spread[x:y].astype(np.int32).tobytes(),
                                     texts.astype(np.int32).tobytes(), times[inside].astype(np.int32).tobytes()))
                yield batch_of(rows, WORD_BLOCKS)

    def count(table: pa.Table) -> pa.Table:
        blocks = [[np.frombuffer(raw, t) for raw, t in zip(row, (np.int64, np.uint64, *[np.int32] * 4))]
                  for row in zip(*(table[c].to_pylist() for c in table.column_names[2:]))]
        names, place = np.unique(np.concatenate([b[1] for b in blocks]), return_inverse=True)
        total = np.bincount(place, np.concatenate([b[2] for b in blocks]), len(names))
        out, at = [], 0
        for part, (own, block_names, _, spread, texts, times) in zip(table["part"].to_pylist(), blocks):
            c = np.repeat(total[place[at:at + len(block_names)]], spread)
            at += len(block_names)
            logs, known = (np.bincount(texts, times * x, len(own)) for x in (np.log10(c + 1), c > 0))
            out.append((part, own.tobytes(), logs.tobytes(), known.tobytes()))
        totals = np.array([total.sum(), (total > 0).sum()], float)
        out.append((table["bucket"][0].as_py(), b"", totals[:1].tobytes(), totals[1:].tobytes()))
        return pa.Table.from_batches([batch_of(out, WORD_SUMS)])

    def add_up(table: pa.Table) -> pa.Table:
        rows = [[np.frombuffer(raw, t) for raw, t in zip(row, (np.int64, float, float))] for row in zip(*(table[c].to_pylist() for c in table.column_names[1:]))]
        own, totals = [r for r in rows if len(r[0])], [r for r in rows if not len(r[0])]
        ids, where = np.unique(np.concatenate([np.zeros(0, np.int64), *[r[0] for r in own]]), return_inverse=True)
        logs, known = (np.bincount(where, np.concatenate([np.zeros(0), *[r[i] for r in own]]), len(ids)) for i in (1, 2))
        logs, known = ([*x.tolist(), *[float(r[i][0]) for r in totals]] for i, x in ((1, logs), (2, known)))
        return pa.table({"key": pa.array([*ids.tolist(), *[None] * len(totals)], pa.int64()), "logs": pa.array(logs, pa.float64()),
                         "n_known": pa.array([int(x) for x in known], pa.int64())})

    return docs.mapInArrow(pack, WORD_BLOCKS).groupBy("bucket").applyInArrow(count, WORD_SUMS) \
        .groupBy("part").applyInArrow(add_up, "key long, logs double, n_known long") \
        .groupBy("key").agg(F.sum("logs").alias("logs"), F.sum("n_known").alias("n_known"))


def score_texts(docs: DataFrame, learn, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH) -> DataFrame:
    """Log10 probability of each whole text under a context tree learned from the rows where ``learn`` holds.

    Columns: the id, n_tokens (words and one end), n_known, train_tokens, base_score, score and
    bits_per_byte (the code length). A-Z count as a-z. Each byte is coded as eight bits; each bit's
    probability mixes Krichevsky-Trofimov estimates over the contexts of 0 to ``depth`` bytes, weighted by how well
    they explain the training texts. What a text itself has shown up to a byte counts, too. ``base_score`` is that of single words by add-one frequency.

    Null and empty texts consist of their end. Rows without an id take no part; rows that repeat an
    id are scored each by its own text. An empty table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")) \
        .where("id IS NOT NULL")
    buckets = bucket_count(texts)
    sums = materialize(word_frequency_sums(texts, buckets))
    ends = texts.where("learn").count()
    total = sums.where("key IS NULL").first()
    tokens, distinct = int(total["logs"]) + ends if total else ends, (total["n_known"] if total else 0) + (ends > 0)
    copies = F.count(F.lit(1)).over(Window.partitionBy("key"))  # repeated rows, whose words were summed up together
    scored = tree_scores(texts, buckets, depth).withColumn("copies", copies)
    words = sums.select("key", "n_known", "logs").where("key IS NOT NULL")
    return scored.join(words, "key", "left").withColumn("logs", F.col("logs") / F.col("copies")).select(
        F.col("id").alias(id_col), "n_tokens", (F.coalesce(F.expr("n_known DIV copies"), F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.coalesce("logs", F.lit(0.0)) + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        (F.col("bits") * math.log10(2)).alias("score"), (-F.col("bits") / F.col("bytes")).alias("bits_per_byte"))
