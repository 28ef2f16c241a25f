"""Vectorised word scanning of Arrow text columns, shared by the corpus operators.

A word is a run of bytes other than space and 0x09-0x0D. Words are found and hashed with numpy
over whole batches, so no Python object is made per word. Word and n-gram hashes have 64 bits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions of this module travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
SLICE_BYTES = 4 << 20
HASH_BLOCK_BYTES = 1 << 20
BYTES_PER_BUCKET = 32 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a common 64-bit hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
LOWERED = np.arange(256)
LOWERED[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of consecutive texts: hash, first byte and end byte of each; ``texts[i]:texts[i+1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def process_cache(name: str) -> dict:
    """A dictionary that lives as long as this Python process.

    Module variables do not: functions that arrive by value get new ones with every task.
    Spark uses a process for one job after another, so asking for a cache drops those of other jobs.
    """
    caches = sys.__dict__.setdefault("_searchlake_caches", {})
    if name != "powers":  # small, and shared by all
        for other in caches.keys() - {name, "powers"}:
            del caches[other]
            pa.default_memory_pool().release_unused()
    return caches.setdefault(name, {})


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``; a longer text is a run of its own.

    Yields first row, end row, their bytes and the rows' offsets in them. Nulls count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse, modulo 2**64."""
    cache = process_cache("powers")
    if len(cache.get("up", ())) < n:
        for name, base in (("up", MULTIPLIER), ("down", INVERSE)):
            steps = np.full(max(n, HASH_BLOCK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            cache[name] = np.cumprod(steps)
    return cache["up"], cache["down"]


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of consecutive texts; ``lower`` hashes A-Z as a-z."""
    inside = ~WHITESPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    codes = BYTE_CODES[LOWERED] if lower else BYTE_CODES
    hashes = np.empty(len(starts), np.uint64)
    blocks = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASH_BLOCK_BYTES)), len(starts)))
    for a, b in zip(blocks[:-1].tolist(), blocks[1:].tolist()):
        low, high = int(starts[a]), int(ends[b - 1])
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[:high - low], out=sums[1:])
        first, last = starts[a:b] - low, ends[a:b] - low
        hashes[a:b] = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words (also of runs that cross from one text to the next)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    count = len(hashes) - n + 1
    out = hashes[:count].copy()
    for i in range(1, n):
        out = out * np.uint64(MULTIPLIER) + hashes[i:i + count]
    return mix(out)


def ramp(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each length in turn: the positions inside consecutive groups of these lengths."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)


def bucket_count(texts: DataFrame, text_col: str = "text") -> int:
    """Into how many buckets the words or codes of all texts are dealt: one per shuffle partition, and more where the texts are large.

    A bucket is held in one Python process, so its size must not grow with the table.
    """
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_BUCKET)
