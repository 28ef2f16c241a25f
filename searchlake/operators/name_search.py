"""Finding the most similar name in another list of names.

Names are compared as their sorted words. A similarity of ``s`` percent fixes how many characters two names share in order, and so
how many pairs of neighbouring characters. Both lists are cut into blocks, and each task compares one block of names with one of the
others: a matrix product bounds the common pairs of characters of all names at once, and only those that can still be the best match
are scored. Hotel names are made of few words, so an index of single words or characters would rule out too little.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.similarity import ratio
from searchlake.functions.text import ascii_only
from searchlake.session import spread_for_python

# Ship this module's code with the tasks so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 8192  # most names of either list in a task
SMALL_BLOCK = 512
ROWS_AT_ONCE = 256
PAIR_CODES = 512


def sorted_words(text):
    """Lower-cased ASCII words in order, joined by one space: two texts' ``token_sort_ratio`` is the ``ratio`` of these."""
    return F.array_join(F.array_sort(F.regexp_extract_all(F.lower(ascii_only(text)), F.lit("[a-z0-9_]+"), 0)), " ")


def pair_counts(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each key's length and how often it has each pair of neighbouring characters; its ends count as characters.

    Different pairs may have one code. Products of two keys' counts then only become larger.
    """
    sizes = np.array([len(k) for k in keys])
    text = np.frombuffer("".join(f"\n{k}\n" for k in keys).encode("utf-32-le"), np.uint32)
    codes = (text[:-1] * np.uint32(31) + text[1:]) % np.uint32(PAIR_CODES)
    row = np.repeat(np.arange(len(keys)), sizes + 2)[:-1]
    inside = np.ones(len(codes), bool)
    inside[np.cumsum(sizes + 2)[:-1] - 1] = False
    return sizes, np.bincount(row[inside] * PAIR_CODES + codes[inside], minlength=len(keys) * PAIR_CODES).reshape(-1, PAIR_CODES).astype(np.float32)


def best_in_block(names: list[str], others: list[str], least: int) -> list[tuple[str, str, int]]:
    """(name, other, score) of the others with each name's highest similarity ratio, if that is at least ``least``.

    With ``n`` characters in both names, that score needs ``n * c / 400`` shared characters in order, ``c = 2 * least - 1``. Every other
    character parts at most one pair of the shared text, which leaves ``3 * shared + 1 - n`` common pairs.
    """
    (sizes, counts), (other_sizes, other_counts) = pair_counts(names), pair_counts(others)
    share = 3 * (2 * least - 1) / 400 - 1
    found = []
    for start in range(0, len(names), ROWS_AT_ONCE):
        common = counts[start:start + ROWS_AT_ONCE] @ other_counts.T
        spare = common - (share * other_sizes).astype(np.float32)
        a, b = np.nonzero(spare >= (share * sizes[start:start + ROWS_AT_ONCE] + 0.99).astype(np.float32)[:, None])
        n = sizes[start + a] + other_sizes[b]
        shared = np.minimum((common[a, b].astype(np.int64) + n - 1) // 3, np.minimum(sizes[start + a], other_sizes[b]))
        highest = (400 * shared + n) // (2 * n)
        order = np.lexsort((-highest, a))
        last, best, ties = -1, least, []
        for i, j, bound in zip(a[order].tolist(), b[order].tolist(), highest[order].tolist()):
            if i != last:
                found += ties
                last, best, ties = i, least, []
            if bound >= best:
                score = ratio(names[start + i], others[j])
                if score > best:
                    best, ties = score, []
                if score == best:
                    ties.append((names[start + i], others[j], score))
        found += ties
    return found


def best_names(names: DataFrame, others: DataFrame, least: int) -> DataFrame:
    """For each id of ``names`` (id, key), all keys of ``others`` (key) that share its highest score, if that is at least ``least`` (above 67).

    An id may have several keys; its score is the highest of them. Null and empty keys match nothing, and null ids are left out.
    Returns (id, other, score).
    """
    wanted = names.where("id IS NOT NULL AND key <> ''").distinct()
    keys, others = wanted.select("key").distinct(), others.where("key <> ''").select("key").distinct()
    size, cores = keys.count(), names.sparkSession.sparkContext.defaultParallelism
    rows = max(1, -(-size // BLOCK), min(-(-size // SMALL_BLOCK), 4 * cores))
    columns = max(1, -(-others.count() // BLOCK))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, is_name: bool) -> DataFrame:
        blocks = F.sequence(F.lit(0), F.lit(other_blocks - 1))
        return table.select("key", F.pmod(F.xxhash64("key"), F.lit(own_blocks)).cast("int").alias(own), F.explode(blocks).alias(other), F.lit(is_name).alias("is_name"))

    def compare(table: pa.Table) -> pa.Table:
        sides = [table.filter(mask)["key"].to_pylist() for mask in (table["is_name"], pc.invert(table["is_name"]))]
        found = best_in_block(*sides, least) if all(sides) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()))], names=["key", "other", "score"])

    both = dealt(keys, "row", rows, "column", columns, True).unionByName(dealt(others, "column", columns, "row", rows, False))
    found = spread_for_python(both, "row", "column").groupBy("row", "column").applyInArrow(compare, "key string, other string, score int")
    top = F.max("score").over(Window.partitionBy("id"))
    return wanted.join(found, "key").select("id", "other", "score", top.alias("top")).where("score = top").select("id", "other", "score").distinct()
