import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlake.llm import hard_negatives
from searchlake.llm.hard_negatives import MultiIndex, codebook, deal, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every=20):
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, u, own in whole:
        if a % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(u, v)), i, label) for i, v, label in whole if i != a)
            for s, p, _ in [r for r in scored if r[2] == own][:5]:
                near = [(t, n) for t, n, label in scored if label != own and 80 * -s <= 100 * -t <= 100 * -s][:5]
                out += [(a, p, rank, n, -s, -t) for rank, (t, n) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, group", [(50_000, 10_000), (150, 7)])
def test_matches_brute_force(spark, monkeypatch, block, group):
    """Clustered made-up vectors, many equal ones, ties, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", group)
    monkeypatch.setattr(hard_negatives, "FITTED_VECTORS", 200)
    monkeypatch.setattr(hard_negatives, "STRIDE", 64)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 0.5) for _ in range(6)] for _ in range(9)]
    rows = [(i, centres[0] if i % 3 == 0 else [x + rng.gauss(0, 0.05) for x in centres[i % 9]], rng.randrange(4), "x") for i in range(900)]
    rows += [(2000, None, 1, "x"), (2020, [None] * 6, 1, "x"), (2040, [math.nan] * 6, 1, "x"), (2060, [0.1] * 6, None, "x"),
             (2080, [0.0] * 6, 2, "x"), (2100, [0.5] * 6, 77, "x"), (2120, [0.5] * 3, 1, "x"), (20, centres[1], 1, "x"), (20, centres[1], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    stored = [(r.vec_id, r.embedding, r.label, "x") for r in table.collect() if r.vec_id != 2120]
    got = sorted(tuple(r) for r in mine_negatives(table, F.col("id") % 20 == 0).collect())
    assert len(got) > 500
    assert got == brute_force(stored)


def test_cells_come_in_order_of_their_bounds():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(500, 8))
    books = codebook(rows[:, :4], 5), codebook(rows[:, 4:], 5)
    visited = list(MultiIndex(books, rng.random((2, 5))).cells(rows[0]))
    assert sorted(c for c, _ in visited) == list(range(25))
    assert [b for _, b in visited] == sorted((b for _, b in visited), reverse=True)


def test_parts_are_bounded():
    counts = np.array([3, 4, 0, 25, 1, 9, 9])
    first, parts = deal(counts, 10)
    assert parts == [1, 1, 1, 3, 1, 1, 1]
    assert first == [0, 0, 0, 1, 4, 4, 5]


def test_few_or_no_vectors(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [0.5, 2.0], 1, "x"), (2, [0.45, 0.0], 2, "x"), (3, [0.6, 0.0], 2, "x")], SCHEMA)
    assert [tuple(r) for r in mine_negatives(few, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 32768, 29440)]
