import math
import random

import pytest
from pyspark.sql import functions as F

from searchlake.llm import vector_search
from searchlake.llm.vector_search import search_top

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k=5):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, u in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(u, v)), i) for i, v in whole if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("block", [20_000, 300])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", block // 30)
    monkeypatch.setattr(vector_search, "LONGEST_VECTORS", 40)
    rng = random.Random(1)
    same = [round(rng.gauss(0, 0.2), 3) for _ in range(8)]
    rows = [(i, same if i % 3 == 0 else [rng.gauss(0, 0.2) * (1 + i % 5) for _ in range(8)], "x") for i in range(1500)]
    rows += [(2000, None, "x"), (2050, [None] * 8, "x"), (2100, [math.nan] * 8, "x"), (2150, [math.inf] * 8, "x"), (2200, [0.0] * 8, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    stored = [(r.vec_id, r.embedding, "x") for r in table.collect()]
    assert {tuple(r) for r in search_top(table, F.col("id") % 50 == 0).collect()} == brute_force(stored)


def test_few_or_no_vectors(spark):
    assert search_top(spark.createDataFrame([], SCHEMA), F.col("id") % 50 == 0).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 2.0], "x"), (2, [-1.0, 0.0], "x")], SCHEMA)
    assert [tuple(r) for r in search_top(few, F.col("id") % 50 == 0).orderBy("rank").collect()] == [(0, 1, 1, 32768), (0, 2, 2, -65536)]
