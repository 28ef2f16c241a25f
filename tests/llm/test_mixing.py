import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from searchlake.llm.mixing import Curriculum, mix_sources, source_targets


def water_fill(sizes, weights=(5, 2, 1), share=1.5, repeats=2):
    """Targets by repeated resharing: cap what is above its limit, share the rest by weight."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > repeats * sizes[s]}
        if not over:
            target |= {s: left * weight[s] / total for s in free}
            break
        target |= {s: repeats * sizes[s] for s in over}
        left -= sum(repeats * sizes[s] for s in over)
        free -= over
    return target


def random_rows(n=400, seed=3):
    rng = random.Random(seed)
    sources = ["a", "B", "é", "c", "hot", None]
    return [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.choice([0, 1, 5, 40]))), "en",
             "hot" if i % 3 == 0 else rng.choice(sources)) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_match_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 500, 10_000]) for s in ["a", "B", "é", "c", "hot", "d", None]}
    table = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(table, Curriculum()).collect()}
    assert got == pytest.approx(water_fill(sizes))


def test_mix_reaches_targets(spark, make_docs):
    rows = random_rows()
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    source = {r[0]: r[3] for r in rows}
    total = defaultdict(int)
    for i, n in sizes.items():
        total[source[i]] += n
    target, taken = water_fill(total), defaultdict(int)
    first = mix_sources(make_docs(rows)).collect()
    assert sorted(r.doc_id for r in first) == sorted(sizes)
    for r in first:
        assert (r.size, r.source_size) == (sizes[r.doc_id], total[source[r.doc_id]])
        assert r.taken in (0, r.size, 2 * r.size) and r.target == pytest.approx(target[source[r.doc_id]])
        assert all(0 <= p <= 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
        taken[source[r.doc_id]] += r.taken
    for s in total:
        assert abs(taken[s] - target[s]) <= 40
    spark.conf.set("spark.sql.shuffle.partitions", "3")  # other buckets, same mix
    try:
        assert mix_sources(make_docs(rows[::-1])).collect() == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_positions_follow_the_schedule(make_docs):
    """With a rate that falls from 2 to 0, three quarters of the words are used in the first half."""
    plan = Curriculum(weights=(1.0,), schedules=((2.0, 0.0),), share=1.0, repeats=1)
    at = sorted(p for r in mix_sources(make_docs([(i, "w", "en", "s") for i in range(1000)]), plan).collect() for p in r.positions)
    assert len(at) == 1000
    assert sum(p < 0.5 for p in at) == pytest.approx(750, abs=2)


def test_odd_tables(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    rows = mix_sources(make_docs([(1, None), (2, ""), (2, " ")]).withColumn("size", F.lit("x")).withColumn("rank", F.lit(1))).collect()
    assert [(r.doc_id, r.size, r.taken, r.positions) for r in rows] == [(1, 0, 0, []), (2, 0, 0, []), (2, 0, 0, [])]
