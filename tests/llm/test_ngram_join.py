import random

import pytest
from pyspark.sql import functions as F

from searchlake.llm import ngram_join
from searchlake.llm.components import components
from searchlake.llm.ngram_join import near_duplicates


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = lowered(text).encode().split()
        sets[i] = {tuple(words[j:j + n]) for j in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    pairs = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return {(i, len(sets[i]), root[i]) for i in ids}


def near_copies(rng):
    """Made-up texts: chains of edited copies, one passage in many texts, exact copies and short texts."""
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows, base = [], [rng.choice(vocabulary) for _ in range(150)]
    for i in range(420):
        kind = i % 6
        if kind == 0:  # one large family
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        elif kind == 1:  # a chain: each text edits the one before
            words = list(chain) if i > 1 else [rng.choice(vocabulary) for _ in range(80)]
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            chain = words
        elif kind == 2:
            words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 60))] + passage
        elif kind == 3:
            words = [rng.choice("ABab") for _ in range(rng.randint(0, 6))]
        else:
            words = [rng.choice(vocabulary) for _ in range(rng.randint(20, 90))]
        rows.append((i, (" " if i % 2 else "\n").join(words)))
    return rows + [(900, None), (901, ""), (902, " \t"), (903, rows[4][1].upper())]


@pytest.mark.parametrize("n, percent, block", [(4, 85, 128), (5, 80, 15)])
def test_matches_brute_force(make_docs, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "DOCUMENTS_PER_BLOCK", block)
    rows = near_copies(random.Random(n))
    got = {tuple(r) for r in near_duplicates(make_docs(rows).withColumn("size", F.lit("x")).repartition(3), n, percent).collect()}
    want = brute_force(rows, n, percent)
    assert len({c for _, _, c in want}) < len(want) - 50
    assert got == want


def test_odd_tables(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    assert [tuple(r) for r in near_duplicates(make_docs([(2, "a b"), (2, "a b"), (1, "c")])).orderBy("doc_id").collect()] == [(1, 1, 1), (2, 1, 2), (2, 1, 2)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, 5), (5, 6), (6, 6), (7, 6)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 100) for i in range(101, 181)} | {(6, 5), (7, 5)}
