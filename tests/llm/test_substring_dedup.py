import random

import pytest
from pyspark.sql import functions as F

from searchlake.llm.substring_dedup import remove_repeats


def brute_force(rows, n):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][j:j + n]), i)
    out = set()
    for i, own in words.items():
        covered = {k for j in range(len(own) - n + 1) if first[tuple(own[j:j + n])] < i for k in range(j, j + n)}
        out.add((i, len(own), len(covered), b" ".join(w for k, w in enumerate(own) if k not in covered).decode()))
    return out


@pytest.mark.parametrize("seed, vocabulary", [(1, 3000), (2, 60), (3, 2)])
def test_matches_brute_force(make_docs, seed, vocabulary):
    """Made-up texts that share passages of about the window's length, with runs of one word."""
    rng = random.Random(seed)

    def text(k):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(k)]

    passages = [text(k) for k in (11, 12, 13, 14, 15, 20, 60)] + [["a"] * 40, ["a", "b"] * 20]
    rows = []
    for i in range(350):
        words = text(rng.choice([0, 5, 30, 90]))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at, passage = rng.randint(0, len(words)), rng.choice(passages)
            words[at:at] = passage[rng.randint(0, 3):] + ["a"] * rng.choice([0, 0, 5])
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    rows += [(900, None), (901, ""), (902, rows[3][1]), (903, " ".join(text(3000))), (904, "é " * 13), (905, "é " * 14)]
    rng.shuffle(rows)
    got = {tuple(r) for r in remove_repeats(make_docs(rows).withColumn("places", F.lit(1)).repartition(4)).collect()}
    assert got == brute_force(rows, 13)


def test_odd_tables(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
    same = "a b c d e f g h i j k l m n"
    rows = [tuple(r)[:3] for r in remove_repeats(make_docs([(1, same), (1, same), (2, same), (None, same)])).orderBy("doc_id").collect()]
    assert rows == [(1, 14, 0), (1, 14, 0), (2, 14, 14)]
