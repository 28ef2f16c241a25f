import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from searchlake.llm import prefix_trie
from searchlake.llm.prefix_trie import build_trie, id_list_digests

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def brute_force(rows, everyone):
    """Every node by its sequence of turns, with all figures counted directly."""
    turns = {c: [] for c in everyone}
    for c, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    out = set()
    for node, own in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in subtree if n}
        ends = sorted(c for c in own if len(turns[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(n[:-1] == node for n in subtree if n), sum(n not in parents for n in subtree),
                 sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in subtree if n), sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def result(trie):
    digests = id_list_digests(trie.ends, 7)
    rows = trie.nodes.join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ids_sha256", F.sha2(F.lit(""), 256))).collect()
    found = {tuple(r) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block", [1, 3, 4])
def test_matches_brute_force(spark, monkeypatch, block):
    """Made-up chats that share beginnings of different lengths, with null turns, roles and texts."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_BLOCK", block)
    rng = random.Random(block)
    rows = []
    for c in range(160):
        for t in range(rng.randint(1, 11)):
            text = f"same words {t}" if c % 3 == 0 else rng.choice(["yes", "no thanks", "", None])
            rows.append((c * 5, None if t == 0 and c % 4 == 0 else t, rng.choice(["user", None]) if c % 5 == 1 else "user", text, "x"))
    rows.append((None, 1, "user", "lost", "x"))
    everyone = [*range(0, 800, 5), 3, 1001, 1002]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert result(build_trie(table, spark.createDataFrame([(i,) for i in everyone], "id long"))) == brute_force(rows, everyone)


def test_roles_and_repeated_turns_count(spark):
    rows = [(1, 0, "a", "bc", "x"), (2, 0, "ab", "c", "x"), (3, 0, "a", "bc", "x"), (3, 0, "a", "bc", "x")]
    assert result(build_trie(spark.createDataFrame(rows, SCHEMA))) == brute_force(rows, [])


def test_empty_table(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.count() == 0 and id_list_digests(trie.ends).count() == 0
