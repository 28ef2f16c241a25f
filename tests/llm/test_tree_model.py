import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from searchlake.llm.queries import text_scores
from searchlake.llm.tree_model import EDGE, count_bits, log2_probability, score_texts, weigh


def low(text):
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def weighted_tree(texts, depth):
    """Plain recursive context-tree weighting over (context, bits so far), then over the text so far; returns the log2 probability of a text."""
    bits = []
    for text in texts:
        stream = bytes([EDGE] * depth) + low(text) + bytes([EDGE])
        for i in range(depth, len(stream)):
            for j in range(8):
                bits.append((stream[i - depth:i], 1 << j | stream[i] >> 8 - j, stream[i] >> 7 - j & 1))

    def block(some, d):
        """Log probability of bits that share the last d context bytes and the node."""
        c = Counter(b for *_, b in some)
        own = math.lgamma(c[0] + .5) + math.lgamma(c[1] + .5) - math.log(math.pi) - math.lgamma(len(some) + 1)
        if d == depth:
            return own
        parts = {}
        for x in some:
            parts.setdefault(x[0][depth - d - 1], []).append(x)
        return np.logaddexp(own, sum(block(p, d + 1) for p in parts.values())) - math.log(2)

    def total(some):
        nodes = {}
        for x in some:
            nodes.setdefault(x[1], []).append(x)
        return {n: (p, block(p, 0)) for n, p in nodes.items()}

    base = total(bits)

    def score(text):
        stream, out, seen = bytes([EDGE] * depth) + low(text) + bytes([EDGE]), 0.0, []
        for i in range(depth, len(stream)):
            learned = 0.0
            for j in range(8):
                node, bit = 1 << j | stream[i] >> 8 - j, stream[i] >> 7 - j & 1
                some, before = base.get(node, ([], 0.0))
                learned += block([*some, (stream[i - depth:i], node, bit)], 0) - before
            followed = [b for context, b in seen if context == stream[i - depth:i]]
            out += math.log((followed.count(stream[i]) + 8 * math.exp(learned)) / (len(followed) + 8))
            seen.append((stream[i - depth:i], stream[i]))
        return out / math.log(2)

    return score


def test_equals_plain_weighting(make_docs):
    train = ["abracadabra", "Abba abc", None, "é"]
    rows = [(i, t) for i, t in enumerate(train)] + [(10, "abrac"), (11, "")]
    got = {r.doc_id: r.score for r in score_texts(make_docs(rows), F.col("doc_id") < 10, depth=2).collect()}
    plain = weighted_tree(train, 2)
    for i, text in rows[:1] + rows[4:]:
        assert got[i] == pytest.approx(plain(text) * math.log10(2), rel=1e-3)


def test_rare_contexts_count_in_long_texts(make_docs):
    """One made-up word among 400,000 bytes still makes its own letters probable, as in the plain weighting."""
    rows = [(0, "ab" * 200_000), (1, "xqzjk"), (2, "xqzjk"), (3, "kjzqx")]
    got = {r.doc_id: r.score for r in score_texts(make_docs(rows), F.col("doc_id") < 2).collect()}
    assert got[2] == got[1] > got[3] + 3


def test_words_of_one_text_are_learned_from_it(make_docs):
    """Made-up words that no other text has are spelled out a few times, not 300 times: a text that repeats them stays near its word frequencies."""
    rng = random.Random(2)

    def text(letters):
        words = ["".join(rng.choice(letters) for _ in range(9)) for _ in range(6)]
        return " ".join(rng.choice(words) for _ in range(300))

    rows = [(i, text("abcdefgh")) for i in range(20)] + [(30, text("mnopqrst"))]
    held_out = score_texts(make_docs(rows), F.col("doc_id") < 30).where("doc_id = 30").first()
    assert held_out.n_known == 1 and held_out.score > 1.5 * held_out.base_score


def test_bits_that_never_change_stay_uncertain():
    """After 2**26 equal bytes another one is improbable, not impossible."""
    levels, _ = weigh(count_bits(np.array([255], np.uint64), np.array([2**26])), range(1))
    assert np.isfinite(log2_probability(levels, np.arange(256, dtype=np.uint64))).all()


def test_probabilities_of_all_next_bytes_sum_to_one():
    rng = np.random.default_rng(1)
    full = rng.integers(97, 101, (3000, 3)).astype(np.uint64)
    codes = full[:, 0] << np.uint64(16) | full[:, 1] << np.uint64(8) | full[:, 2]
    levels, _ = weigh(count_bits(*np.unique(codes, return_counts=True)), range(3))
    for context in (b"ab", b"zz", b"za"):
        following = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert np.exp2(log2_probability(levels, following)).sum() == pytest.approx(1, abs=1e-4)


def test_baseline_and_held_out_quality(make_docs):
    """Made-up words of seven to nine syllables out of five: nearly all are unseen, at about 0.8 bits per byte."""
    rng = random.Random(6)

    def words(k):
        return " ".join("".join(rng.choice(["tion", "en", "the", "Ra", "é"]) for _ in range(rng.randint(7, 9))) for _ in range(k))

    rows = [(i, words(rng.choice([0, 3, 80]))) for i in range(200)] + [(300, None), (301, words(20_000)), (303, " \n")]
    table = make_docs(rows).withColumn("score", F.lit("x")).repartition(3)
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 7 != 2).collect()}
    tokens = {i: [*low(t).split(), "end"] for i, t in rows}
    counts = Counter(w for i, own in tokens.items() if i % 7 != 2 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, own in tokens.items():
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    held_out = [got[i].bits_per_byte for i, own in tokens.items() if i % 7 == 2 and len(own) > 50]
    assert len(held_out) > 5 and 0.7 < sum(held_out) / len(held_out) < 1.1


def test_odd_tables(make_docs):
    assert score_texts(make_docs([]), F.lit(True)).count() == 0
    row = score_texts(make_docs([(1, "ab")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0) and row.score == pytest.approx(-24 * math.log10(2))


def test_repeated_ids_are_scored_by_their_own_texts(make_docs):
    rows = [(7, "a b c"), (7, "a b c"), (7, "c c"), (7, None), (8, "a b c")]
    got = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 9)) for r in score_texts(make_docs(rows), F.lit(True)).collect())
    counts = Counter(w for _, t in rows for w in [*(t or "").split(), "end"])
    total = sum(counts.values()) + len(counts) + 1
    want = [(i, len(own), len(own), round(sum(math.log10((counts[w] + 1) / total) for w in own), 9)) for i, t in rows for own in [[*(t or "").split(), "end"]]]
    assert got == sorted(want)


def test_every_seventh_document_is_held_out(spark, make_docs, scratch_dir):
    """The word that only held-out documents have stays unknown to the registered query."""
    docs = make_docs([(i, "held" if zlib.crc32(str(i).encode()) % 7 == 2 else "learned") for i in range(60)])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for r in text_scores(spark, scratch_dir).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) and r.n_known == (1 if r.held_out else 2)
