import random
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from searchlake.llm.packing import WordTokens, best_fit, pack_documents
from searchlake.llm.words import text_slices

TEXTS = ["Hello, World. it's  the café's 12 3.5", "École İstanbul ΣΣ étude x", "a<|endoftext|>b <|ENDOFTEXT|>", "\x1c\x85  z", "",
         "don't DON'T we'll 'tis rock'n'roll", "ß ẞ ﬁ 你好 \U0001f600!", "abc. abc, abc abc.. .abc"]


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 50) for _ in range(2000)), reverse=True)
    bins, offsets = best_fit(lengths, 64)
    used, room = defaultdict(int), []
    for n, b, at in zip(lengths, bins, offsets):
        i = bisect_left(room, n)
        assert (64 - used[b] == room.pop(i)) if i < len(room) else used[b] == 0
        assert at == used[b]
        used[b] += n
        insort(room, 64 - used[b])
    assert max(used.values()) <= 64


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=30), st.sampled_from(TEXTS)), min_size=1, max_size=5))
def test_word_table_gives_the_tokenizers_ids(texts):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = CACHE.setdefault(path, None) or CACHE.update({path: WordTokens(path)}) or CACHE[path]
    for first, end, data, offsets in text_slices(pa.array(texts)):
        got = [x.tolist() for x in tokens.encode_texts(data, offsets)]
        assert got == [tokens.full.encode(t, add_special_tokens=False).ids for t in texts[first:end]]


CACHE: dict = {}


def test_pieces_are_whole_and_gapless(make_docs, tokenizer):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["the", "of", "quixotic", "12", "été."]) for _ in range(rng.choice([0, 3, 30, 300])))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "many words " * 5000)]
    full = WordTokens(tokenizer).full
    ids = {i: full.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    packed = pack_documents(make_docs(rows), tokenizer, length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, all_ids in ids.items():
        assert sorted(pieces[i]) == [(k, s, min(256, len(all_ids) - s)) for k, s in enumerate(range(0, len(all_ids), 256))]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 256) + 1


def test_empty_table_and_repeated_rows(make_docs, tokenizer):
    assert pack_documents(make_docs([]), tokenizer).count() == 0
    assert pack_documents(make_docs([(1, "a"), (1, "a")]), tokenizer).count() == 2


def test_sequences_follow_the_order_of_the_table(make_docs, tokenizer):
    docs = make_docs([(i, "a few words here") for i in range(3000)]).coalesce(1)
    rows = pack_documents(docs.withColumn("run", F.lit("x")), tokenizer, in_order=True, documents_per_group=1000).collect()
    runs = {}
    for r in rows:
        runs.setdefault(r.sequence_id >> 32, []).append(r.doc_id)
    assert [(min(own), max(own)) for _, own in sorted(runs.items())] == [(0, 999), (1000, 1999), (2000, 2999)]
