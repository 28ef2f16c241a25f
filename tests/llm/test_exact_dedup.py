import hashlib
import re

from pyspark.sql import functions as F

from searchlake.llm.exact_dedup import drop_copies, group_copies

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (7, None), (8, ""), (1, "x" * 100_000), (2, "x" * 100_000), (4, "A b"), (6, "\n"), (10, " "),
        (11, "a b"), (None, "z"), (12, "z")]


def expected(rows):
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    ids = {}
    for i, t in norm.items():
        ids.setdefault(t, []).append(i)
    out = set()
    for i, t in norm.items():
        keep = min(x for x in ids[t] if x is not None)
        out.add((i, keep, len(ids[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return out


def test_matches_brute_force(make_docs):
    assert {tuple(r) for r in group_copies(make_docs(ROWS)).collect()} == expected(ROWS)


def test_equal_hashes_of_different_texts_stay_apart(make_docs):
    weak = group_copies(make_docs(ROWS), content_hash=lambda body: F.length(body) % 2)
    assert {tuple(r) for r in weak.collect()} == expected(ROWS)


def test_drop_copies_keeps_columns_and_odd_names(make_docs):
    docs = make_docs(ROWS).withColumn("kept", F.lit("mine")).withColumn("hash", F.lit(1))
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {None, 1, 3, 4, 6, 7, 9, 11, 12}


def test_null_and_repeated_ids_lose_no_text(make_docs):
    rows = [(None, "x"), (None, "y"), (1, "x"), (5, "x"), (5, "only here")]
    assert {(r.doc_id, r.text) for r in drop_copies(make_docs(rows)).collect()} == {*rows} - {(5, "x")}


def test_empty_table(make_docs):
    assert group_copies(make_docs([])).count() == 0
