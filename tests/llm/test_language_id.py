import math
import random
import re
import zlib

from pyspark.sql import functions as F

from searchlake.llm.language_id import UNKNOWN, drop_unidentified, fit_languages, identify_languages, letter_runs
from searchlake.llm.queries import languages

# Made-up languages: words are random strings of syllables, so unseen words are common.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ra"], "bb": ["sch", "ein", "ung", "ber", "zu"], "cc": ["é", "eau", "ou", "ment", "la"]}


def made_up(lang, rng, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def labelled(rng, n=90):
    return [(i, made_up(lang, rng), lang) for i in range(n) for lang in [list(SYLLABLES)[i % 3]]]


def test_held_out_accuracy_and_unknown_texts(make_docs):
    rng = random.Random(2)
    model = fit_languages(make_docs([*labelled(rng), (900, None, "aa"), (901, "xx", None)]))
    fresh = [(i, made_up(lang, rng, 6), lang) for i in range(1000, 1200) for lang in [rng.choice(list(SYLLABLES))]]
    odd = [(1, None), (2, ""), (3, " 12 :-) \n"), (4, made_up("aa", rng, 40_000)), (5, "qqq"), (5, "qqq")]
    got = identify_languages(make_docs(fresh + odd), model).collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert len(got) == len(fresh) + len(odd)
    assert sum(by_id[i][0] == lang for i, _, lang in fresh) >= 0.97 * len(fresh)
    assert [by_id[i][0] for i in (1, 2, 3, 4)] == [UNKNOWN] * 3 + ["aa"]
    assert all(0 <= score <= 1 for _, score in by_id.values())
    assert by_id[5][0] in SYLLABLES


def test_backoff_uses_the_longest_known_ngrams(make_docs):
    model = fit_languages(make_docs([(1, "kalo kalo", "aa"), (2, "zuber", "bb")]))
    assert model.rows_of("kalo") == [model.rows["kalo"]]
    assert model.rows_of("kalox") == [model.rows["\0" + g] for g in (" kal", "kalo")]
    assert model.rows_of("xka") == [model.rows["\0ka"]]
    assert model.rows_of("x") == [model.rows["\0 "]] * 2
    assert identify_languages(make_docs([(7, "kalox")]), model).first().lang_pred == "aa"


def test_nothing_to_learn_and_empty_tables(make_docs):
    model = fit_languages(make_docs([(1, "abc")]))
    assert identify_languages(make_docs([(1, "abc")]), model).first().lang_pred == UNKNOWN
    assert identify_languages(make_docs([]), model).count() == 0


def test_drop_unidentified_keeps_rows_whole(make_docs):
    docs = make_docs([*labelled(random.Random(4)), (500, "123"), (501, None)]).withColumn("score", F.lit("mine"))
    left = drop_unidentified(docs, fit_languages(docs))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(range(90))


def test_signs_that_are_no_letters(make_docs):
    model = fit_languages(make_docs([(1, "kalo kalo", "aa"), (2, "zuber", "bb")]))
    got = {r.doc_id: r.lang_pred for r in identify_languages(make_docs([(1, "½"), (2, "² Ⅷ _"), (3, "½kalo"), (4, "ª")]), model).collect()}
    assert got == {1: UNKNOWN, 2: UNKNOWN, 3: "aa", 4: got[4]} and got[4] != UNKNOWN
    assert letter_runs("a½b _c1d é") == ["a", "b", "c", "d", "é"]


def test_equals_a_plain_scorer(make_docs):
    """Every word looked up one by one: its own frequency, else the mean of its longest known n-grams."""
    rng = random.Random(9)
    model = fit_languages(make_docs(labelled(rng, 30)))
    texts = [made_up(rng.choice(list(SYLLABLES)), rng, 8) + " Qqkalo x9mi" for _ in range(40)]
    for r in identify_languages(make_docs(list(enumerate(texts))), model).collect():
        sums = [0.0] * len(model.languages)
        for word in re.findall(r"[^\W\d_]+", texts[r.doc_id].lower()):
            if word in model.rows:
                found = [word]
            else:
                grams = ([g for i in range(len(word) + 3 - n) if (g := "\0" + f" {word} "[i:i + n]) in model.rows] for n in (4, 3, 2, 1))
                found = next((g for g in grams if g), [])
            for i in range(len(sums)):
                sums[i] += sum(float(model.scores[model.rows[g], i]) for g in found) / max(len(found), 1)
        odds = [math.exp(s - max(sums)) for s in sums]
        assert r.lang_pred == model.languages[odds.index(max(odds))]
        assert abs(r.score - max(odds) / sum(odds)) < 1e-3


def test_labels_of_every_fifth_document_are_not_read(spark, make_docs, scratch_dir):
    """Made-up labels name another language in the held-out fold; it is never predicted."""
    rng = random.Random(3)
    rows = [(i, made_up("aa", rng), "wrong" if zlib.crc32(str(i).encode()) % 5 == 0 else "aa") for i in range(60)]
    make_docs(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.held_out, r.lang_pred) for r in languages(spark, scratch_dir).collect()}
    assert got == {i: (lang == "wrong", "aa") for i, _, lang in rows}
