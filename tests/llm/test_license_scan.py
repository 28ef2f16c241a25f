import random
import re

from pyspark.sql import functions as F

from searchlake.llm.license_scan import PHRASES, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, t.label) for t in PHRASES for i in range(len(words)) if words[i:i + len(t.words)] == t.words]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_brute_force(make_docs):
    rng = random.Random(8)
    pieces = ["Under the MIT license", "apache License,\nversion 2.0", "CC BY-NC 4", "the", "license", "mit", "under", "by", "é", "2", "x1", "İ", "cc"]
    rows = [(i, " ".join(rng.choice(pieces) for _ in range(rng.choice([1, 5, 60, 400])))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "w " * 30_000 + "cc by nc"), (903, "under the mitt license"), (904, "under the mité license")]
    got = {r.doc_id: r for r in scan_licenses(make_docs(rows).withColumn("words", F.lit(1)).withColumn("labels", F.lit(2))).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute_force(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1


def test_notices_by_containment(make_docs):
    notice = "This work is licensed under the GNU General Public License, version 3."
    bsd = "Redistribution and use in source or binary forms, with or without changes, are permitted"
    got = {r.doc_id: r for r in scan_licenses(make_docs([(1, "a " * 60 + notice), (2, bsd), (3, "the general public under license 3"), (4, "x")])).collect()}
    assert [(got[i].labels, got[i].n_base) for i in (1, 2, 3, 4)] == [("gpl-3", 0), ("bsd", 0), ("", 0), ("", 0)]
    assert got[1].score == 1.0 and 0.8 <= got[2].score < 1 and got[3].score == 0


def test_similar_notices_get_their_own_label(make_docs):
    cc, gnu = "Creative Commons Attribution", "licensed under the GNU"
    notices = {
        f"{cc}-ShareAlike License": "cc-by-sa", f"{cc}-NonCommercial 4.0 International License": "cc-by-nc", f"{cc} 4.0 License": "cc-by",
        f"License: {cc}": "cc-by", f"{cc}-NonCommercial-ShareAlike License": "cc-by-nc-sa", f"{cc}-NoDerivatives License": "cc-by-nd",
        f"{gnu} General Public License version 2": "gpl-2", f"{gnu} General Public License, version 3": "gpl-3",
        f"{gnu} Lesser General Public License version 2.1": "lgpl-2.1", f"{gnu} Lesser General Public License version 3": "lgpl-3",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
    }
    rows = [(i, "x " * before + text) for before in (0, 60, 80) for i, text in enumerate(notices, 100 * before)]
    got = {r.doc_id: r.labels for r in scan_licenses(make_docs(rows)).collect()}
    assert [got[i] for i, _ in rows] == 3 * list(notices.values())


def test_empty_and_repeated_rows(make_docs):
    assert scan_licenses(make_docs([])).count() == 0
    rows = scan_licenses(make_docs([(1, "cc by nc"), (1, "cc by nc")])).collect()
    assert [r.n_base for r in rows] == [1, 1]
