"""Best matches among all names, against scoring every pair in plain Python."""

import random
from datetime import datetime

import pandas as pd
import pytest

from searchlake.functions.html import all_cards
from searchlake.functions.similarity import ratio, token_sort_ratio
from searchlake.operators.locations import best_cards, clean_names, named_cards
from searchlake.operators.name_search import best_names
from searchlake.plans.locations import find_hotel_ratings
from searchlake.tables import LOCATION_ROSTER, RESULT_PAGES, table_path


def test_best_names_equal_all_pairs(spark):
    rng = random.Random(5)

    def changed(text, edits):
        for _ in range(edits):
            at = rng.randrange(len(text) + 1)
            text = text[:at] + rng.choice(["", "a", "b", " "]) + text[at + rng.choice([0, 1]):]
        return text

    others = ["".join(rng.choice("aabcde ") for _ in range(rng.choice([1, 2, 3, 5, 12, 30, 130]))) for _ in range(150)]
    names = [(i, changed(rng.choice(others), rng.choice([0, 1, 2, 4, 8]))) for i in range(250)] + [(0, others[0]), (1, ""), (None, others[1]), (900, None)]
    expected = set()
    for i in {i for i, _ in names if i is not None}:
        scores = {(o, max(ratio(k, o) for j, k in names if j == i)) for o in others}
        top = max(s for _, s in scores)
        expected |= {(i, o, s) for o, s in scores if s == top >= 81}
    got = best_names(spark.createDataFrame(names, "id long, key string"), spark.createDataFrame([(o,) for o in others], "key string"), 81).collect()
    assert len(got) == len(expected) > 150 and {tuple(r) for r in got} == expected


def card(name, award=""):
    return f'<div class="x rs_media_content"><a class="rs_a_style rs_hotel_name">{name}</a><i class="{award}"></i></div>'


def test_ties_and_odd_pages(spark):
    day = datetime(2024, 1, 1)
    red = "rs_icon rs_diamond_red rs_diamond_red--4"
    pages = [(1, 7, day, card("Sea View Inn") + card("sea inn VIEW", red)), (2, 8, day, card("Sea View Inn")), (3, None, None, card("Sea View Inn")),
             (4, 8, datetime(2023, 1, 1), card("Old Mill")), (5, 9, day, card("Old Mill")), (6, 9, day, None), (7, 9, day, '<p class="rs_media_content">no name</p>')]
    roster = [(7, "Sea View Inn"), (8, "Old Mill"), (9, "View Inn Sea"), (10, "Grand Palace"), (11, None), (12, "Hotel")]
    pages = spark.createDataFrame(pages, "page_id long, location_id long, fetched_at timestamp, html string")
    got = {r.location_id: (r.page_id, r.card_name, r.score) for r in best_cards(spark.createDataFrame(roster, "location_id long, hotel_name string"),
                                                                              named_cards(pages)).collect()}
    assert got == {7: (1, "Sea View Inn", 100), 8: (4, "Old Mill", 100), 9: (2, "Sea View Inn", 100)}


def test_cards_inside_cards():
    inner = card("B")
    assert [c[2] for c in all_cards(f'<div class="rs_media_content">{inner}</div>' + card("C"))] == ["B", "B", "C"]
    assert all_cards(None) == all_cards("") == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hotel_ratings_equal_all_pairs(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = pd.read_parquet(table_path(root, RESULT_PAGES))
    roster = spark.read.parquet(table_path(root, LOCATION_ROSTER))
    clean = {(r.location_id, r.hotel_name): r.clean_name for r in clean_names(roster).collect()}
    cards = {(name, int(page), start, None if pd.isna(own) else int(own), pd.Timestamp.min.tz_localize("UTC") if pd.isna(at) else pd.Timestamp(at))
             for page, own, at, html in zip(pages["page_id"], pages["location_id"], pages["fetched_at"], pages["html"])
             for start, _, name in all_cards(html) if name is not None}
    texts, best = {c[0] for c in cards}, {}
    for (location, name), cleaned in clean.items():
        scores = {t: max(token_sort_ratio(name, t), token_sort_ratio(cleaned, t)) for t in texts}
        top = max((scores[text], own == location, at, page, -start, text) for text, page, start, own, at in cards)
        best[location] = max(best.get(location, top), top)
    expected = {i: (b[3], b[5], b[0]) for i, b in best.items() if b[0] > 80 and i is not None}
    got = find_hotel_ratings(spark, root).collect()
    assert len(got) == len(expected) > 0
    assert {r.location_id: (r.page_id, r.card_name, r.score) for r in got} == expected
