"""Column functions on small rows built here, including odd ones."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from searchlake.functions import dates, text
from searchlake.functions.html import first_card
from searchlake.functions.rating import diamond_rating
from searchlake.functions.similarity import lcs_length, partial_ratio, ratio, token_set_ratio, token_sort_ratio


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_clean_name_examples(spark):
    rows = [("Hotel A - B - Hotel",), ("B&B HOTEL Inn-Town",), ("Hotel",), ("  A  /  B / C  ",),
            ("x &amp; y",), ("hotel Hotel hotel",), ("",)]
    got = [r["c"] for r in spark.createDataFrame(rows, "n string").select(text.clean_name("n").alias("c")).collect()]
    assert got == ["A B - Hotel", "B&amp;B HOTEL Inn-Town", "", "A B / C", "x &amp;amp; y", "hotel", ""]


def test_intent_flags(spark):
    rows = [("What store is open",), ("where? nearby",), ("  NEAR   me ",), ("atm\tbranch",), ("plain",)]
    df = spark.createDataFrame(rows, "q string").select(text.local_flag("q").alias("l"), text.question_flag("q").alias("q"))
    assert [tuple(r) for r in df.collect()] == [(1, 1), (0, 0), (1, 0), (1, 0), (0, 0)]


def test_percent_encode(spark):
    assert one(spark, text.percent_encode("x"), "a b&c~é*+-_.") == "a%20b%26c~%C3%A9%2A%2B-_."


def test_page_type(spark):
    got = [r[0] for r in spark.createDataFrame([("blog/a/b",), ("/a",), ("a.html",)], "u string")
           .select(text.page_type("u")).collect()]
    assert got == ["blog", "", "a.html"]


def test_week_and_month_keys(spark):
    cases = {dt.date(2021, 1, 3): 202053, dt.date(2024, 12, 30): 202501, dt.date(2023, 1, 1): 202252,
             dt.date(2024, 1, 1): 202401}
    df = spark.createDataFrame([(d,) for d in cases], "d date").select("d", dates.week_key("d").alias("k"))
    assert {r["d"]: r["k"] for r in df.collect()} == cases
    assert one(spark, dates.month_key("x"), dt.date(2017, 3, 1), "x date") == 201703


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(1995, 1, 1), max_value=dt.date(2040, 12, 31)))
def test_period_start_inverts_period_key(spark, day):
    df = spark.createDataFrame([(day, "weekly"), (day, "monthly")], "d date, f string")
    out = df.select("d", "f", dates.period_start(dates.period_key("d", "f"), "f").alias("s")).collect()
    iso = day.isocalendar()
    expected = {"weekly": day - dt.timedelta(days=iso.weekday - 1), "monthly": day.replace(day=1)}
    assert {r["f"]: r["s"] for r in out} == expected


def test_utc_day_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, dates.utc_day("x"), ts, "x timestamp") == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _lcs_dp(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcde &Aé", max_size=90), st.text(alphabet="abcde &Aé", max_size=90))
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == _lcs_dp(a, b)


def test_similarity_examples():
    assert ratio("Harbor Inn", "Harbour Inn") == 95
    assert token_set_ratio("acme", "acne") == 75
    assert ratio(None, "x") == 0 and ratio("", "x") == 0
    assert max(ratio("abcde", "abcdx"), partial_ratio("abcde", "abcdx"), token_sort_ratio("abcde", "abcdx"),
               token_set_ratio("abcde", "abcdx")) == 80
    assert partial_ratio("Park Inn", "The Park Inn Spa") == 100
    assert token_sort_ratio("Inn Park", "park inn") == 100
    assert token_set_ratio("Park Inn", "Park Inn Spa & Resort") == 100


def test_first_card_nested_and_second_card_ignored():
    html = ('<html><head><script>var s = "<div class=\\"rs_media_content\\">";</script></head><body>'
            '<!-- <div class="rs_media_content">commented</div> -->'
            '<div class="x rs_media_content"><div><a class="rs_a_style rs_hotel_name" href="#">A &amp; B</a></div>'
            '<br><div>inner</div></div><div class="rs_media_content">Second</div></body></html>')
    card, name = first_card(html)
    assert card == '<div><a class="rs_a_style rs_hotel_name" href="#">A &amp; B</a></div><br><div>inner</div>'
    assert name == "A &amp; B"


def test_first_card_absent_or_nameless():
    assert first_card("<p>No results") == (None, None)
    assert first_card(None) == (None, None)
    assert first_card('<div class="rs_media_content_wide">x</div>') == (None, None)
    assert first_card("<section class='rs_media_content'><i>x</i></section>") == ("<i>x</i>", None)


def test_diamond_rating_rules(spark):
    rows = [
        ('<i class="rs_icon rs_diamond_black rs_diamond_black--5"></i><i class="rs_icon rs_diamond_red rs_diamond_red--2">',),
        ('<i class="rs_icon rs_diamond_red rs_diamond_red--45">',),
        ('<i class="rs_icon rs_diamond_red rs_diamond_red--6">',),
        ('<i class="rs_icon rs_diamond_black rs_diamond_black--0">',),
        (None,),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(diamond_rating("c")).collect()]
    assert got == ["Red Diamond Award: 2", "Red Diamond Award: 4", "No Diamond Award Found", "No Diamond Award Found",
                   "No Diamond Award Found"]


def test_json_checks(spark):
    from searchlake.functions.json import bad_page_reason
    # Made-up bodies for the test, some deliberately malformed.
    rows = [(500, '{"rows": []}'), (200, None), (200, "   "), (200, '{"rows": [1, 2'), (200, "[1]"),
            (200, '{"error": {"code": 1}}'), (200, "{}"), (200, '{"rows": []}')]
    df = spark.createDataFrame(rows, "s int, b string").select(bad_page_reason("s", "b").alias("r"))
    assert [r["r"] for r in df.collect()] == ["http_error", "no_body", "no_body", "malformed", "malformed",
                                              "error_object", None, None]


def test_sizing_conf_scales_with_input():
    from searchlake.session import sizing_conf
    small = sizing_conf(10 * 2**20, 8)
    big = sizing_conf(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (512 * 2**20)
