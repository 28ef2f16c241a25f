"""Operators on small rows built here, covering the odd cases each one must handle."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F
from searchlake.operators import locations as loc
from searchlake.operators import periods, registry as reg, traffic
from searchlake.operators.traffic import traffic_report
from searchlake.sources import responses as rs

D = dt.date
UTC = dt.timezone.utc
RESPONSES = ("response_id bigint, kind string, client_id bigint, account_id bigint, request_date date, page_index int, "
             "request_params map<string,string>, landed_at timestamp, http_status int, body string")


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def landed(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


def test_latest_landing_keeps_newest_and_ignores_param_order(spark):
    # Made-up landings for the test: one page delivered three times, one failed call.
    p1 = {"startDate": "2024-01-01", "startRow": "0"}
    p2 = {"startRow": "0", "startDate": "2024-01-01"}
    rows = [
        (1, "search", 7, None, D(2024, 1, 1), 0, p1, ts(2024, 1, 2), 200, '{"rows": []}'),
        (2, "search", 7, None, D(2024, 1, 1), 0, p2, ts(2024, 1, 3), 200, '{"rows": [{"keys": ["a"]}]}'),
        (3, "search", 7, None, D(2024, 1, 1), 0, {"startRow": "5"}, ts(2024, 1, 1), 500, None),
        (4, "search", 7, None, D(2024, 1, 1), 0, p1, ts(2024, 1, 3), 200, "{}"),
    ]
    kept = sorted(r["response_id"] for r in rs.latest_response_pages(landed(spark, rows)).collect())
    assert kept == [3, 4]


def test_search_rows_keep_duplicates_and_skip_bad_pages(spark):
    # Made-up pages for the test, including a deliberately truncated body and a failed call.
    body = json.dumps({"rows": [{"keys": ["/a"], "clicks": 2.0, "impressions": 10.0, "ctr": 0.2, "position": 1.5},
                                {"keys": ["/a"], "clicks": 1.0, "impressions": 3.0, "ctr": 0.33, "position": 2.0}]})
    rows = [
        (1, "search", 7, None, D(2024, 1, 1), 0, {"startRow": "0"}, ts(2024, 1, 2), 200, body),
        (2, "search", 7, None, D(2024, 1, 1), 1, {"startRow": "2"}, ts(2024, 1, 2), 200, '{"responseAggregationType": "x"}'),
        (3, "search", 8, None, D(2024, 1, 1), 0, {"startRow": "0"}, ts(2024, 1, 2), 200, '{"rows": [{"keys": ['),
        (4, "search", 9, None, D(2024, 1, 1), 0, {"startRow": "0"}, ts(2024, 1, 2), 429, body),
    ]
    out = rs.flatten_search_rows(rs.good_pages(landed(spark, rows), "search")).collect()
    assert sorted((r["client_id"], r["pagepath"], r["clicks"], r["impressions"]) for r in out) == [
        (7, "/a", 1, 3), (7, "/a", 2, 10)]


def test_keyword_rows_type_values_by_name(spark):
    body = json.dumps({"total": 2, "values": [
        {"domain": "a.example", "domain:raw_name": "www.a.example", "keyword": "k", "search_engine": "e",
         "search_engine:id[0]": "2", "search_engine[0]": "mobile", "time": "202401", "rank": "44.5",
         "blended_rank": None, "search_volume": "100"},
        {"domain": "a.example", "keyword": "k2", "rank": "3", "blended_rank": 4}]})
    rows = [(1, "keyword", 7, 70, D(2024, 1, 1), 0, {"dataset": "keyword"}, ts(2024, 1, 2), 200, body),
            (2, "keyword", 7, 70, D(2024, 1, 8), 0, {"dataset": "keyword"}, ts(2024, 1, 9), 200,
             '{"total": 0, "values": []}')]
    out = rs.flatten_keyword_rows(rs.good_pages(landed(spark, rows), "keyword", "keyword")).orderBy("keyword").collect()
    assert [(r["keyword"], r["rank"], r["blended_rank"], r["search_volume"], r["search_engine_device_id"],
             r["domain_raw_name"]) for r in out] == [("k", None, None, 100, 2, "www.a.example"),
                                                     ("k2", 3, 4, None, None, None)]


def test_keyword_group_measures_by_name(spark):
    body = json.dumps({"total": 1, "values": [
        {"domain": "a", "keywordgroup": "G", "time": "202401", "avg_rank": "9.07", "keyword_count": "7",
         "est_visits": "n/a"}]})
    rows = [(1, "keyword", 7, 70, D(2024, 1, 1), 0, {"dataset": "keywordgroup"}, ts(2024, 1, 2), 200, body)]
    r = rs.flatten_keyword_group_rows(rs.good_pages(landed(spark, rows), "keyword", "keywordgroup")).first()
    assert r["keywordgroup"] == "G" and r["time"] == D(2024, 1, 1)
    assert r["measures"] == {"avg_rank": 9.07, "keyword_count": 7.0, "est_visits": None}


def test_traffic_rows_split_dimensions_and_metrics(spark):
    body = json.dumps({"totalResults": 1, "columnHeaders": [{"name": "ga:date"}, {"name": "ga:source"},
                                                            {"name": "ga:sessions"}, {"name": "ga:medium"},
                                                            {"name": "ga:transactionRevenue"}],
                       "rows": [["20240104", "northstar", "8", "cpc", "733.00"]]})
    params = {"metrics": "ga:sessions,ga:transactionRevenue", "spec": "s1"}
    rows = [(1, "traffic", 7, None, D(2024, 1, 4), 0, params, ts(2024, 1, 5), 200, body)]
    out = rs.flatten_traffic_rows(rs.good_pages(landed(spark, rows), "traffic")).orderBy("metric").collect()
    assert [(r["spec_name"], r["dims"], r["metric"], r["value"]) for r in out] == [
        ("s1", ["northstar", "cpc"], "sessions", 8.0), ("s1", ["northstar", "cpc"], "transactionRevenue", 733.0)]


def test_segments_keep_timestamps_only_when_created(spark):
    # Made-up segment listings for the test; "u" is not a real user.
    body = json.dumps({"username": "u", "items": [
        {"id": "1", "segmentId": "gaid::1", "name": "A", "created": "2023-01-01", "updated": "2023-02-01"},
        {"id": "2", "segmentId": "gaid::2", "name": "B", "updated": "2023-02-01"},
        {"id": "3", "segmentId": "gaid::3", "name": "C", "created": "", "updated": "2023-02-01"}]})
    old = json.dumps({"username": "u", "items": [{"id": "9", "segmentId": "gaid::9"}]})
    rows = [(1, "segments", None, None, None, 0, {"username": "u"}, ts(2024, 1, 2), 200, body),
            (2, "segments", None, None, None, 0, {"username": "u"}, ts(2024, 1, 1), 200, old)]
    out = rs.flatten_segments(landed(spark, rows)).orderBy("id").collect()
    assert [(r["id"], r["created"], r["updated"]) for r in out] == [
        ("1", "2023-01-01", "2023-02-01"), ("2", None, None), ("3", None, None)]


def test_catalog_uses_accounts_then_items(spark):
    rows = [(1, "accounts", None, 5, None, 0, {}, ts(2024, 1, 2), 200, json.dumps({"accounts": [{"a": "1", "b": "x"}]})),
            (2, "accounts", None, 6, None, 0, {}, ts(2024, 1, 2), 200, json.dumps({"items": [{"a": "2"}, {"a": "3"}]}))]
    out = rs.flatten_catalog(landed(spark, rows)).orderBy("account_id", "item_index", "attribute").collect()
    assert [tuple(r) for r in out] == [(5, 0, 1, "a", "1"), (5, 0, 1, "b", "x"), (6, 0, 2, "a", "2"),
                                      (6, 1, 2, "a", "3")]


def test_pending_days_edges(spark):
    clients = spark.createDataFrame([(1, D(2024, 1, 26)), (2, D(2024, 1, 28)), (3, D(2024, 2, 5)), (4, None)],
                                    "client_id bigint, c date")
    out = periods.pending_days(clients, "c", D(2024, 1, 29)).collect()
    assert sorted((r["client_id"], r["day"]) for r in out) == [(1, D(2024, 1, 27)), (1, D(2024, 1, 28))]


def test_rank_windows_end_keys(spark):
    clients = spark.createDataFrame(
        [(1, 10, D(2020, 12, 1), "weekly"), (2, 20, D(2020, 11, 15), "Weekly"), (3, None, D(2020, 1, 1), "weekly"),
         (4, 40, D(2021, 2, 1), "monthly")],
        "client_id bigint, account_id bigint, rank_last_pull date, rank_frequency string")
    out = {r["client_id"]: r for r in periods.rank_windows(clients, D(2021, 1, 4)).collect()}
    assert set(out) == {1, 2, 4}
    assert (out[1]["frequency"], out[1]["start_key"], out[1]["end_key"], out[1]["pending_count"]) == (
        "weekly", 202049, 202053, 4)
    assert (out[2]["frequency"], out[2]["end_key"], out[2]["pending_count"]) == ("monthly", 202012, 1)
    assert out[4]["pending_count"] == 0


def test_page_offsets(spark):
    probes = spark.createDataFrame([(1, 0, 1000), (2, 1000, 1000), (3, 1001, 1000)], "id int, total bigint, size int")
    out = periods.page_offsets(probes, "total", "size").collect()
    assert sorted((r["id"], r["offset"]) for r in out) == [(2, 0), (3, 0), (3, 1000)]


def test_normalize_and_validate_registry(spark):
    reg_rows = [
        (1, "Acme Co", None, "https://a.example//", " UA-123-1=456 ", "t1", D(2024, 1, 1), D(2024, 1, 1), 10,
         D(2024, 1, 1), "weekly", "kw_weekly"),
        (2, "B", "extra", None, "UA-1-2", "missing", None, D(2024, 1, 1), 20, D(2024, 1, 1), "Weekly", "kw_monthly"),
    ]
    registry = spark.createDataFrame(reg_rows, "client_id bigint, name string, extra_brand string, site_url string, "
                                     "view_ref string, traffic_table string, search_last_pull date, "
                                     "traffic_last_pull date, account_id bigint, rank_last_pull date, "
                                     "rank_frequency string, keyword_spec string")
    specs = spark.createDataFrame(
        [("t1", 1, "daily"), ("kw_weekly", 1, "monthly"), ("kw_weekly", 2, "weekly"), ("kw_monthly", 1, "monthly")],
        "spec_name string, version int, time_grain string")
    norm = reg.normalize_clients(registry).collect()
    assert [(r["client_id"], r["site_url"], r["property_id"], r["ga_account_id"], r["view_id"], r["brands"])
            for r in norm] == [(1, "https://a.example/", "UA-123-1", 123, 456, ["acme co"])]
    problems = {r["client_id"]: r["problems"] for r in reg.validate_registry(registry, specs).collect()}
    assert problems == {2: ["no_site_url", "bad_view_ref", "unknown_traffic_spec", "no_search_cursor",
                            "bad_rank_frequency"]}


def _hits(spark, rows):
    return spark.createDataFrame(rows, "hit_id bigint, client_id bigint, session_id string, hit_ts timestamp, "
                                 "hit_type string, page_path string, device_category string, source string, "
                                 "medium string, revenue decimal(18,2)")


def test_traffic_report_sessions(spark):
    hits = _hits(spark, [
        (1, 7, "v.1", ts(2024, 1, 1, 23, 59, 0), "pageview", "/land", "mobile", "northstar", "organic", None),
        (2, 7, "v.1", ts(2024, 1, 2, 0, 0, 30, 900000), "pageview", "/next", "mobile", "northstar", "organic", None),
        (2, 7, "v.1", ts(2024, 1, 2, 0, 0, 30, 900000), "pageview", "/next", "mobile", "northstar", "organic", None),
        (3, 7, "v.1", ts(2024, 1, 2, 0, 1, 0), "purchase", "/buy", "mobile", "northstar", "organic", decimal.Decimal("12.50")),
        (4, 7, "w.1", ts(2024, 1, 2, 5, 0, 0), "pageview", "/solo", "desktop", "bing", "referral", None),
    ])
    specs = spark.createDataFrame(
        [(7, "s", ["date", "landingPagePath"], ["sessions", "bounces", "pageviews", "timeOnPage",
                                                "transactionRevenue"], "0", "0", "0", "0")],
        "client_id bigint, spec_name string, dimensions array<string>, metrics array<string>, filter_dim string, "
        "filter_value string, segment_dim string, segment_value string")
    out = {(r["date"], tuple(r["dims"]), r["metric"]): r["value"] for r in traffic_report(hits, specs).collect()}
    day1, day2 = D(2024, 1, 1), D(2024, 1, 2)
    assert out[(day1, ("/land",), "timeOnPage")] == 90.0
    assert out[(day2, ("/land",), "timeOnPage")] == 29.0
    assert out[(day2, ("/land",), "pageviews")] == 1.0
    assert out[(day2, ("/land",), "transactionRevenue")] == 12.5
    assert out[(day2, ("/solo",), "bounces")] == 1.0 and out[(day2, ("/land",), "bounces")] == 0.0
    segmented = specs.withColumn("segment_dim", F.lit("medium")).withColumn("segment_value", F.lit("referral"))
    keys = {(r["date"], tuple(r["dims"])) for r in traffic_report(hits, segmented).collect()}
    assert keys == {(day2, ("/solo",))}
    filtered = specs.withColumn("filter_dim", F.lit("deviceCategory")).withColumn("filter_value", F.lit("mobile"))
    keys = {(r["date"], tuple(r["dims"])) for r in traffic_report(hits, filtered).collect()}
    assert keys == {(day1, ("/land",)), (day2, ("/land",))}


def test_location_matching_and_audit(spark):
    roster = spark.createDataFrame(
        [(1, "Park Inn", "S", "C"), (2, "Hotel", "S", "C"), (3, None, "S", "C"), (4, "Harbor Lodge", "S", "C"),
         (5, "Café Royal", "S", "C"), (6, "Nowhere Inn", "S", "C"), (7, "Zed Motel", "S", "C")],
        "location_id bigint, hotel_name string, state string, primary_category string")
    cards = spark.createDataFrame(
        [(11, 1, '<a class="rs_hotel_name rs_a_style">Park Inn</a>', "Park Inn"),
         (12, 2, '<a class="rs_hotel_name rs_a_style">Hotel Hotel</a>', "Hotel Hotel"),
         (14, 4, '<a class="rs_hotel_name rs_a_style">Harbour Lodge</a>', "Harbour Lodge"),
         (15, 5, '<a class="rs_hotel_name rs_a_style">Caf Royal</a>', "Caf Royal"),
         (16, 6, None, None), (17, 7, '<a class="rs_hotel_name rs_a_style">Other Place</a>', "Other Place")],
        "page_id bigint, location_id bigint, card_html string, card_name string").withColumn(
        "ascii_html", F.col("card_html"))
    exact = sorted(r[0] for r in loc.exact_matches(roster, cards).collect())
    assert exact == [1]
    sim = loc.name_similarity(roster, cards)
    fuzzy = sorted(r[0] for r in loc.fuzzy_matches(sim, roster).collect())
    assert fuzzy == [1, 4, 5]
    audit = {r["location_id"]: (r["status"], r["best_score"]) for r in
             loc.match_audit(roster, cards, loc.exact_matches(roster, cards), loc.fuzzy_matches(sim, roster),
                             loc.best_scores(sim)).collect()}
    assert audit[1] == ("exact", 100) and audit[2][0] == "no_name" and audit[3] == ("no_name", None)
    assert audit[4][0] == "fuzzy_only" and audit[5][0] == "fuzzy_only" and audit[6] == ("no_card", None)
    assert audit[7][0] == "no_match" and audit[7][1] <= 80


def test_filters(spark):
    from searchlake.operators.filters import filter_dimensions, filter_periods, filter_segment
    df = spark.createDataFrame([(1, "MOBILE"), (2, "DESKTOP")], "id int, device string")
    assert filter_dimensions(df, [("device", "0")]).count() == 2
    assert [r[0] for r in filter_dimensions(df, [("device", "MOBILE")]).collect()] == [1]
    facts = spark.createDataFrame([(1, D(2024, 1, 1)), (1, D(2024, 2, 1)), (2, D(2024, 2, 1))], "client_id int, t date")
    windows = spark.createDataFrame([(1, D(2024, 2, 1), D(2024, 3, 1))], "client_id int, first_start date, last_start date")
    assert [tuple(r) for r in filter_periods(facts, windows, F.col("t")).collect()] == [(1, D(2024, 2, 1))]
    hits = spark.createDataFrame([(1, "a", "referral"), (1, "a", "organic"), (1, "b", "organic")],
                                 "client_id int, session_id string, medium string")
    kept = filter_segment(hits, F.col("medium") == "referral").collect()
    assert sorted((r["session_id"], r["medium"]) for r in kept) == [("a", "organic"), ("a", "referral")]


def test_paginate_splits_a_hot_group_over_tasks(spark):
    from searchlake.operators.search import paginate
    rows = [(1, D(2024, 1, 1), f"/p{i:04d}", i % 7, i % 13) for i in range(700)]
    rows += [(2, D(2024, 1, 1), "/only", 1, 1), (1, D(2024, 1, 2), "/x", 0, 1)]
    report = spark.createDataFrame(rows, "client_id bigint, day date, page string, clicks bigint, impressions bigint")
    order = [F.desc("clicks"), F.desc("impressions"), F.asc("page")]
    out = paginate(report, ["client_id", "day"], order, 100, partitions=6).collect()
    hot = sorted((r for r in out if r["client_id"] == 1 and r["day"] == D(2024, 1, 1)), key=lambda r: r["row_number"])
    expected = sorted(rows[:700], key=lambda r: (-r[3], -r[4], r[2]))
    assert [r["page"] for r in hot] == [r[2] for r in expected]
    assert [r["row_number"] for r in hot] == list(range(700))
    assert {r["page_index"] for r in hot} == set(range(7))
    others = {(r["client_id"], r["day"]): (r["row_number"], r["page_index"], r["start_row"]) for r in out
              if r["page"] in ("/only", "/x")}
    assert others == {(2, D(2024, 1, 1)): (0, 0, 0), (1, D(2024, 1, 2)): (0, 0, 0)}


def test_tasks_of_traffic_reports_have_a_bounded_share_of_hits(spark, monkeypatch):
    monkeypatch.setattr(traffic, "HITS_PER_TASK", 10)
    hits = spark.range(400).selectExpr(
        "id AS hit_id", "id DIV 2 % 5 AS client_id", "concat('s', id DIV 2) AS session_id", "timestamp_seconds(id) AS hit_ts", "'pageview' AS hit_type",
        "'/' AS page_path", "'desktop' AS device_category", "'a' AS source", "'b' AS medium", "0.0 AS revenue")
    shares = traffic.session_hits(hits).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r[1] for r in shares) == 400 and max(r[1] for r in shares) < 60
