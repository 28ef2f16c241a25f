"""Visitor estimates, broken pages and misspelled brands against plain-Python versions, and planted outliers."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from searchlake.operators.anomalies import unusual_days
from searchlake.operators.search import never_rising
from searchlake.operators.visits import visitor_summaries, visitors_between
from searchlake.plans import crossings, responses, traffic
from searchlake.tables import CLIENT_REGISTRY, SEARCH_IMPRESSIONS, WEB_HITS, read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_visitor_estimates_stay_near_exact_counts(spark, root):
    seen = defaultdict(lambda: defaultdict(set))
    for client, session, ts in read_table(spark, root, WEB_HITS).selectExpr("client_id", "session_id", "date(hit_ts)").collect():
        seen[client][ts].add(session.split(".")[0])
    got = {(r.client_id, r.day): (r.visitors_7, r.visitors_28) for r in traffic.trailing_visitors(spark, root).collect()}
    want = {}
    for client, days in seen.items():
        day = min(days)
        while day <= max(days):
            want[client, day] = [len(set().union(*(days.get(day - i * DAY, ()) for i in range(n)))) for n in (7, 28)]
            day += DAY
    assert got.keys() == want.keys()
    assert all(abs(g - w) <= 0.05 * w for key in want for g, w in zip(got[key], want[key]))
    first = min(min(days) for days in seen.values())
    total = {r.client_id: r.visitors for r in visitors_between(visitor_summaries(read_table(spark, root, WEB_HITS)), first, first + 400 * DAY).collect()}
    assert all(abs(total[c] - len(set().union(*days.values()))) <= 0.05 * len(set().union(*days.values())) for c, days in seen.items())


def impressions(spark, root):
    return {r.impression_id: r for r in read_table(spark, root, SEARCH_IMPRESSIONS).select("impression_id", "client_id", "page", "query", "clicked").collect()}.values()


def test_broken_pages_with_traffic(spark, root):
    errors, seen = defaultdict(list), defaultdict(list)
    for r in responses.crawl_error_report(spark, root).collect():
        if r.page_url is not None:
            errors[r.client_id, r.page_url.removeprefix("/")].append(r)
    for r in impressions(spark, root):
        seen[r.client_id, re.sub(r"^https?://[^/?#]*", "", r.page).removeprefix("/")].append(r.clicked)

    def best(pick, values):
        return pick((v for v in values if v is not None), default=None)

    want = {(*key, tuple(sorted({e.category for e in rows} - {None})), best(min, [e.first_detected for e in rows]), best(max, [e.last_crawled for e in rows]),
             len(seen[key]), sum(seen[key])) for key, rows in errors.items() if key in seen}
    assert {(r[0], r[1], tuple(r[2]), *r[3:]) for r in crossings.broken_pages_with_traffic(spark, root).collect()} == want


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_brand_queries(spark, root, scratch_dir):
    terms = {r.client_id: {" ".join(t.lower().split()) for t in (r.name, r.extra_brand) if t and t.strip()}
             for r in read_table(spark, root, CLIENT_REGISTRY).collect()}
    seen = defaultdict(list)
    for r in impressions(spark, root):
        if r.query and r.query.strip():
            seen[r.client_id, " ".join(r.query.lower().split())].append(r.clicked)
    want = set()
    for (client, query), clicks in seen.items():
        near = [(distance(query, t), t) for t in terms.get(client, ()) if abs(len(t) - len(query)) <= 2]
        if near and 1 <= min(near)[0] <= 2:
            want.add((client, query, min(near)[1], min(near)[0], len(clicks), sum(clicks)))
    assert {tuple(r) for r in crossings.misspelled_brand_queries(spark, root).collect()} == want


def test_planted_gaps_and_doubled_days_are_found(spark):
    """Made-up counts: a lost day, a doubled one, and a client that is small at weekends."""
    start = dt.date(2024, 1, 1)
    rows = [(1, start + i * DAY, 200 if (start + i * DAY).weekday() < 5 else 40) for i in range(70) if i != 30]
    rows = [(c, d, 2 * n if d == start + 43 * DAY else n) for c, d, n in rows]
    found = unusual_days(spark.createDataFrame(rows, "client_id long, day date, row_count long"), ["client_id"], start + 70 * DAY).collect()
    assert {(r.day, r.row_count, r.problem) for r in found} == {(start + 30 * DAY, 0, "low"), (start + 43 * DAY, 400, "high")}


def test_pooled_rates():
    assert never_rising([5, 1, 3, 0], [10, 10, 10, 10]) == [0.5, 0.2, 0.2, 0.0]
    assert never_rising([1, 2, 3], [10, 10, 10]) == [0.2] * 3
