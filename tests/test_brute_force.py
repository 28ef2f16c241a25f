"""Jobs compared with plain-Python versions written independently for the test.

Landed responses are parsed with the standard ``json`` module, pages with ``html.parser``,
similarity with a dynamic-programming LCS and URLs with ``urllib.parse.quote``.
"""

import json
import math
import os
import re
import urllib.parse
from html.parser import HTMLParser

import pandas as pd
import pytest

from searchlake.plans import locations, responses, search
from searchlake.tables import API_RESPONSES, LOCATION_ROSTER, RESULT_PAGES, SEARCH_IMPRESSIONS, table_path
from tests.compare import normalize

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _pd(root, name):
    return pd.read_parquet(table_path(root, name))


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _i(v):
    v = _none(v)
    return None if v is None else int(v)


def _text(values, key):
    v = values.get(key)
    return None if v is None else str(v)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


# ---------------------------------------------------------------- landed responses

def _parse(body):
    if body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _latest(frame):
    frame = frame.copy()
    frame["_params"] = frame["request_params"].map(lambda p: tuple(sorted(dict(p).items())) if p is not None else ())
    frame["_key"] = list(zip(frame["kind"], frame["client_id"].map(_none), frame["account_id"].map(_none),
                             frame["request_date"].map(_none), frame["page_index"], frame["_params"]))
    frame = frame.sort_values(["landed_at", "response_id"])
    return frame.groupby(frame["_key"].map(repr), sort=False).tail(1)


def _good(frame):
    return frame[(frame["http_status"] == 200) & frame["body"].map(lambda b: _parse(b) is not None)]


def _as_int(v):
    if v is None:
        return None
    s = str(v).strip()
    return int(s) if re.fullmatch(r"[+-]?\d+", s) else None


def _as_float(v):
    if v is None:
        return None
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def test_latest_response_pages(spark, root):
    expected = sorted(int(i) for i in _latest(_pd(root, API_RESPONSES))["response_id"])
    got = sorted(r[0] for r in responses.latest_response_pages(spark, root).select("response_id").collect())
    assert got == expected


def test_load_keyword_responses(spark, root):
    pages = _good(_latest(_pd(root, API_RESPONSES)))
    pages = pages[(pages["kind"] == "keyword")
                  & pages["request_params"].map(lambda p: dict(p).get("dataset") == "keyword")]
    expected = []
    for _, p in pages.iterrows():
        for v in _parse(p["body"]).get("values") or []:
            expected.append((_i(p["client_id"]), _i(p["account_id"]), _text(v, "domain"), _text(v, "domain:raw_name"),
                             _text(v, "keyword"), _text(v, "search_engine"), _as_int(v.get("search_engine:id[0]")),
                             _text(v, "search_engine[0]"), p["request_date"], _as_int(v.get("blended_rank")),
                             _as_int(v.get("rank")), _as_int(v.get("search_volume"))))
    assert _rows(responses.load_keyword_responses(spark, root)) == normalize(expected)


def test_load_traffic_responses(spark, root):
    pages = _good(_latest(_pd(root, API_RESPONSES)))
    pages = pages[pages["kind"] == "traffic"]
    expected = []
    for _, p in pages.iterrows():
        body, params = _parse(p["body"]), dict(p["request_params"])
        names = [h.get("name") for h in body.get("columnHeaders") or []]
        metrics = set((params.get("metrics") or "").split(","))
        for row in body.get("rows") or []:
            dims = [None if i >= len(row) else row[i] for i, n in enumerate(names)
                    if n not in metrics and re.sub("^ga:", "", n) != "date"]
            for i, n in enumerate(names):
                if n in metrics:
                    value = _as_float(row[i]) if i < len(row) else None
                    expected.append((_i(p["client_id"]), params.get("spec"), p["request_date"], dims,
                                     re.sub("^ga:", "", n), value))
    assert _rows(responses.load_traffic_responses(spark, root)) == normalize(expected)


def test_segment_listing(spark, root):
    frame = _pd(root, API_RESPONSES)
    frame = frame[(frame["kind"] == "segments") & (frame["http_status"] == 200)
                  & frame["body"].map(lambda b: _parse(b) is not None)].copy()
    frame["username"] = frame["body"].map(lambda b: _parse(b).get("username"))
    latest = frame.sort_values(["landed_at", "response_id"]).groupby("username", dropna=False).tail(1)
    expected = []
    for _, p in latest.iterrows():
        for it in _parse(p["body"]).get("items") or []:
            created = bool(it.get("created"))
            expected.append((p["username"], *[it.get(k) for k in ("id", "segmentId", "kind", "type", "definition",
                                                                   "name")],
                             it.get("created") if created else None, it.get("updated") if created else None))
    assert _rows(responses.segment_listing(spark, root)) == normalize(expected)


def test_keyword_request_pages(spark, root):
    pages = _good(_latest(_pd(root, API_RESPONSES)))
    pages = pages[(pages["kind"] == "keyword") & (pages["page_index"] == 0)]
    expected = []
    for _, p in pages.iterrows():
        total, params = _as_int(_parse(p["body"]).get("total")), dict(p["request_params"])
        size = _as_int(params.get("count"))
        if total is None or not size or size <= 0:
            continue
        for off in range(0, total, size):
            expected.append((_i(p["client_id"]), _i(p["account_id"]), p["request_date"], params.get("dataset"),
                             params.get("period"), off, size))
    assert _rows(responses.keyword_request_pages(spark, root)) == normalize(expected)


def test_search_response_offsets(spark, root):
    pages = _latest(_pd(root, API_RESPONSES))
    pages = pages[pages["kind"] == "search"].copy()
    pages["_req"] = [repr((c, d, tuple(sorted((k, v) for k, v in dict(p).items() if k != "startRow"))))
                     for c, d, p in zip(pages["client_id"], pages["request_date"], pages["request_params"])]
    expected = []
    for _, req in pages.groupby("_req"):
        total, done = 0, False
        for _, p in req.sort_values("page_index").iterrows():
            body = _parse(p["body"]) if p["http_status"] == 200 else None
            rows = (body or {}).get("rows")
            n = len(rows) if body is not None and isinstance(rows, list) else 0
            total += n
            done = done or (body is not None and not rows)
            expected.append((_i(p["client_id"]), p["request_date"], int(p["page_index"]), n, total, done))
    assert _rows(responses.search_response_offsets(spark, root)) == normalize(expected)


def test_crawl_errors_by_page_type(spark, root):
    pages = _good(_latest(_pd(root, API_RESPONSES)))
    pages = pages[pages["kind"] == "crawl_errors"]
    samples = []
    for _, p in pages.iterrows():
        for s in _parse(p["body"]).get("urlCrawlErrorSample") or []:
            samples.append((_i(p["client_id"]), dict(p["request_params"]).get("category"),
                            s["pageUrl"].split("/")[0], s["pageUrl"],
                            pd.Timestamp(s["first_detected"]), pd.Timestamp(s["last_crawled"])))
    df = pd.DataFrame(samples, columns=["c", "cat", "pt", "url", "fd", "lc"])
    expected = [(c, cat, pt, len(g), g["url"].nunique(), g["fd"].min().to_pydatetime(), g["lc"].max().to_pydatetime())
                for (c, cat, pt), g in df.groupby(["c", "cat", "pt"])]
    assert _rows(responses.crawl_errors_by_page_type(spark, root)) == normalize(expected)


# ---------------------------------------------------------------- locations

def _clean(name):
    tokens = name.replace("&", "&amp;").split()
    for stop in ("/", "\\", "-", "!", "hotel", "Hotel"):
        if stop in tokens:
            tokens.remove(stop)
    return " ".join(tokens)


def test_clean_location_names_and_urls(spark, root):
    roster = _pd(root, LOCATION_ROSTER)
    named = roster[roster["hotel_name"].notna()]
    expected = [(int(i), n, _clean(n)) for i, n in zip(named["location_id"], named["hotel_name"])]
    assert _rows(locations.clean_location_names(spark, root)) == normalize(expected)
    base = "https://directory.example/search?sort=rel"
    urls = []
    for _, r in named.iterrows():
        clean = _clean(r["hotel_name"])
        if clean:
            city = "" if pd.isna(r["city_id"]) else str(int(r["city_id"]))
            encoded = urllib.parse.quote(clean.replace("&amp;", "&"), safe="")
            urls.append((int(r["location_id"]), f"{base}&hotel_name={encoded}&city_id={city}"))
    assert _rows(locations.location_search_urls(spark, root)) == normalize(urls)


class _Cards(HTMLParser):
    """Start/end offsets of elements, computed from the parser's line/column positions."""

    def __init__(self, html):
        super().__init__(convert_charrefs=False)
        self.html, self.stack, self.elements = html, [], []
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", html)]

    def _offset(self):
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        start = self._offset()
        end = self.html.index(">", start) + 1
        while self.html.count('"', start, end) % 2 or self.html.count("'", start, end) % 2:
            end = self.html.index(">", end) + 1
        classes = set((dict(attrs).get("class") or "").split())
        element = {"tag": tag, "classes": classes, "open_end": end, "close": None}
        self.elements.append(element)
        if tag not in {"br", "img", "meta", "link", "hr", "input", "area", "base", "col", "embed", "param", "source",
                       "track", "wbr"}:
            self.stack.append(element)
        else:
            element["close"] = end

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i]["tag"] == tag:
                self.stack[i]["close"] = self._offset()
                del self.stack[i:]
                break


def _card(html):
    if html is None:
        return None, None
    p = _Cards(html)
    p.feed(html)
    p.close()
    cards = [e for e in p.elements if "rs_media_content" in e["classes"]]
    if not cards:
        return None, None
    c = cards[0]
    close = c["close"] if c["close"] is not None else len(html)
    inner = html[c["open_end"]:close]
    names = [e for e in p.elements if {"rs_hotel_name", "rs_a_style"} <= e["classes"]
             and c["open_end"] <= e["open_end"] <= close]
    if not names:
        return inner, None
    n = names[0]
    return inner, html[n["open_end"]:n["close"] if n["close"] is not None else close]


def test_extract_result_cards(spark, root):
    pages = _pd(root, RESULT_PAGES)
    expected = []
    for _, p in pages.iterrows():
        card, name = _card(p["html"])
        ascii_card = None if card is None else card.encode("ascii", "ignore").decode("ascii")
        expected.append((int(p["page_id"]), int(p["location_id"]), card, ascii_card, name))
    assert _rows(locations.extract_result_cards(spark, root)) == normalize(expected)


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _ratio(a, b):
    if not a or not b:
        return 0
    n = len(a) + len(b)
    return (400 * _lcs(a, b) + n) // (2 * n)


def _partial(a, b):
    if not a or not b:
        return 0
    s, l = (a, b) if len(a) <= len(b) else (b, a)
    return max(_ratio(s, l[j:j + len(s)]) for j in range(len(l) - len(s) + 1))


def _tok(s):
    return re.findall(r"[a-z0-9_]+", (s or "").encode("ascii", "ignore").decode().lower())


def _token_set(a, b):
    ta, tb = set(_tok(a)), set(_tok(b))
    i = sorted(ta & tb)
    x, y = " ".join(i + sorted(ta - tb)), " ".join(i + sorted(tb - ta))
    return max(_ratio(" ".join(i), x), _ratio(" ".join(i), y), _ratio(x, y))


def test_location_name_similarity(spark, root):
    roster = _pd(root, LOCATION_ROSTER)
    pages = _pd(root, RESULT_PAGES).sort_values(["fetched_at", "page_id"]).groupby("location_id").tail(1)
    names = dict(zip(roster["location_id"], roster["hotel_name"]))
    expected = []
    for _, p in pages.iterrows():
        _, card_name = _card(p["html"])
        loc = int(p["location_id"])
        if card_name is None or loc not in names:
            continue
        raw = _none(names[loc])
        for form, name in (("hotel_name", raw), ("clean_name", None if raw is None else _clean(raw))):
            expected.append((loc, form, _ratio(name, card_name), _partial(name, card_name),
                             _ratio(" ".join(sorted(_tok(name))), " ".join(sorted(_tok(card_name)))),
                             _token_set(name, card_name)))
    assert _rows(locations.location_name_similarity(spark, root)) == normalize(expected)


def test_location_ratings(spark, root):
    pages = _pd(root, RESULT_PAGES).sort_values(["fetched_at", "page_id"]).groupby("location_id").tail(1)
    expected = []
    for _, p in pages.iterrows():
        card, _ = _card(p["html"])
        rating = "No Diamond Award Found"
        for colour, label in (("red", "Red"), ("black", "Black")):
            hits = [n for n in (5, 4, 3, 2, 1)
                    if card and f"rs_icon rs_diamond_{colour} rs_diamond_{colour}--{n}" in card]
            if hits:
                rating = f"{label} Diamond Award: {hits[0]}"
                break
        expected.append((int(p["location_id"]), int(p["page_id"]), rating))
    assert _rows(locations.location_ratings(spark, root)) == normalize(expected)


# ---------------------------------------------------------------- search queries

def test_classify_search_queries(spark, root):
    from searchlake.tables import CLIENT_REGISTRY
    imp = _pd(root, SEARCH_IMPRESSIONS)
    reg = _pd(root, CLIENT_REGISTRY)
    brands = {int(c): [t for t in (None if pd.isna(n) else n.lower(), _none(e)) if t is not None]
              for c, n, e in zip(reg["client_id"], reg["name"], reg["extra_brand"])}
    local = {"near", "hour", "hours", "location", "open", "mall", "today", "close", "closest", "closed", "area",
             "service", "my", "store", "atm", "branch"}
    question = {"who", "what", "where", "when", "how", "why", "mean", "meaning", "represent", "chart", "guide"}
    expected = []
    for c, q in set(zip(imp["client_id"], imp["query"].map(_none))):
        if q is None:
            continue
        score = max([_token_set(t.lower(), q.lower()) for t in brands.get(int(c), [])], default=0)
        tokens = set(re.split(r"[ \t\n\x0b\f\r]+", q.lower()))
        expected.append((int(c), q, score, "Branded" if score >= 75 else "Not Branded", int(bool(tokens & local)),
                         int(bool(tokens & question))))
    assert _rows(search.classify_search_queries(spark, root)) == normalize(expected)


def test_approximate_queries_meet_their_bounds(spark, root):
    imp = _pd(root, SEARCH_IMPRESSIONS).drop_duplicates("impression_id")
    imp["day"] = imp["event_ts"].dt.tz_convert("UTC").dt.date
    exact = imp.groupby(["client_id", "day"])["query"].nunique()
    got = {(r[0], r[1]): r[2] for r in search.approx_distinct_queries(spark, root).collect()}
    assert set(got) == set(exact.index)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n
    q = {(r[0], r[1]): r for r in search.approx_position_quantiles(spark, root).collect()}
    for (c, page), g in imp.groupby(["client_id", "page"]):
        values = sorted(g["position"])
        n = len(values)
        row = q[(c, page)]
        assert row["n"] == n
        for value, frac in ((row["p50"], 0.5), (row["p90"], 0.9)):
            target, slack = math.ceil(frac * n), max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert any(abs(r - target) <= slack for r in ranks)


def test_branded_search_share(spark, root):
    classes = {(r[0], r[1]): r[2] for r in search.classify_search_queries(spark, root)
               .select("client_id", "query", "branding").collect()}
    imp = _pd(root, SEARCH_IMPRESSIONS).drop_duplicates("impression_id").copy()
    imp["day"] = imp["event_ts"].dt.tz_convert("UTC").dt.date
    imp["branding"] = [classes[(int(c), q)] if _none(q) is not None else "Anonymized"
                       for c, q in zip(imp["client_id"], imp["query"])]
    g = imp.groupby(["client_id", "day", "branding"]).agg(impressions=("clicked", "size"), clicks=("clicked", "sum"))
    day_total = g.groupby(level=[0, 1])["impressions"].transform("sum")
    expected = [(int(c), d, b, int(r.impressions), int(r.clicks), r.clicks / r.impressions, r.impressions / t)
                for ((c, d, b), r), t in zip(g.iterrows(), day_total)]
    assert _rows(search.branded_search_share(spark, root)) == normalize(expected)


def test_load_keyword_group_responses(spark, root):
    pages = _good(_latest(_pd(root, API_RESPONSES)))
    pages = pages[(pages["kind"] == "keyword")
                  & pages["request_params"].map(lambda p: dict(p).get("dataset") == "keywordgroup")]
    dims = {"domain", "domain:raw_name", "keywordgroup", "search_engine", "search_engine:id[0]", "search_engine[0]",
            "time"}
    expected = []
    for _, p in pages.iterrows():
        for v in _parse(p["body"]).get("values") or []:
            measures = {k: _as_float(x) for k, x in v.items() if k not in dims}
            expected.append((_i(p["client_id"]), _i(p["account_id"]), _text(v, "domain"),
                             _text(v, "domain:raw_name"), _text(v, "keywordgroup"), _text(v, "search_engine"),
                             _as_int(v.get("search_engine:id[0]")), _text(v, "search_engine[0]"), p["request_date"],
                             measures))
    assert _rows(responses.load_keyword_group_responses(spark, root)) == normalize(expected)


def test_resolve_traffic_views(spark, root):
    from searchlake.plans import registry
    from searchlake.tables import CLIENT_REGISTRY
    frame = _pd(root, API_RESPONSES)
    frame = frame[(frame["kind"] == "profiles") & (frame["http_status"] == 200)
                  & frame["body"].map(lambda b: _parse(b) is not None)].copy()
    frame["acc"] = frame["request_params"].map(lambda p: dict(p).get("accountId"))
    latest = frame.sort_values(["landed_at", "response_id"]).groupby("acc", dropna=False).tail(1)
    items = [it for b in latest["body"] for it in (_parse(b).get("items") or [])]
    reg = _pd(root, CLIENT_REGISTRY)
    expected = []
    for _, r in reg.iterrows():
        ref = r["view_ref"].strip(" ") if isinstance(r["view_ref"], str) else None
        if ref is None or _none(r["traffic_table"]) is None or not re.fullmatch(r"UA-\d+-\d+=\d+", ref):
            continue
        prop, view = ref.split("=")
        acc = int(prop.split("-")[1])
        names = [it.get("name") for it in items if it.get("accountId") == str(acc)
                 and it.get("webPropertyId") == prop and it.get("id") == str(int(view))]
        names = [n for n in names if n is not None]
        expected.append((int(r["client_id"]), acc, prop, int(view), min(names) if names else None))
    assert _rows(registry.resolve_traffic_views(spark, root)) == normalize(expected)


def test_validate_location_roster(spark, root):
    roster = _pd(root, LOCATION_ROSTER)
    expected = []
    for _, r in roster.iterrows():
        name = _none(r["hotel_name"])
        problems = [p for p, bad in (
            ("no_name", name is None),
            ("empty_clean_name", name is not None and _clean(name) == ""),
            ("no_city_id", _none(r["city_id"]) is None),
            ("non_ascii_name", name is not None and any(ord(ch) > 127 for ch in name))) if bad]
        if problems:
            expected.append((int(r["location_id"]), problems))
    assert _rows(locations.validate_location_roster(spark, root)) == normalize(expected)


def test_match_audit_and_enrichment(spark, root):
    roster = _pd(root, LOCATION_ROSTER)
    pages = _pd(root, RESULT_PAGES).sort_values(["fetched_at", "page_id"]).groupby("location_id").tail(1)
    cards = {int(p["location_id"]): _card(p["html"]) for _, p in pages.iterrows()}
    audit, exact, fuzzy = [], set(), set()
    for _, r in roster.iterrows():
        loc, name = int(r["location_id"]), _none(r["hotel_name"])
        clean = None if name is None else _clean(name)
        card, card_name = cards.get(loc, (None, None))
        scores = None
        if card_name is not None:
            scores = [f(n, card_name) for n in (name, clean) for f in (
                _ratio, _partial, lambda a, b: _ratio(" ".join(sorted(_tok(a))), " ".join(sorted(_tok(b)))),
                _token_set)]
        ascii_card = None if card is None else card.encode("ascii", "ignore").decode("ascii")
        is_exact = bool(ascii_card and clean and ((name and name in ascii_card) or clean in ascii_card))
        is_fuzzy = bool(scores and clean and max(scores) > 80)
        if name is None or clean == "":
            status, best = "no_name", None
        elif loc not in cards:
            status, best = "no_page", None
        elif card is None:
            status, best = "no_card", None
        else:
            status = "exact" if is_exact else "fuzzy_only" if is_fuzzy else "no_match"
            best = max(scores) if scores else None
        if status not in ("no_name", "no_page", "no_card"):
            if is_exact:
                exact.add(loc)
            if is_fuzzy:
                fuzzy.add(loc)
        audit.append((loc, status, best))
    assert _rows(locations.location_match_audit(spark, root)) == normalize(audit)
    assert sorted(r[0] for r in locations.enrich_locations_exact(spark, root).collect()) == sorted(exact)
    assert sorted(r[0] for r in locations.enrich_locations_fuzzy(spark, root).collect()) == sorted(fuzzy)


def test_paginated_pages_tile_each_client_day(spark, root):
    rows = search.paginate_search_report(spark, root).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault((r["client_id"], r["day"]), []).append(r)
    for group in by_group.values():
        group.sort(key=lambda r: r["row_number"])
        assert [r["row_number"] for r in group] == list(range(len(group)))
        keys = [(-r["clicks"], -r["impressions"], r["page"].encode()) for r in group]
        assert keys == sorted(keys)
        assert all(r["page_index"] == r["row_number"] // 5000 and r["start_row"] == r["page_index"] * 5000
                   for r in group)
    assert len(rows) == search.search_page_report(spark, root).count()


def test_account_catalog_at_larger_scale(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    frame = _pd(root, API_RESPONSES)
    frame = frame[(frame["kind"] == "accounts") & (frame["http_status"] == 200)
                  & frame["body"].map(lambda b: _parse(b) is not None)]
    latest = frame.sort_values(["landed_at", "response_id"]).groupby("account_id", dropna=False).tail(1)
    expected = []
    for _, p in latest.iterrows():
        body = _parse(p["body"])
        items = body.get("accounts") if body.get("accounts") is not None else body.get("items")
        for i, item in enumerate(items or []):
            for k, v in item.items():
                text = None if v is None else v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
                expected.append((_i(p["account_id"]), i, len(items), k, text))
    assert expected
    assert _rows(responses.flatten_account_catalog(spark, root)) == normalize(expected)


def test_rating_summary_by_state(spark, root):
    ratings = {r["location_id"]: r["rating"] for r in locations.location_ratings(spark, root).collect()}
    roster = _pd(root, LOCATION_ROSTER)
    counts = {}
    for _, r in roster.iterrows():
        loc = int(r["location_id"])
        if loc in ratings:
            key = (r["state"], r["primary_category"], ratings[loc])
            counts[key] = counts.get(key, 0) + 1
    expected = [(*k, n) for k, n in counts.items()]
    assert _rows(locations.rating_summary_by_state(spark, root)) == normalize(expected)
