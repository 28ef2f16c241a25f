"""One run over all landed responses, against plain Python over the same pages."""

import json
from collections import defaultdict

import pytest

from searchlake.plans import landing, responses as plans
from searchlake.tables import API_RESPONSES, CLIENT_REGISTRY, read_table


def is_good(page):
    try:
        return page.http_status == 200 and isinstance(json.loads(page.body), dict)
    except (TypeError, ValueError):
        return False


def expected_report(spark, root):
    latest = {}
    for p in read_table(spark, root, API_RESPONSES).where("kind IN ('search', 'traffic', 'keyword') AND client_id IS NOT NULL").collect():
        key = (p.kind, p.client_id, p.account_id, p.request_date, p.page_index, frozenset((p.request_params or {}).items()))
        if key not in latest or (p.landed_at, p.response_id) > (latest[key].landed_at, latest[key].response_id):
            latest[key] = p
    groups = defaultdict(list)
    for p in latest.values():
        groups[p.client_id, p.kind].append(p)
    counts = defaultdict(int)
    for kind, load in (("search", plans.load_search_responses), ("traffic", plans.load_traffic_responses),
                       ("keyword", plans.load_keyword_responses), ("keyword", plans.load_keyword_group_responses)):
        for r in load(spark, root).groupBy("clientID").count().collect():
            counts[r.clientID, kind] += r["count"]
    registry = {r.client_id: r for r in read_table(spark, root, CLIENT_REGISTRY).collect()}
    report = set()
    for (client, kind), pages in groups.items():
        bad = [p for p in pages if not is_good(p)]
        first = min((p.request_date for p in bad if p.request_date), default=None)
        good = [p.request_date for p in pages if is_good(p) and p.request_date and (first is None or p.request_date < first)]
        before = registry[client][landing.CURSORS[kind]] if client in registry else None
        after = max([d for d in [before, *good] if d], default=None)
        report.add((client, kind, len(pages), len(bad), counts[client, kind], first, before, after))
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_loads(spark, data_dir, scratch_dir, folder):
    root = f"{data_dir}/{folder}"
    landed, registry = read_table(spark, root, API_RESPONSES), read_table(spark, root, CLIENT_REGISTRY)
    target = f"{scratch_dir}/loads"

    def run():
        report = landing.run_response_loads(spark, landed, registry, target).collect()
        tables = {t: sorted(map(str, spark.read.parquet(f"{target}/{t}").collect()))
                  for t in ("search", "traffic", "keyword", "keywordgroup", "log", "registry")}
        return report, tables

    report, tables = run()
    assert {tuple(r) for r in report} == expected_report(spark, root) and len({(r.client_id, r.loader) for r in report}) == len(report)
    again, same = run()  # as after a run that was stopped
    assert sorted(map(str, again)) == sorted(map(str, report)) and same == tables
    moved = {r.client_id: r for r in spark.read.parquet(f"{target}/registry").collect()}
    assert len(tables["registry"]) == registry.count()
    for r in report:
        assert r.client_id not in moved or moved[r.client_id][landing.CURSORS[r.loader]] == r.new_cursor
