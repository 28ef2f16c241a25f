"""Write-side jobs: quarantine, merges, logs and cursor rules; each run twice gives the same tables."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from searchlake.plans import landing
from searchlake.tables import (
    API_RESPONSES, CLIENT_REGISTRY, PUBLISHED_SEARCH_PAGES, REPORT_SPECS,
    SEARCH_IMPRESSIONS, read_table,
)
from tests.compare import normalize

D = dt.date
UTC = dt.timezone.utc
RESPONSES = ("response_id bigint, kind string, client_id bigint, account_id bigint, request_date date, page_index int, "
             "request_params map<string,string>, landed_at timestamp, http_status int, body string")
REGISTRY = "client_id bigint, search_last_pull date"


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def _page(rid, client, day, status, rows, landed_hour=1, index=0):
    body = None if rows is None else json.dumps({"rows": [{"keys": [p], "clicks": 1.0, "impressions": 2.0,
                                                            "ctr": 0.5, "position": 3.0} for p in rows]})
    return (rid, "search", client, None, day, index, {"startRow": str(index)},
            dt.datetime(2024, 1, 10, landed_hour, tzinfo=UTC), status, body)


def test_keyword_response_load_is_repeatable(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    responses = read_table(spark, root, API_RESPONSES)
    for run in range(2):
        landing.run_keyword_response_load(spark, responses, "keyword", f"{scratch_dir}/kw", f"{scratch_dir}/q",
                                          f"{scratch_dir}/stg{run}")
        got = spark.read.parquet(f"{scratch_dir}/kw")
        assert got.count() == loads_keyword_rows(spark, root)
    assert got.columns[:4] == ["clientID", "input_type", "timeStamp", "account_id"]


def loads_keyword_rows(spark, root):
    from searchlake.plans import responses
    return responses.load_keyword_responses(spark, root).count()


def test_dedupe_jobs_rewrite_tables(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    landing.run_dedupe_impressions(read_table(spark, root, SEARCH_IMPRESSIONS), f"{scratch_dir}/imp")
    imp = spark.read.parquet(f"{scratch_dir}/imp")
    assert imp.count() == imp.select("impression_id").distinct().count()
    assert "event_day" in imp.columns
    read_table(spark, root, PUBLISHED_SEARCH_PAGES).write.partitionBy("report_date").parquet(f"{scratch_dir}/pub")
    for run in range(2):
        landing.run_dedupe_published(spark, f"{scratch_dir}/pub", f"{scratch_dir}/stg{run}")
        pub = spark.read.parquet(f"{scratch_dir}/pub")
        assert pub.groupBy("client_id", "report_date", "page_path").count().where("count > 1").count() == 0
        assert pub.where(F.col("page_path").isNull()).count() == 0


def test_quarantine_clients_and_roster(spark, data_dir, scratch_dir):
    from searchlake.tables import LOCATION_ROSTER
    root = os.path.join(data_dir, "odd")
    registry = read_table(spark, root, CLIENT_REGISTRY)
    kept = landing.quarantine_clients(registry, read_table(spark, root, REPORT_SPECS), f"{scratch_dir}/qc")
    assert kept.count() + spark.read.parquet(f"{scratch_dir}/qc").count() == registry.count()
    roster = read_table(spark, root, LOCATION_ROSTER)
    rest = landing.quarantine_roster(roster, f"{scratch_dir}/qr")
    assert rest.where(F.col("hotel_name").isNull()).count() == 0
    assert rest.count() + spark.read.parquet(f"{scratch_dir}/qr").count() == roster.count()


def test_csv_reports_carry_display_headers(spark, data_dir, scratch_dir):
    from searchlake.plans import locations, responses
    root = os.path.join(data_dir, "sf0.01")
    locations.write_rating_report(spark, root, f"{scratch_dir}/ratings")
    ratings = spark.read.option("header", True).csv(f"{scratch_dir}/ratings")
    assert ratings.columns == ["LocationID", "CustomerName", "City", "State", "Country", "Primary Category",
                               "Diamond Rating"]
    assert ratings.count() == locations.enrich_locations_exact(spark, root).count()
    responses.write_crawl_error_report(spark, root, f"{scratch_dir}/crawl")
    crawl = spark.read.option("header", True).csv(f"{scratch_dir}/crawl")
    assert crawl.columns[:5] == ["Error Category", "First Detected", "Last Crawled", "PageType", "pageUrl"]
    assert crawl.count() == responses.crawl_error_report(spark, root).count()


def test_traffic_response_load(spark, data_dir, scratch_dir):
    from searchlake.plans import responses as plan
    root = os.path.join(data_dir, "odd")
    responses = read_table(spark, root, API_RESPONSES)
    for run in range(2):
        landing.run_traffic_response_load(spark, responses, f"{scratch_dir}/facts", f"{scratch_dir}/log{run}",
                                          f"{scratch_dir}/q", f"{scratch_dir}/stg{run}")
        facts = spark.read.parquet(f"{scratch_dir}/facts")
        assert facts.count() == plan.load_traffic_responses(spark, root).count()
    log = spark.read.parquet(f"{scratch_dir}/log1")
    assert log.where("status = 'Error' AND row_count <> 0").count() == 0
    assert log.where("status = 'Error'").count() > 0
    assert log.groupBy("client_id", "date").count().where("count > 1").count() == 0
    bad = spark.read.parquet(f"{scratch_dir}/q")
    assert bad.count() == plan.quarantine_bad_responses(spark, root).where("kind = 'traffic'").count()
