"""Jobs over landed vendor responses: flattening, quarantine, paging and load logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlake.functions.dates import period_start
from searchlake.functions.json import is_good_page
from searchlake.functions.text import page_type
from searchlake.operators import periods, publishing
from searchlake.plans.common import AS_OF, SEARCH_TABLE
from searchlake.sources import responses as rs
from searchlake.tables import API_RESPONSES, read_table


def _responses(spark, root):
    return read_table(spark, root, API_RESPONSES)


def latest_response_pages(spark: SparkSession, root: str) -> DataFrame:
    """The latest landing of every request page."""
    return rs.latest_response_pages(_responses(spark, root))


def quarantine_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages that failed, are empty, malformed or error objects, with the reason."""
    return rs.quarantine_bad_responses(_responses(spark, root))


def search_facts(responses: DataFrame, as_of=AS_OF) -> DataFrame:
    """Stamped per-page daily facts from good search pages (latest landing of each page)."""
    rows = rs.flatten_search_rows(rs.good_pages(responses, "search"))
    return publishing.stamp_audit(rows.withColumnRenamed("request_date", "date"), as_of)


def load_search_responses(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Stamped per-page daily facts from the good landed search pages."""
    return search_facts(_responses(spark, root), as_of)


def load_traffic_responses(spark: SparkSession, root: str) -> DataFrame:
    """Long-form traffic facts from the good landed traffic pages."""
    return rs.flatten_traffic_rows(rs.good_pages(_responses(spark, root), "traffic"))


def load_keyword_responses(spark: SparkSession, root: str) -> DataFrame:
    """Typed keyword-rank facts from the good landed keyword pages."""
    return rs.flatten_keyword_rows(rs.good_pages(_responses(spark, root), "keyword", dataset="keyword"))


def load_keyword_group_responses(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-group facts with measures by name from the good landed pages."""
    return rs.flatten_keyword_group_rows(rs.good_pages(_responses(spark, root), "keyword", dataset="keywordgroup"))


def incomplete_report_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Keyword and traffic reports whose good landed pages hold fewer rows than announced, or announce no total."""
    pages = rs.latest_landing(_responses(spark, root).where(F.col("kind").isin("keyword", "traffic")))
    keyword = F.col("kind") == "keyword"
    body = F.when(is_good_page("http_status", "body"),
                  F.from_json("body", "struct<total:string,totalResults:string,values:array<string>,rows:array<string>>"))
    frequency = F.when(keyword, rs.param("time")).otherwise(F.lit("daily"))
    period = period_start(rs.param("period").try_cast("int"), rs.param("time"))
    rows = pages.select(
        "kind", "client_id", "account_id", F.when(keyword, rs.param("dataset")).otherwise(rs.param("spec")).alias("report"),
        frequency.alias("frequency"), F.when(keyword, period).otherwise(F.col("request_date")).alias("period_start"), body.alias("b"))
    announced = F.when(keyword, F.col("b.total")).otherwise(F.col("b.totalResults")).try_cast("long")
    landed = F.when(keyword, F.col("b.values")).otherwise(F.col("b.rows"))
    return (
        rows.groupBy("kind", "client_id", "account_id", "report", "frequency", "period_start")
        .agg(F.max(announced).alias("expected"),
             F.sum(F.when(landed.isNotNull(), F.size(landed)).otherwise(0)).alias("received"))
        .where(F.col("expected").isNull() | (F.col("received") < F.col("expected")))
    )


def segment_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every analytics user's segments from the latest good listing of each user."""
    responses = _responses(spark, root)
    pages = responses.where((F.col("kind") == "segments") & is_good_page("http_status", "body"))
    return rs.flatten_segments(pages)


def flatten_account_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The accounts catalog as attribute/value pairs with positions and counts."""
    responses = _responses(spark, root)
    pages = responses.where((F.col("kind") == "accounts") & is_good_page("http_status", "body"))
    return rs.flatten_catalog(pages)


def page_status(responses: DataFrame, kind: str) -> DataFrame:
    """Latest landing of each page of one kind with ``good`` and its row count."""
    pages = rs.latest_landing(responses.where(F.col("kind") == kind))
    good = is_good_page("http_status", "body")
    counted = rs.search_row_counts(pages) if kind == "search" else pages.withColumn("row_count", F.lit(0).cast("long"))
    return counted.withColumn("good", good).withColumn("row_count", F.when(F.col("good"), F.col("row_count"))
                                                       .otherwise(F.lit(0).cast("long")))


def search_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per client and day by landed search pages, or an error."""
    pages = page_status(_responses(spark, root), "search")
    per_day = pages.groupBy("client_id", "request_date").agg(
        F.sum("row_count").alias("row_count"), F.bool_or(~F.col("good")).alias("failed"))
    return publishing.load_log(per_day, SEARCH_TABLE, date_col="request_date")


def search_response_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Running row offsets across the pages of each search request and whether it has ended."""
    pages = page_status(_responses(spark, root), "search")
    rows = F.from_json("body", rs.SEARCH_BODY).getField("rows")
    ended = F.col("good") & F.coalesce(F.size(rows) == 0, F.lit(True))
    request = ["client_id", "request_date", "_request"]
    w = Window.partitionBy(*request).orderBy("page_index").rowsBetween(Window.unboundedPreceding, 0)
    return (
        pages.withColumn("_request", rs.params_key(F.map_filter("request_params", lambda k, _v: k != "startRow")))
        .withColumn("_ended", ended)
        .select("client_id", "request_date", "page_index", "row_count",
                F.sum("row_count").over(w).alias("next_offset"),
                F.bool_or("_ended").over(w).alias("is_complete"))
    )


def keyword_request_pages(spark: SparkSession, root: str) -> DataFrame:
    """Offset pages to request for each keyword report, from its probe's total."""
    probes = rs.latest_landing(_responses(spark, root).where(F.col("kind") == "keyword")).where(
        (F.col("page_index") == 0) & is_good_page("http_status", "body"))
    total = F.from_json("body", rs.KEYWORD_BODY).getField("total").try_cast("long")
    shaped = probes.select(
        "client_id", "account_id", "request_date", rs.param("dataset").alias("dataset"),
        rs.param("period").alias("period"), total.alias("total"),
        rs.param("count").try_cast("int").alias("page_size")).where(F.col("total").isNotNull())
    return periods.page_offsets(shaped, "total", "page_size").select(
        "client_id", "account_id", "request_date", "dataset", "period", F.col("offset").cast("long"), "page_size")


def crawl_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Category, first detected, last crawled, page type and URL of every sampled crawl error."""
    samples = rs.flatten_crawl_errors(rs.good_pages(_responses(spark, root), "crawl_errors"))
    return samples.select("client_id", "category", "first_detected", "last_crawled",
                          page_type("page_url").alias("page_type"), "page_url")


# Display headers of the crawl-error report, in column order.
CRAWL_REPORT_HEADERS = ("Error Category", "First Detected", "Last Crawled", "PageType", "pageUrl")


def write_crawl_error_report(spark: SparkSession, root: str, path: str) -> None:
    """Write every sampled crawl error as CSV under its display headers, one folder per client."""
    report = crawl_error_report(spark, root)
    (report.select("category", "first_detected", "last_crawled", "page_type", "page_url", "client_id")
     .toDF(*CRAWL_REPORT_HEADERS, "client_id")
     .write.mode("overwrite").partitionBy("client_id").option("header", True).csv(path))


def crawl_errors_by_page_type(spark: SparkSession, root: str) -> DataFrame:
    """Sampled crawl errors per client, category and page type."""
    return crawl_error_report(spark, root).groupBy("client_id", "category", "page_type").agg(
        F.count(F.lit(1)).alias("samples"), F.countDistinct("page_url").alias("pages"),
        F.min("first_detected").alias("first_detected"), F.max("last_crawled").alias("last_crawled"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARAMS_KEY = ("array_to_string(list_sort(list_transform(map_entries(request_params), "
               "lambda e: e.key || '=' || coalesce(e.value, '<null>'))), '&')")
_VALID_BODY = "CASE WHEN json_valid(body) THEN body END"
_GOOD = f"(http_status = 200 AND coalesce(json_type({_VALID_BODY}) = 'OBJECT', false))"

LATEST_PAGES_SQL = f"""
latest AS (SELECT * FROM api_responses
           QUALIFY row_number() OVER (PARTITION BY kind, client_id, account_id, request_date, page_index, {_PARAMS_KEY}
                                      ORDER BY landed_at DESC, response_id DESC) = 1)
"""

LOAD_SEARCH_RESPONSES_SQL = f"""
WITH {LATEST_PAGES_SQL},
good AS (SELECT * FROM latest WHERE kind = 'search' AND {_GOOD}),
r AS (SELECT client_id, request_date,
             unnest(from_json(json_extract(body, '$.rows'),
                    '[{{"keys": ["VARCHAR"], "clicks": "DOUBLE", "impressions": "DOUBLE", "ctr": "DOUBLE",
                       "position": "DOUBLE"}}]')) AS e FROM good)
SELECT client_id AS clientID, 'auto' AS input_type, DATE '2024-04-01' AS timeStamp, request_date AS date,
       e.keys[1] AS pagepath, CAST(e.clicks AS BIGINT) AS clicks, CAST(e.impressions AS BIGINT) AS impressions,
       e.ctr AS ctr, e.position AS position
FROM r
"""

SEARCH_LOAD_LOG_SQL = f"""
WITH {LATEST_PAGES_SQL},
pages AS (SELECT client_id, request_date, {_GOOD} AS good,
                 CASE WHEN {_GOOD} THEN coalesce(json_array_length(body, '$.rows'), 0) ELSE 0 END AS n
          FROM latest WHERE kind = 'search')
SELECT client_id, request_date AS date,
       CAST(CASE WHEN bool_and(good) THEN sum(n) ELSE 0 END AS BIGINT) AS row_count,
       'search_pages' AS table_name, CASE WHEN bool_and(good) THEN 'Complete' ELSE 'Error' END AS status
FROM pages GROUP BY 1, 2
"""

QUARANTINE_BAD_RESPONSES_SQL = f"""
SELECT response_id, kind, client_id, request_date, http_status, reason FROM (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
                 WHEN body IS NULL OR trim(body) = '' THEN 'no_body'
                 WHEN NOT coalesce(json_type({_VALID_BODY}) = 'OBJECT', false) THEN 'malformed'
                 WHEN json_exists({_VALID_BODY}, '$.error') THEN 'error_object' END AS reason
  FROM api_responses) WHERE reason IS NOT NULL
"""

INCOMPLETE_REPORT_PULLS_SQL = """
WITH p AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN json(body) END AS b FROM api_responses
           WHERE kind IN ('keyword', 'traffic')
           QUALIFY row_number() OVER (PARTITION BY kind, client_id, account_id, request_date, page_index, list_sort(map_entries(request_params))
                                      ORDER BY landed_at DESC, response_id DESC) = 1),
r AS (SELECT kind, client_id, account_id, request_params['dataset'] AS report, request_params['time'] AS frequency,
             CAST(CASE WHEN request_params['time'] = 'weekly' THEN strptime(request_params['period'] || '1', '%G%V%u')
                       ELSE strptime(request_params['period'] || '01', '%Y%m%d') END AS DATE) AS period_start,
             CAST(b->>'total' AS BIGINT) AS total, json_array_length(b, '$.values') AS n FROM p WHERE kind = 'keyword'
      UNION ALL SELECT kind, client_id, account_id, request_params['spec'], 'daily', request_date,
             CAST(b->>'totalResults' AS BIGINT), json_array_length(b, '$.rows') FROM p WHERE kind = 'traffic')
SELECT kind, client_id, account_id, report, frequency, period_start, max(total) AS expected, CAST(coalesce(sum(n), 0) AS BIGINT) AS received
FROM r GROUP BY ALL HAVING max(total) IS NULL OR coalesce(sum(n), 0) < max(total)
"""
