"""Landed vendor response pages -> typed rows.

Each landed page is one row of ``api_responses`` with the request as sent
(``request_params``), the HTTP status and the raw JSON ``body``. Pages can be re-delivered,
so every flattener first keeps the latest landing of each request page, then keeps only
good pages (status 200, body a JSON object), then explodes the body's array with
``from_json`` + ``inline``/``explode``. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.json import bad_page_reason, is_good_page

REQUEST_PAGE_KEY = ("kind", "client_id", "account_id", "request_date", "page_index")

SEARCH_BODY = ("struct<rows:array<struct<keys:array<string>,clicks:double,impressions:double,ctr:double,"
               "position:double>>>")
TRAFFIC_BODY = "struct<totalResults:bigint,columnHeaders:array<struct<name:string>>,rows:array<array<string>>>"
KEYWORD_BODY = "struct<total:string,values:array<map<string,string>>>"
CRAWL_BODY = ("struct<urlCrawlErrorSample:array<struct<pageUrl:string,first_detected:string,"
              "last_crawled:string,responseCode:int>>>")
SEGMENTS_BODY = ("struct<username:string,items:array<struct<id:string,segmentId:string,kind:string,type:string,"
                 "definition:string,name:string,created:string,updated:string>>>")
PROFILES_BODY = "struct<items:array<struct<id:string,name:string,accountId:string,webPropertyId:string>>>"
CATALOG_BODY = "struct<accounts:array<map<string,string>>,items:array<map<string,string>>>"

# Keyword-vendor dimension names and the column names they are published under.
KEYWORD_DIMENSION_COLUMNS = (
    ("domain", "domain"),
    ("domain:raw_name", "domain_raw_name"),
    ("keyword", "keyword"),
    ("keywordgroup", "keywordgroup"),
    ("search_engine", "search_engine"),
    ("search_engine:id[0]", "search_engine_device_id"),
    ("search_engine[0]", "search_engine_device"),
    ("time", "time"),
)


def params_key(params="request_params") -> Column:
    """An orderable, groupable form of a request's parameter map (its sorted entries)."""
    p = F.col(params) if isinstance(params, str) else params
    return F.array_sort(F.map_entries(p))


def param(name: str) -> Column:
    return F.try_element_at(F.col("request_params"), F.lit(name))


def latest_landing(responses: DataFrame, key_cols=REQUEST_PAGE_KEY, extra_key: dict | None = None) -> DataFrame:
    """Keep, per request page, the row with the latest ``landed_at`` (ties: highest response_id).

    Request pages are equal when the key columns and the parameter set are equal, nulls
    equal to nulls. The winner is chosen on a narrow projection (keys, landed_at,
    response_id), and the full rows, bodies included, are then kept by a semi-join on the
    unique response_id, so bodies are shuffled once and never sorted.
    """
    extra_key = extra_key if extra_key is not None else {"_params": params_key()}
    narrow = responses.select(*[F.col(c) for c in key_cols], *[v.alias(k) for k, v in extra_key.items()],
                              "landed_at", "response_id")
    newest = Window.partitionBy(*key_cols, *extra_key.keys()).orderBy(F.desc("landed_at"), F.desc("response_id"))
    winners = narrow.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).select("response_id")
    return responses.join(winners, "response_id", "left_semi").select(*responses.columns)


def latest_response_pages(responses: DataFrame) -> DataFrame:
    return latest_landing(responses)


def good_pages(responses: DataFrame, kind: str, dataset: str | None = None) -> DataFrame:
    """Latest landings of one kind that have status 200 and a JSON-object body."""
    pages = responses.where(F.col("kind") == kind)
    if dataset is not None:
        pages = pages.where(param("dataset") == dataset)
    return latest_landing(pages).where(is_good_page("http_status", "body"))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Every landed page that failed, has no body, is malformed or carries an error object."""
    return (
        responses.select("response_id", "kind", "client_id", "request_date", "http_status",
                         bad_page_reason("http_status", "body").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def flatten_search_rows(pages: DataFrame) -> DataFrame:
    """One row per element of ``rows``: (client_id, request_date, pagepath, clicks, impressions, ctr, position)."""
    return (
        pages.select("client_id", "request_date", F.from_json("body", SEARCH_BODY).alias("b"))
        .select("client_id", "request_date", F.explode("b.rows").alias("r"))
        .select(
            "client_id", "request_date",
            F.get(F.col("r.keys"), 0).alias("pagepath"),
            F.col("r.clicks").cast("long").alias("clicks"),
            F.col("r.impressions").cast("long").alias("impressions"),
            F.col("r.ctr").alias("ctr"),
            F.col("r.position").alias("position"),
        )
    )


def search_row_counts(pages: DataFrame) -> DataFrame:
    """Number of ``rows`` elements of each search page (0 when absent), with ``has_rows``."""
    rows = F.from_json("body", SEARCH_BODY).getField("rows")
    return pages.withColumn("row_count", F.coalesce(F.size(rows), F.lit(-1))) \
        .withColumn("row_count", F.when(F.col("row_count") < 0, F.lit(0)).otherwise(F.col("row_count")).cast("long"))


def flatten_traffic_rows(pages: DataFrame) -> DataFrame:
    """Long form of traffic pages: one row per report row and metric.

    Header i is ``columnHeaders[i].name`` without its ``ga:`` prefix. It is a metric when
    its full name is in the request's comma-separated ``metrics``; the other headers,
    except ``date``, give the positional ``dims``.
    """
    b = F.from_json("body", TRAFFIC_BODY)
    metric_names = F.split(param("metrics"), ",")
    full = F.transform(b.getField("columnHeaders"), lambda h: h.getField("name"))
    headers = pages.select(
        "client_id", "request_date", param("spec").alias("spec_name"),
        full.alias("full"), metric_names.alias("metric_names"), b.getField("rows").alias("rows"))
    exploded = headers.select("client_id", "request_date", "spec_name", "full", "metric_names",
                              F.explode("rows").alias("row"))
    cells = F.transform(
        F.col("full"),
        lambda name, i: F.struct(
            F.regexp_replace(name, "^ga:", "").alias("header"),
            F.array_contains(F.col("metric_names"), name).alias("is_metric"),
            F.get(F.col("row"), i).alias("value"),
        ),
    )
    with_cells = exploded.select("client_id", "request_date", "spec_name", cells.alias("cells"))
    dims = F.transform(
        F.filter("cells", lambda c: ~c.getField("is_metric") & (c.getField("header") != "date")),
        lambda c: c.getField("value"))
    metrics = F.filter("cells", lambda c: c.getField("is_metric"))
    return (
        with_cells.select(
            F.col("client_id").alias("clientID"), "spec_name", F.col("request_date").alias("date"),
            dims.alias("dims"), F.explode(metrics).alias("m"))
        .select("clientID", "spec_name", "date", "dims",
                F.col("m.header").alias("metric"), F.col("m.value").try_cast("double").alias("value"))
    )


def keyword_values(pages: DataFrame) -> DataFrame:
    """One row per element of a keyword page's ``values`` (a string map), with the page's keys."""
    b = F.from_json("body", KEYWORD_BODY)
    return pages.select("client_id", "account_id", "request_date", F.explode(b.getField("values")).alias("v"))


def _value(name: str) -> Column:
    return F.try_element_at(F.col("v"), F.lit(name))


def flatten_keyword_rows(pages: DataFrame) -> DataFrame:
    """Typed keyword-rank rows, picking the report's columns by name; non-integers give null."""
    return keyword_values(pages).select(
        F.col("client_id").alias("clientID"), "account_id",
        _value("domain").alias("domain"), _value("domain:raw_name").alias("domain_raw_name"),
        _value("keyword").alias("keyword"), _value("search_engine").alias("search_engine"),
        _value("search_engine:id[0]").try_cast("int").alias("search_engine_device_id"),
        _value("search_engine[0]").alias("search_engine_device"),
        F.col("request_date").alias("time"),
        _value("blended_rank").try_cast("int").alias("blended_rank"),
        _value("rank").try_cast("int").alias("rank"),
        _value("search_volume").try_cast("long").alias("search_volume"),
    )


# Dimension keys of a keyword-group page; every other key is a measure.
KEYWORD_GROUP_DIMENSIONS = ("domain", "domain:raw_name", "keywordgroup", "search_engine", "search_engine:id[0]",
                            "search_engine[0]", "time")


def flatten_keyword_group_rows(pages: DataFrame) -> DataFrame:
    """Keyword-group rows: the dimensions by name, and every other key (but ``time``) as a double measure."""
    dims = F.array(*[F.lit(k) for k in KEYWORD_GROUP_DIMENSIONS])
    measures = F.transform_values(
        F.map_filter(F.col("v"), lambda k, _v: ~F.array_contains(dims, k)),
        lambda _k, v: v.try_cast("double"))
    return keyword_values(pages).select(
        F.col("client_id").alias("clientID"), "account_id",
        _value("domain").alias("domain"), _value("domain:raw_name").alias("domain_raw_name"),
        _value("keywordgroup").alias("keywordgroup"), _value("search_engine").alias("search_engine"),
        _value("search_engine:id[0]").try_cast("int").alias("search_engine_device_id"),
        _value("search_engine[0]").alias("search_engine_device"),
        F.col("request_date").alias("time"),
        measures.alias("measures"),
    )


def flatten_crawl_errors(pages: DataFrame) -> DataFrame:
    """One row per crawl-error sample, tagged with the request's category."""
    b = F.from_json("body", CRAWL_BODY)
    return (
        pages.select("client_id", param("category").alias("category"),
                     F.explode(b.getField("urlCrawlErrorSample")).alias("s"))
        .select("client_id", "category",
                F.col("s.first_detected").try_cast("timestamp").alias("first_detected"),
                F.col("s.last_crawled").try_cast("timestamp").alias("last_crawled"),
                F.col("s.pageUrl").alias("page_url"))
    )


def flatten_segments(pages: DataFrame) -> DataFrame:
    """Each user's segments; created and updated only when created is non-empty."""
    b = F.from_json("body", SEGMENTS_BODY)
    per_user = pages.select("response_id", "landed_at", b.getField("username").alias("username"),
                            b.getField("items").alias("items"))
    latest = per_user.groupBy("username").agg(
        F.max_by("items", F.struct("landed_at", "response_id")).alias("items"))
    created_set = F.coalesce(F.length(F.col("i.created")) > 0, F.lit(False))
    return latest.select("username", F.explode("items").alias("i")).select(
        "username", F.col("i.id").alias("id"), F.col("i.segmentId").alias("segmentId"),
        F.col("i.kind").alias("kind"), F.col("i.type").alias("type"),
        F.col("i.definition").alias("definition"), F.col("i.name").alias("name"),
        F.when(created_set, F.col("i.created")).alias("created"),
        F.when(created_set, F.col("i.updated")).alias("updated"),
    )


def flatten_profiles(pages: DataFrame) -> DataFrame:
    """Analytics views listed by profile pages; per accountId only the latest landed page."""
    latest = latest_landing(pages, key_cols=(), extra_key={"_account": param("accountId")})
    b = F.from_json("body", PROFILES_BODY)
    return latest.select(F.explode(b.getField("items")).alias("p")).select(
        F.col("p.id").alias("id"), F.col("p.name").alias("name"),
        F.col("p.accountId").alias("accountId"), F.col("p.webPropertyId").alias("webPropertyId"))


def flatten_catalog(pages: DataFrame) -> DataFrame:
    """Catalog listings as attribute/value pairs with item position and count.

    Items are the body's ``accounts`` array, or its ``items`` array when ``accounts`` is absent.
    """
    latest = latest_landing(pages, key_cols=("account_id",), extra_key={})
    b = F.from_json("body", CATALOG_BODY)
    items = F.coalesce(b.getField("accounts"), b.getField("items"))
    listed = latest.select("account_id", items.alias("items")).where(F.col("items").isNotNull())
    return (
        listed.select("account_id", F.size("items").alias("item_count"),
                      F.posexplode("items").alias("item_index", "item"))
        .select("account_id", F.col("item_index").cast("int"), F.col("item_count").cast("int"),
                F.explode("item").alias("attribute", "value"))
    )
