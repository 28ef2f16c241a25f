"""Jobs that set search impressions beside each other, beside site traffic and beside tracked keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchlake.functions.dates import month_start, utc_day
from searchlake.functions.text import brand_terms, normalized_query, url_host, url_path
from searchlake.operators.keywords import latest_known
from searchlake.operators.search import dedupe_impressions, search_measures
from searchlake.operators.traffic import dedupe_hits
from searchlake.plans.responses import crawl_error_report
from searchlake.tables import CLIENT_REGISTRY, RANK_OBSERVATIONS, SEARCH_IMPRESSIONS, WEB_HITS, read_table

REVENUE = "decimal(28,2)"


def known_queries(impressions: DataFrame, *columns: str) -> DataFrame:
    """Impressions without copies, their query in normalised form; null and blank queries are left out."""
    rows = impressions.where(F.col("query").isNotNull()).select("impression_id", "client_id", "query", "clicked", "position", *columns)
    return dedupe_impressions(rows).withColumn("query", normalized_query("query")).where(F.col("query") != "")


def competing_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Queries for which several pages of one client appear, and each page's share of the impressions."""
    pages = known_queries(read_table(spark, root, SEARCH_IMPRESSIONS), "page") \
        .groupBy("client_id", "query", "page").agg(*search_measures())
    same_query = Window.partitionBy("client_id", "query")
    return (
        pages.withColumn("pages", F.count(F.lit(1)).over(same_query))
        .withColumn("impression_share", F.col("impressions") / F.sum("impressions").over(same_query))
        .where(F.col("pages") > 1)
        .select("client_id", "query", "page", "pages", "impressions", "clicks", "position", "impression_share")
    )


def untracked_search_queries(spark: SparkSession, root: str) -> DataFrame:
    """Queries that bring a rank-tracked client impressions but are none of its tracked keywords."""
    tracked = read_table(spark, root, RANK_OBSERVATIONS).select("client_id", "keyword").distinct()
    impressions = read_table(spark, root, SEARCH_IMPRESSIONS).join(tracked.select("client_id").distinct(), "client_id", "left_semi")
    keywords = tracked.select("client_id", normalized_query("keyword").alias("query"))
    return (
        known_queries(impressions).groupBy("client_id", "query").agg(*search_measures())
        .join(keywords, ["client_id", "query"], "left_anti")
        .select("client_id", "query", "impressions", "clicks", "position")
    )


def organic_landings(hits: DataFrame) -> DataFrame:
    """Per client and landing path: organic sessions, bounces, purchases and revenue of whole sessions."""
    rows = dedupe_hits(hits.select("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "page_path", "medium", "revenue"))
    sessions = rows.groupBy("client_id", "session_id").agg(
        F.min_by("page_path", F.struct("hit_ts", "hit_id")).alias("landing"),
        F.bool_or(F.col("medium") == "organic").alias("organic"), F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("hit_type") == "purchase").alias("transactions"), F.sum("revenue").alias("revenue"))
    return sessions.where("organic").groupBy("client_id", url_path("landing").alias("path")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("hits") == 1).alias("bounces"),
        F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))


def landing_page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each page's search clicks beside what the organic visitors who landed there did."""
    impressions = dedupe_impressions(read_table(spark, root, SEARCH_IMPRESSIONS).select("impression_id", "client_id", "page", "clicked"))
    seen = impressions.groupBy("client_id", url_path("page").alias("path")).agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    both = seen.join(organic_landings(read_table(spark, root, WEB_HITS)), ["client_id", "path"], "full")
    counts = ("impressions", "clicks", "sessions", "bounces", "transactions")
    return both.select("client_id", "path", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                       F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))


def own_domains(registry: DataFrame) -> DataFrame:
    return registry.select("client_id", F.regexp_replace(F.lower(url_host("site_url")), "^www[.]", "").alias("own_domain"))


def search_days_with_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked keyword's daily search performance beside the latest rank of the client's own domain known on that day."""
    observed = read_table(spark, root, RANK_OBSERVATIONS).groupBy("client_id", "domain", normalized_query("keyword").alias("query"), F.col("observed_on").alias("day")) \
        .agg(F.min("rank").alias("rank"))
    tracked = observed.select("client_id", "query").distinct()
    impressions = read_table(spark, root, SEARCH_IMPRESSIONS).join(tracked.select("client_id").distinct(), "client_id", "left_semi")
    days = known_queries(impressions, "event_ts").groupBy("client_id", utc_day("event_ts").alias("day"), "query").agg(*search_measures()) \
        .join(tracked, ["client_id", "query"], "left_semi")
    own = observed.join(own_domains(read_table(spark, root, CLIENT_REGISTRY)), "client_id").where(F.lower("domain") == F.col("own_domain")) \
        .groupBy("client_id", "query", "day").agg(F.min("rank").alias("known_rank"))
    known = own.select("client_id", "query", "day", F.struct(F.col("day").alias("rank_day"), "known_rank").alias("known"))
    return latest_known(days, known, ["client_id", "query"], "known").select(
        "client_id", "day", "query", "impressions", "clicks", "position", "known.rank_day", "known.known_rank")


def page_text(url) -> F.Column:
    """What follows the host of a URL, query string included, without one leading slash."""
    return F.regexp_replace(F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), "^/", "")


def broken_pages_with_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Pages with crawl errors that still appear in search, with the impressions and clicks at stake."""
    errors = crawl_error_report(spark, root).where(F.col("page_url").isNotNull()) \
        .groupBy("client_id", F.regexp_replace("page_url", "^/", "").alias("path")).agg(
            F.sort_array(F.collect_set("category")).alias("categories"), F.min("first_detected").alias("first_detected"),
            F.max("last_crawled").alias("last_crawled"))
    impressions = read_table(spark, root, SEARCH_IMPRESSIONS).select("impression_id", "client_id", page_text("page").alias("path"), "clicked") \
        .join(errors.select("client_id", "path"), ["client_id", "path"], "left_semi")
    seen = dedupe_impressions(impressions).groupBy("client_id", "path").agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    return errors.join(seen, ["client_id", "path"])


def misspelled_brand_queries(spark: SparkSession, root: str, most_edits: int = 2) -> DataFrame:
    """Queries that differ from one of the client's brand terms by one or two characters, with the clicks they bring.

    A client has two terms at most, so each distinct query is compared with these and no other pair is ever made.
    """
    terms = read_table(spark, root, CLIENT_REGISTRY).select(
        "client_id", F.array_distinct(F.filter(F.transform(brand_terms("name", "extra_brand"), normalized_query), lambda t: t != "")).alias("terms"))
    queries = known_queries(read_table(spark, root, SEARCH_IMPRESSIONS)).groupBy("client_id", "query").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    near = F.filter(F.col("terms"), lambda t: F.abs(F.length(t) - F.length("query")) <= most_edits)
    edits = F.transform(near, lambda t: F.struct(F.levenshtein("query", t, most_edits).alias("edits"), t.alias("brand_term")))
    nearest = F.array_min(F.filter(edits, lambda e: e["edits"] >= 0))
    return queries.join(terms, "client_id").withColumn("nearest", nearest).where(F.col("nearest.edits") > 0) \
        .select("client_id", "query", "nearest.brand_term", "nearest.edits", "impressions", "clicks")


def monthly_client_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per client and month: search performance, traffic, and keywords its own domain is observed for."""
    registry = own_domains(read_table(spark, root, CLIENT_REGISTRY))
    search = (
        dedupe_impressions(read_table(spark, root, SEARCH_IMPRESSIONS).select("impression_id", "client_id", "event_ts", "clicked", "position"))
        .groupBy("client_id", month_start(utc_day("event_ts")).alias("month")).agg(*search_measures()))
    traffic = (
        dedupe_hits(read_table(spark, root, WEB_HITS).select("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "revenue"))
        .groupBy("client_id", month_start(utc_day("hit_ts")).alias("month"), "session_id")
        .agg(F.count_if(F.col("hit_type") == "purchase").alias("transactions"), F.sum("revenue").alias("revenue"))
        .groupBy("client_id", "month")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue")))
    own = F.coalesce(F.lower("domain") == F.col("own_domain"), F.lit(False))
    ranks = (
        read_table(spark, root, RANK_OBSERVATIONS).join(registry, "client_id")
        .groupBy("client_id", month_start("observed_on").alias("month"), "keyword")
        .agg(F.bool_or(own).alias("own"), F.bool_or(own & F.coalesce(F.col("rank").between(1, 10), F.lit(False))).alias("page_one"))
        .groupBy("client_id", "month")
        .agg(F.count_if("own").alias("keywords"), F.count_if("page_one").alias("page_one_keywords")))
    lines = search.join(traffic, ["client_id", "month"], "full").join(ranks, ["client_id", "month"], "full") \
        .join(registry, "client_id", "left_semi")

    def count(name):
        return F.coalesce(name, F.lit(0)).alias(name)

    return lines.select("client_id", "month", count("impressions"), count("clicks"), "position", count("sessions"), count("transactions"),
                        F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"), count("keywords"), count("page_one_keywords"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SPACE = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0B}]+"
_QUERIES = f"""
imp AS (SELECT DISTINCT impression_id, client_id, page, clicked, position,
               trim(regexp_replace(lower(query), '{_SPACE}', ' ', 'g')) AS query FROM search_impressions WHERE query IS NOT NULL)"""


def _path_sql(column: str) -> str:
    return rf"coalesce(nullif(regexp_extract({column}, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 2), ''), '/')"


COMPETING_SEARCH_PAGES_SQL = f"""
WITH {_QUERIES},
p AS (SELECT client_id, query, page, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks, avg(position) AS position
      FROM imp WHERE query <> '' GROUP BY ALL),
q AS (SELECT client_id, query, count(*) AS pages, sum(impressions) AS n FROM p GROUP BY ALL)
SELECT client_id, query, page, pages, impressions, clicks, position, impressions / n AS impression_share
FROM p JOIN q USING (client_id, query) WHERE pages > 1
"""

UNTRACKED_SEARCH_QUERIES_SQL = f"""
WITH {_QUERIES},
k AS (SELECT DISTINCT client_id, trim(regexp_replace(lower(keyword), '{_SPACE}', ' ', 'g')) AS query FROM rank_observations)
SELECT client_id, query, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks, avg(position) AS position
FROM imp WHERE query <> '' AND client_id IN (SELECT client_id FROM k)
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.client_id = imp.client_id AND k.query = imp.query)
GROUP BY ALL
"""

LANDING_PAGE_OUTCOMES_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, page, clicked FROM search_impressions),
i AS (SELECT client_id, {_path_sql('page')} AS path, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks FROM imp GROUP BY ALL),
hits AS (SELECT DISTINCT hit_id, client_id, session_id, hit_ts, hit_type, page_path, medium, revenue FROM web_hits),
s AS (SELECT client_id, session_id, first(page_path ORDER BY hit_ts, hit_id) AS landing, count(*) AS hits,
             count(*) FILTER (WHERE hit_type = 'purchase') AS transactions, sum(revenue) AS revenue
      FROM hits GROUP BY 1, 2 HAVING count(*) FILTER (WHERE medium = 'organic') > 0),
l AS (SELECT client_id, {_path_sql('landing')} AS path, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces,
             sum(transactions) AS transactions, sum(revenue) AS revenue FROM s GROUP BY 1, 2)
SELECT client_id, path, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(sessions, 0) AS sessions,
       coalesce(bounces, 0) AS bounces, CAST(coalesce(transactions, 0) AS BIGINT) AS transactions, coalesce(revenue, 0) AS revenue
FROM i FULL JOIN l USING (client_id, path)
"""

MONTHLY_CLIENT_SCORECARD_SQL = """
WITH facts AS (
  SELECT DISTINCT 'i' AS kind, impression_id AS id, client_id, date_trunc('month', timezone('UTC', event_ts)) AS month, clicked, position,
         NULL AS session_id, NULL AS hit_type, NULL AS revenue, NULL AS keyword, NULL AS domain, NULL AS rank FROM search_impressions
  UNION ALL SELECT DISTINCT 'h', hit_id, client_id, date_trunc('month', timezone('UTC', hit_ts)), NULL, NULL, session_id, hit_type, revenue, NULL, NULL, NULL
  FROM web_hits
  UNION ALL SELECT DISTINCT 'r', obs_id, client_id, date_trunc('month', observed_on), NULL, NULL, NULL, NULL, NULL, keyword, lower(domain), rank
  FROM rank_observations),
own AS (SELECT client_id, regexp_replace(lower(regexp_extract(site_url, '^([a-zA-Z]+://)?([^/?#:]*)', 2)), '^www[.]', '') AS own_domain FROM client_registry)
SELECT client_id, CAST(month AS DATE) AS month, count(*) FILTER (WHERE kind = 'i') AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
       avg(position) AS position, count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE hit_type = 'purchase') AS transactions,
       coalesce(sum(revenue), 0) AS revenue, count(DISTINCT keyword) FILTER (WHERE domain = own_domain) AS keywords,
       count(DISTINCT keyword) FILTER (WHERE domain = own_domain AND rank BETWEEN 1 AND 10) AS page_one_keywords
FROM facts JOIN own USING (client_id) GROUP BY 1, 2
"""

SEARCH_DAYS_WITH_RANKS_SQL = f"""
WITH {_QUERIES.replace('page, clicked', 'event_ts, clicked')},
o AS (SELECT client_id, lower(domain) AS domain, observed_on, rank, trim(regexp_replace(lower(keyword), '{_SPACE}', ' ', 'g')) AS query FROM rank_observations),
d AS (SELECT client_id, CAST(timezone('UTC', event_ts) AS DATE) AS day, query, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks,
             avg(position) AS position FROM imp WHERE query <> '' AND (client_id, query) IN (SELECT (client_id, query) FROM o) GROUP BY ALL),
k AS (SELECT o.client_id, query, observed_on AS rank_day, min(rank) AS known_rank FROM o JOIN client_registry r USING (client_id)
      WHERE domain = regexp_replace(regexp_extract(lower(site_url), '^([a-z][a-z0-9+.-]*://)?([^/?#:]*)', 2), '^www[.]', '') GROUP BY ALL)
SELECT d.*, rank_day, known_rank FROM d ASOF LEFT JOIN k ON d.client_id = k.client_id AND d.query = k.query AND d.day >= k.rank_day
"""
