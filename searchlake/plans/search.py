"""Search-performance jobs over raw impressions and the published search table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.dates import utc_day
from searchlake.functions.similarity import best_token_set_ratio
from searchlake.functions.text import LOCAL_WORDS, QUESTION_WORDS, brand_terms, local_flag, question_flag
from searchlake.operators import publishing, search
from searchlake.plans.common import AS_OF
from searchlake.session import materialize, spread_for_python
from searchlake.tables import (
    CLIENT_REGISTRY, PUBLISHED_SEARCH_PAGES, SEARCH_IMPRESSIONS, WEB_HITS, read_table,
)

BRANDED_THRESHOLD = 75
PAGE_SIZE = 5000


def _impressions(spark, root):
    return read_table(spark, root, SEARCH_IMPRESSIONS)


def search_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, impressions, ctr and mean position per client page."""
    return search.search_report(_impressions(spark, root), ["page"])


def search_query_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, impressions, ctr and mean position per client query."""
    return search.search_report(_impressions(spark, root), ["query"])


def search_device_report(spark: SparkSession, root: str, device: str = "MOBILE") -> DataFrame:
    """The daily page report restricted to one device."""
    return search.search_report(_impressions(spark, root), ["page"], device=device)


def intent_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily search performance per client by local and question intent."""
    return search.intent_report(_impressions(spark, root))


def top_queries_per_page(spark: SparkSession, root: str) -> DataFrame:
    """The five queries with most clicks for each client page."""
    return search.top_queries_per_page(_impressions(spark, root), 5)


def weekly_search_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly clicks and impressions per client with the change against the week before."""
    return search.weekly_trend(_impressions(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per client and day, how many impressions arrived three or more days late."""
    return search.late_arrivals(_impressions(spark, root), 3)


def query_intent_flags(spark: SparkSession, root: str) -> DataFrame:
    """Local and question flags of every distinct query."""
    queries = _impressions(spark, root).where(F.col("query").isNotNull()).select("query").distinct()
    return queries.select("query", local_flag("query").alias("local"), question_flag("query").alias("question"))


def classify_queries(impressions: DataFrame, registry: DataFrame) -> DataFrame:
    """Branded, local and question classes of every distinct (client, query).

    The brand score is the best token_set_ratio of the client's lower-cased brand terms
    against the lower-cased query; 75 or more is Branded.
    """
    pairs = impressions.where(F.col("query").isNotNull()).select("client_id", "query").distinct()
    brands = registry.select("client_id", brand_terms("name", "extra_brand").alias("brands"))
    scored = spread_for_python(pairs.join(brands, "client_id", "left"), "client_id", "query").withColumn(
        "brand_score", best_token_set_ratio(F.col("query"), F.col("brands")))
    return scored.select(
        "client_id", "query", "brand_score",
        F.when(F.col("brand_score") >= BRANDED_THRESHOLD, F.lit("Branded")).otherwise(F.lit("Not Branded"))
        .alias("branding"),
        local_flag("query").alias("local"), question_flag("query").alias("question"))


def classify_search_queries(spark: SparkSession, root: str) -> DataFrame:
    """Branded, local and question classes of each client's distinct queries."""
    return classify_queries(_impressions(spark, root), read_table(spark, root, CLIENT_REGISTRY))


def branded_search_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks and impressions per client split into branded, not branded and anonymised."""
    per_query = materialize(search.query_days(_impressions(spark, root)))
    return search.branded_share(per_query, classify_queries(per_query, read_table(spark, root, CLIENT_REGISTRY)))


def own_click_curve(spark: SparkSession, root: str) -> DataFrame:
    """Click rates by device and position from the clients' own impressions."""
    return search.click_curve(_impressions(spark, root))


def paginate_search_report(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """The daily page report cut into numbered fixed-size pages per client and day."""
    report = search_page_report(spark, root)
    paged = search.paginate(report, ["client_id", "day"], [F.desc("clicks"), F.desc("impressions"), F.asc("page")],
                            page_size)
    return paged.select("client_id", "day", "page", "clicks", "impressions", "row_number", "page_index", "start_row")


def dedupe_search_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Impressions with re-delivered copies removed."""
    return search.dedupe_impressions(_impressions(spark, root))


def approx_distinct_queries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct queries per client and day."""
    return search.approx_distinct_queries(_impressions(spark, root))


def approx_position_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of position per client page."""
    return search.approx_position_quantiles(_impressions(spark, root))


def approx_heavy_queries(spark: SparkSession, root: str) -> DataFrame:
    """Queries holding at least 1% of their client's impressions."""
    return search.heavy_queries(_impressions(spark, root), 0.01)



PUBLISHED_KEY = ("client_id", "report_date", "page_path")
PUBLISHED_COLUMNS = ("client_id", "input_type", "load_date", "report_date", "page_path", "clicks", "impressions",
                     "ctr", "position")


def dedupe_published(published: DataFrame) -> DataFrame:
    """One row per (client, day, page): latest load_date, then more impressions, then more clicks."""
    rows = published.where(F.col("page_path").isNotNull()).select(*PUBLISHED_COLUMNS)
    return publishing.keep_latest(rows, PUBLISHED_KEY, ["load_date", "impressions", "clicks"])


def dedupe_published_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """The published search table repaired to one row per client, day and page."""
    return dedupe_published(read_table(spark, root, PUBLISHED_SEARCH_PAGES))


def staged_search_pages(report: DataFrame, first_day, last_day, load_date) -> DataFrame:
    """Page-report rows of a day range shaped as published rows."""
    return report.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select(
        "client_id", F.lit(publishing.AUTO).alias("input_type"), F.lit(load_date).alias("load_date"),
        F.col("day").alias("report_date"), F.col("page").alias("page_path"), "clicks", "impressions", "ctr",
        "position")


def publish_staged_search_pages(spark: SparkSession, root: str, first_day=dt.date(2024, 2, 20),
                                last_day=dt.date(2024, 3, 31), load_date=AS_OF) -> DataFrame:
    """The published search table with freshly staged page facts merged in."""
    first = dt.datetime.combine(first_day, dt.time(0), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    impressions = _impressions(spark, root).where((F.col("event_ts") >= F.lit(first)) & (F.col("event_ts") < F.lit(end)))
    staged = staged_search_pages(search.search_report(impressions, ["page"]), first_day, last_day, load_date)
    published = read_table(spark, root, PUBLISHED_SEARCH_PAGES).select(*PUBLISHED_COLUMNS)
    return publishing.merge_rows(published, staged, PUBLISHED_KEY, ["load_date", "impressions", "clicks"])


def missing_search_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without published rows inside each client's loaded range.

    One aggregation per client collects its distinct report days (bounded by the calendar,
    not by the row count) and the gaps are the range minus that set.
    """
    published = read_table(spark, root, PUBLISHED_SEARCH_PAGES)
    per_client = published.groupBy("client_id").agg(
        F.min("report_date").alias("lo"), F.max("report_date").alias("hi"),
        F.collect_set("report_date").alias("present"))
    return per_client.select("client_id", F.explode(F.array_except(F.sequence("lo", "hi"), "present")).alias("day"))


def advance_search_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Each client's search cursor moved to its latest published day, never backwards."""
    registry = read_table(spark, root, CLIENT_REGISTRY)
    latest = publishing.latest_loaded(read_table(spark, root, PUBLISHED_SEARCH_PAGES), ["client_id"], "report_date")
    return publishing.advance_cursor(registry, latest, "search_last_pull")


def client_data_freshness(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per client: cursor lag behind yesterday, and the latest day with impressions and with hits."""
    registry = read_table(spark, root, CLIENT_REGISTRY)
    yesterday = F.date_sub(F.lit(as_of), 1)
    last_imp = _impressions(spark, root).groupBy("client_id").agg(F.max("event_ts").alias("_ts"))
    last_hit = read_table(spark, root, WEB_HITS).groupBy("client_id").agg(F.max("hit_ts").alias("_hts"))
    return (
        registry.select("client_id", "search_last_pull", "traffic_last_pull")
        .join(last_imp, "client_id", "left").join(last_hit, "client_id", "left")
        .select("client_id",
                F.datediff(yesterday, "search_last_pull").cast("int").alias("search_lag_days"),
                F.datediff(yesterday, "traffic_last_pull").cast("int").alias("traffic_lag_days"),
                utc_day("_ts").alias("last_impression_day"), utc_day("_hts").alias("last_hit_day"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement restates a job over the tables registered as views under their names;
# the tests compare the job's rows with it.

_UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"
_CLICKS = "CAST(count(*) FILTER (WHERE clicked) AS BIGINT)"


def _search_report_sql(dim: str, where: str = "") -> str:
    return f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, event_ts, {dim}, clicked, position
             FROM search_impressions {where})
SELECT client_id, {_UTC_DAY.format(ts='event_ts')} AS day, {dim}, {_CLICKS} AS clicks,
       CAST(count(*) AS BIGINT) AS impressions, count(*) FILTER (WHERE clicked) / count(*) AS ctr,
       avg(position) AS position
FROM imp GROUP BY 1, 2, 3
"""


SEARCH_PAGE_REPORT_SQL = _search_report_sql("page")
SEARCH_QUERY_REPORT_SQL = _search_report_sql("query")
SEARCH_DEVICE_REPORT_SQL = _search_report_sql("page", "WHERE device = 'MOBILE'")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, event_ts, logged_at FROM search_impressions),
d AS (SELECT *, {_UTC_DAY.format(ts='event_ts')} AS day FROM imp)
SELECT client_id, day, CAST(count(*) AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE timezone('UTC', logged_at) >= CAST(day AS TIMESTAMP) + INTERVAL 3 DAY) AS BIGINT)
         AS late,
       count(*) FILTER (WHERE timezone('UTC', logged_at) >= CAST(day AS TIMESTAMP) + INTERVAL 3 DAY) / count(*)
         AS late_share,
       max(epoch_us(logged_at) - epoch_us(event_ts)) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1, 2
"""

WEEKLY_SEARCH_TREND_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, event_ts, clicked FROM search_impressions),
w AS (SELECT client_id, CAST(date_trunc('week', {_UTC_DAY.format(ts='event_ts')}) AS DATE) AS week_start,
             {_CLICKS} AS clicks, CAST(count(*) AS BIGINT) AS impressions
      FROM imp GROUP BY 1, 2),
f AS (SELECT client_id, min(week_start) AS first_week FROM w GROUP BY 1),
j AS (SELECT w.*, CASE WHEN w.week_start = f.first_week THEN NULL ELSE coalesce(p.clicks, 0) END AS prev_clicks
      FROM w JOIN f USING (client_id)
      LEFT JOIN w p ON p.client_id = w.client_id AND p.week_start = w.week_start - 7)
SELECT client_id, week_start, clicks, impressions, clicks / impressions AS ctr, CAST(prev_clicks AS BIGINT) AS prev_clicks,
       CAST(clicks - prev_clicks AS BIGINT) AS click_change
FROM j
"""

TOP_QUERIES_PER_PAGE_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, page, query, clicked FROM search_impressions
             WHERE query IS NOT NULL),
c AS (SELECT client_id, page, query, {_CLICKS} AS clicks, CAST(count(*) AS BIGINT) AS impressions
      FROM imp GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY client_id, page
                                   ORDER BY clicks DESC, impressions DESC, query ASC) AS rank FROM c)
SELECT client_id, page, CAST(rank AS INTEGER) AS rank, query, clicks, impressions FROM r WHERE rank <= 5
"""

MISSING_SEARCH_DAYS_SQL = """
WITH r AS (SELECT client_id, min(report_date) AS lo, max(report_date) AS hi FROM published_search_pages GROUP BY 1),
days AS (SELECT client_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT client_id, day FROM days
WHERE NOT EXISTS (SELECT 1 FROM published_search_pages p WHERE p.client_id = days.client_id AND p.report_date = days.day)
"""

DEDUPE_PUBLISHED_SEARCH_PAGES_SQL = """
SELECT client_id, input_type, load_date, report_date, page_path, clicks, impressions, ctr, position FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, report_date, page_path
                               ORDER BY load_date DESC, impressions DESC, clicks DESC) AS rn
  FROM published_search_pages WHERE page_path IS NOT NULL) WHERE rn = 1
"""

PUBLISH_STAGED_SEARCH_PAGES_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, event_ts, page, clicked, position FROM search_impressions),
rep AS (SELECT client_id, {_UTC_DAY.format(ts='event_ts')} AS day, page, {_CLICKS} AS clicks,
               CAST(count(*) AS BIGINT) AS impressions, count(*) FILTER (WHERE clicked) / count(*) AS ctr,
               avg(position) AS position FROM imp GROUP BY 1, 2, 3),
staged AS (SELECT client_id, 'auto' AS input_type, DATE '2024-04-01' AS load_date, day AS report_date,
                  page AS page_path, clicks, impressions, ctr, position, 1 AS staged
           FROM rep WHERE day BETWEEN DATE '2024-02-20' AND DATE '2024-03-31'),
rows_ AS (SELECT client_id, input_type, load_date, report_date, page_path, clicks, impressions, ctr, position,
                 0 AS staged FROM published_search_pages
          UNION ALL SELECT * FROM staged)
SELECT client_id, input_type, load_date, report_date, page_path, clicks, impressions, ctr, position FROM (
  SELECT *, row_number() OVER (PARTITION BY client_id, report_date, page_path
                               ORDER BY load_date DESC, staged DESC, impressions DESC, clicks DESC) AS rn
  FROM rows_ WHERE client_id IS NOT NULL AND report_date IS NOT NULL AND page_path IS NOT NULL) WHERE rn = 1
"""

ADVANCE_SEARCH_CURSORS_SQL = """
SELECT r.client_id, r.search_last_pull AS previous_cursor, p.latest_loaded,
       CASE WHEN r.search_last_pull IS NULL THEN p.latest_loaded
            WHEN p.latest_loaded IS NULL THEN r.search_last_pull
            ELSE greatest(r.search_last_pull, p.latest_loaded) END AS new_cursor
FROM client_registry r
LEFT JOIN (SELECT client_id, max(report_date) AS latest_loaded FROM published_search_pages GROUP BY 1) p USING (client_id)
"""

CLIENT_DATA_FRESHNESS_SQL = f"""
SELECT r.client_id, CAST(DATE '2024-03-31' - r.search_last_pull AS INTEGER) AS search_lag_days,
       CAST(DATE '2024-03-31' - r.traffic_last_pull AS INTEGER) AS traffic_lag_days,
       i.last_impression_day, h.last_hit_day
FROM client_registry r
LEFT JOIN (SELECT client_id, max({_UTC_DAY.format(ts='event_ts')}) AS last_impression_day
           FROM search_impressions GROUP BY 1) i USING (client_id)
LEFT JOIN (SELECT client_id, max({_UTC_DAY.format(ts='hit_ts')}) AS last_hit_day FROM web_hits GROUP BY 1) h
  USING (client_id)
"""

_LOCAL_LIST = "[" + ", ".join(f"'{w}'" for w in LOCAL_WORDS) + "]"
_QUESTION_LIST = "[" + ", ".join(f"'{w}'" for w in QUESTION_WORDS) + "]"
_TOKENS = r"string_split_regex(lower(query), '[ \t\n\v\f\r]+')"

QUERY_INTENT_FLAGS_SQL = f"""
WITH q AS (SELECT DISTINCT query FROM search_impressions WHERE query IS NOT NULL),
t AS (SELECT query, {_TOKENS} AS tokens FROM q)
SELECT query, CAST(list_has_any(tokens, {_LOCAL_LIST}) AS INTEGER) AS local,
       CAST(list_has_any(tokens, {_QUESTION_LIST}) AS INTEGER) AS question FROM t
"""

INTENT_SEARCH_REPORT_SQL = f"""
WITH imp AS (SELECT DISTINCT impression_id, client_id, event_ts, query, clicked, position FROM search_impressions
             WHERE query IS NOT NULL),
t AS (SELECT *, {_TOKENS} AS tokens FROM imp)
SELECT client_id, {_UTC_DAY.format(ts='event_ts')} AS day,
       CAST(list_has_any(tokens, {_LOCAL_LIST}) AS INTEGER) AS local,
       CAST(list_has_any(tokens, {_QUESTION_LIST}) AS INTEGER) AS question,
       CAST(count(*) AS BIGINT) AS impressions, {_CLICKS} AS clicks,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr, avg(position) AS position
FROM t GROUP BY 1, 2, 3, 4
"""

APPROX_HEAVY_QUERIES_SQL = """
WITH imp AS (SELECT DISTINCT impression_id, client_id, query FROM search_impressions WHERE query IS NOT NULL),
c AS (SELECT client_id, query, count(*) AS n FROM imp GROUP BY 1, 2),
t AS (SELECT client_id, sum(n) AS total FROM c GROUP BY 1)
SELECT client_id, query, CAST(n AS DOUBLE) AS est_impressions FROM c JOIN t USING (client_id) WHERE n >= 0.01 * total
"""

OWN_CLICK_CURVE_SQL = """
WITH imp AS (SELECT DISTINCT impression_id, device, position, clicked FROM search_impressions),
t AS (SELECT device, position, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicks FROM imp GROUP BY ALL),
pool AS (SELECT a.device, a.position AS first, b.position AS last, sum(c.clicks) / sum(c.impressions) AS rate
         FROM t a JOIN t b ON a.device = b.device AND a.position <= b.position JOIN t c ON a.device = c.device AND c.position BETWEEN a.position AND b.position
         GROUP BY ALL),
best AS (SELECT device, first, position, max(rate) AS rate FROM pool JOIN t USING (device) WHERE position BETWEEN first AND last GROUP BY ALL)
SELECT device, position, impressions, clicks, clicks / impressions AS raw_rate, min(rate) AS click_rate FROM t JOIN best USING (device, position) GROUP BY ALL
"""
