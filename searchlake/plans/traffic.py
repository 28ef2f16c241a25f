"""Traffic jobs over raw web hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.operators import registry as reg
from searchlake.operators import visits
from searchlake.operators.traffic import daily_sessions, traffic_report
from searchlake.session import run_folder
from searchlake.tables import CLIENT_REGISTRY, REPORT_SPECS, WEB_HITS, read_table


def client_report_specs(registry: DataFrame, specs: DataFrame) -> DataFrame:
    """Each client's current traffic spec (clients naming no existing spec are left out)."""
    cur = reg.current_specs(specs)
    return registry.select("client_id", "traffic_table").join(
        F.broadcast(cur), F.col("traffic_table") == F.col("spec_name"), "inner")


def traffic_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Each client's configured traffic report by day and spec dimensions."""
    registry = read_table(spark, root, CLIENT_REGISTRY)
    specs = read_table(spark, root, REPORT_SPECS)
    return traffic_report(read_table(spark, root, WEB_HITS), client_report_specs(registry, specs))


def daily_session_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per client and day: sessions, pageviews, purchases and revenue."""
    return daily_sessions(read_table(spark, root, WEB_HITS))


def session_purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that viewed a page, then reached a goal and then purchased, and how long each step took."""
    return visits.purchase_paths(read_table(spark, root, WEB_HITS))


def credit_revenue_to_channels(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per client and month, credited to the channel that last brought the visitor."""
    return visits.channel_revenue(read_table(spark, root, WEB_HITS))


def trailing_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors over the last 7 and 28 days, from daily summaries written to the shared folder."""
    folder = run_folder(spark, "visitors")
    visits.visitor_summaries(read_table(spark, root, WEB_HITS)).write.parquet(folder)
    return visits.trailing_visitors(spark.read.parquet(folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIM_VALUE = """CASE {d} WHEN 'date' THEN strftime(date, '%Y-%m-%d') WHEN 'deviceCategory' THEN device_category
  WHEN 'source' THEN source WHEN 'medium' THEN medium WHEN 'landingPagePath' THEN landing
  WHEN 'pagePath' THEN page_path WHEN 'hitType' THEN hit_type END"""

TRAFFIC_REPORT_BODY_SQL = f"""
hits AS (SELECT DISTINCT hit_id, client_id, session_id, hit_ts, hit_type, page_path, device_category, source, medium,
                revenue FROM web_hits),
s1 AS (SELECT h.*, cs.spec_name, cs.dimensions, cs.metrics, cs.filter_dim, cs.filter_value, cs.segment_dim,
              cs.segment_value, CAST(timezone('UTC', h.hit_ts) AS DATE) AS date,
              first(page_path) OVER w AS landing, count(*) OVER w AS session_hits,
              coalesce(CAST(floor((epoch_us(lead(hit_ts) OVER w) - epoch_us(hit_ts)) / 1000000) AS BIGINT), 0) AS gap
       FROM hits h JOIN client_specs cs USING (client_id)
       WINDOW w AS (PARTITION BY h.client_id, h.session_id ORDER BY h.hit_ts, h.hit_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
s2 AS (SELECT *, max(coalesce(({_DIM_VALUE.format(d='segment_dim')}) = segment_value, false))
                   OVER (PARTITION BY client_id, session_id) AS in_segment FROM s1),
kept AS (SELECT *, list_transform(list_filter(dimensions, lambda d: d <> 'date'),
                                  lambda d: {_DIM_VALUE.format(d='d')}) AS dims
         FROM s2
         WHERE (filter_dim = '0' OR coalesce(({_DIM_VALUE.format(d='filter_dim')}) = filter_value, false))
           AND (segment_dim = '0' OR in_segment)),
per_session AS (SELECT client_id, spec_name, date, dims, metrics, session_id,
                       max(session_hits) = 1 AS bounce,
                       count(*) FILTER (WHERE hit_type = 'pageview') AS pageviews,
                       count(*) FILTER (WHERE hit_type = 'goal') AS goals,
                       count(*) FILTER (WHERE hit_type = 'purchase') AS transactions,
                       sum(revenue) FILTER (WHERE hit_type = 'purchase') AS revenue,
                       sum(gap) FILTER (WHERE hit_type = 'pageview') AS time_on_page
                FROM kept GROUP BY 1, 2, 3, 4, 5, 6),
per_group AS (SELECT client_id, spec_name, date, dims, metrics, count(*) AS sessions,
                     count(*) FILTER (WHERE bounce) AS bounces, sum(pageviews) AS pageviews,
                     sum(goals) AS goalCompletionsAll, sum(transactions) AS transactions,
                     coalesce(sum(revenue), 0) AS transactionRevenue, coalesce(sum(time_on_page), 0) AS timeOnPage
              FROM per_session GROUP BY 1, 2, 3, 4, 5),
report AS (SELECT client_id, spec_name, date, dims, metric,
                  CAST(CASE metric WHEN 'sessions' THEN sessions WHEN 'bounces' THEN bounces
                       WHEN 'pageviews' THEN pageviews WHEN 'goalCompletionsAll' THEN goalCompletionsAll
                       WHEN 'transactions' THEN transactions WHEN 'transactionRevenue' THEN transactionRevenue
                       WHEN 'timeOnPage' THEN timeOnPage END AS DOUBLE) AS value
           FROM (SELECT *, unnest(metrics) AS metric FROM per_group))
"""

TRAFFIC_DAILY_REPORT_SQL = f"""
WITH specs AS (SELECT * FROM report_specs QUALIFY row_number() OVER (PARTITION BY spec_name ORDER BY version DESC) = 1),
client_specs AS (SELECT r.client_id, s.* FROM client_registry r JOIN specs s ON s.spec_name = r.traffic_table),
{TRAFFIC_REPORT_BODY_SQL}
SELECT client_id, spec_name, date, dims, metric, value FROM report
"""

_HITS = "hits AS (SELECT DISTINCT hit_id, client_id, session_id, hit_ts, hit_type, source, medium, revenue FROM web_hits)"

SESSION_PURCHASE_PATHS_SQL = f"""
WITH {_HITS},
v AS (SELECT client_id, session_id, min((hit_ts, hit_id)) AS v FROM hits WHERE hit_type = 'pageview' GROUP BY ALL),
g AS (SELECT client_id, session_id, v, min((hit_ts, hit_id)) AS g FROM v JOIN hits USING (client_id, session_id)
      WHERE hit_type = 'goal' AND (hit_ts, hit_id) > v GROUP BY ALL),
p AS (SELECT client_id, session_id, v, g, min((hit_ts, hit_id)) AS p FROM g JOIN hits USING (client_id, session_id)
      WHERE hit_type = 'purchase' AND (hit_ts, hit_id) > g GROUP BY ALL)
SELECT client_id, session_id, v[1] AS viewed_at, g[1] AS goal_at, p[1] AS purchased_at,
       CAST(floor((epoch_us(g[1]) - epoch_us(v[1])) / 1000000) AS BIGINT) AS seconds_to_goal,
       CAST(floor((epoch_us(p[1]) - epoch_us(g[1])) / 1000000) AS BIGINT) AS seconds_to_purchase
FROM p
"""

CREDIT_REVENUE_TO_CHANNELS_SQL = f"""
WITH {_HITS},
s AS (SELECT client_id, session_id, split_part(session_id, '.', 1) AS visitor, min((hit_ts, hit_id)) AS start,
             arg_min(source, (hit_ts, hit_id)) AS source, arg_min(medium, (hit_ts, hit_id)) AS medium FROM hits GROUP BY ALL),
c AS (SELECT a.client_id, a.session_id, arg_max(b.source, b.start) AS source, arg_max(b.medium, b.start) AS medium
      FROM s a LEFT JOIN s b ON a.client_id = b.client_id AND a.visitor = b.visitor AND b.start <= a.start AND b.source <> '(direct)' GROUP BY ALL)
SELECT client_id, CAST(date_trunc('month', timezone('UTC', hit_ts)) AS DATE) AS month, coalesce(c.source, '(direct)') AS source,
       coalesce(c.medium, '(none)') AS medium, count(*) AS purchases, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue
FROM hits JOIN c USING (client_id, session_id) WHERE hit_type = 'purchase' GROUP BY ALL
"""
