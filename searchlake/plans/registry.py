"""Registry jobs: normalisation, validation, spec lookup, view resolution and pending windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.operators import periods, registry as reg
from searchlake.plans.common import AS_OF, CRAWL_ERROR_CATEGORIES
from searchlake.sources.responses import flatten_profiles
from searchlake.functions.json import is_good_page
from searchlake.tables import API_RESPONSES, CLIENT_REGISTRY, REPORT_SPECS, read_table


def _registry(spark, root):
    return read_table(spark, root, CLIENT_REGISTRY)


def _specs(spark, root):
    return read_table(spark, root, REPORT_SPECS)


def normalize_client_registry(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows usable by the traffic loader, with parsed view reference and brand terms."""
    return reg.normalize_clients(_registry(spark, root))


def validate_client_registry(spark: SparkSession, root: str) -> DataFrame:
    """Each client's configuration problems."""
    return reg.validate_registry(_registry(spark, root), _specs(spark, root))


def attach_traffic_specs(spark: SparkSession, root: str) -> DataFrame:
    """Each client's current traffic report definition, or nulls when its spec does not exist."""
    return reg.attach_specs(_registry(spark, root), _specs(spark, root), "traffic_table")


def resolve_traffic_views(spark: SparkSession, root: str) -> DataFrame:
    """The analytics view named by each client's view reference, from landed profile listings."""
    responses = read_table(spark, root, API_RESPONSES)
    pages = responses.where((F.col("kind") == "profiles") & is_good_page("http_status", "body"))
    return reg.resolve_views(reg.normalize_clients(_registry(spark, root)), flatten_profiles(pages))


def crawl_error_requests(spark: SparkSession, root: str) -> DataFrame:
    """One crawl-error request per client site and error category."""
    return reg.crawl_error_requests(_registry(spark, root), CRAWL_ERROR_CATEGORIES)


def pending_search_days(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every day after each client's search cursor through yesterday."""
    return periods.pending_days(_registry(spark, root), "search_last_pull", as_of)


def pending_traffic_days(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Every day after each usable traffic client's cursor through yesterday."""
    clients = reg.traffic_clients(_registry(spark, root), _specs(spark, root))
    return periods.pending_days(clients.withColumnRenamed("traffic_table", "spec_name"), "traffic_last_pull",
                                as_of, keep=("client_id", "spec_name"))


def pending_rank_periods(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each rank-tracked client's window of complete weeks or months still to load."""
    return periods.rank_windows(_registry(spark, root), as_of).select(
        "client_id", "account_id", "frequency", "start_key", "end_key", "pending_count")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PENDING_SEARCH_DAYS_SQL = """
SELECT client_id, CAST(unnest(generate_series(search_last_pull + 1, DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
FROM client_registry WHERE search_last_pull IS NOT NULL AND search_last_pull + 1 <= DATE '2024-03-31'
"""

CRAWL_ERROR_REQUESTS_SQL = """
SELECT client_id, site_url, category, 'web' AS platform FROM (
  SELECT client_id, site_url,
         unnest(['authPermissions', 'notFollowed', 'notFound', 'other', 'serverError', 'soft404']) AS category
  FROM client_registry WHERE site_url IS NOT NULL)
"""

NORMALIZE_CLIENT_REGISTRY_SQL = """
SELECT client_id, regexp_replace(site_url, '/$', '') AS site_url, split_part(trim(view_ref), '=', 1) AS property_id,
       CAST(split_part(split_part(trim(view_ref), '=', 1), '-', 2) AS BIGINT) AS ga_account_id,
       CAST(split_part(trim(view_ref), '=', 2) AS BIGINT) AS view_id, traffic_table,
       list_filter([lower(name), extra_brand], lambda x: x IS NOT NULL) AS brands
FROM client_registry
WHERE view_ref IS NOT NULL AND traffic_table IS NOT NULL AND regexp_matches(trim(view_ref), '^UA-[0-9]+-[0-9]+=[0-9]+$')
"""

PENDING_RANK_PERIODS_SQL = """
WITH c AS (SELECT client_id, account_id, rank_last_pull AS d,
                  CASE WHEN rank_frequency = 'weekly' THEN 'weekly' ELSE 'monthly' END AS frequency
           FROM client_registry WHERE account_id IS NOT NULL AND rank_last_pull IS NOT NULL),
e AS (SELECT *, CASE WHEN frequency = 'weekly' THEN DATE '2024-03-25' ELSE DATE '2024-03-01' END AS ed FROM c)
SELECT client_id, account_id, frequency,
       CAST(CASE WHEN frequency = 'weekly' THEN isoyear(d) * 100 + week(d) ELSE year(d) * 100 + month(d) END AS INTEGER)
         AS start_key,
       CAST(CASE WHEN frequency = 'weekly' THEN isoyear(ed) * 100 + week(ed) ELSE year(ed) * 100 + month(ed) END
            AS INTEGER) AS end_key,
       CAST(greatest(0, CASE WHEN frequency = 'weekly'
                             THEN (CAST(date_trunc('week', ed) AS DATE) - CAST(date_trunc('week', d) AS DATE)) // 7
                             ELSE (year(ed) * 12 + month(ed)) - (year(d) * 12 + month(d)) END) AS INTEGER)
         AS pending_count
FROM e
"""

ATTACH_TRAFFIC_SPECS_SQL = """
WITH specs AS (SELECT * FROM report_specs QUALIFY row_number() OVER (PARTITION BY spec_name ORDER BY version DESC) = 1)
SELECT r.client_id, r.traffic_table, s.version, s.dimensions, s.metrics, nullif(s.filter_dim, '0') AS filter_dim,
       nullif(s.filter_value, '0') AS filter_value, nullif(s.segment_dim, '0') AS segment_dim,
       nullif(s.segment_value, '0') AS segment_value
FROM client_registry r LEFT JOIN specs s ON s.spec_name = r.traffic_table
WHERE r.traffic_table IS NOT NULL
"""

VALIDATE_CLIENT_REGISTRY_SQL = """
WITH specs AS (SELECT * FROM report_specs QUALIFY row_number() OVER (PARTITION BY spec_name ORDER BY version DESC) = 1),
p AS (SELECT r.client_id, list_filter([
        CASE WHEN r.site_url IS NULL THEN 'no_site_url' END,
        CASE WHEN r.view_ref IS NULL OR NOT regexp_matches(trim(r.view_ref), '^UA-[0-9]+-[0-9]+=[0-9]+$')
             THEN 'bad_view_ref' END,
        CASE WHEN t.spec_name IS NULL THEN 'unknown_traffic_spec' END,
        CASE WHEN r.search_last_pull IS NULL THEN 'no_search_cursor' END,
        CASE WHEN r.traffic_last_pull IS NULL THEN 'no_traffic_cursor' END,
        CASE WHEN r.account_id IS NOT NULL AND coalesce(r.rank_frequency NOT IN ('weekly', 'monthly'), true)
             THEN 'bad_rank_frequency' END,
        CASE WHEN r.account_id IS NOT NULL AND k.spec_name IS NULL THEN 'unknown_keyword_spec' END,
        CASE WHEN r.account_id IS NOT NULL AND k.spec_name IS NOT NULL
              AND (CASE WHEN r.rank_frequency = 'weekly' THEN 'weekly' ELSE 'monthly' END)
                  <> coalesce(k.time_grain, '') THEN 'grain_mismatch' END], lambda x: x IS NOT NULL) AS problems
      FROM client_registry r LEFT JOIN specs t ON t.spec_name = r.traffic_table
      LEFT JOIN specs k ON k.spec_name = r.keyword_spec)
SELECT client_id, problems FROM p WHERE len(problems) > 0
"""

PENDING_TRAFFIC_DAYS_SQL = """
WITH specs AS (SELECT DISTINCT spec_name FROM report_specs)
SELECT r.client_id, r.traffic_table AS spec_name,
       CAST(unnest(generate_series(r.traffic_last_pull + 1, DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
FROM client_registry r JOIN specs s ON s.spec_name = r.traffic_table
WHERE r.view_ref IS NOT NULL AND regexp_matches(trim(r.view_ref), '^UA-[0-9]+-[0-9]+=[0-9]+$')
  AND r.traffic_last_pull IS NOT NULL AND r.traffic_last_pull + 1 <= DATE '2024-03-31'
"""
