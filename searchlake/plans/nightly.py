"""The nightly run of all loads, what each delivered, and the repair of days that received data after they were loaded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.dates import utc_day
from searchlake.operators import publishing, search
from searchlake.operators import registry as reg
from searchlake.operators.anomalies import unusual_days
from searchlake.plans import loads
from searchlake.plans.common import AS_OF
from searchlake.session import has_data, materialize, run_folder
from searchlake.streaming.sinks import finish_merge, swap_in
from searchlake.tables import (
    CLICK_CURVE, CLIENT_REGISTRY, PUBLISHED_SEARCH_PAGES, RANK_OBSERVATIONS, REPORT_SPECS, SEARCH_IMPRESSIONS, WEB_HITS, read_table,
)


# ---------------------------------------------------------------- load logs and cursors

def traffic_load_log(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rows the traffic load delivers per client and day, or an error for clients with an unusable configuration."""
    registry, specs = read_table(spark, root, CLIENT_REGISTRY), read_table(spark, root, REPORT_SPECS)
    rows = loads.traffic_sync_rows(registry, specs, read_table(spark, root, WEB_HITS), as_of)
    return loads.traffic_log(rows, registry, specs, as_of)


def keyword_errors(registry: DataFrame, specs: DataFrame) -> DataFrame:
    """Rank-tracked clients whose keyword report does not exist or has another time grain than their frequency."""
    grains = reg.current_specs(specs).select(F.col("spec_name").alias("keyword_spec"), "time_grain")
    agrees = reg.effective_frequency() == F.col("time_grain")
    return registry.where(F.col("account_id").isNotNull()).join(F.broadcast(grains), "keyword_spec", "left") \
        .where(~F.coalesce(agrees, F.lit(False)))


def keyword_periods(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rows that the two keyword loads deliver per client and period."""
    both = loads.sync_keyword_ranks(spark, root, as_of).select("clientID", "time") \
        .unionByName(loads.sync_keyword_groups(spark, root, as_of).select("clientID", "time"))
    return both.groupBy(F.col("clientID").alias("client_id"), F.col("time").alias("date")).agg(F.count(F.lit(1)).alias("row_count"))


def keyword_load_log(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rows the keyword loads deliver per client and period, or an error for a missing or disagreeing report."""
    registry = read_table(spark, root, CLIENT_REGISTRY)
    loaded = keyword_periods(spark, root, as_of).join(registry.select("client_id", "keyword_spec"), "client_id").select(
        "client_id", "date", "row_count", F.col("keyword_spec").alias("table_name"), F.lit(publishing.COMPLETE).alias("status"))
    return loaded.unionByName(publishing.error_log(keyword_errors(registry, read_table(spark, root, REPORT_SPECS)), as_of, "keyword_spec"))


def advance_rank_cursors(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each rank-tracked client's cursor moved to its latest loaded week or month, never backwards."""
    tracked = read_table(spark, root, CLIENT_REGISTRY).where(F.col("account_id").isNotNull())
    latest = publishing.latest_loaded(keyword_periods(spark, root, as_of), ["client_id"], "date")
    return publishing.advance_cursor(tracked, latest, "rank_last_pull").join(tracked.select("client_id", "account_id"), "client_id") \
        .select("client_id", "account_id", "previous_cursor", "latest_loaded", "new_cursor")


# ---------------------------------------------------------------- all loads of a night

def run_nightly_loads(spark: SparkSession, root: str, folder: str, as_of=AS_OF) -> DataFrame:
    """Run the search, traffic and keyword loads into tables under ``folder`` and report on each client.

    A run that was stopped is repeated with the same ``folder``: merges replace rows by key, logs take no row
    twice, and cursors are written after the facts. The last registry snapshot is ``folder/registry-groups``.
    """
    registry, specs = read_table(spark, root, CLIENT_REGISTRY), read_table(spark, root, REPORT_SPECS)
    observations = read_table(spark, root, RANK_OBSERVATIONS)

    def targets(name: str) -> loads.LoadTargets:
        return loads.LoadTargets(f"{folder}/{name}", f"{folder}/log", f"{folder}/registry-{name}", f"{folder}/staging-{name}")

    search_to, traffic_to, ranks_to, groups_to = map(targets, ("search", "traffic", "ranks", "groups"))
    after = loads.run_search_sync(spark, registry, read_table(spark, root, SEARCH_IMPRESSIONS), search_to, search_to.cursors, as_of)
    after = loads.run_traffic_sync(spark, after, specs, read_table(spark, root, WEB_HITS), traffic_to, traffic_to.cursors, as_of)
    ranks = loads.keyword_sync_rows(registry, specs, observations, as_of)
    groups = loads.keyword_group_sync_rows(registry, specs, observations, read_table(spark, root, CLICK_CURVE), as_of)
    unusable = keyword_errors(registry, specs)
    errors = publishing.error_log(unusable, as_of, "keyword_spec")
    after = loads.run_keyword_sync(spark, ranks, after, errors, ranks_to, ranks_to.cursors, loads.RANK_SPEC)
    loads.run_keyword_sync(spark, groups, after, errors.limit(0), groups_to, groups_to.cursors, loads.GROUP_SPEC)

    def report(loader: str, clients: DataFrame, cursor: str, period: str, failed: DataFrame, *done: loads.LoadTargets) -> DataFrame:
        rows = None
        for target in done:
            part = spark.read.parquet(f"{target.staging}/rows").select(F.col("clientID").alias("client_id"), F.col(period).alias("period"))
            rows = part if rows is None else rows.unionByName(part)
        loaded = rows.groupBy("client_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.min("period").alias("first_period"), F.max("period").alias("last_period"))
        failed = failed.select("client_id", F.lit(publishing.ERROR).alias("error"))
        return clients.join(loaded, "client_id", "left").join(failed, "client_id", "left").select(
            "client_id", F.lit(loader).alias("loader"), F.coalesce("error", F.lit(publishing.COMPLETE)).alias("status"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"), "first_period", "last_period", F.col(cursor).alias("previous_cursor"),
            F.greatest(cursor, "last_period").alias("new_cursor"))

    tracked = registry.where(F.col("account_id").isNotNull())
    return report("search", registry, "search_last_pull", "date", registry.limit(0), search_to) \
        .unionByName(report("traffic", registry, "traffic_last_pull", "date", loads.traffic_unusable(registry, specs), traffic_to)) \
        .unionByName(report("keyword", tracked, "rank_last_pull", "time", unusable, ranks_to, groups_to))


def nightly_client_loads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Run every load into a new folder of the shared root; per client and loader, what it delivered and its new cursor."""
    return run_nightly_loads(spark, root, run_folder(spark, "nightly"), as_of)


def suspicious_load_days(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Days with far fewer or far more search or traffic rows than the client usually has on that weekday."""
    def counts(loader: str, table: str, ts: str) -> DataFrame:
        return read_table(spark, root, table).groupBy(F.lit(loader).alias("loader"), "client_id", utc_day(ts).alias("day")) \
            .agg(F.count(F.lit(1)).alias("row_count"))

    both = counts("search", SEARCH_IMPRESSIONS, "event_ts").unionByName(counts("traffic", WEB_HITS, "hit_ts"))
    return unusual_days(both, ["loader", "client_id"], as_of)


# ---------------------------------------------------------------- late data

def stale_days(published: DataFrame, impressions: DataFrame) -> DataFrame:
    """Published client days with an impression logged on or after the day of their latest load.

    What was logged before the earliest of these loads cannot make a day stale and is not read.
    """
    earliest = published.agg(F.min("load_date")).first()[0]
    if earliest is not None:
        impressions = impressions.where(F.col("logged_at") >= F.lit(dt.datetime.combine(earliest, dt.time(0), tzinfo=dt.timezone.utc)))
    loaded = published.groupBy("client_id", F.col("report_date").alias("day")).agg(F.max("load_date").alias("loaded"))
    logged = impressions.groupBy("client_id", utc_day("event_ts").alias("day")).agg(F.max("logged_at").alias("logged_at"))
    return logged.join(loaded, ["client_id", "day"]).where(utc_day("logged_at") >= F.col("loaded")).select("client_id", "day")


def restated_rows(published: DataFrame, impressions: DataFrame, as_of=AS_OF) -> DataFrame:
    """Published rows of all stale client days, computed anew from all their impressions."""
    stale = materialize(stale_days(published, impressions))
    span = stale.agg(F.min("day"), F.max("day")).first()
    if span[0] is not None:  # only files with these days are read again
        start, end = (dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc) for day in (span[0], span[1] + dt.timedelta(days=1)))
        impressions = impressions.where((F.col("event_ts") >= F.lit(start)) & (F.col("event_ts") < F.lit(end)))
    rows = search.with_day(impressions).join(stale, ["client_id", "day"], "left_semi")
    report = search.search_report(rows.drop("day"), ["page"])
    return report.select(
        "client_id", F.lit(publishing.AUTO).alias("input_type"), F.lit(as_of).alias("load_date"), F.col("day").alias("report_date"),
        F.col("page").alias("page_path"), "clicks", "impressions", "ctr", "position")


def restate_late_search_days(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The rows that replace published days which received impressions after they were loaded."""
    return restated_rows(read_table(spark, root, PUBLISHED_SEARCH_PAGES), read_table(spark, root, SEARCH_IMPRESSIONS), as_of)


def run_restatement(spark: SparkSession, impressions: DataFrame, target: str, staging: str, as_of=AS_OF) -> None:
    """Replace all rows of the stale client days in the published table at ``target``, partitioned by report_date.

    Other clients and days stay as they are. Use the same ``staging`` in every run: a stopped one is finished first.
    """
    finish_merge(spark, target, ["report_date"], staging)
    if not has_data(spark, target):
        return
    published = spark.read.parquet(target)
    restated_rows(published, impressions, as_of).write.mode("overwrite").parquet(f"{staging}/restated")
    fresh = spark.read.parquet(f"{staging}/restated")
    days = fresh.select("client_id", "report_date").distinct()
    kept = published.join(days.select("report_date").distinct(), "report_date", "left_semi") \
        .join(days, ["client_id", "report_date"], "left_anti")
    swap_in(kept.select(*fresh.columns).unionByName(fresh), target, ["report_date"], staging)


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAFFIC_LOAD_LOG_SQL = f"""
SELECT clientID AS client_id, date, count(*) AS row_count, spec_name AS table_name, 'Complete' AS status
FROM ({loads.SYNC_TRAFFIC_REPORTS_SQL}) GROUP BY ALL
UNION ALL
SELECT client_id, DATE '2024-04-01', 0, traffic_table, 'Error' FROM client_registry
WHERE NOT coalesce(regexp_matches(trim(view_ref), '^UA-[0-9]+-[0-9]+=[0-9]+$'), false)
   OR traffic_table IS NULL OR traffic_table NOT IN (SELECT spec_name FROM report_specs)
"""

_KEYWORD_TIMES = f"(SELECT clientID, time FROM ({loads.SYNC_KEYWORD_RANKS_SQL}) UNION ALL SELECT clientID, time FROM ({loads.SYNC_KEYWORD_GROUPS_SQL}))"

KEYWORD_LOAD_LOG_SQL = f"""
SELECT client_id, time AS date, count(*) AS row_count, keyword_spec AS table_name, 'Complete' AS status
FROM {_KEYWORD_TIMES} t JOIN client_registry r ON r.client_id = t.clientID GROUP BY ALL
UNION ALL
SELECT client_id, DATE '2024-04-01', 0, keyword_spec, 'Error' FROM client_registry r WHERE account_id IS NOT NULL AND
  (CASE WHEN rank_frequency = 'weekly' THEN 'weekly' ELSE 'monthly' END) IS DISTINCT FROM
  (SELECT max_by(time_grain, version) FROM report_specs s WHERE s.spec_name = r.keyword_spec)
"""

ADVANCE_RANK_CURSORS_SQL = f"""
SELECT client_id, account_id, rank_last_pull AS previous_cursor, max(time) AS latest_loaded, greatest(rank_last_pull, max(time)) AS new_cursor
FROM client_registry r LEFT JOIN {_KEYWORD_TIMES} t ON r.client_id = t.clientID WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
"""

RESTATE_LATE_SEARCH_DAYS_SQL = """
WITH imp AS (SELECT DISTINCT impression_id, client_id, CAST(timezone('UTC', event_ts) AS DATE) AS day, page, clicked, position,
                    CAST(timezone('UTC', logged_at) AS DATE) AS logged FROM search_impressions)
SELECT client_id, 'auto' AS input_type, DATE '2024-04-01' AS load_date, day AS report_date, page AS page_path,
       count(*) FILTER (WHERE clicked) AS clicks, count(*) AS impressions, count(*) FILTER (WHERE clicked) / count(*) AS ctr, avg(position) AS position
FROM imp WHERE (client_id, day) IN (
  SELECT (i.client_id, i.day) FROM imp i
  JOIN (SELECT client_id, report_date, max(load_date) AS loaded FROM published_search_pages GROUP BY 1, 2) p
    ON p.client_id = i.client_id AND p.report_date = i.day WHERE i.logged >= p.loaded)
GROUP BY client_id, day, page
"""

SUSPICIOUS_LOAD_DAYS_SQL = """
WITH c AS (SELECT 'search' AS loader, client_id, CAST(timezone('UTC', event_ts) AS DATE) AS day, count(*) AS n FROM search_impressions GROUP BY ALL
           UNION ALL SELECT 'traffic', client_id, CAST(timezone('UTC', hit_ts) AS DATE), count(*) FROM web_hits GROUP BY ALL),
d AS (SELECT loader, client_id, CAST(unnest(generate_series(min(day), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY loader, client_id),
f AS (SELECT loader, client_id, day, coalesce(n, 0) AS row_count FROM d LEFT JOIN c USING (loader, client_id, day)),
e AS (SELECT *, median(row_count) OVER (PARTITION BY loader, client_id, dayofweek(day)) AS expected FROM f),
s AS (SELECT *, median(abs(row_count - expected)) OVER (PARTITION BY loader, client_id, dayofweek(day)) AS spread FROM e)
SELECT loader, client_id, day, row_count, expected, spread, CASE WHEN row_count < expected THEN 'low' ELSE 'high' END AS problem
FROM s WHERE abs(row_count - expected) > 5 * greatest(spread, 1, sqrt(expected))
"""
