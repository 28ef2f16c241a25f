"""Write-side jobs over landed responses and repaired tables.

Each job writes with keyed merges or whole-partition replacement, so running it again
gives the same tables. Quarantined rows go to their own folder, apart from loaded data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.dates import utc_day
from searchlake.functions.json import is_good_page
from searchlake.operators import publishing
from searchlake.operators.locations import validate_roster
from searchlake.operators.registry import validate_registry
from searchlake.operators.search import dedupe_impressions
from searchlake.plans.common import AS_OF, SEARCH_TABLE
from searchlake.plans.loads import LoadTargets, as_published, write_cursors
from searchlake.plans.responses import page_status, search_facts
from searchlake.plans.search import PUBLISHED_KEY, dedupe_published
from searchlake.sources import responses as rs
from searchlake.session import materialize, run_folder
from searchlake.streaming.sinks import finish_merge, replace_partitions, swap_in
from searchlake.tables import API_RESPONSES, CLIENT_REGISTRY, read_table

#: The registry column that holds each loader's cursor.
CURSORS = {"search": "search_last_pull", "traffic": "traffic_last_pull", "keyword": "rank_last_pull"}
KEYWORD_DATASETS = ("keyword", "keywordgroup")


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Bad rows, with their reason, to a quarantine folder partitioned by kind."""
    bad.write.mode("overwrite").partitionBy("kind").parquet(path)


def search_day_status(responses: DataFrame) -> DataFrame:
    """Per client and request day: rows delivered and whether any page of the day failed."""
    pages = page_status(responses, "search")
    return pages.groupBy("client_id", "request_date").agg(
        F.sum("row_count").alias("row_count"), F.bool_or(~F.col("good")).alias("failed"))


def loadable_through(day_status: DataFrame) -> DataFrame:
    """Per client, the latest day that may become the cursor: the last day before the first failed day."""
    first_failed = day_status.groupBy("client_id").agg(
        F.min(F.when(F.col("failed"), F.col("request_date"))).alias("first_failed"))
    ok_days = day_status.where(~F.col("failed")).join(first_failed, "client_id").where(
        F.col("first_failed").isNull() | (F.col("request_date") < F.col("first_failed")))
    return ok_days.groupBy("client_id").agg(F.max("request_date").alias("latest_loaded"))


def load_search_pages(spark: SparkSession, responses: DataFrame, targets: LoadTargets, quarantine: str, as_of=AS_OF) -> DataFrame:
    """Quarantine bad search pages, merge the facts of the others and log each client-day; returns the days' status."""
    search_pages = responses.where(F.col("kind") == "search")
    write_quarantine(rs.quarantine_bad_responses(search_pages), quarantine)
    rows = search_facts(responses, as_of)
    rows.write.mode("overwrite").parquet(f"{targets.staging}/rows")
    rows = spark.read.parquet(f"{targets.staging}/rows")
    publishing.publish(spark, as_published(rows), targets.published, list(PUBLISHED_KEY),
                       ["load_date", "impressions", "clicks"], "report_date", f"{targets.staging}/merged")
    status = search_day_status(responses)
    publishing.append_log(publishing.load_log(status, SEARCH_TABLE, date_col="request_date"), targets.log)
    return status


def run_search_response_load(spark: SparkSession, responses: DataFrame, registry: DataFrame, targets: LoadTargets,
                             quarantine: str, snapshot: str, as_of=AS_OF) -> DataFrame:
    """Load landed search pages: quarantine bad pages, merge facts, log each client-day, advance cursors.

    Cursors move only up to the day before a client's first failed day, never backwards.
    Returns the new registry snapshot.
    """
    status = load_search_pages(spark, responses, targets, quarantine, as_of)
    return write_cursors(spark, registry, loadable_through(status), "search_last_pull", snapshot)


def run_keyword_response_load(spark: SparkSession, responses: DataFrame, dataset: str, target: str,
                              quarantine: str, staging: str, as_of=AS_OF) -> None:
    """Quarantine bad keyword pages of one dataset, stamp the facts and merge them into ``target``.

    ``responses`` is the whole landing table (or every landing of the periods it touches):
    facts are partitioned by ``time`` and each touched period is rewritten whole from the
    latest landing of every request page, so a re-delivered page replaces its rows instead of
    doubling them, while repeated elements inside one page are kept.
    """
    pages = responses.where((F.col("kind") == "keyword") & (rs.param("dataset") == dataset))
    write_quarantine(rs.quarantine_bad_responses(pages), quarantine)
    good = rs.good_pages(responses, "keyword", dataset=dataset)
    flat = rs.flatten_keyword_rows(good) if dataset == "keyword" else rs.flatten_keyword_group_rows(good)
    stamped = publishing.stamp_audit(flat, as_of, client_col="clientID", with_account=True)
    stamped.write.mode("overwrite").parquet(f"{staging}/rows")
    replace_partitions(spark.read.parquet(f"{staging}/rows"), target, "time",
                       touched=pages.select(F.col("request_date").alias("time")))


def run_dedupe_impressions(impressions: DataFrame, target: str) -> None:
    """Write impressions without re-delivered copies, partitioned by UTC event day."""
    deduped = dedupe_impressions(impressions).withColumn("event_day", utc_day("event_ts"))
    deduped.hint("rebalance", "event_day").write.mode("overwrite").partitionBy("event_day").parquet(target)


def run_dedupe_published(spark: SparkSession, published_path: str, staging: str) -> None:
    """Rewrite the published search table with one row per (client, day, page).

    The repaired rows go to staging first, because a table cannot be overwritten while it is read.
    """
    finish_merge(spark, published_path, ["report_date"], staging)
    swap_in(dedupe_published(spark.read.parquet(published_path)), published_path, ["report_date"], staging)


def quarantine_clients(registry: DataFrame, specs: DataFrame, path: str) -> DataFrame:
    """Write clients with configuration problems to ``path`` and return the others."""
    problems = validate_registry(registry, specs)
    problems.write.mode("overwrite").parquet(path)
    return registry.join(problems.select("client_id"), "client_id", "left_anti")


def quarantine_roster(roster: DataFrame, path: str) -> DataFrame:
    """Write locations that enrichment must skip (no name, or an empty clean name); return the rest."""
    problems = validate_roster(roster)
    skipped = problems.where(F.array_contains("problems", "no_name") | F.array_contains("problems", "empty_clean_name"))
    skipped.write.mode("overwrite").parquet(path)
    return roster.join(skipped.select("location_id"), "location_id", "left_anti")


def run_traffic_response_load(spark: SparkSession, responses: DataFrame, target: str, log: str, quarantine: str,
                              staging: str, as_of=AS_OF) -> None:
    """Load landed traffic pages: quarantine bad pages, log each client-day, write facts per spec.

    A client-day is Complete with its row count when all its pages are good, else Error with
    0 rows. Facts are partitioned by spec (the client's table) and date; as with keyword
    pages, ``responses`` is the whole landing table and touched partitions are rewritten whole.
    """
    pages = responses.where(F.col("kind") == "traffic")
    write_quarantine(rs.quarantine_bad_responses(pages), quarantine)
    latest = rs.latest_landing(pages).withColumn("good", is_good_page("http_status", "body"))
    rows = rs.flatten_traffic_rows(latest.where("good"))
    counts = rows.groupBy(F.col("clientID").alias("client_id"), F.col("date").alias("request_date")).agg(
        F.count(F.lit(1)).alias("row_count"))
    status = (
        latest.groupBy("client_id", "request_date").agg(F.bool_or(~F.col("good")).alias("failed"),
                                                        F.max(rs.param("spec")).alias("table_name"))
        .join(counts, ["client_id", "request_date"], "left")
        .withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    )
    per_day = publishing.load_log(status, "", date_col="request_date").drop("table_name").join(
        status.select("client_id", F.col("request_date").alias("date"), "table_name"), ["client_id", "date"])
    publishing.append_log(per_day.select("client_id", "date", "row_count", "table_name", "status"), log)
    stamped = publishing.stamp_audit(rows, as_of, client_col="clientID")
    stamped.write.mode("overwrite").parquet(f"{staging}/rows")
    replace_partitions(spark.read.parquet(f"{staging}/rows"), target, "spec_name", "date",
                       touched=pages.select(rs.param("spec").alias("spec_name"), F.col("request_date").alias("date")))


# ---------------------------------------------------------------- all landed responses in one run

def landed_days(responses: DataFrame) -> DataFrame:
    """Per client, loader, keyword dataset and request day: request pages and how many of them failed.

    Of several landings of a page only the latest counts.
    """
    pages = rs.latest_landing(responses.where(F.col("kind").isin(*CURSORS) & F.col("client_id").isNotNull()))
    failed = ~F.coalesce(is_good_page("http_status", "body"), F.lit(False))
    dataset = F.when(F.col("kind") == "keyword", rs.param("dataset"))
    return pages.groupBy("client_id", F.col("kind").alias("loader"), dataset.alias("dataset"), "request_date").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(failed).alias("failed_pages"))


def landed_progress(days: DataFrame) -> DataFrame:
    """Per client and loader: pages, failed pages, the first failed day and the latest good page's day before it."""
    totals = days.groupBy("client_id", "loader").agg(
        F.sum("pages").alias("pages"), F.sum("failed_pages").alias("failed_pages"),
        F.min(F.when(F.col("failed_pages") > 0, F.col("request_date"))).alias("first_failed"))
    good = days.where("pages > failed_pages").select("client_id", "loader", "request_date") \
        .join(totals.select("client_id", "loader", "first_failed"), ["client_id", "loader"]) \
        .where("first_failed IS NULL OR request_date < first_failed")
    return totals.join(good.groupBy("client_id", "loader").agg(F.max("request_date").alias("loaded_through")), ["client_id", "loader"], "left")


def keyword_page_log(days: DataFrame, rows: DataFrame, dataset: str) -> DataFrame:
    """Log rows of one keyword dataset: rows loaded per client and period, or an error if one of its pages failed."""
    loaded = rows.groupBy(F.col("clientID").alias("client_id"), F.col("time").alias("request_date")).agg(F.count(F.lit(1)).alias("row_count"))
    status = days.where(F.col("dataset") == dataset).withColumn("failed", F.col("failed_pages") > 0) \
        .join(loaded, ["client_id", "request_date"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    return publishing.load_log(status, dataset, date_col="request_date")


def run_response_loads(spark: SparkSession, responses: DataFrame, registry: DataFrame, folder: str, as_of=AS_OF) -> DataFrame:
    """Load all landed search, traffic and keyword pages into tables under ``folder`` and report on each client and loader.

    Facts go to ``search``, ``traffic``, ``keyword`` and ``keywordgroup``, failed pages with their reason to ``quarantine``, log rows to
    ``log``. The registry with its new cursors is written to ``registry`` last, so a run that was stopped is repeated with the same
    ``folder`` and ends with the same tables. A cursor stops before its client's first failed day and never moves backwards.
    """
    def rows(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/staging-{name}/rows")

    log = f"{folder}/log"
    days = materialize(landed_days(responses))
    load_search_pages(spark, responses, LoadTargets(f"{folder}/search", log, f"{folder}/registry", f"{folder}/staging-search"),
                      f"{folder}/quarantine/search", as_of)
    run_traffic_response_load(spark, responses, f"{folder}/traffic", log, f"{folder}/quarantine/traffic", f"{folder}/staging-traffic", as_of)
    for dataset in KEYWORD_DATASETS:
        run_keyword_response_load(spark, responses, dataset, f"{folder}/{dataset}", f"{folder}/quarantine/{dataset}", f"{folder}/staging-{dataset}", as_of)
        publishing.append_log(keyword_page_log(days, rows(dataset), dataset), log)

    loaders = {"search": "search", "traffic": "traffic", **dict.fromkeys(KEYWORD_DATASETS, "keyword")}
    delivered = reduce(DataFrame.unionByName, [rows(name).select(F.col("clientID").alias("client_id"), F.lit(loader).alias("loader"))
                                               for name, loader in loaders.items()])
    counts = delivered.groupBy("client_id", "loader").agg(F.count(F.lit(1)).alias("row_count"))
    cursors = registry.groupBy("client_id").agg(*[F.max(column).alias(loader) for loader, column in CURSORS.items()]) \
        .unpivot("client_id", list(CURSORS), "loader", "previous_cursor")
    report = materialize(
        landed_progress(days).join(counts, ["client_id", "loader"], "left").join(cursors, ["client_id", "loader"], "left")
        .select("client_id", "loader", "pages", "failed_pages", F.coalesce("row_count", F.lit(0)).alias("row_count"), "first_failed",
                "previous_cursor", F.greatest("previous_cursor", "loaded_through").alias("new_cursor")))
    snapshot = registry
    for loader, column in CURSORS.items():
        moved = report.where(F.col("loader") == loader).select("client_id", "new_cursor")
        snapshot = snapshot.join(moved, "client_id", "left").withColumn(column, F.greatest(column, "new_cursor")).drop("new_cursor")
    snapshot.select(*registry.columns).write.mode("overwrite").parquet(f"{folder}/registry")
    return report


def nightly_response_loads(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Load all landed pages into a new folder of the shared root; per client and loader, what arrived, what failed and the new cursor."""
    return run_response_loads(spark, read_table(spark, root, API_RESPONSES), read_table(spark, root, CLIENT_REGISTRY),
                              run_folder(spark, "responses"), as_of)
