"""Streaming jobs.

* ``daily_search_totals``: per-client daily search totals from the impression stream. An
  impression counts only when logged before its UTC day's start plus the allowed lateness.
  Each day is added up once, when it closes; until then its narrow rows are the stream's state.
* ``daily_sessions``: per-client daily sessions, pageviews, purchases and revenue from the
  hit stream, whose narrow rows are kept per micro-batch and summed on read.
* ``latest_keyword_ranks``: an upserted table of each series' latest observed day and that
  day's best ranks; an older day never overwrites a newer one.
* ``landed_search_responses``: keeps the latest landing of every search request page and
  republishes the facts of the request dates each micro-batch touches, so a re-delivered
  page replaces its earlier landing instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.dates import MICROS_PER_DAY, day_start_micros, utc_day
from searchlake.operators import keywords as kw
from searchlake.operators.publishing import keep_latest
from searchlake.operators.traffic import daily_sessions
from searchlake.plans.common import AS_OF, SEARCH_TABLE
from searchlake.plans.responses import search_facts
from searchlake.session import has_data, run_folder
from searchlake.sources import responses as rs
from searchlake.streaming.sinks import in_partitions, merge_into, replace_partitions, run_available_now
from searchlake.tables import API_RESPONSES, RANK_OBSERVATIONS, SEARCH_IMPRESSIONS, WEB_HITS, stream_table
from searchlake.functions.json import bad_page_reason, is_good_page
from searchlake.operators.publishing import load_log

LATENESS_DAYS = 3
SERIES_BUCKETS = 64
IMPRESSION_COLUMNS = ("impression_id", "client_id", "clicked", "position")
SESSION_COLUMNS = ("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "revenue")


# ---------------------------------------------------------------- search totals

def run_landed_impressions(stream: DataFrame, target: str, checkpoint: str, lateness_days: int = LATENESS_DAYS) -> None:
    """Keep what daily totals need of the impressions logged in time, one folder per micro-batch.

    A replayed batch overwrites its own folder. Only an impression's own times decide whether it counts. One more row
    per micro-batch, without a day, holds the latest time at which any of its impressions was logged.
    """
    day = utc_day("event_ts")
    on_time = F.unix_micros("logged_at") < day_start_micros(day) + F.lit(lateness_days * MICROS_PER_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("on_time").drop("on_time")
        clock = batch.agg(F.max("logged_at").alias("logged_at"))
        rows.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_available_now(stream.select(*IMPRESSION_COLUMNS, day.alias("day"), "logged_at", on_time.alias("on_time")), checkpoint, handle)


def daily_search_totals(landed: DataFrame) -> DataFrame:
    """Totals per client and UTC day of landed impressions; copies count once."""
    return (
        landed.where(F.col("day").isNotNull()).select(*IMPRESSION_COLUMNS, "day").distinct().groupBy("client_id", "day")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"), F.avg("position").alias("position"))
        .select("client_id", "day", "impressions", "clicks", (F.col("clicks") / F.col("impressions")).alias("ctr"), "position")
    )


def run_daily_search_totals(stream: DataFrame, base: str, lateness_days: int = LATENESS_DAYS, at_end: bool = False) -> DataFrame:
    """Read all available impressions, emit the totals of each day that has closed since, and return all emitted so far.

    A day closes when an impression is logged at its start plus the lateness or later. ``at_end`` says that the table
    ends here, which closes all days. Days close only after all available files were read, so their order does not matter.

    The state is the rows of open days. Each closing writes the totals of its days and the rows still open under
    ``base``, then a line that makes both count. A run that stopped before that line closes the same days again, so no day is
    lost or emitted twice, and rows of closed days are never read again.
    """
    spark = stream.sparkSession
    run_landed_impressions(stream, f"{base}/impressions", f"{base}/checkpoint", lateness_days)
    done = spark.read.parquet(f"{base}/closings").orderBy(F.desc("closing")).first() if has_data(spark, f"{base}/closings") else None
    closing, read_through, latest = (done["closing"] + 1, done["batch"], done["logged_at"]) if done else (0, -1, None)
    landed = spark.read.parquet(f"{base}/impressions").where(F.col("batch") > read_through)
    news = landed.agg(F.max("batch").alias("batch"), F.max(F.unix_micros("logged_at")).alias("logged_at")).first()
    if news["batch"] is None and not at_end:
        return emitted_totals(spark, base)
    latest = max((t for t in (latest, news["logged_at"]) if t is not None), default=0)
    rows = landed.drop("batch").where(F.col("day").isNotNull())
    if done:
        rows = rows.unionByName(spark.read.parquet(f"{base}/open/closing={done['closing']}"))
        closed_before = F.lit(done["logged_at"])
        rows = rows.where(day_start_micros("day") + F.lit(lateness_days * MICROS_PER_DAY) > closed_before)
    over = F.lit(True) if at_end else day_start_micros("day") + F.lit(lateness_days * MICROS_PER_DAY) <= F.lit(latest)
    daily_search_totals(rows.where(over)).write.mode("overwrite").parquet(f"{base}/totals/closing={closing}")
    rows.where(~over).write.mode("overwrite").parquet(f"{base}/open/closing={closing}")
    through = read_through if news["batch"] is None else news["batch"]
    spark.createDataFrame([(closing, through, latest)], "closing long, batch long, logged_at long").coalesce(1).write.mode("append").parquet(f"{base}/closings")
    return emitted_totals(spark, base)


def emitted_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals of the days whose closing was finished."""
    closings = spark.read.parquet(f"{base}/closings").select("closing")
    return spark.read.parquet(f"{base}/totals").join(closings, "closing", "left_semi").drop("closing")


def stream_daily_search_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the impression stream over the folder's impressions to their end and return the daily totals."""
    return run_daily_search_totals(stream_table(spark, root, SEARCH_IMPRESSIONS), run_folder(spark, "daily-search-totals"), at_end=True)


# ---------------------------------------------------------------- sessions

def run_landed_hits(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Keep the columns that session totals need, one folder per micro-batch.

    A replayed batch overwrites its own folder. No hit is ever too late, and copies that arrive
    in different batches are removed when the totals are computed.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SESSION_COLUMNS).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_available_now(stream, checkpoint, handle)


def stream_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Run the hit stream over the folder's hits and return daily totals."""
    base = run_folder(spark, "daily-sessions")
    run_landed_hits(stream_table(spark, root, WEB_HITS), f"{base}/hits", f"{base}/checkpoint")
    return daily_sessions(spark.read.parquet(f"{base}/hits"))


# ---------------------------------------------------------------- latest keyword ranks

def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*kw.SERIES), F.lit(buckets)).cast("int"))


def run_latest_ranks(stream: DataFrame, target: str, checkpoint: str, staging: str,
                     buckets: int = SERIES_BUCKETS) -> None:
    """Upsert each micro-batch's latest day per series into a table bucketed by series hash."""

    def combine(rows: DataFrame) -> DataFrame:
        as_obs = rows.withColumnRenamed("last_observed", "observed_on")
        return _with_bucket(kw.latest_ranks(as_obs), buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into(_with_bucket(kw.latest_ranks(batch), buckets), target, "bucket", combine, staging)

    run_available_now(stream, checkpoint, handle)


def stream_latest_keyword_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Run the latest-rank stream over the folder's observations and return the table."""
    base = run_folder(spark, "latest-keyword-ranks")
    run_latest_ranks(stream_table(spark, root, RANK_OBSERVATIONS), f"{base}/latest", f"{base}/checkpoint",
                     f"{base}/staging")
    return spark.read.parquet(f"{base}/latest").drop("bucket")


# ---------------------------------------------------------------- landed search responses

def run_landed_search_responses(stream: DataFrame, landings: str, published: str, quarantine: str, log: str,
                                checkpoint: str, staging: str, as_of: dt.date = AS_OF) -> None:
    """Keep the latest landing per search request page; republish the request dates a batch touches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's landings, republish touched dates, quarantine and log."""
        spark = batch.sparkSession
        pages = batch.where(F.col("kind") == "search").withColumn("_params", rs.params_key())
        if pages.isEmpty():
            return
        key = [*rs.REQUEST_PAGE_KEY, "_params"]
        merge_into(pages, landings, "request_date",
                   lambda rows: keep_latest(rows, key, ["landed_at", "response_id"]),
                   staging)
        touched = pages.select("request_date").distinct()
        current = (in_partitions(spark.read.parquet(landings), touched, ["request_date"]).drop("_params")
                   .withColumn("good", is_good_page("http_status", "body")).persist())
        try:
            replace_partitions(search_facts(current.where("good").drop("good"), as_of), published, "date",
                               touched=touched.withColumnRenamed("request_date", "date"))
            counted = rs.search_row_counts(current)
            per_day = counted.groupBy("client_id", "request_date").agg(
                F.sum(F.when(F.col("good"), F.col("row_count")).otherwise(0)).alias("row_count"),
                F.bool_or(~F.col("good")).alias("failed"))
            replace_partitions(load_log(per_day, SEARCH_TABLE, date_col="request_date"), log, "date")
        finally:
            current.unpersist()
        bad = batch.select("response_id", "kind", "client_id", "request_date", "http_status",
                           bad_page_reason("http_status", "body").alias("reason")).where(F.col("reason").isNotNull())
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    run_available_now(stream, checkpoint, handle)


def stream_landed_search_responses(spark: SparkSession, root: str) -> DataFrame:
    """Run the landed-responses stream over the folder's api_responses and return the published rows."""
    base = run_folder(spark, "landed-search-responses")
    run_landed_search_responses(stream_table(spark, root, API_RESPONSES), f"{base}/landings", f"{base}/published",
                                f"{base}/quarantine", f"{base}/log", f"{base}/checkpoint", f"{base}/staging")
    cols = ("clientID", "input_type", "timeStamp", "date", "pagepath", "clicks", "impressions", "ctr", "position")
    return spark.read.parquet(f"{base}/published").select(*cols)
