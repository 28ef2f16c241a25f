"""Traffic reports from raw web hits, driven by each client's report spec as data.

One plan serves every client and spec: session attributes come from a window over
(client_id, session_id), every hit carries a map of its dimension values, the spec's
filter and session segment are map lookups, and the spec's dimensions pick the grouping
values in spec order. Per-session partials are computed in the window's partitioning,
so only small per-session rows are shuffled to the final grouping.

Metric formulas: sessions and bounces count distinct sessions and sessions with exactly
one hit; pageviews, goalCompletionsAll and transactions count pageview, goal and purchase
hits; transactionRevenue sums purchase revenue (0 when none); timeOnPage sums, over
pageview hits, the whole seconds to the session's next hit (0 for its last hit).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.dates import MICROS_PER_SECOND, utc_day
from searchlake.operators.filters import after_earliest

METRICS = ("sessions", "bounces", "pageviews", "goalCompletionsAll", "transactions", "transactionRevenue",
           "timeOnPage")
NO_VALUE = "0"
HITS_PER_TASK = 250_000  # a task holds its hits several times: without copies, in order and by session


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Drop repeated copies (rows sharing a ``hit_id`` are identical) with a hash distinct."""
    return hits.distinct()


def sessionize(hits: DataFrame) -> DataFrame:
    """Add landing page, hit count and the gap in whole seconds to the next hit of the session.

    Every session function uses the same partitioning and order, so they share one sort.
    """
    ordered = Window.partitionBy("client_id", "session_id").orderBy("hit_ts", "hit_id")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    next_ts = F.lead("hit_ts").over(ordered)
    gap = F.coalesce(F.floor((F.unix_micros(next_ts) - F.unix_micros("hit_ts")) / F.lit(MICROS_PER_SECOND)),
                     F.lit(0))
    return (
        hits.withColumn("landing_page", F.first("page_path").over(whole))
        .withColumn("session_hits", F.count(F.lit(1)).over(whole))
        .withColumn("gap", gap.cast("long"))
    )


def dimension_values() -> F.Column:
    """Map from report dimension name to the hit's value."""
    return F.create_map(
        F.lit("date"), F.date_format(F.col("date"), "yyyy-MM-dd"),
        F.lit("deviceCategory"), F.col("device_category"),
        F.lit("source"), F.col("source"),
        F.lit("medium"), F.col("medium"),
        F.lit("landingPagePath"), F.col("landing_page"),
        F.lit("pagePath"), F.col("page_path"),
        F.lit("hitType"), F.col("hit_type"),
    )


def session_hits(hits: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Hits without copies, hash-partitioned by (client_id, session_id).

    The dedup, the session window and the per-session aggregation all reuse this one
    partitioning. With ``after`` (client_id, after_day), only sessions having a hit on a UTC
    day after the client's ``after_day`` are kept, whole, so sessions crossing midnight keep
    their earlier hits. The more hits there are, the more partitions they get, so that one task's share stays the same.
    """
    if after is not None:
        hits = recent_sessions(hits, after)
    partitions = max(hits.sparkSession.sparkContext.defaultParallelism, hits.count() // HITS_PER_TASK + 1)
    return dedupe_hits(
        hits.select("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "page_path", "device_category",
                    "source", "medium", "revenue").repartition(partitions, "client_id", "session_id"))


def recent_sessions(hits: DataFrame, after: DataFrame) -> DataFrame:
    """All hits of the sessions with a hit on a UTC day after their client's ``after_day``.

    A session id ends in the second its session started. The earliest start bounds the scan, so old hits are never read.
    """
    # Session keys come from the raw scan (copies do not change a set of keys), aggregated
    # partially, so only distinct keys are shuffled; the earliest cursor bounds the scan.
    source = after_earliest(hits.select("client_id", "session_id", "hit_ts"), "hit_ts", after, "after_day",
                            days_after=1, as_timestamp=True)
    recent = (
        source.join(after.select("client_id", "after_day"), "client_id")
        .where(utc_day("hit_ts") > F.col("after_day"))
        .select("client_id", "session_id").distinct()
    )
    start = F.substring_index("session_id", ".", -1).try_cast("long")
    first = recent.agg(F.when(F.count_if(start.isNull()) == 0, F.min(start))).first()[0]
    if first is not None:
        hits = hits.where(F.col("hit_ts") >= F.timestamp_seconds(F.lit(first)))
    return hits.join(recent, ["client_id", "session_id"], "left_semi")


def traffic_report(hits: DataFrame, client_specs: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Long-form report (client_id, spec_name, date, dims, metric, value) for each client's spec.

    ``client_specs`` has client_id, spec_name, dimensions, metrics, filter_dim, filter_value,
    segment_dim and segment_value ('0' meaning none), one row per client. ``after``
    optionally restricts the work to sessions active after a per-client day (see
    :func:`session_hits`); rows of earlier days are then incomplete and must be filtered out.
    """
    specs = client_specs.select("client_id", "spec_name", "dimensions", "metrics", "filter_dim", "filter_value",
                                "segment_dim", "segment_value")
    if after is None:  # else only sessions of clients in ``after`` are read
        hits = hits.join(specs.select("client_id"), "client_id", "left_semi")
    rows = session_hits(hits, after).join(specs, "client_id")
    rows = sessionize(rows).withColumn("date", utc_day("hit_ts")).withColumn("dv", dimension_values())
    def lookup(name_col):
        return F.try_element_at(F.col("dv"), F.col(name_col))

    in_segment = F.coalesce(lookup("segment_dim") == F.col("segment_value"), F.lit(False))
    seg_window = Window.partitionBy("client_id", "session_id").orderBy("hit_ts", "hit_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("session_in_segment", F.max(in_segment.cast("int")).over(seg_window) == 1)
    keep = (
        ((F.col("filter_dim") == NO_VALUE) | F.coalesce(lookup("filter_dim") == F.col("filter_value"), F.lit(False)))
        & ((F.col("segment_dim") == NO_VALUE) | F.col("session_in_segment"))
    )
    dims = F.transform(F.filter("dimensions", lambda d: d != "date"), lambda d: F.try_element_at(F.col("dv"), d))
    hit_rows = rows.where(keep).withColumn("dims", dims)
    # The metric list is constant per client; keeping it in the key avoids a non-hashable buffer.
    group = ["client_id", "spec_name", "date", "dims", "metrics"]
    per_session = hit_rows.groupBy(*group, "session_id").agg(
        F.max(F.col("session_hits") == 1).alias("bounce"),
        F.count_if(F.col("hit_type") == "pageview").alias("pageviews"),
        F.count_if(F.col("hit_type") == "goal").alias("goals"),
        F.count_if(F.col("hit_type") == "purchase").alias("transactions"),
        F.sum(F.when(F.col("hit_type") == "purchase", F.col("revenue"))).alias("revenue"),
        F.sum(F.when(F.col("hit_type") == "pageview", F.col("gap"))).alias("time_on_page"),
    )
    per_group = per_session.groupBy(*group).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("bounce").alias("bounces"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("goals").alias("goalCompletionsAll"),
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("transactionRevenue"),
        F.coalesce(F.sum("time_on_page"), F.lit(0)).alias("timeOnPage"),
    )
    values = F.create_map(*[x for m in METRICS for x in (F.lit(m), F.col(m).cast("double"))])
    out = ["client_id", "spec_name", "date", "dims"]
    return (
        per_group.select(*out, F.explode("metrics").alias("metric"), values.alias("_values"))
        .select(*out, "metric", F.try_element_at(F.col("_values"), F.col("metric")).alias("value"))
    )


def daily_sessions(hits: DataFrame) -> DataFrame:
    """Per client and UTC day: distinct sessions, pageviews, purchases and revenue (0 when none)."""
    per_session = (
        dedupe_hits(hits.select("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "revenue"))
        .withColumn("day", utc_day("hit_ts"))
        .groupBy("client_id", "day", "session_id")
        .agg(F.count_if(F.col("hit_type") == "pageview").alias("pageviews"),
             F.count_if(F.col("hit_type") == "purchase").alias("purchases"),
             F.sum("revenue").alias("revenue"))
    )
    return per_session.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("pageviews").alias("pageviews"),
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"))
