"""Search-performance reports over raw impressions.

Every report first removes re-delivered copies (rows sharing an ``impression_id`` are
identical). The dedup shuffles on a hash of the whole projected row, which includes the
unique ``impression_id``, so a hot client spreads over all tasks; the report aggregation that
follows is partial (map-side) before its own, much smaller, shuffle.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, day_start_micros, utc_day, week_start
from searchlake.functions.text import local_flag, question_flag
from searchlake.operators.filters import filter_dimensions
from searchlake.session import materialize

# Functions of this module travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def dedupe_impressions(impressions: DataFrame) -> DataFrame:
    """Drop re-delivered copies. Copies share every column, so a distinct over the projected
    columns (which include ``impression_id``) equals a dedup by id, and it stays a hash
    aggregation instead of a sort-based ``first()`` per column."""
    return impressions.distinct()


def with_day(impressions: DataFrame) -> DataFrame:
    return impressions.withColumn("day", utc_day("event_ts"))


def search_measures():
    """clicks, impressions and the sum of positions, to be finished by :func:`finish_measures`."""
    return [
        F.count_if("clicked").alias("clicks"),
        F.count(F.lit(1)).alias("impressions"),
        F.avg("position").alias("position"),
    ]


def with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", F.col("clicks") / F.col("impressions"))


def search_report(impressions: DataFrame, dimensions=("page",), device: str | None = None) -> DataFrame:
    """Clicks, impressions, ctr and mean position per client, UTC day and dimension values.

    ``device`` restricts to one device, as a device-filtered vendor request does; ``'0'`` or
    ``None`` means no filter. The filter is applied before the dedup so it reaches the scan.
    """
    impressions = filter_dimensions(impressions, [("device", device)])
    dims = list(dimensions)
    report = (
        with_day(dedupe_impressions(impressions.select("impression_id", "client_id", "event_ts", "clicked",
                                                       "position", *dims)))
        .groupBy("client_id", "day", *dims)
        .agg(*search_measures())
    )
    return with_ctr(report).select("client_id", "day", *dims, "clicks", "impressions", "ctr", "position")


def intent_report(impressions: DataFrame) -> DataFrame:
    """Daily performance per client by the local and question intent of the query (null queries left out)."""
    rows = with_day(dedupe_impressions(
        impressions.where(F.col("query").isNotNull())
        .select("impression_id", "client_id", "event_ts", "query", "clicked", "position")))
    report = (
        rows.select("client_id", "day", local_flag("query").alias("local"), question_flag("query").alias("question"),
                    "clicked", "position")
        .groupBy("client_id", "day", "local", "question")
        .agg(*search_measures())
    )
    return with_ctr(report).select("client_id", "day", "local", "question", "impressions", "clicks", "ctr",
                                   "position")


def top_queries_per_page(impressions: DataFrame, k: int = 5) -> DataFrame:
    """The k queries with most clicks per client page over all days (ties: impressions, then query).

    The rank filter lets Spark insert a per-partition group limit before the window shuffle.
    """
    counts = (
        dedupe_impressions(impressions.where(F.col("query").isNotNull())
                           .select("impression_id", "client_id", "page", "query", "clicked"))
        .groupBy("client_id", "page", "query")
        .agg(F.count_if("clicked").alias("clicks"), F.count(F.lit(1)).alias("impressions"))
    )
    w = Window.partitionBy("client_id", "page").orderBy(F.desc("clicks"), F.desc("impressions"), F.asc("query"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("client_id", "page", F.col("rank").cast("int"), "query", "clicks", "impressions")
    )


def weekly_trend(impressions: DataFrame) -> DataFrame:
    """Weekly clicks and impressions per client with the change against the week before."""
    weekly = (
        with_day(dedupe_impressions(impressions.select("impression_id", "client_id", "event_ts", "clicked")))
        .withColumn("week_start", week_start("day"))
        .groupBy("client_id", "week_start")
        .agg(F.count_if("clicked").alias("clicks"), F.count(F.lit(1)).alias("impressions"))
    )
    w = Window.partitionBy("client_id").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_clicks = (
        F.when(prev_week.isNull(), F.lit(None).cast("long"))
        .when(F.date_add(prev_week, 7) == F.col("week_start"), F.lag("clicks").over(w))
        .otherwise(F.lit(0).cast("long"))
    )
    return (
        weekly.withColumn("prev_clicks", prev_clicks)
        .select("client_id", "week_start", "clicks", "impressions",
                (F.col("clicks") / F.col("impressions")).alias("ctr"), "prev_clicks",
                (F.col("clicks") - F.col("prev_clicks")).alias("click_change"))
    )


def late_arrivals(impressions: DataFrame, allowed_days: int = 3) -> DataFrame:
    """Per client and day: impressions logged at or after the day's start plus ``allowed_days``."""
    rows = with_day(dedupe_impressions(impressions.select("impression_id", "client_id", "event_ts", "logged_at")))
    late = F.unix_micros("logged_at") >= day_start_micros("day") + F.lit(allowed_days * MICROS_PER_DAY)
    delay_hours = (F.unix_micros("logged_at") - F.unix_micros("event_ts")) / F.lit(float(MICROS_PER_HOUR))
    return (
        rows.groupBy("client_id", "day")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(late).alias("late"),
             F.max(delay_hours).alias("max_delay_hours"))
        .select("client_id", "day", "impressions", "late",
                (F.col("late") / F.col("impressions")).alias("late_share"), "max_delay_hours")
    )


def query_days(impressions: DataFrame) -> DataFrame:
    """Impressions and clicks per client, day and query."""
    return (
        with_day(dedupe_impressions(impressions.select("impression_id", "client_id", "event_ts", "query", "clicked")))
        .groupBy("client_id", "day", "query")
        .agg(F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    )


def branded_share(per_query: DataFrame, query_classes: DataFrame) -> DataFrame:
    """Daily clicks and impressions (see :func:`query_days`) split into Branded, Not Branded and Anonymized (null query)."""
    classes = query_classes.select("client_id", "query", "branding")
    labelled = per_query.join(classes, ["client_id", "query"], "left").withColumn(
        "branding", F.when(F.col("query").isNull(), F.lit("Anonymized")).otherwise(F.col("branding")))
    daily = labelled.groupBy("client_id", "day", "branding").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    day_total = F.sum("impressions").over(Window.partitionBy("client_id", "day"))
    return daily.select(
        "client_id", "day", "branding", "impressions", "clicks",
        (F.col("clicks") / F.col("impressions")).alias("ctr"),
        (F.col("impressions") / day_total).alias("share"),
    )


LOCAL_INDEX_BITS = 33  # monotonically_increasing_id keeps the row's index within its partition in the low 33 bits


def paginate(report: DataFrame, group_cols, order_cols, page_size: int, partitions: int | None = None) -> DataFrame:
    """Number each group's rows from 0 in a total order and cut them into fixed-size pages.

    No task ever holds a whole group: rows are range-partitioned and sorted by (group, order),
    so a hot group spans several tasks. Each row's index within its task, the row count of
    every (task, group) span and each span's offset inside its group (a window over spans,
    at most one per task per group) give the row number. The ranged layout is checkpointed
    once so every step sees the same partitioning.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = [F.col(c) if isinstance(c, str) else c for c in group_cols] + list(order_cols)
    mask = (1 << LOCAL_INDEX_BITS) - 1
    # Without an explicit count, adaptive execution sizes (and may merge adjacent) ranges.
    ranged_rows = report.repartitionByRange(partitions, *keys) if partitions else report.repartitionByRange(*keys)
    ranged = materialize(
        ranged_rows.sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(mask)))
    )
    spans = ranged.groupBy("_part", *group_cols).agg(
        F.min("_local").alias("_first_local"), F.count(F.lit(1)).alias("_span_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_span_offset", F.coalesce(F.sum("_span_rows").over(before), F.lit(0)))
    return (
        ranged.join(spans, ["_part", *group_cols])
        .withColumn("row_number", (F.col("_span_offset") + F.col("_local") - F.col("_first_local")).cast("long"))
        .withColumn("page_index", F.floor(F.col("row_number") / F.lit(page_size)).cast("int"))
        .withColumn("start_row", F.col("page_index").cast("long") * F.lit(page_size))
        .drop("_part", "_local", "_first_local", "_span_rows", "_span_offset")
    )


def approx_distinct_queries(impressions: DataFrame) -> DataFrame:
    """Distinct non-null queries per client and day (repeats do not matter), counted exactly.

    Spark's HyperLogLog++ keeps dense registers only, so for small groups one register
    collision already costs more than 5%; counting distinct (client, day, query) triples
    and then counting per group is exact, shuffles on all three keys (so a hot client is
    spread out) and aggregates partially before each shuffle.
    """
    triples = (
        with_day(impressions.select("client_id", "event_ts", "query"))
        .select("client_id", "day", "query").distinct()
    )
    return triples.groupBy("client_id", "day").agg(
        F.count("query").cast("double").alias("distinct_queries"))


def approx_position_quantiles(impressions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of position per client page (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("position", [0.5, 0.9], accuracy)
    return (
        dedupe_impressions(impressions.select("impression_id", "client_id", "page", "position"))
        .groupBy("client_id", "page")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("client_id", "page", "n", F.get("q", 0).cast("int").alias("p50"),
                F.get("q", 1).cast("int").alias("p90"))
    )


def heavy_queries(impressions: DataFrame, share: float = 0.01) -> DataFrame:
    """Queries holding at least ``share`` of their client's impressions with a non-null query.

    Counts are exact per (client, query); the client totals come from a separate partial
    aggregation joined back, so no task ever holds all queries of one client.
    """
    rows = dedupe_impressions(impressions.where(F.col("query").isNotNull())
                              .select("impression_id", "client_id", "query"))
    counts = rows.groupBy("client_id", "query").agg(F.count(F.lit(1)).alias("impressions"))
    totals = counts.groupBy("client_id").agg(F.sum("impressions").alias("n"))
    return (
        counts.join(totals, "client_id")
        .where(F.col("impressions") >= F.lit(share) * F.col("n"))
        .select("client_id", "query", F.col("impressions").cast("double").alias("est_impressions"))
    )


def never_rising(clicks: list[int], impressions: list[int]) -> list[float]:
    """The rates that never rise and lie closest to clicks / impressions, each rate weighted by its impressions.

    Neighbours that would rise are pooled until none does; whole numbers are compared, so nothing is rounded before the end.
    """
    pools: list[list[int]] = []
    for c, n in zip(clicks, impressions):
        pools.append([c, n, 1])
        while len(pools) > 1 and pools[-1][0] * pools[-2][1] > pools[-2][0] * pools[-1][1]:
            c, n, size = pools.pop()
            pools[-1] = [pools[-1][0] + c, pools[-1][1] + n, pools[-1][2] + size]
    return [c / n for c, n, size in pools for _ in range(size)]


def click_curve(impressions: DataFrame) -> DataFrame:
    """Click rate by device and position over all clients, raw and smoothed so that a worse position never has a higher rate.

    Only the totals per device and position, a few hundred rows, reach the smoothing.
    """
    totals = dedupe_impressions(impressions.select("impression_id", "device", "position", "clicked")).groupBy("device", "position").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))

    def smooth(device: pd.DataFrame) -> pd.DataFrame:
        device = device.sort_values("position")
        return device.assign(raw_rate=device.clicks / device.impressions, click_rate=never_rising(device.clicks.tolist(), device.impressions.tolist()))

    return totals.groupBy("device").applyInPandas(smooth, "device string, position int, impressions long, clicks long, raw_rate double, click_rate double")
