"""What visitors do across hits and sessions: steps in order, channels that earn revenue, distinct visitors of any period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.dates import MICROS_PER_SECOND, month_start, utc_day
from searchlake.operators.traffic import dedupe_hits

DIRECT = "(direct)"
#: Sketches of this size (2 to this power) stay within 5% of the exact number by more than four standard errors.
SKETCH_SIZE = 14


def visitor(session_id: str = "session_id") -> Column:
    """The visitor part of a session id: what comes before the first dot."""
    return F.substring_index(session_id, ".", 1)


def match_steps(hits: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """Sessions whose hits meet all ``steps`` one after the other: client_id, session_id and the time of each step.

    A step is met by the first hit after the step before it for which its condition holds; other hits may lie between. Hits are
    ordered by (hit_ts, hit_id). All steps share one partitioning and one sort.
    """
    session = Window.partitionBy("client_id", "session_id")
    rows = hits.repartition("client_id", "session_id").withColumn("place", F.struct("hit_ts", "hit_id"))
    before = None
    for name, condition in steps.items():
        met = condition if before is None else condition & (F.col("place") > F.col(before))
        rows, before = rows.withColumn(name, F.min(F.when(met, F.col("place"))).over(session)), name
    return rows.where(F.col(before).isNotNull() & (F.col("place") == F.col(before))).select(
        "client_id", "session_id", *[F.col(f"{name}.hit_ts").alias(name) for name in steps]).distinct()


def seconds_between(earlier: str, later: str) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)).cast("long")


def purchase_paths(hits: DataFrame) -> DataFrame:
    """Sessions that viewed a page, then reached a goal and then purchased, with the whole seconds between the steps."""
    kind = F.col("hit_type")
    found = match_steps(hits.select("hit_id", "client_id", "session_id", "hit_ts", "hit_type").where(kind.isin("pageview", "goal", "purchase")),
                        {"viewed_at": kind == "pageview", "goal_at": kind == "goal", "purchased_at": kind == "purchase"})
    return found.withColumn("seconds_to_goal", seconds_between("viewed_at", "goal_at")) \
        .withColumn("seconds_to_purchase", seconds_between("goal_at", "purchased_at"))


def channel_revenue(hits: DataFrame) -> DataFrame:
    """Purchases and revenue per client, month and the channel that last brought the visitor.

    A session has the source and medium of its first hit. A purchase counts for the visitor's latest session, up to its own, that
    was not direct; without one it counts as direct. Hits are shuffled once, by visitor.
    """
    rows = dedupe_hits(hits.select("hit_id", "client_id", "session_id", "hit_ts", "hit_type", "source", "medium", "revenue")
                       .withColumn("visitor", visitor()).repartition("client_id", "visitor"))
    bought = F.col("hit_type") == "purchase"
    months = rows.groupBy("client_id", "visitor", "session_id", month_start(utc_day("hit_ts")).alias("month")).agg(
        F.min(F.struct("hit_ts", "hit_id", "source", "medium")).alias("first"), F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("revenue"))), F.lit(0)).alias("revenue"))
    sessions = months.groupBy("client_id", "visitor", "session_id").agg(
        F.min("first").alias("first"), F.collect_list(F.when(F.col("purchases") > 0, F.struct("month", "purchases", "revenue"))).alias("sales"))
    so_far = Window.partitionBy("client_id", "visitor").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    brought = F.last(F.when(F.col("first.source") != DIRECT, F.struct("first.source", "first.medium")), ignorenulls=True).over(so_far)
    return (
        sessions.withColumn("channel", F.coalesce(brought, F.struct(F.lit(DIRECT).alias("source"), F.lit("(none)").alias("medium"))))
        .where(F.size("sales") > 0).select("client_id", "channel.source", "channel.medium", F.inline("sales"))
        .groupBy("client_id", "month", "source", "medium")
        .agg(F.sum("purchases").alias("purchases"), F.sum("revenue").cast("decimal(28,2)").alias("revenue")))


def visitor_summaries(hits: DataFrame) -> DataFrame:
    """One mergeable sketch of the distinct visitors per client and UTC day. Repeated hits change nothing."""
    return hits.groupBy("client_id", utc_day("hit_ts").alias("day")).agg(F.hll_sketch_agg(visitor(), SKETCH_SIZE).alias("visitors"))


def visitors_between(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated distinct visitors of each client from day ``first`` to day ``last``."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("client_id") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors"))


def trailing_visitors(summaries: DataFrame, periods=(7, 28)) -> DataFrame:
    """Estimated distinct visitors over the last days, for each day between a client's first and last day with hits."""
    span = summaries.groupBy("client_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("client_id", F.explode(F.sequence("first", "last")).alias("day"))
    by_day = Window.partitionBy("client_id").orderBy(F.unix_date("day"))

    def estimate(n: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("visitors").over(by_day.rangeBetween(1 - n, 0))).cast("double").alias(f"visitors_{n}")

    return days.join(summaries, ["client_id", "day"], "left").select("client_id", "day", *[estimate(n) for n in periods])
