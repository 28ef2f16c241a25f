"""Pending windows: which days, weeks or months each client still has to load, and page offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.functions.dates import (
    days_after, month_end, month_key, month_start, period_key, week_key, week_start,
)
from searchlake.operators.registry import effective_frequency


def _date(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def pending_days(clients: DataFrame, cursor_col: str, as_of, keep=("client_id",)) -> DataFrame:
    """One row per client and day d with cursor < d <= as_of - 1 (yesterday); none when caught up."""
    yesterday = F.date_sub(_date(as_of), 1)
    return clients.select(*keep, F.explode(days_after(F.col(cursor_col), yesterday)).alias("day"))


def rank_windows(clients: DataFrame, as_of) -> DataFrame:
    """For rank-tracked clients: frequency, start/end period keys and the number of pending periods.

    Weekly keys use ISO weeks and end at the week containing ``as_of - 7``; monthly keys end
    at the month of ``as_of`` minus one month.
    """
    as_of_c = _date(as_of)
    freq = effective_frequency("rank_frequency")
    end_date = F.when(freq == "weekly", F.date_sub(as_of_c, 7)).otherwise(F.add_months(as_of_c, -1))
    weeks = F.floor(F.datediff(week_start(F.col("_end")), week_start("rank_last_pull")) / 7)
    months = (F.year("_end") * 12 + F.month("_end")) - (F.year("rank_last_pull") * 12 + F.month("rank_last_pull"))
    count = F.when(F.col("frequency") == "weekly", weeks).otherwise(months)
    return (
        clients.where(F.col("account_id").isNotNull() & F.col("rank_last_pull").isNotNull())
        .withColumn("frequency", freq)
        .withColumn("_end", end_date)
        .withColumn("start_key", period_key("rank_last_pull", "frequency"))
        .withColumn("end_key", period_key("_end", "frequency"))
        .withColumn("first_start", F.when(F.col("frequency") == "weekly",
                                          F.date_add(week_start("rank_last_pull"), 7))
                    .otherwise(F.add_months(month_start("rank_last_pull"), 1)))
        .withColumn("last_start", F.when(F.col("frequency") == "weekly", week_start("_end"))
                    .otherwise(month_start("_end")))
        .withColumn("pending_count", F.greatest(count, F.lit(0)).cast("int"))
        .drop("_end")
    )


def page_offsets(probes: DataFrame, total_col: str, size_col: str, base: int = 0) -> DataFrame:
    """One row per page offset base, base + size, ... covering ``total`` rows; none for a total of 0."""
    total, size = F.col(total_col), F.col(size_col)
    offsets = F.when((total > 0) & (size > 0), F.sequence(F.lit(0).cast("long"), total - 1, size.cast("long")))
    return probes.withColumn("offset", F.explode(offsets)).withColumn("offset", F.col("offset") + F.lit(base))


def period_calendar(dates: DataFrame, date_col: str) -> DataFrame:
    d = F.col(date_col)
    return dates.select(
        d, week_key(d).alias("week_key"), month_key(d).alias("month_key"),
        week_start(d).alias("week_start"), month_start(d).alias("month_start"), month_end(d).alias("month_end"))
