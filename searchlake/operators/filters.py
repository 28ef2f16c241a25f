"""Row filters shared by the reports and loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_FILTER = "0"


def filter_dimensions(df: DataFrame, conditions) -> DataFrame:
    """AND of equality conditions ``(column, value)``; a value of '0' or None means no filter.

    Written as plain predicates so Parquet scans receive them as pushed filters.
    """
    for column, value in conditions:
        if value is not None and value != NO_FILTER:
            df = df.where(F.col(column) == value)
    return df


def filter_periods(facts: DataFrame, windows: DataFrame, period: Column, key: str = "client_id",
                   first_col: str = "first_start", last_col: str = "last_start") -> DataFrame:
    """Keep facts whose period lies in their client's window ``first <= period <= last``.

    An equi join on the client with a range condition; the window table is small per client
    and adaptive execution broadcasts it when its measured size allows.
    """
    w = windows.select(key, F.col(first_col).alias("_first"), F.col(last_col).alias("_last"))
    return (
        facts.join(w, key)
        .where(period.between(F.col("_first"), F.col("_last")))
        .drop("_first", "_last")
    )


def filter_segment(hits: DataFrame, condition: Column, session_keys=("client_id", "session_id")) -> DataFrame:
    """All hits of the sessions that have at least one hit meeting ``condition``."""
    matching = hits.where(condition).select(*session_keys).distinct()
    return hits.join(matching, list(session_keys), "left_semi")


def load_counts(facts: DataFrame, keys) -> DataFrame:
    """Rows loaded per key (per page, per request or per client and day)."""
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def after_earliest(facts: DataFrame, column: str, windows: DataFrame, first_col: str, days_after: int = 0,
                   as_timestamp: bool = False) -> DataFrame:
    """Bound ``facts`` by the earliest window start as a literal, so the scan can skip old data.

    The per-client range condition stays exact; this only adds ``column >= earliest`` (one
    scalar read from the small window table), which Parquet filters and partition pruning use.
    """
    earliest = windows.agg(F.min(first_col)).first()[0]
    if earliest is None:
        return facts.limit(0)  # no window, so nothing to load
    earliest = earliest + dt.timedelta(days=days_after)
    bound = dt.datetime.combine(earliest, dt.time(0), tzinfo=dt.timezone.utc) if as_timestamp else earliest
    return facts.where(F.col(column) >= F.lit(bound))
