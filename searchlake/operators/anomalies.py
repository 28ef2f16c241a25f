"""Days whose amount of data is unusual for their weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unusual_days(counts: DataFrame, keys: list[str], as_of: dt.date, tolerance: float = 5.0) -> DataFrame:
    """Days on which ``row_count`` is far from the median of the same weekday, with that median and the median deviation from it.

    ``counts`` has the keys, day and row_count. A series runs from its first day to the day before ``as_of``; days without a row
    count as 0. Medians are not moved by the outliers they are to find. Counts vary by chance, so the deviation counts as
    at least 1 and at least the square root of the median.
    """
    counts = counts.where(F.col("day") < F.lit(as_of))
    days = counts.groupBy(*keys).agg(F.min("day").alias("first")) \
        .select(*keys, F.explode(F.sequence("first", F.lit(as_of - dt.timedelta(days=1)))).alias("day"))
    same_weekday = Window.partitionBy(*keys, F.weekday("day"))
    filled = days.join(counts, [*keys, "day"], "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)))
    rated = filled.withColumn("expected", F.median("row_count").over(same_weekday)) \
        .withColumn("off", F.abs(F.col("row_count") - F.col("expected"))).withColumn("spread", F.median("off").over(same_weekday))
    return rated.where(F.col("off") > tolerance * F.greatest("spread", F.lit(1.0), F.sqrt("expected"))).select(
        *keys, "day", "row_count", "expected", "spread", F.when(F.col("row_count") < F.col("expected"), "low").otherwise("high").alias("problem"))
