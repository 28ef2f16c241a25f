"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.session import materialize


def stars(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest one: those above the node, or the node and those below it."""
    sides = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = sides.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = sides.join(least, F.col("a") == F.col("node"))
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest ones.

    ``links`` has columns a and b. Each round is written to the shared folder; the number of rounds grows with
    the logarithm of the longest chain. Nothing but a row count and a checksum reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = materialize(stars(stars(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
