"""Mixing sources to target weights along a curriculum whose weights change during training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class Curriculum:
    """Weights of the sources, dealt out in turn in the order of their names.

    ``schedules[i]`` is the course of ``weights[i]`` over training: relative rates at evenly spaced
    times, linear in between. Only its shape counts; its integral is the weight.
    ``share`` is the size of the mix as a part of all sizes, ``repeats`` how often a document may occur.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    schedules: tuple[tuple[float, ...], ...] = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
    share: float = 1.5
    repeats: int = 2


def source_targets(sizes: DataFrame, plan: Curriculum) -> DataFrame:
    """One row per source: rank, source_size and target.

    Targets are ``min(limit, level * weight)``, at the one level where they sum to the mix. With the
    sources in the order in which they reach their limits, it is the highest consistent level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", "rank")
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = (
        sources.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(weights, F.col("rank") % len(plan.weights)))
        .withColumn("limit", F.col("source_size") * float(plan.repeats))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    level = (
        (F.sum("source_size").over(everything) * plan.share - F.sum("limit").over(by_limit) + F.col("limit"))
        / (F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight"))
    )
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select("source", "rank", "source_size",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def training_time(part: Column, schedule: tuple[float, ...]) -> Column:
    """When (0 to 1) a source whose rate follows ``schedule`` has used ``part`` of its share.

    The rate is linear between the given times, so its integral is inverted by solving a quadratic.
    """
    steps = len(schedule) - 1
    areas = [(a + b) / 2 for a, b in zip(schedule, schedule[1:])]
    whole, done, out = sum(areas), 0.0, None
    for i, (a, b, area) in enumerate(zip(schedule, schedule[1:], areas)):
        rest = F.greatest(part * whole - done, F.lit(0.0))
        root = a + F.sqrt(F.greatest(F.lit(a * a) + rest * (2 * (b - a)), F.lit(0.0)))
        at = (F.lit(float(i)) + F.least(F.when(root > 0, rest * 2 / root).otherwise(0.0), F.lit(1.0))) / steps
        done += area
        out = F.when(part * whole <= done, at) if out is None else out.when(part * whole <= done, at)
    return out.otherwise(1.0)


def mix_sources(docs: DataFrame, plan: Curriculum = Curriculum(), id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often, and when in training, each document is used so that sources reach their targets.

    Columns: the id, size (words), source_size, target, taken (words used, repeats counted) and
    positions (training times from 0 to 1, one per use). Rows come sorted by first position.

    Each source is read in a fixed random order, again from the start once it is used up, until the
    next document would leave it further from its target. A document's place in the source's cumulative
    size, put through the inverse of the source's schedule, is its training time. Running sums are
    taken inside buckets of that order and shifted by the sums of the buckets before, so no task
    holds a whole source, and the result does not depend on the number of buckets.

    Null and empty texts have size 0 and are not used; a null source is a source. Rows that repeat
    an id are documents of their own. An empty table gives no rows; other columns are ignored.
    """
    sizes = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    spark = docs.sparkSession
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), sizes.count() // ROWS_PER_BUCKET)
    targets = source_targets(sizes, plan)
    order = F.shiftrightunsigned(F.xxhash64("id", F.lit("mix")), 33)
    placed = (
        sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select("id", "size", "rank", "source_size", "target", order.alias("order"))
        .withColumn("bucket", F.shiftright(F.col("order") * buckets, 31))
    )
    sums = placed.groupBy("rank", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sums.select("rank", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("rank", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(plan.repeats - 1)), lambda i: F.col("start") + i * F.col("source_size")),
        lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 <= F.col("target")))
    schedules = [F.col("rank") % len(plan.weights) == i for i in range(len(plan.weights))]

    def times(starts: Column, schedule: tuple[float, ...]) -> Column:
        return F.transform(starts, lambda at: training_time(at / F.col("target"), schedule))

    positions = F.when(schedules[0], times(F.col("starts"), plan.schedules[0]))
    for matches, schedule in zip(schedules[1:], plan.schedules[1:]):
        positions = positions.when(matches, times(F.col("starts"), schedule))
    mixed = (
        placed.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(shifts, ["rank", "bucket"])
        .withColumn("start", F.col("shift") + F.col("before"))
        .withColumn("starts", uses)
        .select(F.col("id").alias(id_col), "size", "source_size", "target",
                (F.size("starts") * F.col("size")).cast("long").alias("taken"), positions.alias("positions"))
    )
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), id_col)



def mixed_documents(docs: DataFrame, plan: Curriculum = Curriculum(), id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text") -> DataFrame:
    """The documents of the mix in training order, each as often as it is used; the columns stay the same.

    Ids should be unique: rows that repeat one are used as often as all of them together.
    """
    mixed = mix_sources(docs, plan, id_col, source_col, text_col)
    uses = mixed.select(F.col(id_col).alias("used_id"), F.explode("positions").alias("training_position"))
    own = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    placed = own.join(uses, F.col("document")[id_col].eqNullSafe(F.col("used_id")))
    return placed.orderBy("training_position", "used_id").select("document.*")
