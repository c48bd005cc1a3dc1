"""Mixing sources to target weights along a curriculum that changes over training time.

Each source has a total of words to contribute and a schedule that says how its weight changes
over training.  The integral of the schedule is the source's cumulative demand; inverting it
turns a document's place among its source's words into a position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.common import saved, table, word_count

#: Overall weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Weight of a source at the start, middle and end of training, relative to its mean, repeating in the same way.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: A source is ordered and summed up in hash ranges: at least 2 to this power, and more where they would hold more than ``RANGE`` documents.
RANGE_BITS, RANGE = 8, 50_000


def repeating(values: tuple, index: Column) -> Column:
    """The value at ``index``, counted from 0 and starting over after the last."""
    plain = lambda x: F.array(*map(F.lit, x)) if isinstance(x, tuple) else F.lit(x)
    return F.element_at(F.array(*map(plain, values)), (index % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``rank`` and ``target`` to rows of (source, source_size), one for each source.

    The sources share ``share`` times all words by weight.  No target exceeds ``most`` times its
    source's size; the excess goes to the others by weight until none is above.  Sources fill up
    in the order of size to weight, so one pass in that order finds those that are full.
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumn("weight", repeating(weights, F.col("rank"))).withColumn("most", most * F.col("source_size"))
    order = everything.orderBy(F.col("most") / F.col("weight"), "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = ranked.withColumn("level", F.greatest(left, F.lit(0.0)) / F.sum("weight").over(rest))
    full = level.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source that isn't full sets the level of all that follow.
    settled = full.withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "rank", "level"))).over(everything)["level"])
    return settled.select("source", "source_size", "rank", F.when(F.col("full"), F.col("most")).otherwise(F.least("most", F.col("level") * F.col("weight"))).alias("target"))


def position(demand: Column, schedule: Column) -> Column:
    """When (0 to 1) a source's cumulative demand reaches a share of its total.

    ``schedule`` holds the weight at the start, middle and end of training, linear between.  Its
    integral is quadratic in either half; the half is chosen by the demand and solved for the time.
    """
    a, b, c = (F.element_at(schedule, i) for i in (1, 2, 3))
    first, second = (a + b) / 4, (b + c) / 4
    area = demand * (first + second)
    late = area > first

    def solve(start: Column, end: Column, area: Column) -> Column:
        # Area after time t of this half: start * t + (end - start) * t^2, in the form without cancellation.
        root = F.sqrt(F.greatest(start * start + 4 * (end - start) * area, F.lit(0.0)))
        return F.coalesce(F.try_divide(2 * area, start + root), F.lit(0.0))

    return F.least(F.when(late, 0.5 + solve(b, c, area - first)).otherwise(solve(a, b, area)), F.lit(1.0))


def plan_mixture(docs: DataFrame, key: str, source: str, text: str, weights: tuple = WEIGHTS, schedules: tuple = SCHEDULES) -> DataFrame:
    """How many words of each document the mixture takes, and where in training.

    Returns (``key``, size, source_size, target, taken, positions), sorted by first position;
    ``positions`` has one entry for each pass over the document.  Within its source a document's
    place follows a hash of its key, and the source's words are taken in that order, over and over,
    until its target is reached; so one document of a source may be taken in part.  Documents
    without words take none and come last.  Null sources form one source.
    """
    rows = docs.select(F.col(key), F.col(source).alias("source"), word_count(text).alias("size"))
    place = F.xxhash64(F.col(key), F.lit("place"))
    rows = saved(rows.withColumn("place", place), "sizes")
    # The leading bits of the place: however many ranges there are, the order of places stays.
    bits = max(RANGE_BITS, (rows.count() // RANGE).bit_length())
    rows = rows.withColumn("range", F.shiftright("place", 64 - bits))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights)
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(F.col("source").alias("of"), F.col("range").alias("part"), F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("start"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    inside = Window.partitionBy("source", "range").orderBy("place", key).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("part")))
    goal = F.round("target").cast("long")
    first = F.col("start") + F.col("inside")
    passes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(goal / F.greatest("source_size", F.lit(1))).cast("int") - 1)),
        lambda n: F.struct(
            (n * F.col("source_size") + first).alias("demand"),
            F.least("size", F.greatest(F.lit(0), goal - n * F.col("source_size") - first)).alias("words"),
        ),
    )
    taken = F.filter("passes", lambda x: x["words"] > 0)
    schedule = repeating(schedules, F.col("rank"))
    return (
        placed.withColumn("passes", passes).withColumn("passes", taken)
        .select(
            key, "size", "source_size", "target",
            F.aggregate("passes", F.lit(0).cast("long"), lambda total, x: total + x["words"]).alias("taken"),
            F.transform("passes", lambda x: position(x["demand"] / goal, schedule)).alias("positions"),
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), key)
    )


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by ``WEIGHTS`` and ``SCHEDULES``, in training order."""
    return plan_mixture(table(spark, folder, "documents"), "doc_id", "source", "text")
