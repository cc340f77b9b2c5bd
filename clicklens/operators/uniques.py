"""Distinct users and sessions of any period, from one stored sketch per load day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a relative standard error of 0.8 percent.
SKETCH_SIZE = 14
SKETCHES = ["users", "sessions"]


def daily_sketches(actions: DataFrame) -> DataFrame:
    """the_date, actions, and mergeable distinct-count sketches of users and sessions."""
    return actions.groupBy("the_date").agg(
        F.count(F.lit(1)).alias("actions"),
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"), F.hll_sketch_agg("session_id", SKETCH_SIZE).alias("sessions"))


def period_uniques(days: DataFrame) -> DataFrame:
    """For every pair of stored days: exact actions, and estimated distinct users and sessions between them.

    Merging a day twice changes nothing, so each period is covered by two overlapping runs of
    2^k days.  Those runs are merged once, each from two shorter ones, and a period costs two
    lookups however long it is.  The windows hold one row per calendar day.
    """
    every = Window.orderBy("the_date")
    numbered = days.select(
        "the_date", "actions", *SKETCHES, (F.row_number().over(every) - 1).alias("i"), F.sum("actions").over(every).alias("upto"))
    count = days.count()
    runs = level = numbered.select("i", *SKETCHES, F.lit(0).alias("k"))
    for k in range(1, count.bit_length()):
        half = 2 ** (k - 1)
        later = level.select((F.col("i") - half).alias("i"), *[F.col(c).alias(f"{c}_later") for c in SKETCHES])
        level = level.join(later, "i").select("i", *[F.hll_union(c, f"{c}_later").alias(c) for c in SKETCHES], F.lit(k).alias("k"))
        runs = runs.union(level)
    starts = numbered.select(F.col("the_date").alias("start_day"), "i", (F.col("upto") - F.col("actions")).alias("before"))
    ends = numbered.select(F.col("the_date").alias("end_day"), F.col("i").alias("j"), "upto")
    periods = starts.withColumn("j", F.explode(F.sequence("i", F.lit(max(count - 1, 0))))).join(ends, "j").withColumn(
        "k", F.floor(F.log2(F.col("j") - F.col("i") + 1) + 1e-9).cast("int")).withColumn(
        "last", F.expr("j + 1 - shiftleft(1, k)"))
    first = runs.select("k", "i", *[F.col(c).alias(f"{c}_first") for c in SKETCHES])
    last = runs.select("k", F.col("i").alias("last"), *[F.col(c).alias(f"{c}_last") for c in SKETCHES])
    both = periods.join(first, ["k", "i"]).join(last, ["k", "last"])
    return both.select("start_day", "end_day", (F.col("upto") - F.col("before")).alias("actions"), *[
        F.hll_sketch_estimate(F.hll_union(f"{c}_first", f"{c}_last")).cast("double").alias(f"{c}_est") for c in SKETCHES])
