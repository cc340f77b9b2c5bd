"""Tables kept by session: actions bucketed by session id, and summaries brought up to date day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.cleaning import hour_key, seconds_between
from clicklens.operators.sessions import SESSION_MEASURES, keyed_rows, session_summary
from clicklens.workspace import path_exists

SETS = ["keywords", "clicked_categories"]
SHARE = ["the_date", "user_id", "start_time", "end_time", "step_length", *SETS]


def store_by_session(actions: DataFrame, table: str, location: str, buckets: int, busy_rows: int = 1_000_000) -> list[DataFrame]:
    """Write the actions of sessions as tables from which session reports need no shuffle.

    One task reads a whole bucket, so sessions with more than `busy_rows` actions go to a second
    table without buckets, where a report spreads them as usual.  There are at most
    (all rows / busy_rows) of them, few enough to broadcast.  Each bucket is one file, sorted
    by day, so a date range skips most of it.  Returns the two tables; no session is in both.
    """
    spark = actions.sparkSession
    rows = keyed_rows(actions)
    busy = F.broadcast(rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_rows).select("session_id"))
    (rows.join(busy, "session_id", "left_anti").select(actions.columns).repartition(buckets, "session_id").sortWithinPartitions("the_date")
     .write.bucketBy(buckets, "session_id").option("path", f"{location}/bucketed").saveAsTable(table))
    rows.join(busy, "session_id", "left_semi").select(actions.columns).write.parquet(f"{location}/busy")
    return [spark.table(table), spark.read.schema(actions.schema).parquet(f"{location}/busy")]


class SessionTable:
    """Session summaries that follow the fact table day by day, stored below one folder.

    `sessions` holds one row per session, filed by its first load day.  The row of a session of
    several days also keeps each day's share of it.  Shares add up, so a replaced day is taken out
    of a row and put in again without the actions of other days.  An update is first staged in full
    and then put in place, and both steps can be repeated: a run that stops anywhere is resumed by
    calling it again.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """The stored summaries.  A row without an id only keeps an emptied first day in place."""
        return self.spark.read.parquet(f"{self.folder}/sessions").where(F.col("session_id").isNotNull())

    def summaries(self) -> DataFrame:
        """The summaries with the columns of a session report."""
        return self.read().select(*SESSION_MEASURES, *SETS)

    def create(self, actions: DataFrame) -> None:
        """Build the table from all actions, unless an earlier run has done so."""
        if not path_exists(self.spark, f"{self.folder}/sessions/_SUCCESS"):
            self._replace(self._merged(self._shares(actions)).hint("rebalance", "first_day"), "sessions", "first_day", only_its_days=False)

    def replace_day(self, actions: DataFrame, day: dt.date, update: int) -> None:
        """Take out what the day held before and take in `actions`, its new rows.

        `update` numbers the updates of this table; repeating a number resumes that update.
        """
        stage = f"{self.folder}/staged/{update:06d}"
        if not path_exists(self.spark, f"{stage}/_SUCCESS"):
            self._staged(self._shares(actions), day).write.mode("overwrite").parquet(stage)
        self._replace(self.spark.read.parquet(stage), "sessions", "first_day")

    def _shares(self, actions: DataFrame) -> DataFrame:
        """One row per load day and session."""
        by_day = actions.withColumn("session_id", F.when(F.col("session_id").isNotNull(), F.struct("the_date", "session_id")))
        return session_summary(by_day).select(
            F.col("session_id.the_date").alias("the_date"), F.col("session_id.session_id").alias("session_id"), *SHARE[1:])

    def _merged(self, shares: DataFrame) -> DataFrame:
        """Whole sessions from their days."""
        sets = [F.array_sort(F.array_distinct(F.flatten(f"days.{c}"))).alias(c) for c in SETS]
        return shares.groupBy("session_id").agg(F.collect_list(F.struct(*SHARE)).alias("days")).select(
            "session_id", F.array_min("days.user_id").alias("user_id"), F.array_min("days.start_time").alias("start_time"),
            F.array_max("days.end_time").alias("end_time"),
            F.aggregate("days.step_length", F.lit(0).cast("bigint"), lambda n, steps: n + steps).alias("step_length"), *sets,
            F.array_min("days.the_date").alias("first_day"), F.array_max("days.the_date").alias("last_day"),
            # The only day of a session is the row itself.
            F.when(F.size("days") > 1, F.col("days")).alias("days"),
        ).withColumns({"start_hour": hour_key("start_time"), "visit_length": seconds_between("start_time", "end_time")})

    def _first_days(self, new: DataFrame, day: dt.date) -> list[dt.date]:
        """The first days, before and after, of all sessions that the replaced day touches."""
        sessions, around = self.read(), F.lit(day).between(F.col("first_day"), F.col("last_day"))
        without = F.array_min(F.filter("days.the_date", lambda d: d != F.lit(day)))
        had = sessions.where(around).select(F.explode(F.array("first_day", without)).alias("first_day"))
        # Hashes are a fraction of the ids; two ids with one hash only add a day to rewrite.
        key = F.xxhash64("session_id").alias("key")
        joined = sessions.where(~around).select(key, "first_day").join(new.select(key), "key", "left_semi").select("first_day")
        # One value per calendar day.
        return sorted({day} | {r.first_day for r in had.union(joined).distinct().collect() if r.first_day})

    def _staged(self, new: DataFrame, day: dt.date) -> DataFrame:
        """The new contents of every first day that the replaced day touches."""
        days = self._first_days(new, day)
        only_day = F.array(F.struct(F.col("first_day").alias("the_date"), *SHARE[1:]))
        stored = self.read().where(F.col("first_day").isin(days)).select("session_id", F.inline(F.coalesce("days", only_day)))
        markers = self.spark.createDataFrame([(d,) for d in days], "first_day date")
        return self._merged(stored.where(F.col("the_date") != F.lit(day)).unionByName(new)).unionByName(markers, allowMissingColumns=True)

    def _replace(self, rows: DataFrame, table: str, by: str, only_its_days: bool = True) -> None:
        """Put the rows in place of what the table holds, for the same days or altogether."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_its_days else "static")
         .partitionBy(by).parquet(f"{self.folder}/{table}"))
