"""A session's actions in order, and its user as known when it began.

Very long sessions, and users, are numbered or searched in two levels: first within a short stretch
of time, then over one summary row for each stretch.  So no task sorts one as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.cleaning import HOUR_KEY_LAYOUT, MINUTE_KEY_LAYOUT, strict_time, time_text
from clicklens.operators.profiles import PROFILE_FIELDS, unpack_records
from clicklens.operators.sessions import keyed_rows


def session_timelines(actions: DataFrame, piece_actions: int = 1000, busy_actions: int = 100_000) -> DataFrame:
    """Every session's actions in order of time, in pieces of at most `piece_actions`.

    Returns session_id, piece (from 1), first_step (from 1 within the session) and actions, an
    array of all other columns with `copies`, the number of equal rows.  Actions of the same
    second follow the order of their columns; those without a valid time come last, by load day.
    A piece is bounded, so a session of any length is a run of ordinary rows.

    Sessions of up to `busy_actions` rows are shuffled once, and each is put together where it arrives.
    There are at most (all rows / busy_actions) longer ones, few enough to broadcast their ids.
    """
    columns, time = [c for c in actions.columns if c != "session_id"], strict_time("action_time")
    rows, parts = keyed_rows(actions), int(actions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = F.broadcast(rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_actions).select("session_id"))

    def pieces(steps: DataFrame) -> DataFrame:
        grouped = steps.groupBy("session_id", (F.floor((F.col("step") - 1) / piece_actions) + 1).alias("piece")).agg(
            F.min("step").alias("first_step"), F.sort_array(F.collect_list(F.struct("step", *columns, "copies"))).alias("actions"))
        return grouped.withColumn("actions", F.transform("actions", lambda a: a.dropFields("step")))

    in_order = Window.partitionBy("session_id").orderBy(F.asc_nulls_last("time"), "the_date", *columns)
    ordinary = (rows.join(busy, "session_id", "left_anti").repartition(parts, "session_id")
                .groupBy("session_id", *columns).agg(F.count(F.lit(1)).alias("copies"))
                .withColumn("time", time).withColumn("step", F.row_number().over(in_order).cast("bigint")))
    return pieces(ordinary).union(pieces(_busy_steps(rows.join(busy, "session_id", "left_semi"), columns)))


def _busy_steps(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct actions of very long sessions with their step, numbered within minutes, then over minutes."""
    distinct, time = rows.groupBy("session_id", *columns).agg(F.count(F.lit(1)).alias("copies")), strict_time("action_time")
    # '~' sorts after digits: stretches without a time follow all others.
    stretch = F.coalesce(time_text(time, MINUTE_KEY_LAYOUT), F.concat(F.lit("~"), F.col("the_date").cast("string")), F.lit("~"))
    rows = distinct.withColumns({"time": time, "stretch": stretch})
    within = Window.partitionBy("session_id", "stretch").orderBy(F.asc_nulls_last("time"), *columns)
    before = Window.partitionBy("session_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("session_id", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "session_id", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return rows.withColumn("place", F.row_number().over(within)).join(offsets, ["session_id", "stretch"]).withColumn(
        "step", F.col("offset") + F.col("place"))


def profiles_at_start(sessions: DataFrame, exports: DataFrame) -> DataFrame:
    """Sessions (session_id, user_id, start_time) with their user's last export before they began.

    Of equal times the greatest export_id counts; exports without a record don't.  A session
    without a user, a start or an earlier export keeps NULLs.  Sessions and exports meet in
    (user, hour) stretches; what a user had exported before an hour comes from one row per hour.
    """
    fields = ["export_id", "exported_at", *PROFILE_FIELDS]
    known = unpack_records(exports.where(F.col("record").isNotNull())).select("user_id", F.struct(*fields).alias("export"))
    hour = time_text("time", HOUR_KEY_LAYOUT)
    begun = sessions.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
    events = begun.withColumn("time", F.col("start_time")).unionByName(
        known.withColumn("time", F.col("export.exported_at")), allowMissingColumns=True).withColumn("hour", hour)
    # At equal times the session comes first: only earlier exports count.
    order = [F.col("time"), F.col("export").isNotNull(), F.col("export.export_id")]
    so_far = Window.partitionBy("user_id", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("user_id", "hour").agg(
        F.max_by("export", F.when(F.col("export").isNotNull(), F.struct("time", "export.export_id"))).alias("export")).select(
        "user_id", "hour", F.last("export", ignorenulls=True).over(earlier).alias("carried"))
    found = events.withColumn("latest", F.last("export", ignorenulls=True).over(so_far)).where(F.col("session_id").isNotNull()).join(
        carried, ["user_id", "hour"], "left").withColumn("found", F.coalesce("latest", "carried"))
    names = ["session_id", "user_id", "start_time"]
    rest = sessions.where(F.col("user_id").isNull() | F.col("start_time").isNull()).select(names)
    return found.select(*names, *[F.col("found")[f].alias(f) for f in fields]).unionByName(rest, allowMissingColumns=True)
