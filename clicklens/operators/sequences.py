"""Page sequences that many sessions follow, found by growing shorter ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.cleaning import MINUTE_KEY_LAYOUT, strict_time, time_text
from clicklens.workspace import new_run_dir

# A place in a session is one number: the run of equal rows, then the row within it.
RUN_BITS = 24
BLOCK_BITS = RUN_BITS + 5


def page_runs(views: DataFrame) -> DataFrame:
    """Where each page stands in its session: (session_id, page_id, first, last), one row per run.

    `views` holds session_id, time and page_id.  Rows equal in all three are a run, counted before
    any shuffle.  Runs are numbered within minutes, then over minutes, so no task sorts a whole
    session.  Only the first 16 million rows of a run count, more than any sequence has pages.
    """
    runs = views.groupBy("session_id", "time", "page_id").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "minute", time_text("time", MINUTE_KEY_LAYOUT))
    before = Window.partitionBy("session_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = runs.groupBy("session_id", "minute").agg(F.count(F.lit(1)).alias("runs")).select(
        "session_id", "minute", F.coalesce(F.sum("runs").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("session_id", "minute").orderBy("time", "page_id")
    number = F.shiftleft(F.col("earlier") + F.col("place") - 1, RUN_BITS)
    return runs.withColumn("place", F.row_number().over(within)).join(minutes, ["session_id", "minute"]).select(
        "session_id", "page_id", number.alias("first"), (number + F.least("n", F.lit(1 << RUN_BITS)) - 1).alias("last"))


def next_pages(runs: DataFrame) -> DataFrame:
    """What can follow a place: the runs of its block of 32 and, for each page, its first place in later blocks."""
    runs = runs.withColumn("block", F.shiftright("first", BLOCK_BITS))
    firsts = runs.groupBy("session_id", "page_id", "block").agg(F.min("first").alias("first"))
    earlier = F.coalesce(F.lag("block").over(Window.partitionBy("session_id", "page_id").orderBy("block")), F.lit(0))
    later = firsts.withColumn("earlier", earlier).where("earlier < block").select(
        "session_id", "page_id", "first", F.col("first").alias("last"), F.explode(F.expr("sequence(earlier, block - 1)")).alias("block"))
    return runs.unionByName(later)


def followers(sessions: pa.ListArray, tried: list[tuple[int, ...]]) -> np.ndarray:
    """How many of the sessions, each the list of its pages in order, follow each sequence.

    Sequences in sorted order share the search for their common beginning.
    """
    pages, bounds = sessions.flatten().to_numpy(), np.r_[0, np.cumsum(sessions.value_lengths().to_numpy())]
    order = np.argsort(pages, kind="stable")
    names, begins = np.unique(pages[order], return_index=True)
    spots = {page: np.r_[at, len(pages)] for page, at in zip(names.tolist(), np.split(order, begins[1:]))}
    counts, path, found = np.zeros(len(tried), np.int64), (), [(bounds[:-1], bounds[1:])]
    for i, sequence in enumerate(tried):
        same = next((k for k, (a, b) in enumerate(zip(path, sequence)) if a != b), min(len(path), len(sequence)))
        del found[same + 1 :]
        for page in sequence[same:]:
            place, end = found[-1]
            at = spots.get(page, np.array([len(pages)]))
            place = at[np.searchsorted(at, place)] if len(place) else place
            found.append((place[place < end] + 1, end[place < end]))
        path, counts[i] = sequence, len(found[-1][0])
    return counts


def frequent_sequences(actions: DataFrame, least_share: float, long_session: int = 10_000) -> DataFrame:
    """Sequences of two or more pages that at least `least_share` of all sessions follow.

    A session follows a sequence if it has a row for each of its pages in that order, with any
    rows between.  Rows without a session, a page or a valid time don't count.  Every frequent
    sequence is a shorter frequent one and one more page, so sequences grow page by page.  A page is
    only tried if it also follows the sequence without its first page often enough.

    Sessions of up to `long_session` rows are shuffled once and stored as lists of pages; each length
    then takes one pass over them, which only sends on its counts.  How many sequences are
    tried depends on the share and on the pages of a session, not on the number of sessions.  There are at
    most (all rows / long_session) longer sessions, few enough to broadcast their ids.  They are
    spread over tasks, and of each only the earliest place where a sequence can end is kept: whatever
    follows any other end also follows that one.

    Returns pages, sessions and share.
    """
    spark = actions.sparkSession
    views = actions.select("session_id", "page_id", strict_time("action_time").alias("time")).dropna()
    path = new_run_dir(spark, "page-sequences")

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.schema(table.schema).parquet(f"{path}/{name}")

    long = save(views.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > long_session).select("session_id"), "long-sessions")
    steps = F.sort_array(F.collect_list(F.struct("time", "page_id")))
    ordinary = save(views.join(F.broadcast(long), "session_id", "left_anti").groupBy("session_id").agg(steps.alias("steps"))
                    .select(F.col("steps.page_id").alias("pages")), "sessions")
    n_long = long.count()
    total = ordinary.count() + n_long
    enough = F.col("sessions") / F.lit(total) >= least_share

    def count(tried: list[tuple[int, ...]]) -> DataFrame:
        def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = sum((followers(batch.column(0), tried) for batch in batches), np.zeros(len(tried), np.int64))
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([tried[i] for i in some], pa.list_(pa.int64())), pa.array(counts[some])], ["pages", "sessions"])

        return ordinary.mapInArrow(follow, "pages array<bigint>, sessions bigint")

    def frequent(counts: DataFrame, level: int) -> DataFrame:
        return save(counts.groupBy("pages").agg(F.sum("sessions").alias("sessions")).where(enough), f"frequent-{level}")

    pages = ordinary.select(F.explode(F.array_distinct("pages")).alias("page_id")).groupBy("page_id").agg(F.count(F.lit(1)).alias("sessions"))
    if n_long:
        runs = save(page_runs(views.join(F.broadcast(long), "session_id", "left_semi")), "runs")
        ends = save(runs.groupBy("session_id", "page_id").agg(F.min("first").alias("place")).select(
            "session_id", F.array("page_id").alias("pages"), "place"), "ends-1")
        pages = pages.union(ends.groupBy(F.col("pages")[0]).agg(F.count(F.lit(1))))
    known = frequent(pages.select(F.array("page_id").alias("pages"), "sessions"), 1)
    if n_long:
        following = save(next_pages(runs.join(known.select(F.col("pages")[0].alias("page_id")), "page_id")), "following")
    longer, level = known.limit(0), 1
    while found := [tuple(r.pages) for r in known.select("pages").collect()]:
        level, last = level + 1, defaultdict(list)
        for sequence in found:
            last[sequence[:-1]].append(sequence[-1])
        tried = sorted((*sequence, page) for sequence in found for page in last.get(sequence[1:], []))
        if not tried:
            break
        counts = count(tried)
        if n_long:
            open_ends = spark.createDataFrame([(list(s), last[s[1:]]) for s in found if s[1:] in last], "pages array<bigint>, tried array<bigint>")
            places = ends.join(open_ends, "pages").withColumn("block", F.shiftright("place", BLOCK_BITS))
            ends = save(places.join(following, ["session_id", "block"]).where("last > place AND array_contains(tried, page_id)")
                        .groupBy("session_id", "pages", "page_id").agg(F.min(F.greatest("first", F.col("place") + 1)).alias("place"))
                        .select("session_id", F.array_append("pages", F.col("page_id")).alias("pages"), "place"), f"ends-{level}")
            counts = counts.union(ends.groupBy("pages").agg(F.count(F.lit(1))))
        known = frequent(counts, level)
        longer = longer.union(known)
    return longer.select("pages", "sessions", (F.col("sessions") / F.lit(total)).alias("share"))
