"""Whole sessions, stored session tables and periods, against DuckDB and answers written out."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.operators import timelines, uniques
from clicklens.operators.sessions import session_summary
from clicklens.plans import audience_sql as asql
from clicklens.plans import history
from clicklens.schemas import VISIT_ACTIONS
from clicklens.sources.session_store import SessionTable, store_by_session
from clicklens.workspace import unique_name
from tests.oracle import compare

FOLDERS = ["sf0.001", "odd"]


def action(day, session, time="10:00:00", user=1, page=1, keyword=None):
    return (day, user, session, page, None if time is None else f"{day} {time}", keyword, *[None] * 6, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, VISIT_ACTIONS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(("job", "sql"), [
    (history.bucketed_session_summary, asql.SESSION_SUMMARY_SQL), (history.bucketed_audience_actions, asql.AUDIENCE_ACTIONS_SQL),
    (history.clean_action_table, history.CLEAN_ACTION_TABLE_SQL),
    (history.session_profiles_at_start, history.SESSION_PROFILES_AT_START_SQL)])
def test_jobs_equal_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert compare(job(spark, data_dir), data_dir, sql.replace("{task_id}", "7")) is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_timelines_hold_every_action_in_order(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pieces = history.session_timelines(spark, data_dir)
    steps = pieces.select("session_id", "first_step", F.posexplode("actions").alias("i", "a")).select(
        "session_id", (F.col("first_step") + F.col("i")).alias("step"), "a.*")
    assert compare(steps, data_dir, history.TIMELINE_STEPS_SQL) is None


def test_long_and_ordinary_sessions_are_numbered_alike(spark, data_root):
    actions = spark.read.parquet(f"{data_root}/odd/visit_actions.parquet")
    ordinary, long = (timelines.session_timelines(actions, 20, busy_actions=n) for n in (10**6, 3))
    assert ordinary.count() == long.count() and ordinary.exceptAll(long).isEmpty()


def test_equal_rows_are_dealt_out_before_they_are_counted(spark):
    rows = frame(spark, [action(dt.date(2026, 4, 1), "s")] * 3)
    for grouped in (act.repeated_rows(rows), act.clean_actions(rows)):
        plan = grouped._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate(") < plan.index("Exchange")
        assert [r.copies for r in grouped.collect()] == [3]


def test_clean_and_quarantined_rows_add_up(spark, data_root, scratch):
    clean = history.clean_action_table(spark, f"{data_root}/odd", f"{scratch}/clean")
    kept, quarantined = clean.agg(F.sum("copies")).first()[0], spark.read.parquet(f"{scratch}/clean/quarantine")
    assert kept + quarantined.count() == spark.read.parquet(f"{data_root}/odd/visit_actions.parquet").count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} == {"no_session", "no_time"}


def test_a_long_session_is_cut_into_bounded_pieces(spark):
    day = dt.date(2026, 4, 1)
    busy = [action(day, "busy", f"{i // 3600:02d}:{i // 60 % 60:02d}:{i % 60:02d}", page=i % 7) for i in range(0, 5000, 2)]
    rows = busy + [action(day, "busy", None, page=p) for p in range(3)] + [action(day, "calm")] * 4
    random.Random(1).shuffle(rows)
    got = timelines.session_timelines(frame(spark, rows), piece_actions=100).orderBy("session_id", "piece").collect()
    long = [r for r in got if r.session_id == "busy"]
    assert [len(r.actions) for r in long] == [100] * 25 + [3] and [r.first_step for r in long] == list(range(1, 2504, 100))
    times = [a.action_time for r in long for a in r.actions]
    assert times[:2500] == [b[4] for b in busy] and times[2500:] == [None] * 3
    assert [(a.copies, r.first_step) for r in got if r.session_id == "calm" for a in r.actions] == [(4, 1)]


def test_reports_on_bucketed_actions_shuffle_nothing(spark, scratch):
    rows = frame(spark, [action(dt.date(2026, 4, 1 + i % 9), f"s{i % 40}", page=i) for i in range(400)]
                 + [action(dt.date(2026, 4, 2), "busy", page=i) for i in range(200)] + [action(dt.date(2026, 4, 2), None)])
    bucketed, busy = store_by_session(rows, unique_name("by_session"), scratch + "/t", buckets=4, busy_rows=100)
    assert {r.session_id for r in busy.collect()} == {"busy"} and bucketed.count() == 400
    plan = session_summary(bucketed)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    both = session_summary(bucketed).union(session_summary(busy)).collect()
    assert sorted(both) == sorted(session_summary(rows).collect())


def made_up_days(spark, seed):
    """Two versions of five days; sessions spread over neighbouring days, and some vanish with a day's new version."""
    draw = random.Random(seed)
    days = [dt.date(2026, 4, d) for d in range(1, 6)]

    def rows(day, version):
        return [action(day, f"s{(day.day + draw.randrange(3)) * 10 + draw.randrange(4) * version}", f"{draw.randrange(10, 20)}:00:00",
                       user=draw.randrange(5), keyword=draw.choice([None, "a", "b"])) for _ in range(draw.randrange(12))]

    return {d: rows(d, 1) for d in days}, {d: rows(d, 2) for d in days[1:4]}


@pytest.mark.parametrize("seed", [1, 2])
def test_session_table_equals_a_full_rebuild(spark, scratch, monkeypatch, seed):
    old, new = made_up_days(spark, seed)
    table = SessionTable(spark, scratch + "/sessions")
    table.create(frame(spark, sum(old.values(), [])))
    order = list(new) * 2
    random.Random(seed).shuffle(order)
    now = dict(old)
    for update, day in enumerate(order):
        now[day] = new[day]
        if update == 1:  # stops after the new contents are staged, before they are in place
            with monkeypatch.context() as stop:
                replace = SessionTable._replace
                stop.setattr(SessionTable, "_replace", lambda self, rows, name, by: 1 / 0 if name == "sessions" else replace(self, rows, name, by))
                with pytest.raises(ZeroDivisionError):
                    table.replace_day(frame(spark, new[day]), day, update)
        table.replace_day(frame(spark, new[day]), day, update)
    expected = session_summary(frame(spark, sum(now.values(), [])))
    assert sorted(table.summaries().collect(), key=str) == sorted(expected.collect(), key=str)


def test_a_replaced_day_moves_whole_rows_of_touched_first_days_only(spark, scratch):
    days = [dt.date(2026, 4, d) for d in range(1, 10)]
    table = SessionTable(spark, scratch + "/sessions")
    table.create(frame(spark, [action(d, f"s{d.day}") for d in days] + [action(d, "long") for d in days[4:6]]))
    new = table._shares(frame(spark, [action(days[4], "s2"), action(days[4], "new")]))
    # The day itself, the day that "long" now starts on, and that of the session that goes on.
    assert table._first_days(new, days[4]) == [days[1], days[4], days[5]]
    plan = table._staged(new, days[4])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2  # the new day's actions, then the rows filed under those days


def test_profiles_as_of_the_start(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-04-0{text}")
    exports = spark.createDataFrame(
        [(1, 7, at("1 09:00"), "age=30|city=A"), (2, 7, at("1 10:00"), "age=31"), (3, 7, at("1 10:00"), "age=32"), (3, 7, at("1 10:00"), "age=32"),
         (4, 7, at("3 10:00"), None), (5, 8, at("5 10:00"), "age=50")], "export_id long, user_id long, exported_at timestamp_ntz, record string")
    sessions = spark.createDataFrame(
        [("before", 7, at("1 08:00")), ("same", 7, at("1 10:00")), ("hour", 7, at("1 10:01")), ("later", 7, at("4 10:00")), ("none", 8, at("5 10:00")),
         ("no user", None, at("5 10:00")), ("no start", 7, None)], "session_id string, user_id long, start_time timestamp_ntz")
    got = {r.session_id: (r.export_id, r.age, r.city) for r in timelines.profiles_at_start(sessions, exports).collect()}
    nothing = (None, None, None)
    assert got == {"before": nothing, "same": (1, 30, "A"), "hour": (3, 32, None), "later": (3, 32, None), "none": nothing,
                   "no user": nothing, "no start": nothing}


def test_estimates_of_every_period(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {(r.start_day, r.end_day): r[2:] for r in history.period_uniques(spark, data_dir).collect()}
    exact = duckdb.sql(f"""WITH a AS (SELECT * FROM '{data_dir}/visit_actions.parquet'), d AS (SELECT DISTINCT the_date AS d FROM a)
      SELECT s.d, e.d, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
      FROM d s JOIN d e ON s.d <= e.d JOIN a ON the_date BETWEEN s.d AND e.d GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for start, end, actions, users, sessions in exact:
        n, users_est, sessions_est = got[start, end]
        assert n == actions and abs(users_est - users) <= 0.05 * users and abs(sessions_est - sessions) <= 0.05 * sessions


def test_periods_without_days_or_users(spark):
    empty = frame(spark, [])
    assert uniques.period_uniques(uniques.daily_sketches(empty)).count() == 0
    rows = frame(spark, [action(dt.date(2026, 4, 1), None, user=None)])
    assert [tuple(r)[2:] for r in uniques.period_uniques(uniques.daily_sketches(rows)).collect()] == [(1, 0.0, 0.0)]
