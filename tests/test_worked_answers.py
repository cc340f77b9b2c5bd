"""Whole jobs over one small made-up shop, with every answer worked out by hand."""

import datetime as dt
import os
from collections import Counter

import pytest

from clicklens.plans import activity, audience, tasks
from clicklens.schemas import ACTION_LOG_LINES, ANALYSIS_TASKS, PRODUCT_CATALOG, PROFILE_EXPORTS
from tests.fixtures import D20, D21, SESSION_ROWS, action, actions_df, log_line, users_df, write_tables

ROWS = SESSION_ROWS + [
    SESSION_ROWS[-1],  # delivered twice
    action(D21, 1, None, 1, "2018-09-20 08:00:00", city=2),  # late, without a session
    action(D21, 2, "s5", 1, "2018-02-30 08:00:00"),  # at no real time
]
WHOLE_DAY, WOMEN = 1, 2
TASKS = [
    (WHOLE_DAY, '{"startDate": "2018-09-20", "endDate": "2018-09-20"}'),
    (WOMEN, '{"startDate": "2018-09-20", "endDate": "2018-09-21", "sex": "female", "startAge": "20", "cities": "Halvik, Rundle", "categoryIds": "5,,x"}'),
    (3, '{"startDate": "2018-09-22", "endDate": "2018-09-21"}'),
    (4, None),
]
EXPORTS = [
    (1, 1, dt.datetime(2018, 1, 1), "age=31|city=Old|sex=female"),
    (2, 1, dt.datetime(2018, 1, 2), "age=x|professional=chef|city=New|tags=a,,b"),
    (3, 7, dt.datetime(2018, 1, 1), "age=50|city=|city=Rundle"),
    (4, 2, dt.datetime(2018, 1, 3), None),
]
LINES = [
    log_line(), "", log_line() + "\tmore", log_line(level="[WARN]"), log_line(user="12x"), log_line(the_date="2018-9-20"),
    log_line(session="null"), log_line(time="2018-02-30 09:00:00"), log_line(time="2018-09-20 10:00:00") + "\r",
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    none = (None,) * 4
    return write_tables(
        spark, str(tmp_path_factory.mktemp("shop")), visit_actions=actions_df(spark, ROWS), user_profiles=users_df(spark),
        product_catalog=spark.createDataFrame([(52, "lamp", '{"product_status": 1}'), (50, "rug", None)], PRODUCT_CATALOG),
        analysis_tasks=spark.createDataFrame([(i, "t", *none, "created", p) for i, p in TASKS], ANALYSIS_TASKS),
        profile_exports=spark.createDataFrame(EXPORTS, PROFILE_EXPORTS),
        action_log_lines=spark.createDataFrame([("2018/9/20", "a.log", i, x) for i, x in enumerate(LINES, 1)], ACTION_LOG_LINES))

OF_ONE_DAY = {
    audience.task_session_counts: [(1, 7, 7, 4)],
    audience.session_start_hour_counts: [("2018-09-20_09", 1), ("2018-09-20_10", 1), ("2018-09-20_11", 1), ("2018-09-20_23", 1)],
    # cohort, sessions, users, seconds, steps
    audience.age_cohort_breakdown: [(1980, 1, 1, 30, 2), (1990, 1, 1, 3, 3), (None, 2, 2, 0, 2)],
    audience.dimension_breakdown: [
        ("city", "Halvik", 2, 2, 3, 4), ("city", "Rundle", 1, 1, 30, 2), ("city", None, 1, 1, 0, 1),
        ("professional", "chef", 1, 1, 30, 2), ("professional", "teacher", 2, 2, 3, 4), ("professional", None, 1, 1, 0, 1),
        ("sex", "Female", 1, 1, 0, 1), ("sex", "female", 1, 1, 3, 3), ("sex", "male", 1, 1, 30, 2), ("sex", None, 1, 1, 0, 1)],
    # Only categories with a count above zero are ranked.
    audience.top_categories_by_measure: [("clicks", 1, 5, 2), ("clicks", 2, 7, 1), ("orders", 1, 5, 1), ("orders", 2, 7, 1), ("pays", 1, 7, 1)],
}


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("job", OF_ONE_DAY, ids=lambda job: job.__name__)
def test_job_of_a_task(spark, shop, job):
    assert in_order(job(spark, shop, WHOLE_DAY).collect()) == in_order(OF_ONE_DAY[job])


def test_action_types_ids_and_times(spark, shop):
    kinds = Counter(r.action_type for r in activity.classify_actions(spark, shop).collect())
    assert kinds == {"click": 5, "search": 2, "order": 1, "pay": 1, "other": 2}
    ids = Counter((r.entity, r.role, r.id) for r in activity.explode_id_lists(spark, shop).collect())
    assert ids == {("category", "click", 5): 4, ("category", "click", 7): 1, ("product", "click", 50): 1, ("product", "click", 51): 1,
                   ("product", "click", 52): 2, ("product", "click", 70): 1, ("category", "order", 5): 1, ("category", "order", 7): 1,
                   ("product", "order", 50): 1, ("category", "pay", 7): 1, ("product", "pay", 70): 1}
    times = {r.session_id: (r.canonical, r.date_key, r.bad) for r in activity.normalize_action_times(spark, shop).where("the_date = '2018-09-21'").collect()}
    assert times == {"s4": ("2018-09-21 00:00:30", "20180921", False), None: ("2018-09-20 08:00:00", "20180920", False), "s5": (None, None, True)}


def test_sessions_with_their_users(spark, shop):
    got = {r.session_id: tuple(r)[4:] for r in audience.session_user_enrich(spark, shop, WHOLE_DAY).collect()}
    assert got == {"s1": (3, 3, 30, "teacher", "Halvik", "female"), "s2": (30, 2, 41, "chef", "Rundle", "male"),
                   "s3": (0, 1, None, "teacher", "Halvik", "Female"), "s4": (0, 1, None, None, None, None)}
    assert [r.session_id for r in audience.session_audience_filter(spark, shop, WOMEN).collect()] == ["s1"]
    # Text items are kept exactly, with their spaces; ids are trimmed.
    params = tasks.task_params(spark, shop).where(f"task_id = {WOMEN}").first()
    assert tuple(params) == (WOMEN, D20, D21, 20, None, None, ["Halvik", " Rundle"], "female", None, [5])
