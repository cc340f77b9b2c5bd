"""Jobs over the whole fact table: counts, daily measures, per-user and
per-city activity, late arrivals, repeated deliveries and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import actions as act
from clicklens.operators import activity
from clicklens.operators import paths
from clicklens.plans import sqlparts as q
from clicklens.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def latest_load_day(actions: DataFrame) -> dt.date:
    """The newest load day of the fact table (a one-row aggregate)."""
    day = actions.agg(F.max("the_date").alias("d")).collect()[0]["d"]
    if day is None:
        raise ValueError("the fact table is empty")
    return day


_LATEST = "(SELECT max(the_date) FROM visit_actions)"


def total_action_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the fact table, repeats and rows without a session included."""
    return activity.count_rows(_actions(spark, data_dir))


TOTAL_ACTION_COUNT_SQL = "SELECT count(*) AS n FROM visit_actions"


def day_action_count(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """Rows of one load day (default: the newest)."""
    actions = _actions(spark, data_dir)
    return activity.count_day(actions, day or latest_load_day(actions))


DAY_ACTION_COUNT_SQL = f"SELECT {_LATEST} AS day, count(*) AS n FROM visit_actions WHERE the_date = {_LATEST}"


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with empty text cleaned to NULL and its type: search, click, order, pay or other."""
    return act.classify_actions(_actions(spark, data_dir))


def _c(x: str) -> str:
    return q.clean(x)


CLASSIFY_ACTIONS_SQL = f"""
SELECT the_date, user_id, {_c('session_id')} AS session_id, page_id, {_c('action_time')} AS action_time,
  {_c('search_keyword')} AS search_keyword, click_category_id, click_product_id,
  {_c('order_category_ids')} AS order_category_ids, {_c('order_product_ids')} AS order_product_ids,
  {_c('pay_category_ids')} AS pay_category_ids, {_c('pay_product_ids')} AS pay_product_ids, city_id,
  CASE WHEN {_c('search_keyword')} IS NOT NULL THEN 'search'
       WHEN click_product_id IS NOT NULL THEN 'click'
       WHEN {_c('order_category_ids')} IS NOT NULL OR {_c('order_product_ids')} IS NOT NULL THEN 'order'
       WHEN {_c('pay_category_ids')} IS NOT NULL OR {_c('pay_product_ids')} IS NOT NULL THEN 'pay'
       ELSE 'other' END AS action_type
FROM visit_actions"""


def explode_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clicked, ordered or paid category and product id of every action."""
    return act.explode_id_lists(_actions(spark, data_dir))


EXPLODE_ID_LISTS_SQL = f"""
SELECT session_id, 'category' AS entity, 'click' AS role, click_category_id AS id FROM visit_actions
  WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL
UNION ALL SELECT session_id, 'product', 'click', click_product_id FROM visit_actions WHERE click_product_id IS NOT NULL
UNION ALL SELECT session_id, 'category', 'order', unnest({q.int_items('order_category_ids')}) FROM visit_actions
UNION ALL SELECT session_id, 'product', 'order', unnest({q.int_items('order_product_ids')}) FROM visit_actions
UNION ALL SELECT session_id, 'category', 'pay', unnest({q.int_items('pay_category_ids')}) FROM visit_actions
UNION ALL SELECT session_id, 'product', 'pay', unnest({q.int_items('pay_product_ids')}) FROM visit_actions"""


def normalize_action_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed timestamp, canonical text and day key of every action time; bad marks text that does not parse."""
    return act.normalize_action_times(_actions(spark, data_dir))


NORMALIZE_ACTION_TIMES_SQL = f"""
SELECT the_date, session_id, action_time, {q.ts(_c('action_time'))} AS action_ts,
  strftime({q.ts(_c('action_time'))}, '%Y-%m-%d %H:%M:%S') AS canonical,
  strftime({q.ts(_c('action_time'))}, '%Y%m%d') AS date_key,
  ({_c('action_time')} IS NOT NULL AND {q.ts(_c('action_time'))} IS NULL) AS bad
FROM visit_actions"""


def repeated_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows delivered more than once, with their number of copies."""
    return act.repeated_rows(_actions(spark, data_dir))


REPEATED_ACTION_ROWS_SQL = f"""
SELECT {q.ACTION_COLS}, count(*) AS copies FROM visit_actions GROUP BY ALL HAVING count(*) >= 2"""


def action_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per day, hour and minute of their own valid action time."""
    return activity.time_rollup(_actions(spark, data_dir))


ACTION_TIME_ROLLUP_SQL = f"""
WITH t AS (SELECT {q.ts('action_time')} AS t FROM visit_actions)
SELECT 'day' AS grain, strftime(t, '%Y%m%d') AS key, count(*) AS n FROM t WHERE t IS NOT NULL GROUP BY 2
UNION ALL SELECT 'hour', strftime(t, '%Y-%m-%d_%H'), count(*) FROM t WHERE t IS NOT NULL GROUP BY 2
UNION ALL SELECT 'minute', strftime(t, '%Y%m%d%H%M'), count(*) FROM t WHERE t IS NOT NULL GROUP BY 2"""


def daily_action_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: sessions, and those with a search, click, order and payment."""
    return activity.daily_funnel(_actions(spark, data_dir))


DAILY_ACTION_FUNNEL_SQL = f"""
WITH k AS (
  SELECT the_date, session_id,
    CASE WHEN {_c('search_keyword')} IS NOT NULL THEN 'search'
         WHEN click_product_id IS NOT NULL THEN 'click'
         WHEN {_c('order_category_ids')} IS NOT NULL OR {_c('order_product_ids')} IS NOT NULL THEN 'order'
         WHEN {_c('pay_category_ids')} IS NOT NULL OR {_c('pay_product_ids')} IS NOT NULL THEN 'pay' END AS kind
  FROM visit_actions WHERE session_id IS NOT NULL
), s AS (
  SELECT the_date, session_id, bool_or(kind = 'search') AS se, bool_or(kind = 'click') AS cl,
    bool_or(kind = 'order') AS od, bool_or(kind = 'pay') AS pa
  FROM k GROUP BY 1, 2
)
SELECT the_date, count(*) AS sessions, count(*) FILTER (WHERE se) AS with_search,
  count(*) FILTER (WHERE cl) AS with_click, count(*) FILTER (WHERE od) AS with_order,
  count(*) FILTER (WHERE pa) AS with_pay
FROM s GROUP BY 1"""


def daily_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: sessions, single-action sessions and their share."""
    return activity.daily_bounce(_actions(spark, data_dir))


DAILY_BOUNCE_RATE_SQL = f"""
WITH s AS (SELECT the_date, session_id, count(*) AS steps FROM visit_actions WHERE session_id IS NOT NULL GROUP BY 1, 2)
SELECT the_date, count(*) AS sessions, count(*) FILTER (WHERE steps = 1) AS single,
  {q.share('count(*) FILTER (WHERE steps = 1)', 'count(*)')} AS bounce_rate
FROM s GROUP BY 1"""


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: active users and those seen for the first time."""
    return activity.daily_new_users(_actions(spark, data_dir))


DAILY_NEW_USERS_SQL = """
WITH d AS (SELECT DISTINCT user_id, the_date FROM visit_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(the_date) AS first_day FROM d GROUP BY 1)
SELECT d.the_date, count(*) AS active_users, count(*) FILTER (WHERE d.the_date = f.first_day) AS new_users
FROM d JOIN f USING (user_id) GROUP BY 1"""


def city_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, sessions and users per load day and action city."""
    return activity.city_daily(_actions(spark, data_dir))


CITY_DAILY_ACTIVITY_SQL = """
SELECT the_date, city_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(DISTINCT user_id) AS users
FROM visit_actions GROUP BY 1, 2"""


def partition_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows, rows without a valid time, and late and early arrivals."""
    return activity.partition_mismatch(_actions(spark, data_dir))


PARTITION_DATE_MISMATCH_SQL = f"""
WITH t AS (SELECT the_date, CAST({q.ts('action_time')} AS DATE) AS d FROM visit_actions)
SELECT the_date, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS untimed,
  count(*) FILTER (WHERE d < the_date) AS late, count(*) FILTER (WHERE d > the_date) AS early
FROM t GROUP BY 1"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: actions, sessions, active days, first and last day."""
    return activity.user_activity(_actions(spark, data_dir))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS actions, count(DISTINCT session_id) AS sessions,
  count(DISTINCT the_date) AS active_days, min(the_date) AS first_day, max(the_date) AS last_day
FROM visit_actions WHERE user_id IS NOT NULL GROUP BY 1"""


def unknown_user_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: keyed rows and sessions whose user is missing from the user table."""
    return activity.unknown_user_actions(_actions(spark, data_dir), read_table(spark, data_dir, "user_profiles"))


UNKNOWN_USER_ACTIONS_SQL = """
SELECT the_date, count(*) AS unknown_rows, count(DISTINCT session_id) AS unknown_sessions
FROM visit_actions a
WHERE session_id IS NOT NULL
  AND (user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.user_id = a.user_id))
GROUP BY 1"""


def trailing_window_activity(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Activity over the 1, 3 and 7 whole days before the run date (default:
    the day after the newest load day)."""
    actions = _actions(spark, data_dir)
    run_date = run_date or latest_load_day(actions) + dt.timedelta(days=1)
    return activity.trailing_windows(actions, run_date)


TRAILING_WINDOW_ACTIVITY_SQL = f"""
WITH r AS (SELECT {_LATEST} + 1 AS run), p AS (SELECT unnest([1, 3, 7]) AS days)
SELECT CAST(p.days AS INTEGER) AS days, CAST(r.run - p.days AS DATE) AS start_day, CAST(r.run - 1 AS DATE) AS end_day,
  count(a.the_date) AS actions, count(DISTINCT a.session_id) AS sessions, count(DISTINCT a.user_id) AS users
FROM p CROSS JOIN r LEFT JOIN visit_actions a ON a.the_date BETWEEN r.run - p.days AND r.run - 1
GROUP BY 1, 2, 3"""


def approx_daily_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: HyperLogLog estimates of distinct users and sessions (1% relative error)."""
    return activity.approx_daily_uniques(_actions(spark, data_dir))


def approx_visit_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: sketch estimates of the median, 90th and 99th percentile visit length."""
    return activity.approx_visit_length_quantiles(_actions(spark, data_dir))


def page_entry_exit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions starting and ending on each page, over all days."""
    return paths.entry_exit_counts(_actions(spark, data_dir))


PAGE_ENTRY_EXIT_COUNTS_SQL = f"""
WITH k AS (
  SELECT session_id, {q.ts('action_time')} AS t, page_id FROM visit_actions
  WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND {q.ts('action_time')} IS NOT NULL
), s AS (
  SELECT session_id, arg_min(page_id, (t, page_id)) AS entry, arg_max(page_id, (t, page_id)) AS exit FROM k GROUP BY 1
), e AS (
  SELECT entry AS page_id, 1 AS en, 0 AS ex FROM s UNION ALL SELECT exit, 0, 1 FROM s
)
SELECT page_id, CAST(sum(en) AS BIGINT) AS entries, CAST(sum(ex) AS BIGINT) AS exits FROM e GROUP BY 1"""


def daily_category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, orders and payments per load day and category: the daily
    series behind the category rankings."""
    return act.role_counts(_actions(spark, data_dir), "category", "category_id", by=["the_date"])


DAILY_CATEGORY_ACTIVITY_SQL = f"""
WITH r AS (
  SELECT the_date, click_category_id AS id, 'click' AS role FROM visit_actions
    WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL
  UNION ALL SELECT the_date, unnest({q.int_items('order_category_ids')}), 'order' FROM visit_actions
  UNION ALL SELECT the_date, unnest({q.int_items('pay_category_ids')}), 'pay' FROM visit_actions
)
SELECT the_date, id AS category_id, count(*) FILTER (WHERE role = 'click') AS clicks,
  count(*) FILTER (WHERE role = 'order') AS orders, count(*) FILTER (WHERE role = 'pay') AS pays
FROM r GROUP BY 1, 2"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the day they were first seen and the number of days since:
    users active on that later day, the cohort's size, and the share still
    active."""
    return activity.retention(_actions(spark, data_dir))


USER_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, the_date FROM visit_actions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(the_date) AS cohort_day FROM d GROUP BY 1),
o AS (SELECT f.cohort_day, CAST(d.the_date - f.cohort_day AS INTEGER) AS day_offset FROM d JOIN f USING (user_id)),
c AS (SELECT cohort_day, day_offset, count(*) AS users FROM o GROUP BY 1, 2),
s AS (SELECT cohort_day, users AS cohort_users FROM c WHERE day_offset = 0)
SELECT c.cohort_day, c.day_offset, c.users, s.cohort_users, {q.share('c.users', 's.cohort_users')} AS retention
FROM c JOIN s USING (cohort_day)"""
