"""DuckDB check queries for the task audience jobs.  Each is a template
with a {task_id} (and, where needed, {as_of_year}) placeholder."""

from __future__ import annotations

from clicklens.operators.distributions import VISIT_BUCKETS
from clicklens.plans import sqlparts as q

_PARAMS = f"""p AS (
  SELECT task_id,
    {q.day(q.task_text('startDate'))} AS sd, {q.day(q.task_text('endDate'))} AS ed,
    {q.task_text('startAge')} AS sa, {q.task_text('endAge')} AS ea,
    {q.task_text('professionals')} AS pr, {q.task_text('cities')} AS ci,
    {q.task_text('sex')} AS sx, {q.task_text('keywords')} AS kw, {q.task_text('categoryIds')} AS cat
  FROM analysis_tasks WHERE task_id = {{task_id}}
)"""

_ROWS = """r AS (
  SELECT a.*, p.kw, p.cat FROM visit_actions a CROSS JOIN p
  WHERE a.the_date BETWEEN p.sd AND p.ed AND a.session_id IS NOT NULL
)"""

_SESSIONS = f"""s AS (
  SELECT session_id, min(user_id) AS user_id,
    min({q.ts('action_time')}) AS start_time, max({q.ts('action_time')}) AS end_time,
    count(*) AS step_length,
    bool_or(coalesce(list_contains({q.raw_items('kw')}, search_keyword), false)) AS kw_hit,
    bool_or(click_product_id IS NOT NULL AND
            coalesce(list_contains({q.raw_items('cat')}, CAST(click_category_id AS VARCHAR)), false)) AS cat_hit
  FROM r GROUP BY session_id
)"""

_QUALIFIED = f"""qs AS (
  SELECT s.session_id, s.user_id, s.start_time, s.end_time, {q.hour('s.start_time')} AS start_hour,
    date_diff('second', s.start_time, s.end_time) AS visit_length, s.step_length,
    u.age, u.professional, u.city, u.sex
  FROM s CROSS JOIN p LEFT JOIN user_profiles u ON u.user_id = s.user_id
  WHERE (p.kw IS NULL OR s.kw_hit)
    AND (p.cat IS NULL OR s.cat_hit)
    AND (p.sa IS NULL OR p.ea IS NULL OR coalesce(u.age BETWEEN {q.int32('p.sa')} AND {q.int32('p.ea')}, false))
    AND (p.pr IS NULL OR coalesce(list_contains({q.raw_items('p.pr')}, u.professional), false))
    AND (p.ci IS NULL OR coalesce(list_contains({q.raw_items('p.ci')}, u.city), false))
    AND (p.sx IS NULL OR coalesce(u.sex = p.sx, false))
)"""

AUDIENCE_PREFIX = f"WITH {_PARAMS},\n{_ROWS},\n{_SESSIONS},\n{_QUALIFIED}"

SESSION_AUDIENCE_FILTER_SQL = AUDIENCE_PREFIX + "\nSELECT session_id, user_id FROM qs"

AUDIENCE_ACTIONS_SQL = (
    f"WITH {_PARAMS},\n{_ROWS},\n{_SESSIONS},\n{_QUALIFIED}\n"
    f"SELECT {q.ACTION_COLS} FROM visit_actions a CROSS JOIN p "
    "WHERE a.the_date BETWEEN p.sd AND p.ed AND a.session_id IN (SELECT session_id FROM qs)"
)

SESSION_START_HOUR_COUNTS_SQL = AUDIENCE_PREFIX + (
    "\nSELECT start_hour, count(*) AS n FROM qs WHERE start_hour IS NOT NULL GROUP BY start_hour"
)

SESSION_TIME_SAMPLE_SQL = AUDIENCE_PREFIX + """,
h AS (SELECT start_hour, count(*) AS c FROM qs WHERE start_hour IS NOT NULL GROUP BY start_hour),
hq AS (
  SELECT start_hour, c, sum(c) OVER (ORDER BY start_hour) AS cum, sum(c) OVER () AS total FROM h
),
quota AS (
  SELECT start_hour, (least(100, total) * cum) // total - (least(100, total) * (cum - c)) // total AS quota FROM hq
),
ranked AS (
  SELECT session_id, start_hour,
    row_number() OVER (PARTITION BY start_hour ORDER BY md5('42:' || session_id), session_id) AS pick
  FROM qs WHERE start_hour IS NOT NULL
)
SELECT r.session_id, r.start_hour FROM ranked r JOIN quota USING (start_hour) WHERE r.pick <= quota.quota"""


def _buckets(column: str, buckets) -> str:
    rows = []
    for pos, (label, lo, hi) in enumerate(buckets):
        cond = f"{column} >= {lo}" if hi is None else f"{column} BETWEEN {lo} AND {hi}"
        rows.append(f"SELECT {pos} AS pos, '{label}' AS bucket, count(*) FILTER (WHERE {cond}) AS n FROM v")
    return " UNION ALL ".join(rows)


def distribution_sql(column: str, buckets) -> str:
    return AUDIENCE_PREFIX + f""",
v AS (SELECT {column} FROM qs WHERE {column} IS NOT NULL),
b AS ({_buckets(column, buckets)})
SELECT bucket, CAST(n AS BIGINT) AS n, {q.share('n', '(SELECT count(*) FROM v)')} AS share FROM b ORDER BY pos"""


_CATEGORY_ROWS = f"""cr AS (
  SELECT click_category_id AS category_id, 'click' AS role FROM r
    WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL
      AND session_id IN (SELECT session_id FROM qs)
  UNION ALL
  SELECT unnest({q.int_items('order_category_ids')}) AS category_id, 'order' AS role FROM r
    WHERE session_id IN (SELECT session_id FROM qs)
  UNION ALL
  SELECT unnest({q.int_items('pay_category_ids')}) AS category_id, 'pay' AS role FROM r
    WHERE session_id IN (SELECT session_id FROM qs)
),
cc AS (
  SELECT category_id, count(*) FILTER (WHERE role = 'click') AS clicks,
    count(*) FILTER (WHERE role = 'order') AS orders, count(*) FILTER (WHERE role = 'pay') AS pays
  FROM cr GROUP BY category_id
)"""

CATEGORY_ROLE_COUNTS_SQL = AUDIENCE_PREFIX + ",\n" + _CATEGORY_ROWS + "\nSELECT * FROM cc"

_TOP = """top AS (
  SELECT CAST(row_number() OVER (ORDER BY clicks DESC, orders DESC, pays DESC, category_id) AS INTEGER) AS rank,
    category_id, clicks, orders, pays
  FROM cc QUALIFY rank <= 10
)"""

TOP_CATEGORIES_SQL = AUDIENCE_PREFIX + ",\n" + _CATEGORY_ROWS + ",\n" + _TOP + "\nSELECT * FROM top"

TOP_CATEGORIES_BY_MEASURE_SQL = AUDIENCE_PREFIX + ",\n" + _CATEGORY_ROWS + """,
m AS (
  SELECT 'clicks' AS measure, category_id, clicks AS value FROM cc
  UNION ALL SELECT 'orders', category_id, orders FROM cc
  UNION ALL SELECT 'pays', category_id, pays FROM cc
)
SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, category_id) AS INTEGER) AS rank,
  category_id, value
FROM m WHERE value > 0 QUALIFY rank <= 10"""

TOP_SESSIONS_PER_CATEGORY_SQL = AUDIENCE_PREFIX + ",\n" + _CATEGORY_ROWS + ",\n" + _TOP + """,
sc AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM r
  WHERE click_product_id IS NOT NULL AND click_category_id IN (SELECT category_id FROM top)
    AND session_id IN (SELECT session_id FROM qs)
  GROUP BY 1, 2
)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS INTEGER) AS rank,
  session_id, clicks
FROM sc QUALIFY rank <= 10"""

PAGE_CONVERSION_RATES_SQL = AUDIENCE_PREFIX + f""",
k AS (
  SELECT session_id, {q.ts('action_time')} AS t, page_id FROM r
  WHERE page_id IS NOT NULL AND {q.ts('action_time')} IS NOT NULL AND session_id IN (SELECT session_id FROM qs)
),
st AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY t, page_id) AS to_page FROM k
),
pc AS (SELECT page_id AS from_page, count(*) AS rows FROM k GROUP BY 1),
n AS (SELECT from_page, to_page, count(*) AS n FROM st WHERE to_page IS NOT NULL GROUP BY 1, 2)
SELECT n.from_page, n.to_page, n.n, {q.share('n.n', 'pc.rows')} AS rate FROM n JOIN pc USING (from_page)"""

SESSION_STEP_PATHS_SQL = PAGE_CONVERSION_RATES_SQL.split("st AS (")[0] + f"""
st AS (
  SELECT page_id AS first_page, lead(page_id) OVER w AS second_page, lead(page_id, 2) OVER w AS third_page
  FROM k WINDOW w AS (PARTITION BY session_id ORDER BY t, page_id)
),
pc AS (SELECT page_id AS first_page, count(*) AS rows FROM k GROUP BY 1),
n AS (SELECT first_page, second_page, third_page, count(*) AS n FROM st WHERE third_page IS NOT NULL GROUP BY 1, 2, 3)
SELECT rank() OVER (ORDER BY n DESC) AS rank, first_page, second_page, third_page, n, {q.share('n', 'pc.rows')} AS rate
FROM n JOIN pc USING (first_page)"""

AGE_COHORT_BREAKDOWN_SQL = AUDIENCE_PREFIX + """
SELECT CAST(floor(({as_of_year} - age) / 10) * 10 AS INTEGER) AS cohort, count(*) AS sessions,
  count(DISTINCT user_id) AS users, CAST(coalesce(sum(visit_length), 0) AS BIGINT) AS visit_seconds,
  CAST(sum(step_length) AS BIGINT) AS steps
FROM qs GROUP BY 1"""

DIMENSION_BREAKDOWN_SQL = AUDIENCE_PREFIX + """,
d AS (
  SELECT 'city' AS dimension, city AS value, * FROM qs
  UNION ALL SELECT 'professional', professional, * FROM qs
  UNION ALL SELECT 'sex', sex, * FROM qs
)
SELECT dimension, value, count(*) AS sessions, count(DISTINCT user_id) AS users,
  CAST(coalesce(sum(visit_length), 0) AS BIGINT) AS visit_seconds, CAST(sum(step_length) AS BIGINT) AS steps
FROM d GROUP BY 1, 2"""

_RANGE = f"""WITH {_PARAMS}"""

DATE_RANGE_ACTIONS_SQL = (
    _RANGE + f"\nSELECT {q.ACTION_COLS} FROM visit_actions a CROSS JOIN p WHERE a.the_date BETWEEN p.sd AND p.ed"
)

TASK_SESSION_COUNTS_SQL = _RANGE + """
SELECT CAST({task_id} AS BIGINT) AS task_id, count(a.the_date) AS n_actions, count(a.the_date) AS n_keyed,
  count(DISTINCT a.session_id) + CASE WHEN count(a.the_date) > count(a.session_id) THEN 1 ELSE 0 END AS n_sessions
FROM p LEFT JOIN visit_actions a ON a.the_date BETWEEN p.sd AND p.ed"""

# The summary of every session among the rows r.
SUMMARIES_SQL = f"""
SELECT session_id, min(user_id) AS user_id,
  min({q.ts('action_time')}) AS start_time, max({q.ts('action_time')}) AS end_time,
  {q.hour(f"min({q.ts('action_time')})")} AS start_hour,
  date_diff('second', min({q.ts('action_time')}), max({q.ts('action_time')})) AS visit_length,
  count(*) AS step_length,
  list_sort(list_distinct(list({q.clean('search_keyword')}))) AS keywords,
  list_sort(list_distinct(list(CASE WHEN click_product_id IS NOT NULL THEN click_category_id END))) AS clicked_categories
FROM r GROUP BY session_id"""

SESSION_SUMMARY_SQL = _RANGE + """,
r AS (SELECT a.* FROM visit_actions a CROSS JOIN p WHERE a.the_date BETWEEN p.sd AND p.ed AND a.session_id IS NOT NULL)
""" + SUMMARIES_SQL

SESSION_USER_ENRICH_SQL = _RANGE + f""",
r AS (SELECT a.* FROM visit_actions a CROSS JOIN p WHERE a.the_date BETWEEN p.sd AND p.ed AND a.session_id IS NOT NULL),
s AS (
  SELECT session_id, min(user_id) AS user_id,
    min({q.ts('action_time')}) AS start_time, max({q.ts('action_time')}) AS end_time,
    date_diff('second', min({q.ts('action_time')}), max({q.ts('action_time')})) AS visit_length,
    count(*) AS step_length
  FROM r GROUP BY session_id
)
SELECT s.*, u.age, u.professional, u.city, u.sex FROM s LEFT JOIN user_profiles u USING (user_id)"""

_ALL_VALID = f"""p AS (
  SELECT task_id,
    {q.day(q.task_text('startDate'))} AS sd, {q.day(q.task_text('endDate'))} AS ed,
    {q.task_text('startAge')} AS sa, {q.task_text('endAge')} AS ea,
    {q.task_text('professionals')} AS pr, {q.task_text('cities')} AS ci,
    {q.task_text('sex')} AS sx, {q.task_text('keywords')} AS kw, {q.task_text('categoryIds')} AS cat
  FROM analysis_tasks
  WHERE coalesce(json_valid(task_param) AND json_type(task_param) = 'OBJECT', false)
    AND {q.day(q.task_text('startDate'))} IS NOT NULL AND {q.day(q.task_text('endDate'))} IS NOT NULL
    AND {q.day(q.task_text('startDate'))} <= {q.day(q.task_text('endDate'))}
    AND ({q.task_text('startAge')} IS NULL OR {q.int32(q.task_text('startAge'))} IS NOT NULL)
    AND ({q.task_text('endAge')} IS NULL OR {q.int32(q.task_text('endAge'))} IS NOT NULL)
)"""

TASK_AUDIENCE_SIZES_SQL = f"""WITH {_ALL_VALID},
s AS (
  SELECT p.task_id, a.session_id, min(a.user_id) AS user_id, count(*) AS n,
    bool_or(coalesce(list_contains({q.raw_items('p.kw')}, a.search_keyword), false)) AS kw_hit,
    bool_or(a.click_product_id IS NOT NULL AND
            coalesce(list_contains({q.raw_items('p.cat')}, CAST(a.click_category_id AS VARCHAR)), false)) AS cat_hit
  FROM visit_actions a JOIN p ON a.the_date BETWEEN p.sd AND p.ed
  WHERE a.session_id IS NOT NULL GROUP BY 1, 2
),
qs AS (
  SELECT s.* FROM s JOIN p USING (task_id) LEFT JOIN user_profiles u ON u.user_id = s.user_id
  WHERE (p.kw IS NULL OR s.kw_hit) AND (p.cat IS NULL OR s.cat_hit)
    AND (p.sa IS NULL OR p.ea IS NULL OR coalesce(u.age BETWEEN {q.int32('p.sa')} AND {q.int32('p.ea')}, false))
    AND (p.pr IS NULL OR coalesce(list_contains({q.raw_items('p.pr')}, u.professional), false))
    AND (p.ci IS NULL OR coalesce(list_contains({q.raw_items('p.ci')}, u.city), false))
    AND (p.sx IS NULL OR coalesce(u.sex = p.sx, false))
)
SELECT p.task_id, count(qs.session_id) AS sessions, CAST(coalesce(sum(qs.n), 0) AS BIGINT) AS actions,
  count(DISTINCT qs.user_id) AS users
FROM p LEFT JOIN qs USING (task_id) GROUP BY 1"""

TASK_RESULT_STORE_SQL = (
    "SELECT CAST({task_id} AS BIGINT) AS task_id, bucket, n, share FROM ("
    + distribution_sql("visit_length", VISIT_BUCKETS)
    + ") d"
)
