"""Jobs over all days: the clean action table, session timelines, stored session tables, and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.cleaning import strict_time
from clicklens.operators import actions as act
from clicklens.operators import sequences, timelines, uniques
from clicklens.operators.sessions import keyed_rows, session_summary
from clicklens.plans import etl
from clicklens.plans import sqlparts as q
from clicklens.plans.audience import DEFAULT_TASK_ID, TaskTables
from clicklens.plans.catalog import EXPORTED_PROFILES_SQL
from clicklens.sources.session_store import SessionTable, store_by_session
from clicklens.sources.tables import read_table
from clicklens.workspace import new_run_dir, unique_name


def clean_action_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the usable actions, typed and each once, filed by their own day; returns that table.

    Rows that can't be analysed are written beside it, unchanged and with the reason.
    """
    actions, path = read_table(spark, data_dir, "visit_actions"), out_path or new_run_dir(spark, "clean-actions")
    actions.withColumn("reason", act.unusable()).where("reason IS NOT NULL").write.parquet(f"{path}/quarantine")
    clean = act.clean_actions(actions)
    clean.hint("rebalance", "action_day").write.partitionBy("action_day").parquet(f"{path}/actions")
    return spark.read.schema(clean.schema).parquet(f"{path}/actions").select(clean.columns)


_LISTS = ", ".join(f"CASE WHEN len({q.int_items(c)}) > 0 THEN {q.int_items(c)} END AS {c}" for c in act.LIST_COLUMNS)
CLEAN_ACTION_TABLE_SQL = f"""
WITH a AS (SELECT *, {q.ts('action_time')} AS t FROM visit_actions),
c AS (SELECT CAST(t AS DATE) AS action_day, t AS action_ts, user_id, session_id, page_id,
  CASE WHEN {q.clean('search_keyword')} IS NOT NULL THEN 'search' WHEN click_product_id IS NOT NULL THEN 'click'
       WHEN {q.clean('order_category_ids')} IS NOT NULL OR {q.clean('order_product_ids')} IS NOT NULL THEN 'order'
       WHEN {q.clean('pay_category_ids')} IS NOT NULL OR {q.clean('pay_product_ids')} IS NOT NULL THEN 'pay' ELSE 'other' END AS action_type,
  {q.clean('search_keyword')} AS search_keyword, CASE WHEN click_product_id IS NOT NULL THEN click_category_id END AS click_category_id,
  click_product_id, {_LISTS}, city_id, the_date
  FROM a WHERE {q.clean('session_id')} IS NOT NULL AND t IS NOT NULL)
SELECT * EXCLUDE (the_date), min(the_date) AS load_day, count(*) AS copies FROM c GROUP BY ALL"""


def session_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session's actions in order, in pieces of at most 1000."""
    return timelines.session_timelines(read_table(spark, data_dir, "visit_actions"))


# One row per action of the timelines, with its number in the session.
TIMELINE_STEPS_SQL = f"""
WITH a AS (SELECT {q.ACTION_COLS}, count(*) AS copies FROM visit_actions WHERE session_id IS NOT NULL GROUP BY ALL)
SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY {q.ts('action_time')} ASC NULLS LAST,
  {', '.join(f'{c} ASC NULLS FIRST' for c in q.ACTION_COLS.split(', ') if c != 'session_id')}) AS step,
  {', '.join(c for c in q.ACTION_COLS.split(', ') if c != 'session_id')}, copies
FROM a"""


def stored_tables(spark: SparkSession, data_dir: str, task_id: int) -> list[TaskTables]:
    """The task's tables over actions stored by session: once for ordinary and once for very long sessions."""
    t = TaskTables.read(spark, data_dir, task_id)
    parts = store_by_session(t.actions, unique_name("actions_by_session"), new_run_dir(spark, "actions-by-session"),
                             buckets=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return [TaskTables(part, t.users, read_table(spark, data_dir, "analysis_tasks"), task_id) for part in parts]


def bucketed_session_summary(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The task's session summaries from actions stored by session, without a shuffle of the bucketed ones."""
    bucketed, busy = (session_summary(t.rows()) for t in stored_tables(spark, data_dir, task_id))
    return bucketed.union(busy)


def bucketed_audience_actions(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The actions of the task's audience from actions stored by session: only the qualifying ids are shuffled."""
    bucketed, busy = (t.restrict(t.rows()) for t in stored_tables(spark, data_dir, task_id))
    return bucketed.union(busy.select(bucketed.columns)).select(q.ACTION_COLS.split(", "))


def session_table_refresh(spark: SparkSession, table: str, lines: DataFrame, folder: str) -> DataFrame:
    """Load every day with a log directory into the fact table and bring the session table below `folder`
    up to date after each; returns the session table.  A rerun goes on after the last finished day."""
    sessions, ledger = SessionTable(spark, folder), f"{folder}/finished"
    sessions.create(etl.read_fact_table(spark, table))
    done = etl.finished_days(spark, ledger)
    for day in sorted(r.day for r in etl.log_days(lines).select("day").collect()):
        if day not in done:
            etl.load_day(spark, table, lines, day)
            sessions.replace_day(etl.read_fact_table(spark, table).where(F.col("the_date") == F.lit(day)), day, update=len(done))
            spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(ledger)
            done.add(day)
    return sessions.summaries()


def session_profiles_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session with its user's attributes as last exported before it began."""
    sessions = keyed_rows(read_table(spark, data_dir, "visit_actions")).groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min(strict_time("action_time")).alias("start_time"))
    return timelines.profiles_at_start(sessions, read_table(spark, data_dir, "profile_exports"))


SESSION_PROFILES_AT_START_SQL = f"""
WITH s AS (SELECT session_id, min(user_id) AS user_id, min({q.ts('action_time')}) AS start_time
           FROM visit_actions WHERE session_id IS NOT NULL GROUP BY 1),
u AS ({EXPORTED_PROFILES_SQL}),
x AS (SELECT session_id, arg_max(u, (exported_at, export_id)) AS u FROM s JOIN u ON u.user_id = s.user_id AND exported_at < start_time GROUP BY 1)
SELECT s.session_id, s.user_id, s.start_time, x.u.export_id, x.u.exported_at, x.u.age, x.u.professional, x.u.city, x.u.sex
FROM s LEFT JOIN x ON x.session_id = s.session_id"""


def period_uniques(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Actions and estimated distinct users and sessions of every period, from one stored summary per load day."""
    path = out_path or new_run_dir(spark, "daily-sketches")
    uniques.daily_sketches(read_table(spark, data_dir, "visit_actions")).write.parquet(path)
    return uniques.period_uniques(spark.read.parquet(path))


def frequent_page_sequences(spark: SparkSession, data_dir: str, least_share: float = 0.02) -> DataFrame:
    """Page sequences of any length that at least 2% of all sessions follow, detours allowed."""
    return sequences.frequent_sequences(read_table(spark, data_dir, "visit_actions"), least_share)
