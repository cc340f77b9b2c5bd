"""Session analysis of one task's audience, and audience sizes of every task.

A task names a date range and optional audience rules.  Sessions are built
from the rows of that range, so a session crossing the range's edge is cut
there.  The task row is the only thing read on the driver; its values enter
the plan as literals, so the date range prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.operators import distributions, paths, rankings, sampling
from clicklens.operators.filters import date_range
from clicklens.operators.sessions import (
    USER_ATTRIBUTES, audience_rows, audience_sessions, only_audience, session_summary as summarize,
    with_users,
)
from clicklens.operators.tasks import load_audience
from clicklens.plans.all_tasks import TaskSet
from clicklens.plans.etl import backfill_action_load
from clicklens.sources.tables import read_table

# The example task used when a job is run without choosing one: women who searched for some keywords.
DEFAULT_TASK_ID = 7


class TaskTables:
    """The three tables a task analysis reads, and the task's rules."""

    def __init__(self, actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int):
        self.actions, self.users = actions, users
        self.audience = load_audience(tasks, task_id)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, task_id: int) -> TaskTables:
        names = ("visit_actions", "user_profiles", "analysis_tasks")
        return cls(*[read_table(spark, data_dir, name) for name in names], task_id)

    def rows(self) -> DataFrame:
        return audience_rows(self.actions, self.audience)

    def rule_sessions(self) -> DataFrame | None:
        """The qualifying sessions when audience rules narrow them, else None
        (every session of the range qualifies)."""
        return self.sessions() if self.audience.has_rules else None

    def sessions(self, attach_users: bool = False) -> DataFrame:
        return audience_sessions(self.actions, self.users, self.audience, attach_users)

    def restrict(self, per_session: DataFrame, sessions: DataFrame | None = None) -> DataFrame:
        """Keep per-session rows of qualifying sessions.  Without audience
        rules every session of the range qualifies, so no join is needed."""
        if not self.audience.has_rules:
            return per_session
        return only_audience(per_session, sessions if sessions is not None else self.sessions())


def date_range_actions(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The fact rows of the task's date range, whole days, both ends."""
    t = TaskTables.read(spark, data_dir, task_id)
    return date_range(t.actions, t.audience.start_date, t.audience.end_date)


def task_session_counts(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Actions and sessions of the task's date range; a NULL session counts
    as one more session when present."""
    t = TaskTables.read(spark, data_dir, task_id)
    rows = date_range(t.actions, t.audience.start_date, t.audience.end_date)
    return rows.agg(
        F.lit(task_id).cast("bigint").alias("task_id"),
        F.count(F.lit(1)).alias("n_actions"),
        F.count(F.lit(1)).alias("n_keyed"),
        (F.count_distinct("session_id") + F.max(F.col("session_id").isNull().cast("int"))).alias("n_sessions"),
    ).select("task_id", "n_actions", "n_keyed", F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"))


def session_summary(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Per session of the task's range: user, first and last time, length, steps, keywords, clicked categories."""
    t = TaskTables.read(spark, data_dir, task_id)
    return summarize(t.rows())


def session_user_enrich(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Session summaries of the task's range with the user's age, profession, city and sex."""
    t = TaskTables.read(spark, data_dir, task_id)
    s = summarize(t.rows()).drop("start_hour", "keywords", "clicked_categories")
    return with_users(s, t.users).select(
        "session_id", "user_id", "start_time", "end_time", "visit_length", "step_length", *USER_ATTRIBUTES
    )


def session_audience_filter(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The task's qualifying sessions and their users."""
    t = TaskTables.read(spark, data_dir, task_id)
    return t.sessions().select("session_id", "user_id")


def audience_actions(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Every row in range of the qualifying sessions.

    Adaptive execution splits a hot session's partition only where both sides
    of the join come straight from a shuffle.  Sessions are already partitioned
    by their id after the grouping, so the join has the id's hash as a second
    key, which deals both sides anew."""
    t = TaskTables.read(spark, data_dir, task_id)
    if not t.audience.has_rules:
        return t.rows()
    session_hash = F.xxhash64("session_id").alias("session_hash")
    sessions = t.sessions().select("session_id", session_hash)
    return t.rows().select("*", session_hash).join(
        sessions, on=["session_id", "session_hash"], how="left_semi").select(*t.actions.columns)


def session_start_hour_counts(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The task's qualifying sessions per start hour, the strata of the sample."""
    t = TaskTables.read(spark, data_dir, task_id)
    return sampling.start_hour_counts(t.sessions())


def session_time_sample(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID,
                        n: int = 100, seed: int = 42) -> DataFrame:
    """n of the task's sessions drawn in proportion to the sessions starting in each hour."""
    t = TaskTables.read(spark, data_dir, task_id)
    return sampling.time_proportional_sample(t.sessions(), n, seed)


def visit_length_distribution(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Share of the task's sessions in each visit-length bucket."""
    t = TaskTables.read(spark, data_dir, task_id)
    return distributions.visit_length_distribution(t.sessions())


def step_length_distribution(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Share of the task's sessions in each step-length bucket."""
    t = TaskTables.read(spark, data_dir, task_id)
    return distributions.step_length_distribution(t.sessions())


def length_reports(actions: DataFrame, users: DataFrame, tasks: DataFrame, task_id: int) -> DataFrame:
    """Both length distributions of a task over any fact table, with the task
    looked up in any task table, such as one in a database."""
    sessions = TaskTables(actions, users, tasks, task_id).sessions()
    visit, step = distributions.visit_length_distribution(sessions), distributions.step_length_distribution(sessions)
    return visit.select(F.lit("visit_length").alias("report"), "*").union(step.select(F.lit("step_length"), "*"))


def loaded_table_analysis(spark: SparkSession, table: str, lines: DataFrame, ledger_path: str, users: DataFrame,
                          tasks: DataFrame, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Load every log directory into the fact table `table`, then report a task's session lengths over it."""
    return length_reports(backfill_action_load(spark, table, lines, ledger_path), users, tasks, task_id)


def category_role_counts(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Clicks, orders and payments per category over the task's sessions."""
    t = TaskTables.read(spark, data_dir, task_id)
    return rankings.audience_category_counts(t.rows(), t.rule_sessions())


def top_categories(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID, k: int = 10) -> DataFrame:
    """The task's k categories ranked by clicks, then orders, then payments."""
    t = TaskTables.read(spark, data_dir, task_id)
    return rankings.top_categories(rankings.audience_category_counts(t.rows(), t.rule_sessions()), k)


def top_categories_by_measure(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID,
                              k: int = 10) -> DataFrame:
    """Separate top-k category rankings of the task by clicks, orders and payments."""
    t = TaskTables.read(spark, data_dir, task_id)
    return rankings.top_categories_by_measure(rankings.audience_category_counts(t.rows(), t.rule_sessions()), k)


def top_sessions_per_category(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID,
                              k: int = 10) -> DataFrame:
    """For each of the task's top categories, its k sessions with the most clicks on it."""
    t = TaskTables.read(spark, data_dir, task_id)
    sessions, rows = t.rule_sessions(), t.rows()
    top = rankings.top_categories(rankings.audience_category_counts(rows, sessions), k)
    return rankings.top_sessions_per_category(rows, sessions, top, k)


def page_conversion_rates(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Steps between consecutive pages of qualifying sessions over all kept
    rows on the first page.  Steps and page counts are reduced per session
    before they meet the audience."""
    t = TaskTables.read(spark, data_dir, task_id)
    return audience_page_conversion(t)


def audience_page_conversion(t: TaskTables, sessions: DataFrame | None = None) -> DataFrame:
    """Page conversion over a task's rows, restricted to its qualifying sessions."""
    pages = paths.timed_pages(t.rows())
    steps = t.restrict(paths.session_steps(pages), sessions)
    page_rows = t.restrict(paths.session_page_rows(pages), sessions).groupBy("page_id").agg(F.sum("rows").alias("rows"))
    return paths.page_conversion(steps, page_rows)


def session_step_paths(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The three-page paths within the task's sessions, ranked by how often they occur."""
    t = TaskTables.read(spark, data_dir, task_id)
    pages, sessions = paths.timed_pages(t.rows()), t.rule_sessions()
    return paths.ranked_paths(t.restrict(paths.session_paths(pages), sessions),
                              t.restrict(paths.session_page_rows(pages), sessions))


def age_cohort_breakdown(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID,
                         as_of_year: int = 2026) -> DataFrame:
    """Sessions, users and total lengths per birth decade,
    floor((as_of_year - age) / 10) * 10; NULL for unknown ages."""
    t = TaskTables.read(spark, data_dir, task_id)
    s = t.sessions(attach_users=True)
    cohort = (F.floor((F.lit(as_of_year) - F.col("age")) / 10) * 10).cast("int")
    return s.groupBy(cohort.alias("cohort")).agg(*_breakdown_measures())


def _breakdown_measures():
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("visit_length"), F.lit(0)).cast("bigint").alias("visit_seconds"),
        F.sum("step_length").cast("bigint").alias("steps"),
    ]


def dimension_breakdown(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The same measures per city, per profession and per sex: each session
    row is expanded into one row per dimension, then grouped once."""
    t = TaskTables.read(spark, data_dir, task_id)
    s = t.sessions(attach_users=True)
    dims = F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value"))
        for d, c in (("city", "city"), ("professional", "professional"), ("sex", "sex"))
    ])
    expanded = s.select(F.inline(dims), "user_id", "visit_length", "step_length")
    return expanded.groupBy("dimension", "value").agg(*_breakdown_measures())


def task_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions, sessions and users of every valid task's audience, computed
    for all tasks in one distributed plan (see clicklens.plans.all_tasks)."""
    return TaskSet(spark, data_dir, share_sessions=False).audience_sizes()
