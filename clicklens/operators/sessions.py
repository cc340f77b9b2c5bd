"""Sessions and audiences.

A session is every action sharing a session_id; the id comes with the data.
Summaries are plain aggregations, so Spark combines partial results on the
map side and a session with millions of actions never has to be gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleaning import clean_text, hour_key, seconds_between, strict_time
from clicklens.operators.filters import date_range
from clicklens.operators.tasks import Audience

SESSION_MEASURES = ["session_id", "user_id", "start_time", "end_time", "start_hour",
                    "visit_length", "step_length"]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]


def keyed_rows(actions: DataFrame) -> DataFrame:
    """Rows that belong to a session."""
    return actions.where(F.col("session_id").isNotNull())


def _measures(extra: list[Column] | None = None) -> list[Column]:
    ts = strict_time("action_time")
    return [
        F.min("user_id").alias("user_id"),
        F.min(ts).alias("start_time"),
        F.max(ts).alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
        *(extra or []),
    ]


def _finish(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("start_hour", hour_key("start_time")).withColumn(
        "visit_length",
        seconds_between("start_time", "end_time"),
    )


def session_summary(rows: DataFrame) -> DataFrame:
    """Per session: least user, first and last valid time, start hour,
    visit length in seconds, steps, distinct keywords and clicked
    categories (both sorted)."""
    keyword = clean_text("search_keyword")
    clicked = F.when(F.col("click_product_id").isNotNull(), F.col("click_category_id"))
    agg = keyed_rows(rows).groupBy("session_id").agg(
        *_measures([
            F.sort_array(F.collect_set(keyword)).alias("keywords"),
            F.sort_array(F.collect_set(clicked)).alias("clicked_categories"),
        ])
    )
    return _finish(agg).select(*SESSION_MEASURES, "keywords", "clicked_categories")


USER_ATTRIBUTE_TYPES = {"age": "int", "professional": "string", "city": "string", "sex": "string"}


def with_users(sessions: DataFrame, users: DataFrame, how: str = "left") -> DataFrame:
    """Attach the user's age, profession, city and sex (NULL when unknown;
    with how='inner' unknown and NULL users are dropped).

    Joined after aggregation, one row per session, so a heavy user costs no
    more than a light one.  Sessions without a user id skip the join: all
    NULL keys would otherwise hash to one task."""
    u = users.select("user_id", *USER_ATTRIBUTES)
    keyed = sessions.where(F.col("user_id").isNotNull()).join(u, on="user_id", how=how)
    if how == "inner":
        return keyed
    unkeyed = sessions.where(F.col("user_id").isNull()).select(
        "*", *[F.lit(None).cast(t).alias(c) for c, t in USER_ATTRIBUTE_TYPES.items()]
    )
    return keyed.unionByName(unkeyed)


def _match_any(column: Column, items: list[str]) -> Column:
    return F.coalesce(column.isin(*items), F.lit(False)) if items else F.lit(False)


def audience_sessions(actions: DataFrame, users: DataFrame, audience: Audience,
                      attach_users: bool = False) -> DataFrame:
    """The task's qualifying sessions with their measures, computed from the
    rows of its date range.  With attach_users the user attributes are
    added (NULL for unknown users)."""
    rows = keyed_rows(date_range(actions, audience.start_date, audience.end_date))
    extra = []
    keywords = Audience.items(audience.keywords)
    if keywords is not None:
        extra.append(F.max(_match_any(F.col("search_keyword"), keywords)).alias("keyword_hit"))
    categories = Audience.items(audience.category_ids)
    if categories is not None:
        hit = F.col("click_product_id").isNotNull() & _match_any(
            F.col("click_category_id").cast("string"), categories
        )
        extra.append(F.max(hit).alias("category_hit"))
    sessions = _finish(rows.groupBy("session_id").agg(*_measures(extra)))
    if keywords is not None:
        sessions = sessions.where("keyword_hit")
    if categories is not None:
        sessions = sessions.where("category_hit")

    if audience.needs_user or attach_users:
        sessions = with_users(sessions, users, "inner" if audience.needs_user else "left")
        age_range = audience.age_range
        if age_range is False:
            sessions = sessions.where(F.lit(False))
        elif age_range is not None:
            sessions = sessions.where(F.col("age").between(*age_range))
        for column, text in (("professional", audience.professionals), ("city", audience.cities)):
            items = Audience.items(text)
            if items is not None:
                sessions = sessions.where(_match_any(F.col(column), items))
        if audience.sex is not None:
            sessions = sessions.where(F.col("sex") == F.lit(audience.sex))
    cols = SESSION_MEASURES + (USER_ATTRIBUTES if attach_users else [])
    return sessions.select(*cols)


def audience_rows(actions: DataFrame, audience: Audience) -> DataFrame:
    """Rows of the task's date range that carry a session id."""
    return keyed_rows(date_range(actions, audience.start_date, audience.end_date))


def only_audience(per_session: DataFrame, sessions: DataFrame) -> DataFrame:
    """Keep the per-session rows of qualifying sessions.  Callers
    pre-aggregate per session first, so a session with many actions
    contributes few rows to this join."""
    return per_session.join(sessions.select("session_id"), on="session_id", how="left_semi")
