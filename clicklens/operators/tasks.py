"""Analysis task parameters: JSON text values turned into typed columns,
validated, and fetched one task at a time.

Parameter values are JSON text; a JSON number counts as its decimal text and
an absent key, a JSON null or '' counts as absent.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleaning import strict_date, strict_int, whole_json
from clicklens.functions.idlists import integer_items, raw_items

PARAM_KEYS = ["startDate", "endDate", "startAge", "endAge", "professionals",
              "cities", "sex", "keywords", "categoryIds"]


class TaskError(ValueError):
    """A task is missing or its parameters cannot drive an analysis."""


def _variant(task_param: Column) -> Column:
    return whole_json(task_param)


def is_object(task_param: Column) -> Column:
    """True when the text is a JSON object."""
    v = _variant(task_param)
    return F.coalesce(F.call_function("schema_of_variant", v).startswith("OBJECT"), F.lit(False))


def param_text(task_param: Column, key: str) -> Column:
    """The text value of a top-level key: NULL when the JSON is not an
    object, the key is absent, the value is null or the text is empty."""
    v = _variant(task_param)
    text = F.call_function("try_variant_get", v, F.lit(f"$.{key}"), F.lit("string"))
    return F.when(is_object(task_param) & (text != ""), text)


def with_param_texts(tasks: DataFrame) -> DataFrame:
    p = F.col("task_param")
    return tasks.select(
        "task_id", is_object(p).alias("is_object"),
        *[param_text(p, k).alias(k) for k in PARAM_KEYS],
    )


def task_params(tasks: DataFrame) -> DataFrame:
    """One row per task with its parameters as typed columns."""
    t = with_param_texts(tasks)
    return t.select(
        "task_id",
        strict_date("startDate").alias("start_date"),
        strict_date("endDate").alias("end_date"),
        strict_int("startAge").alias("start_age"),
        strict_int("endAge").alias("end_age"),
        raw_items("professionals").alias("professionals"),
        raw_items("cities").alias("cities"),
        F.col("sex"),
        raw_items("keywords").alias("keywords"),
        integer_items("categoryIds").alias("category_ids"),
    )


def validation_reason(t: DataFrame) -> Column:
    """The first problem of a task's parameters, NULL when it can run.
    `t` has the columns of with_param_texts."""
    start, end = strict_date("startDate"), strict_date("endDate")
    bad_age = (F.col("startAge").isNotNull() & strict_int("startAge").isNull()) | (
        F.col("endAge").isNotNull() & strict_int("endAge").isNull()
    )
    return (
        F.when(~F.col("is_object"), "no_params")
        .when(start.isNull(), "no_start_date")
        .when(end.isNull(), "no_end_date")
        .when(start > end, "reversed_range")
        .when(bad_age, "bad_age")
    )


def validate_tasks(tasks: DataFrame) -> DataFrame:
    """task_id, valid, reason for every task."""
    t = with_param_texts(tasks)
    return t.select("task_id", validation_reason(t).alias("reason")).select(
        "task_id", F.col("reason").isNull().alias("valid"), "reason"
    )


def lookup_task(tasks: DataFrame, task_id: int) -> DataFrame:
    """The task row with this id, all columns unchanged; empty when absent."""
    return tasks.where(F.col("task_id") == F.lit(task_id).cast("bigint"))


@dataclass(frozen=True)
class Audience:
    """One task's audience rules, as plain values taken from its row."""

    task_id: int
    start_date: dt.date
    end_date: dt.date
    start_age: str | None = None
    end_age: str | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None

    @staticmethod
    def items(text: str | None) -> list[str] | None:
        """Non-empty comma items kept exactly; None when the rule is absent."""
        if text is None:
            return None
        return [x for x in text.split(",") if x != ""]

    @property
    def age_range(self) -> tuple[int, int] | None | bool:
        """(lo, hi) when both bounds are set integers; None when either is
        absent; False when a set bound is not an integer."""
        if self.start_age is None or self.end_age is None:
            return None
        try:
            lo, hi = int(self.start_age), int(self.end_age)
        except ValueError:
            return False
        if not (self.start_age.lstrip("-").isdigit() and self.end_age.lstrip("-").isdigit()):
            return False
        return lo, hi

    @property
    def has_rules(self) -> bool:
        """True when any audience rule is set; without one every session of
        the date range qualifies."""
        return self.needs_user or self.keywords is not None or self.category_ids is not None

    @property
    def needs_user(self) -> bool:
        return (
            self.age_range is not None
            or self.professionals is not None
            or self.cities is not None
            or self.sex is not None
        )


def load_audience(tasks: DataFrame, task_id: int) -> Audience:
    """Read one task's parameters on the driver (one small row).  Raises
    TaskError for a missing task, non-object JSON, or a start or end date
    that is not a real zero-padded yyyy-MM-dd."""
    t = with_param_texts(lookup_task(tasks, task_id))
    rows = t.select(
        "is_object", strict_date("startDate").alias("start"), strict_date("endDate").alias("end"),
        *PARAM_KEYS[2:],
    ).collect()
    if not rows:
        raise TaskError(f"task {task_id} does not exist")
    r = rows[0]
    if not r["is_object"]:
        raise TaskError(f"task {task_id}: parameters are not a JSON object")
    if r["start"] is None:
        raise TaskError(f"task {task_id}: startDate is missing or not a yyyy-MM-dd date")
    if r["end"] is None:
        raise TaskError(f"task {task_id}: endDate is missing or not a yyyy-MM-dd date")
    return Audience(
        task_id=task_id, start_date=r["start"], end_date=r["end"],
        start_age=r["startAge"], end_age=r["endAge"], professionals=r["professionals"],
        cities=r["cities"], sex=r["sex"], keywords=r["keywords"], category_ids=r["categoryIds"],
    )
