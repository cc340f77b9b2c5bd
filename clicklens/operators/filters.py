"""Row predicates over actions and users.

A missing parameter filters nothing; a row whose value is missing fails any
parameter that is set.  The predicates never return NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleaning import TIME_PATTERN, clean_text, strict_time
from clicklens.functions.idlists import raw_items


def date_range(actions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows of whole days start..end, both included, on the load day.
    Comparing the bare column with date literals lets Spark prune
    partitions and push the filter into the Parquet scan.  The dates pass as
    text, which also holds years before 1000."""
    first, last = (F.lit(day.isoformat()).cast("date") for day in (start, end))
    return actions.where(F.col("the_date").between(first, last))


def filter_age_range(users: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    if lo is None or hi is None:
        return users
    return users.where(F.coalesce(F.col("age").between(F.lit(lo), F.lit(hi)), F.lit(False)))


def filter_equal(df: DataFrame, column: str, value: str | None) -> DataFrame:
    if value is None or value == "":
        return df
    return df.where(F.coalesce(F.col(column) == F.lit(value), F.lit(False)))


def filter_any_of(df: DataFrame, column: str, values: str | None) -> DataFrame:
    """Rows whose comma list in `column` shares an exact, non-empty item with
    the comma list `values`."""
    if values is None or values == "":
        return df
    items = [x for x in values.split(",") if x != ""]
    wanted = F.array(*[F.lit(x) for x in items]) if items else F.array().cast("array<string>")
    return df.where(F.coalesce(F.arrays_overlap(raw_items(clean_text(column)), wanted), F.lit(False)))


def _time_literal(text: str):
    import re

    if not re.fullmatch(TIME_PATTERN.removeprefix("^").removesuffix(r"\z"), text):
        raise ValueError(f"not a yyyy-MM-dd HH:mm:ss time: {text!r}")
    dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def filter_action_time(actions: DataFrame, after: str | None, before: str | None) -> DataFrame:
    """Rows whose action_time parses and lies strictly between the bounds."""
    ts = strict_time("action_time")
    cond = ts.isNotNull()
    if after is not None:
        cond = cond & (ts > _time_literal(after))
    if before is not None:
        cond = cond & (ts < _time_literal(before))
    return actions.where(F.coalesce(cond, F.lit(False)))
