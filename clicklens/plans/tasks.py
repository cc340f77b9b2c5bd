"""Jobs over the analysis task table: lookup, typed parameters, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import tasks as ops
from clicklens.plans import sqlparts as q
from clicklens.sources.tables import read_table

DEFAULT_LOOKUP_TASK_ID = 2


def task_lookup(spark: SparkSession, data_dir: str, task_id: int = DEFAULT_LOOKUP_TASK_ID) -> DataFrame:
    """One task by id; the filter is pushed into the scan (or the database,
    for a JDBC-backed task table)."""
    return ops.lookup_task(read_table(spark, data_dir, "analysis_tasks"), task_id)


TASK_LOOKUP_SQL = "SELECT * FROM analysis_tasks WHERE task_id = {task_id}"


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task's JSON parameters as typed columns."""
    return ops.task_params(read_table(spark, data_dir, "analysis_tasks"))


TASK_PARAMS_SQL = f"""
SELECT task_id,
  {q.day(q.task_text('startDate'))} AS start_date, {q.day(q.task_text('endDate'))} AS end_date,
  {q.int32(q.task_text('startAge'))} AS start_age, {q.int32(q.task_text('endAge'))} AS end_age,
  {q.raw_items(q.task_text('professionals'))} AS professionals, {q.raw_items(q.task_text('cities'))} AS cities,
  {q.task_text('sex')} AS sex, {q.raw_items(q.task_text('keywords'))} AS keywords,
  {q.int_items(q.task_text('categoryIds'))} AS category_ids
FROM analysis_tasks"""


def task_param_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task with valid and the first problem of its parameters."""
    return ops.validate_tasks(read_table(spark, data_dir, "analysis_tasks"))


TASK_PARAM_VALIDATION_SQL = f"""
SELECT task_id, reason IS NULL AS valid, reason FROM (
  SELECT task_id,
    CASE WHEN NOT coalesce(json_valid(task_param) AND json_type(task_param) = 'OBJECT', false) THEN 'no_params'
         WHEN {q.day(q.task_text('startDate'))} IS NULL THEN 'no_start_date'
         WHEN {q.day(q.task_text('endDate'))} IS NULL THEN 'no_end_date'
         WHEN {q.day(q.task_text('startDate'))} > {q.day(q.task_text('endDate'))} THEN 'reversed_range'
         WHEN ({q.task_text('startAge')} IS NOT NULL AND {q.int32(q.task_text('startAge'))} IS NULL)
           OR ({q.task_text('endAge')} IS NOT NULL AND {q.int32(q.task_text('endAge'))} IS NULL) THEN 'bad_age'
    END AS reason
  FROM analysis_tasks) t"""
