import datetime as dt
import os
import uuid

from clicklens.operators.filters import date_range
from clicklens.operators.tasks import lookup_task
from clicklens.plans import activity, audience
from clicklens.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, data_root):
    a = read_table(spark, os.path.join(data_root, "sf0.01"), "visit_actions")
    plan = plan_of(date_range(a, dt.date(2026, 4, 1), dt.date(2026, 4, 7)))
    assert "PushedFilters: [IsNotNull(the_date), GreaterThanOrEqual(the_date,2026-04-01)" in plan


def test_date_range_prunes_partitions(spark, data_root, scratch):
    a = read_table(spark, os.path.join(data_root, "sf0.01"), "visit_actions")
    path = os.path.join(scratch, "fact")
    a.write.partitionBy("the_date").parquet(path)
    stored = spark.read.parquet(path)
    plan = plan_of(date_range(stored, dt.date(2026, 4, 1), dt.date(2026, 4, 7)))
    assert "PartitionFilters: [isnotnull(the_date" in plan


def test_rankings_use_partial_top_k(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = plan_of(audience.top_sessions_per_category(spark, d, 11))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "TakeOrderedAndProject" in plan


def test_projections_prune_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plan = plan_of(activity.daily_bounce_rate(spark, d))
    assert "ReadSchema: struct<the_date:date,session_id:string>" in plan
