import os

import pytest
from pyspark.sql import functions as F

from clicklens.functions.cleaning import seconds_between, strict_time
from clicklens.plans import activity


def test_approx_uniques_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = activity._actions(spark, d)
    exact = a.groupBy("the_date").agg(F.count_distinct("user_id").alias("u"), F.count_distinct("session_id").alias("s"))
    est = activity.approx_daily_uniques(spark, d)
    for r in est.join(exact, "the_date").collect():
        assert r["users_est"] == pytest.approx(r["u"], rel=0.05, abs=0)
        assert r["sessions_est"] == pytest.approx(r["s"], rel=0.05, abs=0)


def test_approx_quantile_ranks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = activity._actions(spark, d)
    lengths = (
        a.where("session_id IS NOT NULL").select("the_date", "session_id", strict_time("action_time").alias("t"))
        .groupBy("the_date", "session_id").agg(seconds_between(F.min("t"), F.max("t")).alias("v"))
        .where("v IS NOT NULL").groupBy("the_date").agg(F.sort_array(F.collect_list("v")).alias("vs"))
    )
    est = activity.approx_visit_length_quantiles(spark, d)
    for r in est.join(lengths, "the_date").collect():
        vs, n = r["vs"], len(r["vs"])
        assert r["sessions"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in vs if v < r[name])
            hi = sum(1 for v in vs if v <= r[name])
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
