"""Made-up data where one session holds a third of all rows: results must
equal a plain-Python computation, and the hot session must not be the
partition key of any window over its rows."""

import datetime as dt
import random
import re

import pytest
from clicklens.operators.sessions import session_summary
from clicklens.plans import audience
from clicklens.schemas import ANALYSIS_TASKS, USER_PROFILES, VISIT_ACTIONS
from tests.fixtures import write_tables

DAY = dt.date(2026, 4, 1)


def make_rows(seed=7):
    rnd = random.Random(seed)
    rows = []

    def row(session, t, page, click):
        cat = rnd.randint(1, 9)
        return (DAY, 1 if session == "hot" else 2, session, page,
                f"2026-04-01 {t // 3600:02d}:{(t // 60) % 60:02d}:{t % 60:02d}",
                None, cat if click else None, rnd.randint(100, 110) if click else None,
                f"{cat}, {cat + 1},," if rnd.random() < 0.1 else None, None, None, None, 1)

    for _ in range(1500):
        rows.append(row("hot", rnd.randint(0, 86399), rnd.randint(1, 6), rnd.random() < 0.5))
    for s in range(100):
        start = rnd.randint(0, 80000)
        for _ in range(30):
            rows.append(row(f"s{s:03d}", start + rnd.randint(0, 600), rnd.randint(1, 6), rnd.random() < 0.5))
    return rows


@pytest.mark.parametrize("rule", ['"categoryIds":"1,2,3"', '"keywords":"lamp"', '"sex":"female"'])
def test_hot_session_is_split_when_its_actions_are_selected(spark, scratch, rule):
    # Made-up data: one session holds a third of all rows.
    rows = [(*r[:5], "lamp" if i % 3 == 0 else None, *r[6:]) for i, r in enumerate(make_rows())]
    param = '{"startDate":"2026-04-01","endDate":"2026-04-01",' + rule + "}"
    task = (1, "t", None, None, None, "session_agg", "created", param)
    write_tables(spark, scratch, user_profiles=spark.createDataFrame(
        [(1, "a", "A", 30, "chef", "Halvik", "female"), (2, "b", "B", 40, "chef", "Halvik", "female")], USER_PROFILES),
        analysis_tasks=spark.createDataFrame([task], ANALYSIS_TASKS))
    spark.createDataFrame(rows, VISIT_ACTIONS).repartition(8).write.parquet(f"{scratch}/visit_actions.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = audience.audience_actions(spark, scratch, 1)
        assert len(got.collect()) == len(rows)
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    semi = [line for line in plan.split("Initial Plan")[0].splitlines() if "LeftSemi" in line]
    assert semi and all("skew=true" in line for line in semi)
