"""Shopping jobs on small made-up sessions, with answers worked out by hand."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clicklens.operators import shopping
from tests.fixtures import D20, D21, action, actions_df, users_df


def test_purchases_go_to_the_last_earlier_search(spark):
    rows = [
        action(D20, 1, "s1", 1, "2018-09-20 09:59:00", " Lamp "),
        action(D20, 1, "s1", 1, "2018-09-20 09:59:00", "rug"),
        # In a later hour, still credited to the least keyword of 09:59.
        action(D20, 1, "s1", 1, "2018-09-20 11:00:00", None, None, None, None, "50,51,50"),
        # The search of the same second is not earlier.
        action(D20, 1, "s1", 1, "2018-09-20 11:30:00", "rug", None, None, None, None, None, "50"),
        action(D20, 1, "s1", 1, "2018-09-20 11:30:01", None, None, None, None, None, None, "51"),
        # Before any search, without a session, and at no real time.
        action(D20, 1, "s1", 1, "2018-09-20 08:00:00", None, None, None, None, "7"),
        action(D20, 1, None, 1, "2018-09-20 12:00:00", "LAMP", None, None, None, "8"),
        action(D20, 1, "s1", 1, "2018-09-31 12:00:00", None, None, None, None, None, None, "9"),
    ]
    got = {r["keyword"]: (r["searches"], r["ordered"], r["paid"]) for r in shopping.keyword_purchases(actions_df(spark, rows)).collect()}
    assert got == {"lamp": (2, 3, 1), "rug": (2, 0, 1), None: (0, 2, 1)}


def test_unpaid_orders_ignore_repeated_deliveries(spark):
    order = action(D20, 1, "s1", 1, "2018-09-20 09:00:00", None, None, None, None, "50,50,51")
    rows = [order, order, action(D21, 1, "s2", 1, "2018-09-21 09:00:00", None, None, None, None, None, None, "50,51")]
    products = spark.createDataFrame([(50, "lamp")], "product_id long, product_name string")
    got = shopping.unpaid_orders(actions_df(spark, rows), products).collect()
    assert [tuple(r) for r in got] == [(1, 50, "lamp", 2, 1, 1, D20)]


def test_unpaid_orders_deal_out_rows_before_removing_copies(spark):
    products = spark.createDataFrame([(50, "lamp")], "product_id long, product_name string")
    plan = shopping.unpaid_orders(actions_df(spark, [action(D20, 1, "s1", 1, "2018-09-20 09:00:00")]), products)
    assert "REPARTITION_BY_NUM" in plan._jdf.queryExecution().executedPlan().toString()


def test_products_bought_together(spark):
    rows = [action(D20, 1, s, 1, "2018-09-20 09:00:00", None, None, None, None, None, None, items)
            for s, items in (("a", "1,2"), ("a", "2"), ("b", "1,2,3"), ("c", "3"), ("d", "3"), (None, "1,3"))]
    got = {(r["product_a"], r["product_b"]): (r["sessions"], r["lift"]) for r in shopping.bought_together(actions_df(spark, rows)).collect()}
    assert got == {(1, 2): (2, 2.0), (1, 3): (1, pytest.approx(4 / 6)), (2, 3): (1, pytest.approx(4 / 6))}


def test_preferences_compare_a_group_with_everyone(spark):
    rows = [action(D20, u, "s", 1, "2018-09-20 09:00:00", None, c, 1) for u, c in ((1, 5), (1, 5), (2, 5), (2, 6), (None, 6))]
    found = shopping.category_preferences(actions_df(spark, rows), users_df(spark), 2026).where("dimension = 'cohort'").collect()
    got = {(r["value"], r["category_id"]): (r["clicks"], r["share"], r["preference"]) for r in found}
    assert got == {("1990", 5): (2, 1.0, pytest.approx(5 / 3)), ("1980", 5): (1, 0.5, pytest.approx(5 / 6)),
                   ("1980", 6): (1, 0.5, pytest.approx(1.25)), (None, 6): (1, 1.0, pytest.approx(2.5))}


def test_recommendations_are_the_same_in_small_parts(spark, monkeypatch):
    # Made-up purchases: 60 buyers of up to nine of 25 products, with many equal scores.
    draw = random.Random(3)
    bought = {u: set(draw.choices(range(25), k=draw.randint(1, 9))) for u in range(60)}
    rows = [action(D20, u, "s", 1, "2018-09-20 09:00:00", None, None, None, None, None, None, ",".join(map(str, own))) for u, own in bought.items()]
    buyers = {p: {u for u, own in bought.items() if p in own} for p in range(25)}

    def similarity(a, b):
        return Decimal(len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b]))).quantize(Decimal("1e-18"), ROUND_HALF_UP)

    want = []
    for u, own in bought.items():
        scores = {p: sum(similarity(p, q) for q in own).quantize(Decimal("1e-6"), ROUND_HALF_UP) for p in range(25) if p not in own}
        best = sorted((-s, p) for p, s in scores.items() if s)[:10]
        want += [(u, rank, p, "lamp" if p == 3 else None, float(-s)) for rank, (s, p) in enumerate(best, 1)]
    monkeypatch.setattr(shopping, "GROUP_PURCHASES", 100)
    monkeypatch.setattr(shopping, "PART_PAIRS", 200)
    monkeypatch.setattr(shopping, "CELLS", 40)
    products = spark.createDataFrame([(3, "lamp")], "product_id long, product_name string")
    assert sorted(map(tuple, shopping.recommendations(actions_df(spark, rows), products).collect())) == want
