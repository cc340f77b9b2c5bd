"""Jobs on shopping behaviour: payment reminders, baskets, the searches
behind purchases, and what each group of users prefers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators import shopping
from clicklens.plans import sqlparts as q
from clicklens.sources.tables import read_table


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's products with more orders than payments, for payment reminders."""
    return shopping.unpaid_orders(read_table(spark, data_dir, "visit_actions"), read_table(spark, data_dir, "product_catalog"))


UNPAID_ORDERS_SQL = f"""
WITH a AS (SELECT DISTINCT {q.ACTION_COLS} FROM visit_actions WHERE user_id IS NOT NULL),
i AS (
  SELECT user_id, the_date, unnest({q.int_items('order_product_ids')}) AS product_id, 1 AS o FROM a
  UNION ALL SELECT user_id, the_date, unnest({q.int_items('pay_product_ids')}), 0 FROM a
), c AS (
  SELECT user_id, product_id, count(*) FILTER (WHERE o = 1) AS orders, count(*) FILTER (WHERE o = 0) AS pays,
    max(the_date) FILTER (WHERE o = 1) AS last_order_day FROM i GROUP BY 1, 2
)
SELECT user_id, product_id, product_name, orders, pays, orders - pays AS unpaid, last_order_day
FROM c LEFT JOIN product_catalog USING (product_id) WHERE orders > pays"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products paid for in the same session, and how much more often than chance."""
    return shopping.bought_together(read_table(spark, data_dir, "visit_actions"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT session_id, unnest({q.int_items('pay_product_ids')}) AS p FROM visit_actions WHERE session_id IS NOT NULL
), c AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
x AS (
  SELECT l.p AS product_a, r.p AS product_b, count(*) AS sessions FROM b l JOIN b r USING (session_id)
  WHERE l.p < r.p GROUP BY 1, 2
)
SELECT product_a, product_b, sessions,
  CAST(sessions AS DOUBLE) * (SELECT count(DISTINCT session_id) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM x JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b"""


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten further products for each buyer, from what buyers of the same products paid for."""
    return shopping.recommendations(read_table(spark, data_dir, "visit_actions"), read_table(spark, data_dir, "product_catalog"))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (
  SELECT DISTINCT user_id, unnest({q.int_items('pay_product_ids')}) AS p FROM visit_actions WHERE user_id IS NOT NULL
), n AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
s AS (
  SELECT l.p AS p, r.p AS other, CAST(count(*) / sqrt(any_value(nl.n) * any_value(nr.n)) AS DECIMAL(28, 18)) AS s
  FROM b l JOIN b r ON l.user_id = r.user_id AND l.p <> r.p JOIN n nl ON nl.p = l.p JOIN n nr ON nr.p = r.p GROUP BY 1, 2
), c AS (
  SELECT user_id, other AS product_id, CAST(round(sum(s), 6) AS DOUBLE) AS score FROM b JOIN s USING (p)
  WHERE (user_id, other) NOT IN (SELECT (user_id, p) FROM b) GROUP BY 1, 2
), k AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank FROM c WHERE score > 0)
SELECT user_id, rank, product_id, product_name, score FROM k LEFT JOIN product_catalog USING (product_id) WHERE rank <= 10"""


def click_to_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the products first clicked on each day are paid for within 1, 3 and 7 days."""
    return shopping.payment_windows(read_table(spark, data_dir, "visit_actions"))


CLICK_TO_PAYMENT_WINDOWS_SQL = f"""
WITH a AS (SELECT *, {q.ts('action_time')} AS t FROM visit_actions WHERE user_id IS NOT NULL AND {q.ts('action_time')} IS NOT NULL),
c AS (SELECT user_id, click_product_id AS p, min(t) AS b FROM a WHERE click_product_id IS NOT NULL GROUP BY 1, 2),
x AS (SELECT user_id, unnest({q.int_items('pay_product_ids')}) AS p, t FROM a),
i AS (SELECT user_id, p, b, (SELECT min(t) FROM x WHERE x.user_id = c.user_id AND x.p = c.p AND x.t >= c.b) AS paid FROM c)
SELECT CAST(b AS DATE) AS day, count(*) AS interests, {', '.join(
    f"CASE WHEN CAST(b AS DATE) + {n} <= (SELECT CAST(max(t) AS DATE) FROM a) "
    f"THEN count(*) FILTER (WHERE paid <= b + INTERVAL {24 * n} HOUR) END AS paid_{n}" for n in (1, 3, 7))}
FROM i GROUP BY 1"""


def keyword_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered and paid products per keyword that was searched last before them."""
    return shopping.keyword_purchases(read_table(spark, data_dir, "visit_actions"))


KEYWORD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH r AS (
  SELECT session_id, {q.ts('action_time')} AS t, nullif({q.keyword('search_keyword')}, '') AS k,
    coalesce(len({q.int_items('order_product_ids')}), 0) AS o, coalesce(len({q.int_items('pay_product_ids')}), 0) AS p
  FROM visit_actions
), s AS (SELECT session_id, t, min(k) AS k FROM r WHERE k IS NOT NULL AND t IS NOT NULL AND session_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT k, 1 AS n, 0 AS o, 0 AS p FROM r WHERE k IS NOT NULL
  UNION ALL
  SELECT s.k, 0, r.o, r.p FROM r ASOF LEFT JOIN s ON r.session_id = s.session_id AND r.t > s.t WHERE r.o + r.p > 0
)
SELECT k AS keyword, CAST(sum(n) AS BIGINT) AS searches, CAST(sum(o) AS BIGINT) AS ordered, CAST(sum(p) AS BIGINT) AS paid
FROM c GROUP BY 1"""


def group_category_preferences(spark: SparkSession, data_dir: str, as_of_year: int = 2026) -> DataFrame:
    """Categories that each birth decade, sex, profession and city clicks more than everyone does."""
    return shopping.category_preferences(
        read_table(spark, data_dir, "visit_actions"), read_table(spark, data_dir, "user_profiles"), as_of_year)


GROUP_CATEGORY_PREFERENCES_SQL = """
WITH c AS (
  SELECT click_category_id AS category_id, CAST(CAST(floor((2026 - age) / 10) * 10 AS BIGINT) AS VARCHAR) AS cohort,
    sex, professional, city
  FROM visit_actions LEFT JOIN user_profiles USING (user_id)
  WHERE click_product_id IS NOT NULL AND click_category_id IS NOT NULL
), l AS (
  SELECT 'cohort' AS dimension, cohort AS value, category_id FROM c
  UNION ALL SELECT 'sex', sex, category_id FROM c
  UNION ALL SELECT 'professional', professional, category_id FROM c
  UNION ALL SELECT 'city', city, category_id FROM c
), g AS (SELECT dimension, value, category_id, count(*) AS clicks FROM l GROUP BY 1, 2, 3),
t AS (SELECT category_id, count(*) / (SELECT count(*) FROM c) AS overall FROM c GROUP BY 1),
h AS (SELECT *, clicks / sum(clicks) OVER (PARTITION BY dimension, value) AS share FROM g)
SELECT dimension, value, category_id, clicks, share, share / overall AS preference FROM h JOIN t USING (category_id)"""
