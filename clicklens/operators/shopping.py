"""Shopping behaviour over the whole fact table: unpaid orders, products bought
together, recommendations, searches and clicks that lead to purchases, and
category preferences."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.cleaning import hour_key, seconds_between, strict_time
from clicklens.functions.idlists import integer_items
from clicklens.operators.actions import equal_rows_together, role_items
from clicklens.operators.rankings import keyword_form
from clicklens.operators.sessions import with_users

SALTS = 16
# What one task of the recommendations takes in: purchases, pairs of products, and scores at a time.
GROUP_PURCHASES = 250_000
PART_PAIRS = 2_000_000
CELLS = 500_000


def unpaid_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user ordered more often than they paid for.  Rows equal
    in every column are one delivery repeated, and count once."""
    # Only lists with a digit can name a product.
    listed = F.coalesce(F.concat_ws(",", "order_product_ids", "pay_product_ids").rlike("[0-9]"), F.lit(False))
    once = equal_rows_together(actions.where(F.col("user_id").isNotNull() & listed), actions.columns).distinct()
    items = once.select("user_id", "the_date", F.inline(role_items("product")))
    counts = items.groupBy("user_id", F.col("id").alias("product_id")).agg(
        F.count_if(F.col("role") == "order").alias("orders"),
        F.count_if(F.col("role") == "pay").alias("pays"),
        F.max(F.when(F.col("role") == "order", F.col("the_date"))).alias("last_order_day"),
    ).where("orders > pays")
    return counts.join(products.select("product_id", "product_name"), on="product_id", how="left").select(
        "user_id", "product_id", "product_name", "orders", "pays", (F.col("orders") - F.col("pays")).alias("unpaid"),
        "last_order_day")


def pair_counts(bought: DataFrame, buyer: str) -> DataFrame:
    """How many buyers have both products of each pair, from distinct (buyer, product) rows.

    The first product of a pair is dealt over salts within its buyer, so a
    buyer of very many products is paired up by several tasks."""
    first = bought.select(buyer, F.col("product").alias("product_a"),
                          F.pmod(F.xxhash64("product"), F.lit(SALTS)).cast("int").alias("salt"))
    second = bought.select(buyer, F.col("product").alias("product_b"),
                           F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return (first.join(second, on=[buyer, "salt"]).where("product_a < product_b")
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both")))


def bought_together(actions: DataFrame) -> DataFrame:
    """Pairs of products paid for in one session, with their lift over chance."""
    bought = actions.where(F.col("session_id").isNotNull()).select(
        "session_id", F.explode(integer_items("pay_product_ids")).alias("product")).distinct()
    pairs = pair_counts(bought, "session_id").withColumnRenamed("both", "sessions")
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n"))
    every = bought.agg(F.count_distinct("session_id").alias("every"))
    return (
        pairs.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("a")), on="product_a")
        .join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("b")), on="product_b")
        .join(F.broadcast(every))
        .select("product_a", "product_b", "sessions",
                (F.col("sessions") * F.col("every") / (F.col("a") * F.col("b"))).alias("lift"))
    )


def recommendations(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Up to k products for each buyer that buyers of the same products also paid for.

    Two products are as similar as the cosine of their sets of buyers.  A product's score is the
    sum of its similarities to all that the user bought, added up as whole numbers so that the
    order of rows can't change it.  Equal scores are ranked by product_id.
    """
    named = F.col("user_id").isNotNull() & F.col("pay_product_ids").rlike("[0-9]")
    bought = actions.where(named).select(
        "user_id", F.explode(integer_items("pay_product_ids")).alias("product")).distinct().checkpoint()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n"))
    similarity = (F.col("both") / F.sqrt(F.col("a") * F.col("b"))).cast("decimal(28,18)")
    similar = (
        pair_counts(bought, "user_id")
        .join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("a")), on="product_a")
        .join(buyers.select(F.col("product").alias("product_b"), F.col("n").alias("b")), on="product_b")
        .select("product_a", "product_b", (similarity * F.lit(10**18).cast("decimal(19,0)")).cast("bigint").alias("similarity"))
    )
    both_ways = similar.select(F.inline(F.array(
        F.struct(F.col("product_a").alias("product"), F.col("product_b").alias("product_id"), "similarity"),
        F.struct(F.col("product_b").alias("product"), F.col("product_a").alias("product_id"), "similarity")))).checkpoint()
    # A group of users meets a part of the candidates in one task, so both sides are bounded.
    groups, parts = bought.count() // GROUP_PURCHASES + 1, both_ways.count() // PART_PAIRS + 1
    purchases = bought.select("user_id", "product", F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group"),
                              F.expr(f"explode(sequence(0L, {parts - 1}L)) AS part"))
    candidates = both_ways.select("*", F.pmod(F.xxhash64("product_id"), F.lit(parts)).alias("part"),
                                  F.expr(f"explode(sequence(0L, {groups - 1}L)) AS group"))
    best = purchases.groupBy("group", "part").cogroup(candidates.groupBy("group", "part")).applyInPandas(
        lambda users, pairs: best_candidates(users, pairs, k), "user_id bigint, product_id bigint, millionths bigint")
    order = Window.partitionBy("user_id").orderBy(F.desc("millionths"), "product_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(products.select("product_id", "product_name"), on="product_id", how="left")
            .select("user_id", "rank", "product_id", "product_name", (F.col("millionths") / 1e6).alias("score")))


def best_candidates(purchases: pd.DataFrame, pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best new products of each user among the candidates in `pairs`, with their scores in millionths.

    Similarities come in units of 10^-18.  They are added up in two halves of nine digits, which
    float64 holds exactly for up to nine million purchases of one user."""
    pairs, purchases = pairs.sort_values("product"), purchases.sort_values("user_id")
    known, products = pairs["product"].to_numpy(), purchases["product"].to_numpy()
    high, low = np.divmod(pairs["similarity"].to_numpy(), 10**9)
    candidates, column = np.unique(pairs["product_id"].to_numpy(), return_inverse=True)
    users, begins = np.unique(purchases["user_id"].to_numpy(), return_index=True)
    begins, width, found = np.r_[begins, len(products)], len(candidates), []
    step = max(1, CELLS // max(width, 1))
    for first in range(0, len(users) if width else 0, step):
        own = users[first : first + step]
        bounds = begins[first : first + len(own) + 1]
        mine, row = products[bounds[0] : bounds[-1]], np.repeat(np.arange(len(own)), np.diff(bounds))
        start = np.searchsorted(known, mine, "left")
        n = np.searchsorted(known, mine, "right") - start
        at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
        cell = np.repeat(row, n) * width + column[at]
        sums = [np.bincount(cell, half[at], len(own) * width).astype(np.int64) for half in (high, low)]
        score = ((sums[0] + sums[1] // 10**9 + 500) // 1000).reshape(len(own), width)
        place = np.minimum(np.searchsorted(candidates, mine), width - 1)
        has = candidates[place] == mine
        score[row[has], place[has]] = 0
        # One number ranks by score, then by the smaller product.
        ranked = score * width + np.arange(width)[::-1]
        top = np.partition(ranked, width - k, axis=1)[:, width - k :] if width > k else ranked
        who, which = np.nonzero(top >= width)
        score, back = np.divmod(top[who, which], width)
        found.append(pd.DataFrame({"user_id": own[who], "product_id": candidates[width - 1 - back], "millionths": score}))
    return pd.concat(found) if found else pd.DataFrame({"user_id": [], "product_id": [], "millionths": []}, dtype="int64")


def payment_windows(actions: DataFrame, days: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Per day, the products that users clicked for the first time, and how many they paid for soon after.

    A click and its payment may lie in different sessions.  `paid_n` counts payments at most
    n times 24 hours after the first click; it is NULL for days whose n following days aren't in the data.
    """
    rows = actions.withColumn("ts", strict_time("action_time")).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    clicked = rows.where(F.col("click_product_id").isNotNull()).groupBy(
        "user_id", F.col("click_product_id").alias("product")).agg(F.min("ts").alias("begin"))
    paid = rows.select("user_id", F.explode(integer_items("pay_product_ids")).alias("product"), "ts").distinct()
    interests = clicked.join(paid, on=["user_id", "product"], how="left").groupBy("user_id", "product", "begin").agg(
        F.min(F.when(F.col("ts") >= F.col("begin"), F.col("ts"))).alias("paid"))
    waited = seconds_between("begin", "paid")
    daily = interests.groupBy(F.to_date("begin").alias("day")).agg(
        F.count(F.lit(1)).alias("interests"), *[F.count_if(waited <= n * 86400).alias(f"paid_{n}") for n in days])
    last = rows.agg(F.to_date(F.max("ts")).alias("last"))
    return daily.join(F.broadcast(last)).select("day", "interests", *[
        F.when(F.date_add("day", n) <= F.col("last"), F.col(f"paid_{n}")).alias(f"paid_{n}") for n in days])


def keyword_purchases(actions: DataFrame) -> DataFrame:
    """Searches per keyword, and the ordered and paid products credited to it:
    those whose last earlier search in the session was for it.

    Rows are first combined per second of a session, then ordered within
    (session, hour).  Items without an earlier search in their hour take the
    last one of the hours before, found over one summary row an hour."""
    def items(column: str):
        return F.coalesce(F.size(integer_items(column)), F.lit(0)).cast("bigint")

    form = keyword_form("search_keyword")
    rows = actions.select(
        "session_id", strict_time("action_time").alias("ts"), F.when(form != "", form).alias("keyword"),
        F.when(F.col("order_product_ids").isNotNull(), items("order_product_ids")).otherwise(0).alias("ordered"),
        F.when(F.col("pay_product_ids").isNotNull(), items("pay_product_ids")).otherwise(0).alias("paid"),
    )
    some_items = F.col("ordered") + F.col("paid") > 0
    placed = F.col("session_id").isNotNull() & F.col("ts").isNotNull()
    moments = rows.where(placed & (F.col("keyword").isNotNull() | some_items)).groupBy("session_id", "ts").agg(
        F.min("keyword").alias("keyword"), F.sum("ordered").alias("ordered"), F.sum("paid").alias("paid"))
    past = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("session_id", "hour").orderBy("ts").rowsBetween(*past)
    moments = moments.withColumn("hour", hour_key("ts")).withColumn(
        "earlier", F.last("keyword", ignorenulls=True).over(inside))
    open_items = F.col("earlier").isNull()
    hours = moments.groupBy("session_id", "hour").agg(
        F.max(F.when(F.col("keyword").isNotNull(), F.struct("ts", "keyword")))["keyword"].alias("latest"),
        F.sum(F.when(open_items, F.col("ordered")).otherwise(0)).alias("ordered"),
        F.sum(F.when(open_items, F.col("paid")).otherwise(0)).alias("paid"))
    across = Window.partitionBy("session_id").orderBy("hour").rowsBetween(*past)
    carried = hours.withColumn("earlier", F.last("latest", ignorenulls=True).over(across))
    none = F.lit(0).cast("bigint")
    credits = [
        rows.where(F.col("keyword").isNotNull()).select("keyword", F.lit(1).cast("bigint").alias("searches"),
                                                       none.alias("ordered"), none.alias("paid")),
        rows.where(~placed & some_items).select(F.lit(None).cast("string"), none, "ordered", "paid"),
        moments.where(~open_items & some_items).select("earlier", none, "ordered", "paid"),
        carried.where(some_items).select("earlier", none, "ordered", "paid"),
    ]
    together = credits[0].union(credits[1]).union(credits[2]).union(credits[3])
    return together.groupBy("keyword").agg(*[F.sum(c).alias(c) for c in ("searches", "ordered", "paid")])


def category_preferences(actions: DataFrame, users: DataFrame, as_of_year: int) -> DataFrame:
    """Clicks per category of each birth decade, sex, profession and city, their
    share of the group's clicks, and that share over the one of all users."""
    clicks = actions.where(F.col("click_product_id").isNotNull() & F.col("click_category_id").isNotNull()).groupBy(
        "user_id", F.col("click_category_id").alias("category_id")).agg(F.count(F.lit(1)).alias("n"))
    cohort = (F.floor((F.lit(as_of_year) - F.col("age")) / 10) * 10).cast("string")
    groups = {"cohort": cohort, "sex": F.col("sex"), "professional": F.col("professional"), "city": F.col("city")}
    counts = with_users(clicks, users).select("category_id", "n", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), v.alias("value")) for d, v in groups.items()
    ]))).groupBy("dimension", "value", "category_id").agg(F.sum("n").alias("clicks"))
    # Every dimension holds all clicks, so totals over one of them are those of all users.
    group = F.sum("clicks").over(Window.partitionBy("dimension", "value"))
    category = F.sum("clicks").over(Window.partitionBy("dimension", "category_id"))
    total = clicks.agg(F.sum("n").alias("total"))
    return (
        counts.withColumn("share", F.col("clicks") / group).withColumn("of_category", category)
        .join(F.broadcast(total))
        .select("dimension", "value", "category_id", "clicks", "share",
                (F.col("share") / (F.col("of_category") / F.col("total"))).alias("preference"))
    )
