"""Row-level jobs over the fact table: cleaning, action types, id lists,
typed times and repeated deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.functions.cleaning import DAY_KEY_LAYOUT, TIME_LAYOUT, clean_text, strict_time, time_text
from clicklens.functions.idlists import integer_items
from clicklens.schemas import ACTION_COLUMNS

TEXT_COLUMNS = ["session_id", "action_time", "search_keyword", "order_category_ids",
                "order_product_ids", "pay_category_ids", "pay_product_ids"]


def action_type(search_keyword: Column, click_product_id: Column, order_lists: list[Column],
                pay_lists: list[Column]) -> Column:
    """search, click, order, pay or other, tested in that order on cleaned
    values.  A carried-over click category alone never makes a click."""
    has_order = order_lists[0].isNotNull() | order_lists[1].isNotNull()
    has_pay = pay_lists[0].isNotNull() | pay_lists[1].isNotNull()
    return (
        F.when(search_keyword.isNotNull(), "search")
        .when(click_product_id.isNotNull(), "click")
        .when(has_order, "order")
        .when(has_pay, "pay")
        .otherwise("other")
    )


def classify_actions(actions: DataFrame) -> DataFrame:
    cleaned = actions.select(
        *[clean_text(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in ACTION_COLUMNS]
    )
    return cleaned.withColumn(
        "action_type",
        action_type(
            F.col("search_keyword"), F.col("click_product_id"),
            [F.col("order_category_ids"), F.col("order_product_ids")],
            [F.col("pay_category_ids"), F.col("pay_product_ids")],
        ),
    )


def role_items(entity: str) -> Column:
    """Array of (role, id) structs naming the categories or products a row
    clicked, ordered and paid; one element per list item occurrence."""
    click_id = "click_category_id" if entity == "category" else "click_product_id"
    click = F.when(
        F.col("click_product_id").isNotNull() & F.col(click_id).isNotNull(),
        F.array(F.struct(F.lit("click").alias("role"), F.col(click_id).alias("id"))),
    ).otherwise(F.array().cast("array<struct<role:string,id:bigint>>"))

    def listed(role: str, column: str) -> Column:
        return F.coalesce(
            F.transform(integer_items(column), lambda x: F.struct(F.lit(role).alias("role"), x.alias("id"))),
            F.array().cast("array<struct<role:string,id:bigint>>"),
        )

    return F.concat(
        click,
        listed("order", f"order_{entity}_ids"),
        listed("pay", f"pay_{entity}_ids"),
    )


def explode_id_lists(actions: DataFrame) -> DataFrame:
    """One row per clicked, ordered or paid category and product id."""
    both = F.concat(
        F.transform(role_items("category"), lambda r: F.struct(F.lit("category").alias("entity"), r["role"].alias("role"), r["id"].alias("id"))),
        F.transform(role_items("product"), lambda r: F.struct(F.lit("product").alias("entity"), r["role"].alias("role"), r["id"].alias("id"))),
    )
    return actions.select("session_id", F.inline(both))


def role_counts(actions: DataFrame, entity: str, key: str, by: list[str] | None = None) -> DataFrame:
    """clicks, orders and pays per id (named `key`), optionally per extra
    grouping columns `by`.  Partial aggregation runs before the shuffle."""
    by = by or []
    exploded = actions.select(*by, F.inline(role_items(entity)))
    return exploded.groupBy(*by, F.col("id").alias(key)).agg(
        F.count_if(F.col("role") == "click").alias("clicks"),
        F.count_if(F.col("role") == "order").alias("orders"),
        F.count_if(F.col("role") == "pay").alias("pays"),
    )


def normalize_action_times(actions: DataFrame) -> DataFrame:
    text = clean_text("action_time")
    ts = strict_time(text)
    return actions.select(
        "the_date", "session_id", "action_time",
        ts.alias("action_ts"),
        time_text(ts, TIME_LAYOUT).alias("canonical"),
        time_text(ts, DAY_KEY_LAYOUT).alias("date_key"),
        (text.isNotNull() & ts.isNull()).alias("bad"),
    )


def equal_rows_together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Deal the rows over the shuffle partitions by their values, ahead of a grouping by the same columns.

    Nearly all actions differ, so counting them before the shuffle would save no rows and hold
    a whole input split in memory.  A task now holds one partition's distinct rows; copies only pass by."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def repeated_rows(actions: DataFrame) -> DataFrame:
    """Distinct rows seen at least twice, with their number of copies.
    Grouping treats NULL as equal to NULL, as the comparison requires."""
    return (
        equal_rows_together(actions, ACTION_COLUMNS).groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
CLEAN_COLUMNS = ["action_day", "action_ts", "user_id", "session_id", "page_id", "action_type", "search_keyword", "click_category_id",
                 "click_product_id", *LIST_COLUMNS, "city_id"]


def unusable() -> Column:
    """Why a row can't be analysed: it has no session, or no valid time; NULL for the others."""
    return F.when(clean_text("session_id").isNull(), "no_session").when(strict_time("action_time").isNull(), "no_time")


def clean_actions(actions: DataFrame) -> DataFrame:
    """The usable actions, typed and each once, with its first load day and its number of deliveries.

    A click category without a clicked product is carried over from an earlier click and goes.
    """
    typed = classify_actions(actions.where(unusable().isNull())).withColumn("action_ts", strict_time("action_time")).withColumns({
        "action_day": F.to_date("action_ts"),
        "click_category_id": F.when(F.col("click_product_id").isNotNull(), F.col("click_category_id")),
        **{c: F.when(F.size(integer_items(c)) > 0, integer_items(c)) for c in LIST_COLUMNS}})
    return equal_rows_together(typed, CLEAN_COLUMNS).groupBy(*CLEAN_COLUMNS).agg(F.min("the_date").alias("load_day"), F.count(F.lit(1)).alias("copies"))
