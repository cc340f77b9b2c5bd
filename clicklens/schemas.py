"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: sources are read with these schemas, and parsed log
lines are cast to them field by field.
"""

from pyspark.sql import types as T

ACTION_COLUMNS = [
    "the_date", "user_id", "session_id", "page_id", "action_time",
    "search_keyword", "click_category_id", "click_product_id",
    "order_category_ids", "order_product_ids", "pay_category_ids",
    "pay_product_ids", "city_id",
]

# The 17 positional fields of a log line: four logger fields, then the
# 13 action fields in the order the producer writes them.
LOG_FIELDS = [
    ("log_date", "string"), ("log_thread", "string"), ("log_class", "string"),
    ("log_info", "string"), ("the_date", "date"), ("user_id", "bigint"),
    ("session_id", "string"), ("page_id", "bigint"), ("action_time", "string"),
    ("search_keyword", "string"), ("click_category_id", "bigint"),
    ("click_product_id", "bigint"), ("order_category_ids", "string"),
    ("order_product_ids", "string"), ("pay_category_ids", "string"),
    ("pay_product_ids", "string"), ("city_id", "bigint"),
]

VISIT_ACTIONS = T.StructType([
    T.StructField("the_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

ACTION_LOG_LINES = T.StructType([
    T.StructField("log_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

ANALYSIS_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("finish_time", T.TimestampNTZType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

PROFILE_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("record", T.StringType()),
])

STORED_REPORTS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("report", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("stored_at", T.TimestampNTZType()),
])

TABLES = {
    "visit_actions": VISIT_ACTIONS,
    "action_log_lines": ACTION_LOG_LINES,
    "user_profiles": USER_PROFILES,
    "product_catalog": PRODUCT_CATALOG,
    "analysis_tasks": ANALYSIS_TASKS,
    "profile_exports": PROFILE_EXPORTS,
    "stored_reports": STORED_REPORTS,
}

USER_COLUMNS = [f.name for f in USER_PROFILES.fields]
