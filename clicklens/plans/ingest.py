"""Jobs over the raw action-log lines: parsing, one day's directory, the
fact projection, line validation with a quarantine, and the log export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.cleaning import clean_text, strict_date, strict_long, strict_time
from clicklens.plans import sqlparts as q
from clicklens.sources import logs
from clicklens.sources.export import export_logs
from clicklens.sources.tables import read_table
from clicklens.workspace import new_run_dir


def latest_log_day(lines: DataFrame) -> dt.date:
    """The newest day that has a log directory: the default load day."""
    row = lines.select(F.max(logs.directory_day(F.col("log_dir"))).alias("d")).collect()[0]
    if row["d"] is None:
        raise FileNotFoundError("no log directory names a day")
    return row["d"]


def action_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line as 17 typed positional fields, malformed lines kept."""
    return logs.parse_lines(read_table(spark, data_dir, "action_log_lines"))


ACTION_LOG_PARSE_SQL = f"SELECT * FROM {q.parsed_lines()}"


def action_log_day_scan(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """The parsed lines of one day's directory (default: the newest day)."""
    lines = read_table(spark, data_dir, "action_log_lines")
    day = day or latest_log_day(lines)
    return logs.scan_day(lines, day)


def _day_dir_sql(day_expr: str) -> str:
    """SQL for the chosen directory of a day: padded if present."""
    padded = f"strftime({day_expr}, '%Y/%m/%d')"
    unpadded = (f"(CAST(year({day_expr}) AS VARCHAR) || '/' || CAST(month({day_expr}) AS VARCHAR) || '/' "
                f"|| strftime({day_expr}, '%d'))")
    return (f"(CASE WHEN EXISTS (SELECT 1 FROM action_log_lines WHERE log_dir = {padded}) "
            f"THEN {padded} ELSE {unpadded} END)")


_LATEST_LOG_DAY_SQL = (
    "(SELECT max(CASE WHEN regexp_full_match(log_dir, '[0-9]{4}/[0-9]{1,2}/[0-9]{2}') "
    "THEN CAST(try_strptime(log_dir, '%Y/%m/%d') AS DATE) END) FROM action_log_lines)"
)

ACTION_LOG_DAY_SCAN_SQL = (
    f"SELECT * FROM {q.parsed_lines('log_dir = ' + _day_dir_sql(_LATEST_LOG_DAY_SQL))}"
)


def fact_projection(spark: SparkSession, data_dir: str, day: dt.date | None = None) -> DataFrame:
    """All lines projected onto the fact columns, stamped with load day D
    (default: the newest log day)."""
    lines = read_table(spark, data_dir, "action_log_lines")
    day = day or latest_log_day(lines)
    return logs.fact_projection(logs.parse_lines(lines, keep=[]), day)


FACT_PROJECTION_SQL = (
    f"SELECT {_LATEST_LOG_DAY_SQL} AS the_date, user_id, session_id, page_id, action_time, "
    f"search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, "
    f"pay_category_ids, pay_product_ids, city_id FROM {q.parsed_lines()}"
)


NUMERIC_FIELDS = [5, 7, 10, 11, 16]  # user_id, page_id, click_category_id, click_product_id, city_id


def _first_problem(text: Column, parts: Column) -> Column:
    def field(i: int) -> Column:
        return clean_text(F.get(parts, i))

    bad_number = F.lit(False)
    for i in NUMERIC_FIELDS:
        bad_number = bad_number | (field(i).isNotNull() & strict_long(field(i)).isNull())
    return (
        F.when(text == "", "blank")
        .when(F.size(parts) != 17, "field_count")
        .when(~F.coalesce(F.get(parts, 3) == "[INFO]", F.lit(False)), "not_action")
        .when(bad_number, "bad_number")
        .when(strict_date(field(4)).isNull(), "bad_date")
        .when(field(6).isNull(), "no_session")
        .when(strict_time(field(8)).isNull(), "bad_time")
    )


def line_validation(lines: DataFrame) -> DataFrame:
    """log_dir, file_name, line_no, line, valid, reason (first problem).

    The checks run inside one lambda over the split line.  The split is
    then computed once per line even where the optimizer copies the reason
    into a filter, as it does for the quarantine."""
    text = logs.strip_carriage_return(F.col("line"))
    split = F.array(F.struct(text.alias("text"), F.split(text, "\t", -1).alias("parts")))
    reason = F.transform(split, lambda x: _first_problem(x["text"], x["parts"]))[0]
    return lines.select(*logs.LINE_KEY, "line", reason.alias("reason")).select(
        *logs.LINE_KEY, "line", F.col("reason").isNull().alias("valid"), "reason"
    )


def action_line_validation(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validity and first problem of every line.

    Lines are checked once and the results written to a table partitioned by
    `valid` (default: a fresh folder under the shared checkpoint folder).  Its
    partition valid=false is the quarantine, which also keeps the lines' text."""
    lines = read_table(spark, data_dir, "action_log_lines")
    checked = line_validation(lines)
    quarantine_path = quarantine_path or new_run_dir(spark, "quarantine")
    kept = checked.withColumn("line", F.when(~F.col("valid"), F.col("line")))
    kept.write.mode("overwrite").partitionBy("valid").parquet(quarantine_path)
    return spark.read.schema(kept.schema).parquet(quarantine_path).select(*logs.LINE_KEY, "valid", "reason")


def _validation_sql() -> str:
    parts = f"string_split({q.strip_cr('line')}, chr(9))"

    def f(i: int) -> str:
        return q.clean(f"p[{i}]")

    bad_number = " OR ".join(f"({f(i)} IS NOT NULL AND {q.int64(f(i))} IS NULL)" for i in (6, 8, 11, 12, 17))
    return f"""
SELECT log_dir, file_name, line_no, reason IS NULL AS valid, reason FROM (
  SELECT log_dir, file_name, line_no,
    CASE WHEN t = '' THEN 'blank'
         WHEN len(p) <> 17 THEN 'field_count'
         WHEN p[4] IS DISTINCT FROM '[INFO]' THEN 'not_action'
         WHEN {bad_number} THEN 'bad_number'
         WHEN {q.day(f(5))} IS NULL THEN 'bad_date'
         WHEN {f(7)} IS NULL THEN 'no_session'
         WHEN {q.ts(f(9))} IS NULL THEN 'bad_time'
    END AS reason
  FROM (SELECT *, {parts} AS p, {q.strip_cr('line')} AS t FROM action_log_lines) x
) y"""


ACTION_LINE_VALIDATION_SQL = _validation_sql()


def action_log_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Every fact row written as a 17-field log line (default target: a
    fresh folder under the shared checkpoint folder), read back."""
    actions = read_table(spark, data_dir, "visit_actions")
    out_path = out_path or new_run_dir(spark, "log-export")
    return export_logs(spark, actions, out_path)


def _export_line_sql() -> str:
    t = q.ts("action_time")
    logger_time = (f"coalesce(strftime({t}, '%Y-%m-%d %H:%M:%S') || ',000', "
                   f"strftime(the_date, '%Y-%m-%d') || ' 00:00:00,000', '1970-01-01 00:00:00,000')")
    fields = [logger_time, "'[export]'", "'[clicklens.export]'", "'[INFO]'",
              "coalesce(strftime(the_date, '%Y-%m-%d'), 'null')"]
    for c in q.ACTION_COLS.split(", ")[1:]:
        fields.append(f"coalesce(CAST({c} AS VARCHAR), 'null')")
    return " || chr(9) || ".join(fields)


ACTION_LOG_EXPORT_SQL = f"SELECT {_export_line_sql()} AS line FROM visit_actions"
