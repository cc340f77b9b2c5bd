"""Values that look valid at first sight, with the answers written out."""

import datetime as dt

import pytest

from clicklens.functions.cleaning import strict_date, strict_long, strict_time, whole_json
from clicklens.operators.filters import date_range, filter_any_of
from clicklens.operators.tasks import validate_tasks
from clicklens.streaming import ingest


def test_line_break_after_a_value_is_no_value(spark):
    df = spark.createDataFrame([("5\n", "2026-04-01\n", "2026-04-01 10:00:00\r")], "n string, d string, t string")
    assert tuple(df.select(strict_long("n"), strict_date("d"), strict_time("t")).first()) == (None, None, None)


@pytest.mark.parametrize("text, known", [('{"a": 1}', True), ('{"a": 1} trailing', False), ('{"a": 1}, {}', False), ("", False),
                                         ('{"a": 1}]', False), ('{"a": 1}] junk', False), ('{"a": 1}}', False), ('1, "b": 2', False), ("[1]", True)])
def test_json_must_fill_the_text(spark, text, known):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(whole_json("j").isNotNull()).first()[0] is known


def test_days_before_the_year_1000(spark):
    df = spark.sql("select date'0999-05-01' as the_date union all select date'2026-04-01'")
    assert date_range(df, dt.date(1, 1, 1), dt.date(999, 12, 31)).count() == 1
    task = spark.createDataFrame([(1, '{"startDate": "0001-01-01", "endDate": "9999-12-31"}')], "task_id long, task_param string")
    assert validate_tasks(task).first().valid


def test_missing_lists_share_no_item(spark):
    df = spark.createDataFrame([("null",), ("\\N",), ("",), (None,), ("3,null",)], "ids string")
    assert [r.ids for r in filter_any_of(df, "ids", "null,3").collect()] == ["3,null"]


def test_streams_read_a_file_or_a_folder(spark, data_root, scratch):
    whole = f"{data_root}/sf0.001/action_log_lines.parquet"
    spark.read.parquet(whole).repartition(3).write.parquet(f"{scratch}/data/action_log_lines.parquet")
    one = ingest.streaming_action_ingest(spark, f"{data_root}/sf0.001")
    many = ingest.streaming_action_ingest(spark, f"{scratch}/data")
    assert one.count() == many.count() > 0 and one.exceptAll(many).isEmpty()
