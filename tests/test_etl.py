import datetime as dt
import os

import pytest
from clicklens.plans.ingest import action_line_validation
from clicklens.sources.staging import staging_rows
from clicklens.streaming.ingest import fact_rows
from tests.fixtures import lines_df, log_line, write_tables

DAY = dt.date(2018, 9, 20)

# Made-up log lines: good ones, a foreign logger message, a blank line, a
# line with 18 fields, bad numbers, a trailing carriage return and a late
# line dated the day before its directory.
LINES = [
    ("2018/9/20", "a.log", 1, log_line()),
    ("2018/9/20", "a.log", 2, "2018-09-20 09:00:01,000\t[main]\t[other.Logger]\t[WARN]\tsomething happened"),
    ("2018/9/20", "a.log", 3, ""),
    ("2018/9/20", "a.log", 4, log_line(user="abc", page="12x", city="-") + "\textra"),
    ("2018/9/20", "a.log", 5, log_line(keyword='"quoted', session="s2") + "\r"),
    ("2018/9/20", "b.log", 1, log_line(the_date="2018-09-19", time="2018-09-19 23:59:59", session="s3")),
    ("2018/9/21", "a.log", 1, log_line(the_date="2018-09-21", time="2018-09-21 08:00:00", session="s9")),
    ("2018/09/22", "a.log", 1, log_line(the_date="2018-09-22", session="p1")),
    ("2018/9/22", "a.log", 1, log_line(the_date="2018-09-22", session="u1")),
]


def test_staging_table_leaves_files(spark, scratch):
    root = os.path.join(scratch, "logs")
    d = os.path.join(root, "2018", "9", "20")
    os.makedirs(d)
    with open(os.path.join(d, "visit.log"), "w", newline="") as f:
        for _, _, _, line in LINES[:6]:
            f.write(line + "\n")
    before = sorted(os.listdir(d))
    tables_before = {t.name for t in spark.catalog.listTables()}
    rows = staging_rows(spark, root, DAY, os.path.join(scratch, "out"))
    assert rows.count() == 6 and len(rows.columns) == 17
    assert sorted(os.listdir(d)) == before
    assert {t.name for t in spark.catalog.listTables()} == tables_before


def test_stream_rows_match_batch(spark):
    lines = lines_df(spark, LINES)
    rows = fact_rows(lines).collect()
    assert len(rows) == len(LINES)
    assert {r["the_date"] for r in rows} == {DAY, dt.date(2018, 9, 21), dt.date(2018, 9, 22)}


def test_quarantine_holds_the_invalid_lines(spark, scratch):
    # Made-up lines: one good, one blank, one with a corrupted user id.
    good, bad = log_line(), log_line(user="12x")
    lines = [("2018/9/20", "visit.log", i, line) for i, line in enumerate([good, "", bad])]
    names = ["log_dir", "file_name", "line_no", "line"]
    table = spark.createDataFrame(lines, "log_dir string, file_name string, line_no long, line string")
    write_tables(spark, scratch, action_log_lines=table.select(*[n for n in lines_df(spark, []).columns if n in names]))
    path = os.path.join(scratch, "checked")
    got = action_line_validation(spark, scratch, path).collect()
    assert {r["line_no"]: r["reason"] for r in got} == {0: None, 1: "blank", 2: "bad_number"}
    kept = spark.read.parquet(path).where("not valid").collect()
    assert {r["line"]: r["reason"] for r in kept} == {"": "blank", bad: "bad_number"}
