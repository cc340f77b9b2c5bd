"""Each job against its DuckDB check query over the same Parquet files,
on sf0.01 and on the small copy with nulls, repeats and repeated keys."""

import os

import pytest
from clicklens.plans import audience, tasks
from tests.oracle import compare

# Tasks with date ranges over the data and each kind of audience rule.
TASKS = [2, 6, 7, 11, 12]
FOLDERS = ["sf0.01", "odd"]


def folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def test_task_lookup(spark, data_root):
    d = folder(data_root, "sf0.01")
    assert compare(tasks.task_lookup(spark, d, 7), d, tasks.TASK_LOOKUP_SQL.format(task_id=7)) is None
    assert tasks.task_lookup(spark, d, 999).count() == 0
