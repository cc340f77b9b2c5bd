"""Intermediate tables of a job, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicklens.workspace import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a fresh shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
