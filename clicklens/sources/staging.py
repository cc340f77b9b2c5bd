"""An external text table over one day's log directory, as the daily load
reads it: the table only points at the files, and dropping it leaves them
in place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.sources.logs import day_directory_names, log_fields
from clicklens.workspace import path_exists, unique_name


def day_directory(spark: SparkSession, log_root: str, day: dt.date) -> str | None:
    """root/yyyy/MM/dd when it exists, else root/yyyy/M/dd, else None."""
    for name in day_directory_names(day):
        path = f"{log_root.rstrip('/')}/{name}"
        if path_exists(spark, path):
            return path
    return None


def read_through_staging(spark: SparkSession, directory: str, consume) -> object:
    """Create an external text table over `directory`, hand the parsed 17
    log fields to `consume` (which must finish its work, e.g. write it),
    then drop the table.  Lines end at '\\n' only; the parser removes one
    trailing carriage return itself."""
    table = unique_name("external_action_log")
    spark.sql(
        f"CREATE TABLE {table} (value string) USING text "
        f"OPTIONS (lineSep '\\n') LOCATION '{directory}'"
    )
    try:
        parsed = spark.table(table).select(*log_fields(F.col("value")))
        return consume(parsed)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def staging_rows(spark: SparkSession, log_root: str, day: dt.date, out_path: str) -> DataFrame:
    """Read the day's directory through a staging table and store the 17
    parsed fields at `out_path`; returns them read back."""
    directory = day_directory(spark, log_root, day)
    if directory is None:
        raise FileNotFoundError(f"no log directory for {day} under {log_root}")
    read_through_staging(spark, directory, lambda df: df.write.mode("overwrite").parquet(out_path))
    return spark.read.parquet(out_path)
