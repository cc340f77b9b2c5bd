"""Writing actions back out in the 17-field tab-separated log format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.functions.cleaning import TIME_LAYOUT, strict_time, time_text
from clicklens.schemas import ACTION_COLUMNS


def log_lines(actions: DataFrame) -> DataFrame:
    """One `line` per action.  The logger time is the action time when it
    is valid (midnight of the load day otherwise); thread, logger and level
    are fixed.  NULL is written as 'null', so every line has 17 fields."""
    ts = strict_time("action_time")
    logger_time = F.coalesce(
        F.concat(time_text(ts, TIME_LAYOUT), F.lit(",000")),
        F.concat(F.col("the_date").cast("string"), F.lit(" 00:00:00,000")),
        F.lit("1970-01-01 00:00:00,000"),
    )
    fields = [logger_time, F.lit("[export]"), F.lit("[clicklens.export]"), F.lit("[INFO]")]
    for c in ACTION_COLUMNS:
        text = F.col(c).cast("string")
        fields.append(F.coalesce(text, F.lit("null")))
    return actions.select(F.concat_ws("\t", *fields).alias("line"))


def export_logs(spark: SparkSession, actions: DataFrame, path: str) -> DataFrame:
    """Write the lines as text files at `path` and return them read back."""
    log_lines(actions).write.mode("overwrite").option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
