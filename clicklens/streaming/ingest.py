"""Continuous ingest of arriving log lines into the fact table.

Lines are read as a file stream; each micro-batch is parsed and appended to
a Parquet table partitioned by the day its directory names.  The file sink
records committed batches in its metadata log and the source records the
files it has offered in the checkpoint, so a restart resumes where it
stopped and no line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.plans.sqlparts import parsed_lines
from clicklens.schemas import ACTION_COLUMNS, ACTION_LOG_LINES
from clicklens.sources import logs
from clicklens.sources.tables import stream_path
from clicklens.workspace import new_run_dir


def line_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines read as a file stream, from one file or a folder of part files."""
    reader = spark.readStream.schema(ACTION_LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def fact_rows(lines: DataFrame) -> DataFrame:
    """Fact rows of log lines, dated by their directory (batch or stream)."""
    parsed = logs.parse_lines(lines, keep=["log_dir"])
    return logs.fact_projection(parsed, logs.directory_day(F.col("log_dir")))


def start_ingest(lines: DataFrame, table_path: str, checkpoint_path: str,
                 available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start the ingest query into the partitioned table at `table_path`."""
    writer = (
        fact_rows(lines).writeStream.format("parquet")
        .partitionBy("the_date")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested table; reading through the sink's metadata log sees
    committed batches only."""
    return spark.read.parquet(table_path).select(*ACTION_COLUMNS)


def streaming_action_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None,
                            checkpoint_path: str | None = None) -> DataFrame:
    """Ingest action_log_lines of `data_dir` as a stream until no new files
    remain, then return the fact rows written."""
    run = new_run_dir(spark, "stream-ingest")
    table_path = table_path or f"{run}/table"
    checkpoint_path = checkpoint_path or f"{run}/checkpoint"
    query = start_ingest(line_stream(spark, stream_path(data_dir, "action_log_lines")), table_path, checkpoint_path)
    query.awaitTermination()
    return read_ingested(spark, table_path)


STREAMING_ACTION_INGEST_SQL = """
SELECT CASE WHEN regexp_full_match(log_dir, '[0-9]{4}/[0-9]{1,2}/[0-9]{2}')
         THEN CAST(try_strptime(log_dir, '%Y/%m/%d') AS DATE) END AS the_date,
  user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
  order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id
FROM """ + parsed_lines()
