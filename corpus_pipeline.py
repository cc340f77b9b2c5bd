"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder), works on all that the stage before kept and
returns a DataFrame, which is written and read again as the next one's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.contamination import find_items
from clicklens.llm.line_dedup import remove_common_lines
from clicklens.llm.near_join import one_of_each
from clicklens.llm.packing import pack_documents
from clicklens.llm.quality import fit_quality
from clicklens.llm.storage import stored

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs, score="quality_score").where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten documents share, and documents without any word.

    Where such lines make up more than half of a text, it is one of many copies.  It stays
    whole, so that the next stage sees all copies and keeps one of them.
    """
    rows = remove_common_lines(docs, most_dropped=0.5).where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), hits="benchmark_hits")
    return found.where(F.size("benchmark_hits") == 0).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining texts into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
