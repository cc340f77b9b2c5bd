"""Counting the tokens of each document in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19
TASK_BYTES = 1 << 26


def read_range(path: str, begin: int, size: int) -> bytes:
    """Up to `size` bytes of a file from `begin` on, from any file system that Arrow knows."""
    if path.startswith("file:"):
        system, path = fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    else:
        system, path = fs.FileSystem.from_uri(path)
    with system.open_input_file(path) as file:
        return file.read_at(size, begin)


def count_tokens(spark: SparkSession, path: str, end_id: int, token_bytes: int = 2) -> DataFrame:
    """The length of every document in a folder of token files.

    A file is a plain run of little-endian token ids; `end_id` closes each document.  Files of any
    size are cut into blocks, which are dealt over the tasks.  Each task reads only the bytes of
    its own blocks and searches each for end ids as one array.  A running count of the ends in
    earlier blocks numbers the documents of a block, so the parts of a document that spans
    blocks get the same number and add up.

    Returns file, document (from 0 in each file) and n_tokens without the end id.
    Tokens after the last end id are a document too; an empty file has none.  All
    executors must see the files under the same path.
    """
    size = BLOCK_TOKENS * token_bytes
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length").where("length > 0")
    blocks = files.select("file", F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block"))
    n = blocks.count()
    tasks = max(min(n, int(spark.conf.get("spark.sql.shuffle.partitions"))), n * size // TASK_BYTES, 1)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for file, block in zip(batch["file"], batch["block"].tolist()):
                data = read_range(file, block * size, size)
                tokens = np.frombuffer(data, f"<u{token_bytes}", count=len(data) // token_bytes)
                ends = np.flatnonzero(tokens == end_id)
                rows.append((file, block, len(ends), np.diff(np.r_[-1, ends, len(tokens)]) - 1))
            yield pd.DataFrame(rows, columns=["file", "block", "ends", "lengths"])

    scanned = blocks.repartition(tasks).mapInPandas(scan, "file string, block long, ends long, lengths array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    numbered = scanned.withColumn("before", F.coalesce(F.sum("ends").over(earlier), F.lit(0)))
    parts = numbered.select("file", "block", "ends", "before", F.posexplode("lengths").alias("nth", "n"))
    whole = parts.groupBy("file", (F.col("before") + F.col("nth")).alias("document")).agg(
        F.sum("n").alias("n_tokens"), F.max(F.col("nth") < F.col("ends")).alias("closed"))
    return whole.where("closed or n_tokens > 0").select("file", "document", "n_tokens")
