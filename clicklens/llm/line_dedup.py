"""Removing lines that many documents share, by compact tables of line counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicklens.llm.shingles import mixed
from clicklens.llm.storage import stored
from clicklens.workspace import unique_name

SPACE = b" \t\n\v\f\r"
SHARD_KEYS = 250_000


def line_key(line: bytes) -> int:
    """The 64-bit hash of a line without outer white space and in ASCII lower case; 0 if nothing is left."""
    key = line.strip(SPACE).lower()
    return xxhash.xxh3_64_intdigest(key) | 1 if key else 0


def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """A minimal perfect hash of distinct keys: a bit array for each level, and every key's number.

    A key owns a slot of the first level where no other remaining key falls on it.
    """
    levels, rest, numbers, taken = [], np.arange(len(keys)), np.zeros(len(keys), np.int64), 0
    while len(rest):
        at = slots(keys[rest], len(levels), 2 * len(rest) + 8)
        bits = np.bincount(at, minlength=2 * len(rest) + 8) == 1
        own = bits[at]
        numbers[rest[own]] = taken + np.cumsum(bits)[at[own]] - 1
        taken, rest = taken + int(own.sum()), rest[~own]
        levels.append(bits)
    return levels, numbers


def look_up(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Every key's number; keys that the index doesn't hold get any number or -1."""
    numbers, rest, taken = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = slots(keys[rest], level, len(bits))
        own = bits[at]
        ranks = np.cumsum(bits)
        numbers[rest[own]] = taken + ranks[at[own]] - 1
        taken, rest = taken + int(ranks[-1]), rest[~own]
    return numbers


def shard_arrays(counts: pd.DataFrame) -> pd.DataFrame:
    """One row with the index, fingerprints and counts of a shard's distinct lines."""
    keys = counts["h"].to_numpy().view(np.uint64)
    levels, numbers = build_index(keys)
    prints, held = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint32)
    prints[numbers] = keys >> np.uint64(48)
    held[numbers] = np.minimum(counts["n"], 2**32 - 1)
    return pd.DataFrame({"shard": [counts["shard"].iloc[0]], "sizes": [[len(b) for b in levels]],
                         "bits": [b"".join(np.packbits(b).tobytes() for b in levels)],
                         "prints": [prints.tobytes()], "counts": [held.tobytes()]})


def counts_of(shard: pd.Series, keys: np.ndarray) -> np.ndarray:
    """The number of documents that hold each line, read from a shard's arrays."""
    levels, begin, data = [], 0, np.frombuffer(shard["bits"], np.uint8)
    for size in shard["sizes"]:
        levels.append(np.unpackbits(data[begin : begin + (size + 7) // 8], count=size).astype(bool))
        begin += (size + 7) // 8
    numbers = look_up(levels, keys)
    known = np.frombuffer(shard["prints"], np.uint16)[numbers] == (keys >> np.uint64(48)).astype(np.uint16)
    return np.where((numbers >= 0) & known, np.frombuffer(shard["counts"], np.uint32)[numbers], 0)


def remove_common_lines(documents: DataFrame, min_documents: int = 10, text: str = "text", most_dropped: float = 1.0) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` rows of `documents`.

    Keys ignore outer white space and ASCII case; blank lines always stay.  Distinct keys are
    spread over shards, each a minimal perfect hash into arrays of fingerprints and counts.
    Documents are dealt into blocks, at least four for each split of the input, so that a block
    fits in memory at any size.  Each block asks the shards once for each of its distinct keys,
    so a line that a third of all documents share costs one question a block.
    Two different lines are taken for one only if their 64-bit hashes agree.

    A text that would lose more than the share `most_dropped` of its bytes stays whole: it is a
    copy of other documents rather than a text with a few common lines, and what would be
    left of it is a fragment.  By default, common lines go everywhere.

    Returns all rows and columns with the remaining text, n_lines (before) and n_dropped.
    A null text counts as one empty line and becomes empty; equal rows count one by one.
    """
    spark = documents.sparkSession
    block, names = unique_name("block"), [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    splits = documents.select(F.spark_partition_id().alias("p")).agg(F.max("p")).first()[0] or 0
    blocks = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), splits + 1)
    dealt = documents.select(*names, F.pmod(F.xxhash64(text, *[c for c in names if c == "doc_id"]), F.lit(blocks)).alias(block))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(b, key) for b, t in zip(*(c.to_pylist() for c in batch.columns))
                     for key in set(map(line_key, (t or "").encode("utf-8", "replace").split(b"\n"))) if key]
            pairs = pd.DataFrame(found, columns=["b", "h"]).astype({"b": "int64", "h": "uint64"}).value_counts(sort=False).reset_index(name="n")
            yield pa.RecordBatch.from_arrays([pa.array(pairs["b"], pa.int64()), pa.array(pairs["h"].to_numpy().view(np.int64)),
                                              pa.array(pairs["n"], pa.int64())], ["b", "h", "n"])

    found = dealt.select(block, text).mapInArrow(keys, "b long, h long, n long")
    asked = stored(found.groupBy("b", "h").agg(F.sum("n").alias("n")), "line-keys")
    shards = asked.count() // SHARD_KEYS + 1
    asked = asked.withColumn("shard", F.pmod(F.xxhash64("h"), F.lit(shards)))
    counts = asked.groupBy("shard", "h").agg(F.sum("n").alias("n"))
    index = counts.groupBy("shard").applyInPandas(
        shard_arrays, "shard long, sizes array<long>, bits binary, prints binary, counts binary")

    def common(probes: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        often = counts_of(shard.iloc[0], probes["h"].to_numpy().view(np.uint64)) >= min_documents
        return probes.loc[often, ["b", "h"]]

    frequent = asked.select("shard", "b", "h").groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(common, "b long, h long")

    def rewrite(rows: pa.Table, dropped: pa.Table) -> pa.Table:
        gone = set(dropped.column("h").to_numpy().view(np.uint64).tolist())
        texts, before, removed = [], [], []
        for t in rows.column(text).to_pylist():
            lines = (t or "").encode("utf-8", "replace").split(b"\n")
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            if sum(map(len, kept)) < (1 - most_dropped) * sum(map(len, lines)):
                kept = lines
            texts.append(b"\n".join(kept).decode())
            before.append(len(lines))
            removed.append(len(lines) - len(kept))
        at = rows.column_names.index(text)
        rows = rows.set_column(at, text, pa.array(texts, rows.schema.field(text).type)).drop_columns([block])
        return rows.append_column("n_lines", pa.array(before, pa.int64())).append_column("n_dropped", pa.array(removed, pa.int64()))

    schema = StructType([*documents.select(*names).schema, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return dealt.groupBy(block).cogroup(frequent.groupBy("b")).applyInArrow(rewrite, schema)


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's line counts and the digest of the text without common lines."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_common_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
