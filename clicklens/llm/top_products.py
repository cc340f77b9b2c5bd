"""Exact search for the vectors with the largest inner products, by sorted lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES = 8192
QUERIES = 1024
SCHEMA = "query_id long, vec_id long, score long"


class SortedLists:
    """The components of a block of vectors, one list for each dimension from either end."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        order = np.argsort(vectors.T, axis=1, kind="stable")
        values = np.take_along_axis(vectors.T, order, axis=1)
        self.order, self.values = np.r_[order[:, ::-1], order], np.r_[values[:, ::-1], values]

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores, ties to the smaller id.

        Every list is read from its best end, twice as deep each time.  A component not read yet
        is at most the last one read, which bounds the score of each vector from above.  The
        k most promising vectors are resolved, and their least score bounds the result from
        below.  Once few outsiders can reach it, they get their exact scores too.
        """
        n, width = self.vectors.shape
        lists = np.arange(width) + width * (query < 0)
        others, depth = np.flatnonzero(self.ids != query_id), max(1, n // 4)
        left = others
        while len(others) > k and depth < n:
            gains = self.values[lists, :depth] * query[:, None]
            last = gains[:, -1:]
            upper = np.bincount(self.order[lists, :depth].ravel(), weights=(gains - last).ravel(), minlength=n) + last.sum()
            best = others[np.argpartition(-upper[others], k)[:k]]
            left = others[upper[others] >= (self.vectors[best] @ query).min()]
            if len(left) <= n // 4:
                break
            left, depth = others, 2 * depth
        scores = (self.vectors[left] @ query).astype(np.int64)
        best = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][best], scores[best]


def largest_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row, the k other rows of `vectors` (vec_id, x: array<long>) of largest inner product.

    Vectors and queries are dealt into blocks of bounded size, and every block of queries meets
    every block of vectors; each pair returns k rows a query, which are then merged.  Vectors
    that are null, empty or hold nulls take no part, and only vectors of equal length are
    compared.  Of rows with the same id, the smallest vector counts.  Ties go to the smaller id.

    Scores are exact up to 2^53.  Returns query_id, rank (from 1), vec_id and score.
    """
    good = vectors.where("size(x) > 0 and vec_id is not null and not exists(x, v -> v is null)")
    rows = good.groupBy("vec_id").agg(F.min("x").alias("x")).withColumn("width", F.size("x"))
    queries = rows.where(is_query)
    many, asked = rows.count() // CANDIDATES + 1, queries.count() // QUERIES + 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("part", deal(many)).withColumn("asks", every(asked))
    right = queries.withColumn("asks", deal(asked)).withColumn("part", every(many))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if block.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        lists, out = SortedLists(block["vec_id"].to_numpy(), np.array(block["x"].tolist(), float)), []
        for query_id, x in zip(wanted["vec_id"], wanted["x"]):
            ids, scores = lists.top(query_id, np.array(x, float), k)
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out)

    keys = ["width", "part", "asks"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, on components in steps of 1/1024."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = F.expr("transform(embedding, v -> if(isnan(v) or abs(v) = double('infinity'), null, floor(1024 * double(v))))")
    return largest_products(table.select("vec_id", whole.alias("x")), F.col("vec_id") % 100 == 0)
