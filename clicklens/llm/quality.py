"""A quality classifier: kernel ridge scores over document statistics, calibrated to probabilities."""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from clicklens.llm.storage import stored

STATISTICS = 17
BINS = 1000
LETTERS_UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:?'\""
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)


def text_statistics(text: str | None) -> list[float]:
    """Bounded figures on length, repetition, characters and lines of a whole text."""
    text = text or ""
    words, data, lines = text.split(), text.encode("utf-8", "replace"), text.split("\n")
    n, size = max(1, len(words)), max(1, len(data))
    common = Counter(words).most_common(3)
    without = lambda characters: (len(data) - len(data.translate(None, characters))) / size
    repeats = sum(map(operator.eq, words, words[1:])) / n
    lengths = [len(w) for w in words] or [0]
    return [
        np.log1p(len(data)) / 4, np.log1p(len(words)) / 4, np.log1p(len(data) / n), np.log1p(max(lengths)),
        len(set(words)) / n, sum(c for _, c in common[:1]) / n, sum(c for _, c in common) / n, repeats,
        min(1.5, len(zlib.compress(data, 1)) / size), without(LETTERS_UPPER), without(DIGITS), without(STOPS),
        without(SYMBOLS), len(lines) / n, len(set(lines)) / len(lines), sum(x < 4 for x in lengths) / n,
        np.log1p(len(data) / len(lines)) / 4,
    ]


@pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    return texts.map(text_statistics)


class QualityModel:
    """Random Fourier features of standardised statistics, ridge weights and isotonic steps."""

    def __init__(self, center, scale, frequencies, phases, weights, levels):
        self.center, self.scale, self.frequencies = center, scale, frequencies
        self.phases, self.weights, self.levels = phases, weights, levels

    def features(self, rows: np.ndarray) -> np.ndarray:
        angles = ((rows - self.center) / self.scale) @ self.frequencies + self.phases
        return np.c_[np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones(len(rows))]

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), (np.arange(BINS) + 0.5) / BINS * 2 - 0.5, self.levels)

    def score(self, documents: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability that a document is good; an existing column of that name is replaced."""
        @pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            rows = np.array(texts.map(text_statistics).tolist(), float).reshape(-1, STATISTICS)
            return pd.Series(self.probability(rows))

        return documents.withColumn(score, scores(F.col(text)))


def summed(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The normal equations of the ridge fit, summed by partition, then over partitions by Spark."""
    width = len(model.phases) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for batch in batches:
            z = model.features(np.array(batch["x"].tolist(), float).reshape(-1, STATISTICS))
            total += z.T @ np.c_[z, batch["y"].to_numpy(float)]
        yield pd.DataFrame({"i": np.arange(width), "part": TaskContext.get().partitionId() % 256, "v": list(total)})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.iloc[:1].assign(v=[np.sum(parts["v"].tolist(), axis=0)])

    schema = "i int, part int, v array<double>"
    by_partition = rows.select("x", "y").mapInPandas(partial, schema)
    by_part = by_partition.groupBy("i", "part").applyInPandas(added, schema)
    got = by_part.groupBy("i").applyInPandas(added, schema).toPandas().sort_values("i")
    total = np.array(got["v"].tolist()).reshape(-1, width + 1)
    return total[:, :width], total[:, width]


def isotonic(ones: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing share of ones for each bin (pool adjacent violators).

    Each share is smoothed by one average row; bins without rows lie between their neighbours.
    """
    full, blocks = np.flatnonzero(counts), []
    for one, count in zip(ones[full], counts[full]):
        blocks.append([one, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    share = ones.sum() / counts.sum()
    levels = np.concatenate([[(o + share) / (c + 1)] * int(k) for o, c, k in blocks])
    return np.interp(np.arange(len(counts)), full, np.maximum.accumulate(levels))


def fit_quality(documents: DataFrame, labels: DataFrame, width: int = 256, ridge: float = 1e-4,
                bandwidth: float = 4.0, doc_id: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the classifier on all rows of `labels` (doc_id, quality 0 or 1) that have a document.

    Four fifths of the labelled documents give the ridge fit, the rest the calibration.
    Only sums reach the driver: one matrix of (width + 1)^2 numbers and 1000 calibration bins.
    Null labels and null ids are ignored; without any labelled document every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull()).groupBy(F.col(doc_id).alias("k")).agg(F.max("quality").alias("y"))
    rows = documents.select(F.col(doc_id).alias("k"), statistics(F.col(text)).alias("x")).join(known, "k")
    rows = stored(rows.withColumn("fit", F.pmod(F.xxhash64("k"), F.lit(5)) > 0), "quality-statistics")
    columns = [F.col("x")[i] for i in range(STATISTICS)]
    means = rows.agg(F.count("*"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    random = np.random.default_rng(7)
    frequencies, phases = random.normal(size=(STATISTICS, width)) / bandwidth, random.uniform(0, 2 * np.pi, width)
    if not means[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), frequencies, phases, np.zeros(width + 1), np.full(BINS, 0.5))
    center, scale = np.array(means[1 : STATISTICS + 1]), np.maximum(np.array(means[STATISTICS + 1 :]), 1e-3)
    model = QualityModel(center, scale, frequencies, phases, np.zeros(width + 1), np.zeros(BINS))
    gram, target = summed(rows.where("fit") if rows.where("fit").head(1) else rows, model)
    model.weights = np.linalg.solve(gram + ridge * gram[-1, -1] * np.eye(width + 1), target)

    @pandas_udf("int")
    def bins(x: pd.Series) -> pd.Series:
        raw = model.raw(np.array(x.tolist(), float).reshape(-1, STATISTICS))
        return pd.Series(np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype("int32"))

    held = rows.where("not fit") if rows.where("not fit").head(1) else rows
    counts = np.zeros((2, BINS))
    for b, ones, n in held.groupBy(bins("x").alias("b")).agg(F.sum("y"), F.count("*")).collect():
        counts[:, b] = ones, n
    model.levels = isotonic(*counts)
    return model


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning only from labels outside a fixed fifth of the ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, labels.where(~held_out))
    return model.score(documents.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
